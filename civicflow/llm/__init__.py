"""Preparing text and vector corpora for model training."""
