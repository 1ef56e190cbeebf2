"""Runnable jobs: each takes (spark, base_dir), reads the stored tables below
``base_dir`` and returns its result as a DataFrame."""
