"""Structured Streaming jobs: the live ward summary, streaming ingestion and
routing, the stateful incident detectors and subscriber fan-out, plus a
replay source that feeds a stored table to them in arrival order."""
