"""Readers, message transports, sinks and stream replay."""
