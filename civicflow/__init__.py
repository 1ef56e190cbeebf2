"""civicflow: city-telemetry analytics on Spark.

Validates and routes inbound feed records (with a dead-letter queue), detects
air-quality emergencies, traffic gridlock and bus bunching, and summarises
ward energy use in event-time windows, over stored tables and live streams.

Layout:
  functions/  column expressions (distance, number text, time labels, JSON)
  operators/  DataFrame -> DataFrame building blocks
  sources/    table readers, message transports, sinks, stream replay
  streaming/  Structured Streaming jobs and stateful processors
  plans/      runnable jobs of (spark, base_dir) over the stored tables
"""

__version__ = "0.1.0"
