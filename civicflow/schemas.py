"""Record shapes of the inbound feeds and the derived outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Inbound topics and the field each is keyed by on the message bus.
TOPIC_KEY_FIELD = {
    "bus_gps": "route_id",
    "air_quality": "sensor_id",
    "smart_meters": "ward_id",
    "traffic_signals": "junction_id",
}

DLQ_TOPIC = "dlq"
UNKNOWN_KEY = "UNKNOWN"

# Rejection reasons written to the dead-letter queue.
MISSING_AQI_VALUE = "MISSING_AQI_VALUE"
AQI_OUT_OF_BOUNDS = "AQI_OUT_OF_BOUNDS"
MALFORMED_GEOSPATIAL_COORDINATES = "MALFORMED_GEOSPATIAL_COORDINATES"
MALFORMED_JSON = "MALFORMED_JSON"


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


# Typed JSON payloads per topic. AQI and waits are read as any JSON number.
FEED_SCHEMAS = {
    "bus_gps": _fields(
        ("bus_id", StringType()),
        ("route_id", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
        ("speed_kmh", IntegerType()),
        ("occupancy_pct", IntegerType()),
        ("timestamp", StringType()),
    ),
    "air_quality": _fields(
        ("sensor_id", StringType()),
        ("zone", StringType()),
        ("pm25", IntegerType()),
        ("pm10", IntegerType()),
        ("no2", IntegerType()),
        ("aqi", DoubleType()),
        ("timestamp", StringType()),
    ),
    "smart_meters": _fields(
        ("meter_id", StringType()),
        ("ward_id", StringType()),
        ("kwh_reading", DoubleType()),
        ("voltage", IntegerType()),
        ("power_factor", DoubleType()),
        ("timestamp", StringType()),
    ),
    "traffic_signals": _fields(
        ("junction_id", StringType()),
        ("zone", StringType()),
        ("vehicle_count", IntegerType()),
        ("avg_wait_sec", DoubleType()),
        ("signal_phase", StringType()),
        ("timestamp", StringType()),
    ),
}

# Stored message frame: one inbound record per row.
MESSAGE_SCHEMA = _fields(
    ("record_id", LongType()),
    ("topic", StringType()),
    ("value", StringType()),
    ("received_at", TimestampType()),
)

METER_SCHEMA = _fields(
    ("seq", LongType()),
    ("meter_id", StringType()),
    ("ward_id", StringType()),
    ("kwh_reading", DoubleType()),
    ("voltage", IntegerType()),
    ("power_factor", DoubleType()),
    ("event_time", TimestampType()),
    ("arrived_at", TimestampType()),
)

AIR_SCHEMA = _fields(
    ("seq", LongType()),
    ("sensor_id", StringType()),
    ("zone", StringType()),
    ("pm25", IntegerType()),
    ("pm10", IntegerType()),
    ("no2", IntegerType()),
    ("aqi", DoubleType()),
    ("event_time", TimestampType()),
    ("arrived_at", TimestampType()),
)

SIGNAL_SCHEMA = _fields(
    ("seq", LongType()),
    ("junction_id", StringType()),
    ("zone", StringType()),
    ("vehicle_count", IntegerType()),
    ("avg_wait_sec", DoubleType()),
    ("signal_phase", StringType()),
    ("event_time", TimestampType()),
    ("arrived_at", TimestampType()),
)

FIX_SCHEMA = _fields(
    ("seq", LongType()),
    ("bus_id", StringType()),
    ("route_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("speed_kmh", IntegerType()),
    ("occupancy_pct", IntegerType()),
    ("event_time", TimestampType()),
    ("arrived_at", TimestampType()),
)

SUMMARY_SCHEMA = _fields(
    ("ward_id", StringType()),
    ("date", StringType()),
    ("window_start", StringType()),
    ("window_end", StringType()),
    ("total_kwh_consumed", DoubleType()),
    ("avg_power_factor", DoubleType()),
    ("peak_voltage", IntegerType()),
)

REVISION_SCHEMA = StructType(
    SUMMARY_SCHEMA.fields + [StructField("batch_id", LongType(), True)]
)

INCIDENT_SCHEMA = _fields(
    ("incident_type", StringType()),
    ("entity_id", StringType()),
    ("zone", StringType()),
    ("description", StringType()),
    ("source_seq", LongType()),
    ("payload", StringType()),
    ("detected_at", TimestampType()),
)

REASONS_TYPE = ArrayType(StringType())
