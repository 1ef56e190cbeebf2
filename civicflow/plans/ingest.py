"""Ingestion jobs over the stored inbound record stream and decoded feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas as S
from civicflow.operators import ingest as G
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


DEFAULT_SUBSCRIPTION = ("air_quality", "traffic_signals", "bus_gps")


def dispatch_topics(
    spark: SparkSession, base_dir: str, topics: Iterable[str] = DEFAULT_SUBSCRIPTION
) -> DataFrame:
    """Records of the subscribed feeds, each tagged with its feed."""
    return G.dispatch_topics(_messages(spark, base_dir), topics).select("record_id", "feed", "value")


DISPATCH_TOPICS_SQL = """
SELECT record_id, topic AS feed, value FROM feed_messages
WHERE topic IN ('air_quality', 'traffic_signals', 'bus_gps')
"""


def _decode(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return G.decode_messages(_messages(spark, base_dir), topic)


def decode_meter_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smart-meter records as typed columns plus the raw text."""
    return _decode(spark, base_dir, "smart_meters")


def decode_air_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air-quality records as typed columns plus the raw text."""
    return _decode(spark, base_dir, "air_quality")


def decode_signal_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic-signal records as typed columns plus the raw text."""
    return _decode(spark, base_dir, "traffic_signals").select(
        "record_id", "junction_id", "zone", "vehicle_count", "avg_wait_sec", "signal_phase", "timestamp", "raw"
    )


def decode_bus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus GPS records as typed columns plus the raw text."""
    return _decode(spark, base_dir, "bus_gps")


def partition_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inbound record's message key."""
    return G.partition_key(_messages(spark, base_dir)).select("record_id", "msg_key")


def validate_air_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air readings with their rejection reasons (empty when clean)."""
    air = read_table(spark, base_dir, "air_readings")
    return G.validate_air_quality(air).select("seq", "aqi", "error_reasons")


VALIDATE_AIR_QUALITY_SQL = """
SELECT seq, aqi,
       CASE WHEN aqi IS NULL THEN ['MISSING_AQI_VALUE']
            WHEN NOT isnan(aqi) AND (aqi < 0 OR aqi > 500) THEN ['AQI_OUT_OF_BOUNDS']
            ELSE CAST([] AS VARCHAR[]) END AS error_reasons
FROM air_readings
"""


def validate_bus_gps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus fixes with their rejection reason (empty when clean)."""
    fixes = read_table(spark, base_dir, "bus_fixes")
    return G.validate_bus_gps(fixes).select("seq", "error_reasons")


VALIDATE_BUS_GPS_SQL = """
SELECT seq,
       CASE WHEN coalesce(lat BETWEEN 12.0 AND 14.0 AND lon BETWEEN 76.0 AND 78.0, false)
            THEN CAST([] AS VARCHAR[]) ELSE ['MALFORMED_GEOSPATIAL_COORDINATES'] END AS error_reasons
FROM bus_fixes
"""


def route_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inbound record's single destination: its topic or the DLQ."""
    return G.route_records(_messages(spark, base_dir)).select("record_id", "destination", "is_valid")


def ingest_and_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates, keys and routes every inbound record in one pass, writes
    clean records to their feeds and rejects to the dead-letter feed, and
    returns the routing of every record as read back from the feeds."""
    out = new_run_dir(spark, "routed")
    G.publish_routed(G.route_records(_messages(spark, base_dir)), out)
    return G.read_routed(spark, out).select("record_id", "topic", "destination", "msg_key", "error_reasons")


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected record wrapped for the dead-letter queue."""
    return G.dead_letters(G.route_records(_messages(spark, base_dir)))


RAISED_AQI_MAX = 999.0


def dead_letter_replay(spark: SparkSession, base_dir: str, aqi_max: float = RAISED_AQI_MAX) -> DataFrame:
    """Replays the dead-letter feed after the upper AQI limit was raised:
    records that pass now return to their own feeds. One row per dead letter, with
    where it belongs now."""
    run = new_run_dir(spark, "dead-letter-replay")
    G.publish_routed(G.route_records(_messages(spark, base_dir)), f"{run}/feeds")
    return G.replay_dead_letters(spark, f"{run}/feeds", f"{run}/replayed", aqi_max)


def malformed_json_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose value is not a JSON object, of any topic."""
    return G.malformed_json(_messages(spark, base_dir)).select("record_id", "topic", "value")


def with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inbound record's event time, parsed from its ISO-8601 timestamp."""
    return G.with_event_time(_messages(spark, base_dir)).select("record_id", "event_time")


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that repeat an earlier record byte for byte."""
    return G.duplicate_deliveries(_messages(spark, base_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT record_id, min(record_id) OVER (PARTITION BY topic, value) AS first_record_id, topic
FROM feed_messages
QUALIFY record_id > min(record_id) OVER (PARTITION BY topic, value)
"""


def dlq_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter records per original topic, reason and arrival day."""
    routed = G.route_records(_messages(spark, base_dir))
    return G.dlq_reason_counts(routed, by_day=True)


def feed_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbound records per topic and arrival hour, with the rejected count."""
    routed = G.route_records(_messages(spark, base_dir))
    return routed.groupBy("topic", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("destination") == S.DLQ_TOPIC, 1)).alias("rejected"),
    )
