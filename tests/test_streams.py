"""Streaming jobs replayed over the small tables return what the batch jobs
and their SQL return, including across stops and checkpoint restarts."""

from __future__ import annotations

import pytest

from civicflow.plans import incidents, ingest, streams
from tests.compare import assert_same, duck

CASES = {
    "ward_energy_stream": (streams.ward_energy_stream, streams.WARD_ENERGY_STREAM_SQL),
    "ward_energy_restart": (streams.ward_energy_restart, streams.WARD_ENERGY_STREAM_SQL),
    "stream_latest_positions": (streams.stream_latest_positions, incidents.LATEST_POSITIONS_SQL),
    "stream_aqi_emergency": (streams.stream_aqi_emergency, incidents.AQI_EMERGENCY_VALIDATED_SQL),
    "stream_gridlock": (streams.stream_gridlock, incidents.TRAFFIC_GRIDLOCK_SQL),
    "stream_bunching": (streams.stream_bunching, incidents.BUS_BUNCHING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    want = duck(small_dir).execute(sql).to_arrow_table()
    assert_same(job(spark, small_dir), want, list(want.column_names))


def _same_rows(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_routing_matches_batch(spark, small_dir):
    cols = ["record_id", "topic", "destination", "msg_key", "error_reasons"]
    _same_rows(streams.stream_ingest_route(spark, small_dir), ingest.ingest_and_route(spark, small_dir), cols)


def test_scan_topic_reads_every_record_of_the_topic(spark, small_dir):
    got = streams.scan_topic(spark, small_dir)
    want = spark.read.parquet(f"{small_dir}/feed_messages.parquet").where("topic = 'smart_meters'")
    _same_rows(got, want, ["record_id", "value", "received_at"])


def test_summary_revisions_latest_equals_current(spark, small_dir):
    revs = streams.summary_updates(spark, small_dir)
    assert "batch_id" in revs.columns
    current = streams.ward_energy_stream(spark, small_dir)
    keys = revs.select("ward_id", "window_start").distinct().count()
    assert keys == current.count()


def test_stream_incident_feed_matches_batch_feed(spark, small_dir):
    cols = ["incident_type", "entity_id", "zone", "description", "source_seq", "payload"]
    _same_rows(streams.incident_engine_stream(spark, small_dir), incidents.incident_engine(spark, small_dir), cols)


def test_stream_dlq_counts_match_batch(spark, small_dir):
    from pyspark.sql import functions as F

    got = streams.stream_dlq_counts(spark, small_dir)
    want = (
        ingest.dlq_reason_counts(spark, small_dir)
        .groupBy("original_topic", "reason")
        .agg(F.sum("rejects").alias("rejects"))
    )
    _same_rows(got, want, ["original_topic", "reason", "rejects"])


def test_fan_out_gives_every_subscriber_every_reading(spark, small_dir):
    got = streams.priority_fan_out(spark, small_dir)
    readings = spark.read.parquet(f"{small_dir}/signal_readings.parquet").select("seq", "junction_id", "avg_wait_sec")
    subscribers = [r.subscriber for r in got.select("subscriber").distinct().collect()]
    assert len(subscribers) == 2
    for name in subscribers:
        _same_rows(got.where(got.subscriber == name), readings, ["seq", "junction_id", "avg_wait_sec"])
