"""Messages, wards, keys and arrivals that stored feeds rarely hold. All rows
are made up for these tests."""

import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from civicflow.operators import energy, ingest
from civicflow.operators.ordered import consecutive_runs, neighbour_in_order, with_chunks
from civicflow.streaming.replay import TableReplay

START = datetime(2025, 3, 1)


def messages(spark, *values, topic="air_quality"):
    rows = [(i, topic, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, topic string, value string")


def test_only_whole_json_objects_are_objects(spark):
    bad = ["{'aqi':5}", '{"aqi":5} x', '{"aqi":5}{"aqi":6}', '{"aqi":5},{"aqi":6}', '{"aqi":5}]', '{"aqi":5', "", "[]", "null", "5", None]
    good = ['{"aqi":5}', ' {"aqi":5} ', "{}"]
    routed = ingest.route_records(messages(spark, *bad, *good)).orderBy("record_id").collect()
    assert [r.error_reasons for r in routed[: len(bad)]] == [["MALFORMED_JSON"]] * len(bad)
    assert [r.error_reasons for r in routed[len(bad) :]] == [[], [], ["MISSING_AQI_VALUE"]]


def test_nan_reading_passes_and_limits_are_inclusive(spark):
    values = ['{"aqi":NaN}', '{"aqi":500}', '{"aqi":500.5}', '{"aqi":0}', '{"aqi":-1}', '{"aqi":null}']
    routed = ingest.route_records(messages(spark, *values)).orderBy("record_id").collect()
    assert [r.destination for r in routed] == ["air_quality", "air_quality", "dlq", "air_quality", "dlq", "dlq"]


def test_decoding_parses_once_and_keeps_other_fields(spark):
    decoded = ingest.decode_messages(messages(spark, '{"sensor_id":"A","pm25":"x","aqi":7.5}', '{"sensor_id":"B"} x'), "air_quality")
    rows = decoded.orderBy("record_id").collect()
    assert (rows[0].sensor_id, rows[0].pm25, rows[0].aqi) == ("A", None, 7.5)
    assert (rows[1].sensor_id, rows[1].raw) == (None, '{"sensor_id":"B"} x')
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_keys_are_text_as_given(spark):
    keyed = ingest.partition_key(messages(spark, '{"sensor_id":""}', '{"sensor_id":7}', '{"zone":"x"}', "no json"))
    assert [r.msg_key for r in keyed.orderBy("record_id").collect()] == ["", "7", "UNKNOWN", "UNKNOWN"]


def test_every_dead_letter_is_json(spark):
    routed = ingest.route_records(messages(spark, '{"aqi":999} x', '{"aqi":999,"n":null}', 'say "hi"'))
    for row in ingest.routed_frame(routed).collect():
        assert json.loads(row.value)["original_topic"] == "air_quality"


@pytest.mark.parametrize(
    ("text", "hour"),
    [
        ("2025-03-01T08:15:00Z", 8),
        ("2025-03-01T08:15:00.123456+05:30", 2),
        ("08:15:00", None),
        ("2025", None),
        ("2025-03-01T08:15:00", None),
        ("2025-02-30T08:15:00Z", None),
        ("yesterday", None),
    ],
)
def test_event_time_needs_a_full_date_time(spark, text, hour):
    row = ingest.with_event_time(messages(spark, json.dumps({"timestamp": text}))).first()
    assert (row.event_time.hour if row.event_time else None) == hour


@pytest.fixture(scope="module")
def readings(spark):
    """One hot key with an early straggler, one small key and a null one."""
    rng = random.Random(4)
    rows = [("hot", START - timedelta(days=30), 0, True)]
    rows += [("hot", START + timedelta(seconds=rng.randrange(9000)), i, rng.random() < 0.9) for i in range(1, 600)]
    rows += [(k, START + timedelta(minutes=i), 1000 + i, i % 3 > 0) for i in range(20) for k in ("cold", None)]
    return spark.createDataFrame(rows, "k string, arrived_at timestamp, seq int, flag boolean").cache()


def test_chunks_of_a_hot_key_are_even_and_spread(spark, readings):
    chunks = with_chunks(readings, ["k"], target_rows=50).where("k = 'hot'")
    sizes = [r["count"] for r in chunks.groupBy("_chunk").count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 75
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = with_chunks(readings, ["k"], target_rows=50).where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 3


def test_runs_and_neighbours_cross_chunks(readings):
    rows = sorted(readings.collect(), key=lambda r: (str(r.k), r.arrived_at, r.seq))
    runs, previous, last = {}, {}, None
    for r in rows:
        same = last is not None and last.k == r.k
        length, first = runs[(last.k, last.seq)] if same else (0, None)
        runs[(r.k, r.seq)] = (length + 1, first if length else r.seq) if r.flag else (0, None)
        previous[(r.k, r.seq)] = last.seq if same else None
        last = r
    got = consecutive_runs(readings, ["k"], F.col("flag"), target_rows=7).collect()
    assert {(r.k, r.seq): (r.run_len, r.run_first_seq) for r in got} == runs
    got = neighbour_in_order(readings, ["k"], ["seq"], target_rows=7).collect()
    assert {(r.k, r.seq): r.prev_seq for r in got} == previous


def test_slices_follow_the_table_and_whole_slots(spark, readings, tmp_path):
    replay = TableReplay(spark, readings, str(tmp_path / "s"), slices=2, slice_rows=100)
    assert replay.slices >= 6
    assert all(b % 10_000_000 == 0 for b in replay.bounds)
    while replay.deliver_next():
        pass
    assert spark.read.parquet(str(tmp_path / "s")).count() == readings.count()


def test_a_nan_reading_is_no_anomaly(spark):
    at = lambda i: START + timedelta(minutes=15 * i)
    rows = [("w", f"m{i}", 100.0 if i == 19 else 1.0 + i % 2, at(i)) for i in range(20)] + [("w", "m", math.nan, at(30))]
    meters = spark.createDataFrame(rows, "ward_id string, meter_id string, kwh_reading double, event_time timestamp")
    meters = meters.withColumn("power_factor", F.lit(0.9)).withColumn("voltage", F.lit(230))
    assert [r.total_kwh_consumed for r in energy.ward_energy_anomalies(meters).collect()] == [100.0]
