"""Detectors on live feeds: what they keep between micro-batches. All readings are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd

from civicflow.plans.incidents import incidents_from_messages
from civicflow.streaming import detectors
from civicflow.streaming.sinks import start_append


class _State:
    """Holds a state row as Spark does between micro-batches."""

    exists, get = False, None

    def update(self, row):
        self.exists, self.get = True, row


def test_memory_follows_the_buses_nearby_not_all_of_the_route():
    import tracemalloc

    n = 20_000
    fixes = pd.DataFrame(
        {
            "seq": np.arange(n),
            "route_id": "R1",
            "bus_id": [f"B{i}" for i in range(n)],
            "arrived_at": np.arange(n),
            "lat": 12.0 + np.arange(n) // 200 * 0.01,
            "lon": 76.0 + np.arange(n) % 200 * 0.01,
        }
    )
    again = fixes.tail(1).assign(seq=n, arrived_at=n, bus_id="B-late")
    fold, state = detectors._bunching_fold(200.0), _State()
    tracemalloc.start()
    assert not list(fold((0,), iter([fixes]), state))
    (found,) = fold((0,), iter([again]), state)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[["seq", "bus_id", "other_bus_id"]].values.tolist() == [[n, "B-late", f"B{n - 1}"]]
    assert peak < 100e6


def test_streaks_of_junctions_in_one_part_stay_apart():
    fold, state = detectors._streak_fold(3, ["seq", "junction_id"]), _State()

    def fired(*readings):
        rows = pd.DataFrame(readings, columns=["seq", "junction_id", "hi"]).assign(arrived_at=0)
        return [tuple(r) for out in fold((0,), iter([rows]), state) for r in out.sort_values("seq").to_numpy().tolist()]

    assert fired((1, "J1", True), (2, None, True), (3, "J1", True), (4, "", True), (5, None, True)) == []
    assert fired((7, "J1", True), (6, "J1", False), (8, None, True), (9, "", True)) == [(8, None, 3)]
    assert fired((10, "J1", True), (11, "J1", True), (12, "", True), (13, None, True)) == [(11, "J1", 3), (12, "", 3), (13, None, 4)]


def test_incidents_of_one_busy_route_are_written_in_even_parts(spark, tmp_path):
    n = 400
    columns = "seq bigint, route_id string, bus_id string, lat double, lon double, arrived_at timestamp"
    fixes = spark.range(n).selectExpr("id", "'R1'", "concat('B', id % 5)", "13.0D", "77.0D", "timestamp_seconds(id)")
    fixes.toDF(*(c.split()[0] for c in columns.split(", "))).write.parquet(f"{tmp_path}/fixes")
    found = detectors.bunching_stream(spark.readStream.schema(columns).parquet(f"{tmp_path}/fixes"))
    start_append(found.select("seq"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
    rows = [r["count"] for r in spark.read.parquet(f"{tmp_path}/out").groupBy("_metadata.file_path").count().collect()]
    assert sum(rows) == 1 + 2 + 3 + (n - 4) * 4
    assert max(rows) < sum(rows) / 2


def test_stored_incidents_are_parsed_once_for_all_fields(spark):
    value = '{"payload":{"aqi":301.0},"incident_type":"AQI_EMERGENCY","entity_id":"S1","zone":"Z","description":"d","source_seq":7}'
    messages = spark.range(1).selectExpr(f"if(id = 0, '{value}', null) AS value", "3 AS run")
    read = incidents_from_messages(messages, "run")
    assert [tuple(r) for r in read.collect()] == [("AQI_EMERGENCY", "S1", "Z", "d", 7, '{"aqi":301.0}', None, 3)]
    assert read._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
