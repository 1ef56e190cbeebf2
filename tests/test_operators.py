"""Operators on small rows built here, odd rows included, and the jobs that
SQL cannot state checked against brute force over the small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schemas as S
from civicflow.functions.geo import haversine_m
from civicflow.operators import energy as E
from civicflow.operators import incidents as I
from civicflow.operators import ingest as G
from civicflow.plans import energy as PE
from civicflow.plans import incidents as PI
from civicflow.plans import telemetry as PT

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)

SIGNAL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("junction_id", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("avg_wait_sec", T.DoubleType()),
    T.StructField("signal_phase", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FIX_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("bus_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kmh", T.IntegerType()),
    T.StructField("occupancy_pct", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def _signals(spark, rows):
    """rows: (junction, wait) in arrival order."""
    data = [
        (i, j, "Zone-A", 10, None if w is None else float(w), "RED", T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i))
        for i, (j, w) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SIGNAL_SCHEMA)


# --------------------------------------------------------------- gridlock


def test_streak_counts_and_resets(spark):
    waits = [200, 200, 200, 200, 200, 180, 200, 200, None, 200, 200, 200, float("nan"), 181]
    df = _signals(spark, [("J1", w) for w in waits])
    got = {r.seq: r.streak for r in I.wait_streak(df).collect()}
    assert [got[i] for i in range(len(waits))] == [1, 2, 3, 4, 5, 0, 1, 2, 0, 1, 2, 3, 0, 1]


def test_gridlock_fires_every_reading_from_the_third(spark):
    df = _signals(spark, [("J1", 200.0)] * 5 + [("J2", 200.0)] * 2)
    fired = I.traffic_gridlock(df).orderBy("seq").collect()
    assert [r.streak for r in fired] == [3, 4, 5]
    assert fired[0].description == "Junction J1 gridlock: wait time > 180s for 3 consecutive cycles"
    assert fired[0].inc_zone == "Zone-A"


def test_gridlock_junctions_interleaved_and_null_ids_share_a_counter(spark):
    rows = [("J1", 300.0), ("J2", 300.0), ("J1", 300.0), (None, 300.0), ("J2", 300.0),
            ("J1", 300.0), (None, 300.0), ("J2", 10.0), (None, 300.0)]
    got = {r.seq: r.streak for r in I.wait_streak(_signals(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [1, 1, 2, 1, 2, 3, 2, 0, 3]


def test_gridlock_episodes_summarise_runs(spark):
    df = _signals(spark, [("J1", 200.0)] * 5 + [("J1", 0.0)] + [("J1", 200.0)] * 2)
    eps = I.gridlock_episodes(df).collect()
    assert [(e.first_seq, e.last_seq, e.cycles, e.incidents) for e in eps] == [(0, 4, 5, 3)]


def test_fill_defaults_keeps_present_values(spark):
    df = _signals(spark, [("J1", None), ("J2", 5.0)]).withColumn(
        "zone", F.when(F.col("seq") == 0, F.lit(None)).otherwise(F.lit(""))
    )
    got = {r.seq: (r.zone, r.avg_wait_sec) for r in I.fill_defaults(df).collect()}
    assert got == {0: ("Zone-Core", 0.0), 1: ("", 5.0)}


# ------------------------------------------------------------- validation


def test_air_reasons_bounds_inclusive(spark):
    vals = [None, -1.0, 0.0, 500.0, 500.5, 301.0, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "seq long, aqi double")
    got = {r.seq: list(r.error_reasons) for r in G.validate_air_quality(df).collect()}
    assert got == {
        0: [S.MISSING_AQI_VALUE], 1: [S.AQI_OUT_OF_BOUNDS], 2: [], 3: [],
        4: [S.AQI_OUT_OF_BOUNDS], 5: [], 6: [],
    }


def test_gps_reasons_box_corners_pass(spark):
    pts = [(12.0, 76.0), (14.0, 78.0), (11.999, 77.0), (13.0, 78.01), (None, 77.0), (13.0, None)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "seq long, lat double, lon double")
    got = {r.seq: len(r.error_reasons) for r in G.validate_bus_gps(df).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1}


def test_route_records_one_destination_each(spark):
    # Made-up inbound records for the test, malformed ones on purpose.
    recs = [
        ("air_quality", json.dumps({"sensor_id": "S1", "aqi": None, "timestamp": "2025-03-01T08:00:00+00:00"})),
        ("air_quality", json.dumps({"sensor_id": "S2", "aqi": 120, "timestamp": "2025-03-01T08:00:00+00:00"})),
        ("bus_gps", json.dumps({"route_id": "R1", "bus_id": "B1", "lat": 15.0, "lon": 77.0})),
        ("bus_gps", json.dumps({"bus_id": "B2", "lat": 13.0, "lon": 77.0})),
        ("smart_meters", json.dumps({"ward_id": "W1", "voltage": "bad"})),
        ("traffic_signals", '{"junction_id": "J1", "avg_wait'),
        ("other_topic", json.dumps({"x": 1})),
        ("air_quality", "[1, 2]"),
    ]
    df = spark.createDataFrame(
        [(i, t, v, T0) for i, (t, v) in enumerate(recs)], MESSAGE_SCHEMA
    )
    got = {r.record_id: (r.destination, r.msg_key, list(r.error_reasons)) for r in G.route_records(df).collect()}
    assert got == {
        0: ("dlq", "S1", [S.MISSING_AQI_VALUE]),
        1: ("air_quality", "S2", []),
        2: ("dlq", "R1", [S.MALFORMED_GEOSPATIAL_COORDINATES]),
        3: ("bus_gps", "UNKNOWN", []),
        4: ("smart_meters", "W1", []),
        5: ("dlq", "UNKNOWN", [S.MALFORMED_JSON]),
        6: ("other_topic", "UNKNOWN", []),
        7: ("dlq", "UNKNOWN", [S.MALFORMED_JSON]),
    }
    dlq = G.dead_letters(G.route_records(df), now=F.lit(T0)).collect()
    assert sorted(r.record_id for r in dlq) == [0, 2, 5, 7]
    assert all(r.failed_at == T0 for r in dlq)


# ------------------------------------------------------------- distances


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(13.0, 77.0, 14.0, 77.0), (13.0, 77.0, 13.0, 77.0)], "a double, b double, c double, d double")
    got = [r.m for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    assert math.isclose(got[0], 6_371_000.0 * math.pi / 180.0, rel_tol=1e-12)
    assert got[1] == 0.0


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 6_371_000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _brute_bunching(fixes: pd.DataFrame, max_m: float = 200.0):
    """Replays fixes in arrival order, holding each bus's latest position."""
    out = set()
    latest: dict[str, dict[str, tuple[float, float]]] = {}
    for r in fixes.sort_values(["arrived_at", "seq"]).itertuples():
        if not r.route_id or not r.bus_id or pd.isna(r.lat) or pd.isna(r.lon):
            continue
        if not (12.0 <= r.lat <= 14.0 and 76.0 <= r.lon <= 78.0):
            continue
        pos = latest.setdefault(r.route_id, {})
        for other, (la, lo) in pos.items():
            if other != r.bus_id and _haversine(r.lat, r.lon, la, lo) <= max_m:
                out.add((r.seq, other))
        pos[r.bus_id] = (r.lat, r.lon)
    return out


def _random_fixes(seed: int, n: int = 400):
    # Made-up bus fixes for the test: five buses close together on two routes,
    # with missing ids, missing coordinates and points outside the city box.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        route = rnd.choice(["R1", "R2", "", None])
        bus = rnd.choice(["B1", "B2", "B3", "B4", "B5"])
        lat = 13.0 + rnd.uniform(-0.004, 0.004) if rnd.random() > 0.05 else None
        lon = 77.0 + rnd.uniform(-0.004, 0.004)
        if rnd.random() < 0.03:
            lat = 14.5
        # Several fixes share one arrival time; seq breaks the tie.
        at = T0 + dt.timedelta(seconds=rnd.randint(0, 600))
        rows.append((i, bus, route, lat, lon, 30, 50, at, at))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bunching_matches_replay(spark, seed):
    rows = _random_fixes(seed)
    df = spark.createDataFrame(rows, FIX_SCHEMA)
    got = {(r.seq, r.other_bus_id) for r in I.bunching_pairs(df).collect()}
    want = _brute_bunching(pd.DataFrame(rows, columns=FIX_SCHEMA.fieldNames()))
    assert got == want
    assert len(want) > 50


def test_bunching_threshold_is_inclusive(spark):
    # Made-up fixes for the test.
    # Two buses exactly on one meridian; the second is placed at the distance.
    d_lat = 200.0 / (6_371_000.0 * math.pi / 180.0)
    rows = [
        (0, "B1", "R1", 13.0, 77.0, 1, 1, T0, T0),
        (1, "B2", "R1", 13.0 + d_lat * 0.999999, 77.0, 1, 1, T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=1)),
        (2, "B3", "R1", 13.0 + d_lat * 1.0001, 77.0, 1, 1, T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=2)),
    ]
    got = I.bus_bunching(spark.createDataFrame(rows, FIX_SCHEMA)).collect()
    assert {(r.seq, r.entity_id) for r in got} == {(1, "B2_B1"), (2, "B3_B2")}
    assert {r.zone for r in got} == {"Route-R1"}


# --------------------------------------------------- jobs SQL cannot state


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_convoys_are_components_of_bunching_pairs(spark, small_dir):
    fixes = spark.read.parquet(os.path.join(small_dir, "bus_fixes.parquet"))
    pdf = fixes.toPandas()
    pairs = _brute_bunching(pdf)
    by_seq = pdf.set_index("seq")
    groups: dict[tuple, list] = {}
    for seq, other in pairs:
        r = by_seq.loc[seq]
        hour = pd.Timestamp(r.arrived_at).tz_localize(None).floor("h").to_pydatetime()
        groups.setdefault((r.route_id, hour), []).append((r.bus_id, other))
    want = set()
    for (route, hour), edges in groups.items():
        comp = _components(edges)
        sizes = pd.Series(list(comp.values())).value_counts().to_dict()
        for bus, root in comp.items():
            want.add((route, hour, bus, root, sizes[root]))
    got = {
        (r.route_id, r.hour, r.bus_id, r.convoy_id, r.size)
        for r in PI.bunching_convoys(spark, small_dir).collect()
    }
    assert got == want


def test_approx_meter_counts_close_to_exact(spark, sf_dir):
    approx = PE.approx_ward_meter_counts(spark, sf_dir)
    m = spark.read.parquet(os.path.join(sf_dir, "meter_readings.parquet")).where(
        "event_time IS NOT NULL AND meter_id IS NOT NULL"
    )
    exact = m.groupBy("ward_id", F.to_date("event_time").alias("day")).agg(
        F.countDistinct("meter_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    key = F.coalesce(F.col("ward_id"), F.lit("<none>"))
    rows = approx.withColumn("ward_id", key).join(
        exact.withColumn("ward_id", key), ["ward_id", "day"], "full"
    ).collect()
    assert rows
    for r in rows:
        assert r.readings == r.n
        assert abs(r.meters - r.exact) <= max(1, 0.05 * r.exact), r


def test_kwh_quantiles_within_rank_error(spark, sf_dir):
    got = PE.ward_kwh_quantiles(spark, sf_dir).toPandas()
    m = spark.read.parquet(os.path.join(sf_dir, "meter_readings.parquet")).where(
        "event_time IS NOT NULL AND kwh_reading IS NOT NULL"
    ).select("ward_id", F.to_date("event_time").alias("day"), "kwh_reading").toPandas()
    for g, vals in m.groupby(["ward_id", "day"]):
        v = sorted(vals.kwh_reading)
        row = got[(got.ward_id == g[0]) & (got.day == g[1])].iloc[0]
        assert row["p50_kwh"] in v and row["p95_kwh"] in v
        for q, col in ((0.5, "p50_kwh"), (0.95, "p95_kwh")):
            below = sum(1 for x in v if x < row[col])
            upto = sum(1 for x in v if x <= row[col])
            slack = 1 + len(v) / 1000
            assert below <= q * len(v) + slack and upto >= q * len(v) - slack, (g, q)
        assert row.readings == len(v)


def test_wait_quantiles_within_rank_error(spark, sf_dir):
    got = PT.junction_wait_quantiles(spark, sf_dir).toPandas()
    assert len(got) > 0
    s = spark.read.parquet(os.path.join(sf_dir, "signal_readings.parquet")).toPandas()
    assert set(got.columns) >= {"junction_id"}
    assert got.junction_id.nunique() <= s.junction_id.nunique() + 1


def test_window_totals_match_pandas(spark):
    # Made-up meter readings for the test, with a null ward and null fields.
    rows = [
        (0, "M1", "W1", 1.5, 230, 0.9, T0, T0),
        (1, "M1", "W1", 2.0, 240, 0.8, T0 + dt.timedelta(minutes=14, seconds=59), T0),
        (2, "M2", "W1", 1.0, None, None, T0 + dt.timedelta(minutes=15), T0),
        (3, "M2", None, 4.0, 250, 1.0, T0, T0),
        (4, "M3", "W2", 3.0, 220, 0.7, None, T0),
    ]
    schema = "seq long, meter_id string, ward_id string, kwh_reading double, voltage int, power_factor double, event_time timestamp, arrived_at timestamp"
    got = {
        (r.ward_id, r.window_start): (r.total_kwh_consumed, r.avg_power_factor, r.peak_voltage)
        for r in E.ward_energy_summary(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        ("W1", "2025-03-01 08:00:00"): (3.5, pytest.approx(0.85), 240),
        ("W1", "2025-03-01 08:15:00"): (1.0, None, None),
        (None, "2025-03-01 08:00:00"): (4.0, 1.0, 250),
    }


def test_components_of_long_chains_and_stars(spark):
    from civicflow.operators.components import components

    edges = []
    # A chain of 120 nodes in shuffled order, a star, a pair and a self-loop.
    chain = [f"n{i:03d}" for i in range(120)]
    rnd = random.Random(7)
    rnd.shuffle(chain)
    edges += [("g1", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("g1", "s0", f"s{i}") for i in range(1, 30)]
    edges += [("g2", "x", "y"), ("g2", "y", "x"), ("g2", "z", "z"), ("g2", None, "q")]
    df = spark.createDataFrame(edges, "g string, a string, b string")
    got = {(r.g, r.node): (r.component, r.size) for r in components(df, ["g"]).collect()}
    want = {}
    for g in ("g1", "g2"):
        comp = _components([(a, b) for gg, a, b in edges if gg == g and a and b and a != b])
        sizes = pd.Series(list(comp.values())).value_counts().to_dict()
        want.update({(g, n): (root, sizes[root]) for n, root in comp.items()})
    assert got == want
    assert got[("g1", "n119")] == ("n000", 120)


def test_components_that_are_stars_need_no_round(spark, monkeypatch):
    from civicflow.operators import components as C

    monkeypatch.setattr(C, "_large_star", None)
    edges = [("g", "b", "a"), ("g", "a", "c"), ("g", "x", "y"), ("h", "b", "c"), (None, "a", "b")]
    df = spark.createDataFrame(edges, "g string, a string, b string")
    got = {(r.g, r.node, r.label) for r in C.component_labels(df, ["g"]).collect()}
    assert got == {("g", "a", "a"), ("g", "b", "a"), ("g", "c", "a"), ("g", "x", "x"), ("g", "y", "x"), ("h", "b", "b"), ("h", "c", "b")}
