"""Episodes, layovers and meter coverage on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from civicflow.operators import energy as E
from civicflow.operators import incidents as I

START = dt.datetime(2025, 3, 1, 10)
INCIDENTS = "incident_type string, zone string, entity_id string, source_seq bigint, source_arrived_at timestamp"


def episodes(spark, rows):
    return {tuple(r) for r in I.incident_episodes(I.incident_cells(spark.createDataFrame(rows, INCIDENTS))).collect()}


def test_gap_of_fifteen_minutes_does_not_end_an_episode(spark):
    at = lambda minutes, us=0: START + dt.timedelta(minutes=minutes, microseconds=us)
    rows = [
        ("T", "Z", "a", 5, at(7)), ("T", "Z", "a", 4, at(7)), ("T", "Z", None, 6, at(22)), ("T", "Z", "b", 7, at(37)),
        ("T", "Z", "b", 8, at(52, 1)),
        ("T", "z", "b", 9, at(8)), ("U", "Z", "b", 9, at(8)), ("T", None, "b", 10, at(8)), ("T", None, "c", 11, at(9)),
    ]
    assert episodes(spark, rows) == {
        ("T", "Z", at(7), at(37), 4, 4, 2),
        ("T", "Z", at(52, 1), at(52, 1), 8, 1, 1),
        ("T", "z", at(8), at(8), 9, 1, 1),
        ("U", "Z", at(8), at(8), 9, 1, 1),
        ("T", None, at(8), at(9), 10, 2, 2),
    }
    assert episodes(spark, []) == set()


def test_episodes_equal_a_plain_replay(spark):
    rng = random.Random(4)
    rows = [(rng.choice("TU"), rng.choice("YZ"), rng.choice("abcd"), i, START + dt.timedelta(seconds=rng.randrange(400_000))) for i in range(900)]
    want, open_ = [], {}
    for kind, zone, entity, seq, at in sorted(rows, key=lambda r: (r[4], r[3])):
        e = open_.get((kind, zone))
        if e is None or at - e[3] > dt.timedelta(minutes=15):
            e = open_[kind, zone] = [kind, zone, at, at, seq, 0, set()]
            want.append(e)
        e[3], e[5] = at, e[5] + 1
        e[6].add(entity)
    assert episodes(spark, rows) == {(*e[:6], len(e[6])) for e in want}


def test_layover_needs_one_site_with_both_buses(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    fix = "seq bigint, bus_id string, route_id string, lat double, lon double, arrived_at timestamp"
    fixes = spark.createDataFrame(
        [(1, "A", "R", 13.0, 77.0, at(0)), (2, "B", "R", 13.001, 77.0, at(1)), (3, "A", "S", 13.0, 77.0, at(0)), (4, "B", "S", 13.0, 77.0, at(1))], fix
    )
    site = "site_id bigint, route_id string, kind string, lat double, lon double, radius_m double"

    def at_layover(sites):
        got = I.bunching_layovers(fixes, spark.createDataFrame(sites, site)).collect()
        assert len(got) == 2  # the buses are 111 m and 0 m apart
        return {r.route_id: r.at_layover for r in got}

    assert at_layover([]) == {"R": False, "S": False}
    apart = [(1, "R", "DEPOT", 13.0, 77.0, 50.0), (2, "R", "DEPOT", 13.001, 77.0, 50.0), (3, None, "DEPOT", 13.0, 77.0, 5e3), (4, "S", None, 13.0, 77.0, None)]
    assert at_layover(apart) == {"R": False, "S": False}
    assert at_layover([*apart, (5, "R", None, 13.0, 77.0, 112.0), (6, "R", None, 13.0, 77.0, 112.0), (7, "S", None, 13.0, 77.0, 0.0)]) == {"R": True, "S": True}


def test_coverage_balances_in_every_row(spark):
    day = lambda d: dt.date(2025, 3, d)
    at = lambda d: dt.datetime(2025, 3, d, 23, 59)
    meters = spark.createDataFrame(
        [("m1", "W", at(2)), ("m1", "W", at(2)), ("m2", "W", at(2)), ("m9", "W", at(4)), (None, "W", at(5)), ("m1", None, at(5)), ("m1", "w", None)],
        "meter_id string, ward_id string, event_time timestamp",
    )
    installs = spark.createDataFrame(
        [(1, "m1", "W", day(1), None), (2, "m1", "W", day(1), day(2)), (3, "m3", "W", day(2), day(2)), (4, "m3", "W", day(5), day(4)),
         (5, "m4", "V", day(4), day(30)), (6, None, "V", day(1), None), (7, "m5", "V", None, None)],
        "install_id bigint, meter_id string, ward_id string, installed_on date, removed_on date",
    )
    got = {tuple(r) for r in E.ward_meter_coverage(meters, installs).collect()}
    assert got == {
        ("W", day(2), 2, 2, 1, 1), ("W", day(4), 1, 1, 1, 1), ("W", day(5), 1, 0, 1, 0),
        ("V", day(4), 1, 0, 1, 0), ("V", day(5), 1, 0, 1, 0),
    }
    assert all(r[2] - r[4] == r[3] - r[5] for r in got)
