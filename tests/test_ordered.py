"""Ordered scans over keys of all lengths. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from civicflow.operators.ordered import consecutive_runs, neighbour_in_order

START = dt.datetime(2025, 3, 1, 10)
READING = "k string, arrived_at timestamp, seq bigint, flag boolean"


def by_key(rows):
    return groupby(sorted(rows, key=lambda r: (str(r[0]), r[1] or dt.datetime.min, r[2])), key=lambda r: r[0])


def test_long_and_short_keys_side_by_side(spark):
    """Only the keys with 60 and 31 rows are cut; "even" holds as many rows as a chunk."""
    sizes = {"long": 60, None: 31, "even": 30, "short": 4, "": 1}
    at = lambda i: START + dt.timedelta(minutes=i) if i else None
    rows = [(k, at(i), i, None if i % 11 == 5 else i % 13 > 0) for k, n in sizes.items() for i in range(n)]
    rows += [r for r in rows if r[2] in (2, 3)]  # delivered twice
    runs, before, after = [], [], []
    for k, own in by_key(rows):
        length, first, own = 0, None, list(own)
        for i, r in enumerate(own):
            length, first = (length + 1, first if length else r[2]) if r[3] else (0, None)
            runs.append((k, r[2], length, first))
            before.append((k, r[2], own[i - 1][2] if i else None))
            after.append((k, r[2], own[i + 1][2] if i + 1 < len(own) else None))
    df = spark.createDataFrame(rows, READING)
    got = lambda frame, *cols: sorted((tuple(r) for r in frame.select("k", "seq", *cols).collect()), key=str)
    assert got(consecutive_runs(df, ["k"], F.col("flag"), target_rows=30), "run_len", "run_first_seq") == sorted(runs, key=str)
    assert got(neighbour_in_order(df, ["k"], ["seq"], "prev", target_rows=30), "prev_seq") == sorted(before, key=str)
    assert got(neighbour_in_order(df, ["k"], ["seq"], "next", target_rows=30), "next_seq") == sorted(after, key=str)
    assert consecutive_runs(df.limit(0), ["k"], F.col("flag")).collect() == []


@pytest.mark.parametrize("scan", [lambda df: consecutive_runs(df, ["k"], F.col("flag")), lambda df: neighbour_in_order(df, ["k"], ["seq"])])
def test_rows_of_short_keys_move_once(spark, tmp_path, capsys, scan):
    rows = [(f"k{i % 9}", START + dt.timedelta(minutes=i), i, i % 7 > 0) for i in range(900)]
    spark.createDataFrame(rows, READING).write.parquet(str(tmp_path / "t"))
    found = scan(spark.read.parquet(str(tmp_path / "t")))
    assert len(found.collect()) == 900
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
