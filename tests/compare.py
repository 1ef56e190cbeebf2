"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = (
    "meter_readings", "air_readings", "signal_readings", "bus_fixes",
    "feed_messages", "summary_revisions", "meter_installs", "layover_sites",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "date") and not isinstance(v, pd.Timestamp) and type(v).__name__ == "datetime":
        if v.tzinfo is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(table, cols):
    """Rows of an Arrow table (or pandas frame) as tuples of plain values."""
    if isinstance(table, pd.DataFrame):
        data = [table[c].tolist() for c in cols]
    else:
        data = [table.column(c).to_pylist() for c in cols]
    return [tuple(_norm(x) for x in r) for r in zip(*data)]


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def assert_same(spark_df, duck_df, cols, key=None, rel=1e-9, abs_=1e-6):
    """Row-for-row equality after sorting on ``key`` (default all columns);
    floats compare with a tolerance, everything else exactly."""
    cols = list(cols)
    idx = [cols.index(k) for k in (key or cols)]
    got = spark_df.toArrow()
    a = sorted(rows(got, cols), key=lambda r: _key([r[i] for i in idx]))
    b = sorted(rows(duck_df, cols), key=lambda r: _key([r[i] for i in idx]))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (cols[i], x, y)
            else:
                assert u == v, (cols[i], x, y)
