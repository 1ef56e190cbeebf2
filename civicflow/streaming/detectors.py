"""Stateful incident detectors on live feeds.

Gridlock and bunching depend on what came before: the run of high waits at a
junction, and the latest position of every bus on a route. On a stream that
history is Spark state (``applyInPandasWithState``), saved in the checkpoint,
so it survives micro-batch boundaries and restarts and never expires.
Junctions and routes are dealt into ``PARTS`` parts by a hash of their id, and
a part shares one state row and one call per batch: a city has many junctions
with few readings each, and a call for each would cost more than its readings.
A part's rows arrive unordered and possibly in several Arrow chunks; they are
put in arrival order (``arrived_at``, then ``seq``) before folding. The Python side emits plain facts (streaks, candidate
positions); the incident text and the exact distance test are the same Spark
expressions the batch detectors use, so batch and stream agree row for row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from civicflow.functions.geo import EARTH_RADIUS_M, haversine_m
from civicflow.operators import incidents as I

ORDER = ["arrived_at", "seq"]

PARTS = 256


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS))


# ------------------------------------------------------------------ gridlock

_STREAK_STATE = StructType(
    [StructField("junction_ids", ArrayType(StringType())), StructField("streaks", ArrayType(IntegerType()))]
)


def _streak_fold(cycles: int, columns: list[str]):
    def fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        running = dict(zip(*state.get)) if state.exists else {}
        junction, ids = pd.factorize(pdf["junction_id"], use_na_sentinel=False)
        ids = [None if pd.isna(j) else j for j in ids]  # readings without an id share one streak
        order = np.lexsort((pdf["seq"], pdf["arrived_at"], junction))
        pdf, junction = pdf.iloc[order], junction[order]
        hi = pdf["hi"].to_numpy(dtype=bool)
        # A run starts at every reading that is not high and at a junction's
        # first; if that one is high, it continues the run of earlier batches.
        row = np.arange(len(pdf))
        first = np.append(True, junction[1:] != junction[:-1])
        start = np.maximum.accumulate(np.where(first | ~hi, row, 0))
        carried = np.array([running.get(j, 0) for j in ids])
        streak = row - start + np.where(hi[start], 1 + carried[junction], 0)
        last = np.append(first[1:], True)
        running.update(zip([ids[j] for j in junction[last]], streak[last].tolist()))
        running = {j: n for j, n in running.items() if n}
        state.update((list(running), list(running.values())))
        fired = pdf.loc[streak >= cycles, columns]
        yield fired.assign(streak=streak[streak >= cycles].astype(np.int32))

    return fold


def gridlock_stream(
    signals: DataFrame, wait_s: float = I.WAIT_THRESHOLD_S, cycles: int = I.GRIDLOCK_CYCLES
) -> DataFrame:
    """Gridlock incidents on a signal stream (append output): one row per
    reading whose junction streak reaches ``cycles`` or more."""
    flagged = signals.withColumn("hi", I.high_wait(wait_s))
    out_schema = StructType(
        [f for f in signals.schema.fields] + [StructField("streak", IntegerType())]
    )
    fired = flagged.withColumn("part", _part("junction_id")).groupBy("part").applyInPandasWithState(
        _streak_fold(cycles, signals.columns),
        outputStructType=out_schema,
        stateStructType=_STREAK_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return I.gridlock_fields(fired, wait_s)


# ------------------------------------------------------------------ bunching

_POSITIONS_STATE = StructType(
    [
        StructField("route_ids", ArrayType(StringType())),
        StructField("bus_ids", ArrayType(StringType())),
        StructField("lats", ArrayType(DoubleType())),
        StructField("lons", ArrayType(DoubleType())),
    ]
)
_CANDIDATES = StructType(
    [
        StructField("seq", LongType()),
        StructField("route_id", StringType()),
        StructField("bus_id", StringType()),
        StructField("other_bus_id", StringType()),
        StructField("arrived_at", LongType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("other_lat", DoubleType()),
        StructField("other_lon", DoubleType()),
    ]
)
# Candidates screened at a time, which bounds the memory they take.
BLOCK = 65_536
# Candidates are screened in numpy with this slack and then tested exactly by
# the Spark expression, so floating-point differences cannot change results.
SLACK_M = 1.0


def _haversine_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = np.radians(lat2 - lat1), np.radians(lon2 - lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    a = np.minimum(a, 1.0)
    return EARTH_RADIUS_M * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _cells(lat: np.ndarray, lon: np.ndarray, size: tuple[float, float]) -> list[int]:
    """Grid cells as one number each, a row of cells apart by ``_ROW``."""
    return (np.floor(lat / size[0]).astype(np.int64) * _ROW + np.floor(lon / size[1]).astype(np.int64)).tolist()


_ROW = 1 << 32
_AROUND = [dy * _ROW + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


class _Positions:
    """The latest position of every bus, by route and grid cell. Cells are wider
    than the distance looked for, so buses that near are in the cells around."""

    def __init__(self) -> None:
        self.grids: dict[str, dict[int, dict[str, tuple[float, float]]]] = {}
        self.cell_of: dict[tuple[str, str], int] = {}

    def near(self, route: str, cell: int) -> Iterator[tuple[str, tuple[float, float]]]:
        grid = self.grids.get(route)
        if grid:
            for step in _AROUND:
                held = grid.get(cell + step)
                if held:
                    yield from held.items()

    def move(self, route: str, bus: str, cell: int, at: tuple[float, float]) -> None:
        grid = self.grids.setdefault(route, {})
        before = self.cell_of.get((route, bus))
        if before is not None and before != cell:
            del grid[before][bus]
            if not grid[before]:
                del grid[before]
        grid.setdefault(cell, {})[bus] = at
        self.cell_of[route, bus] = cell

    def columns(self) -> tuple[list, list, list, list]:
        rows = [(r, b, *self.grids[r][c][b]) for (r, b), c in self.cell_of.items()]
        return tuple(map(list, zip(*rows))) if rows else ([], [], [], [])


def _bunching_fold(max_m: float):
    limit = max_m + SLACK_M
    size = I.cell_degrees(limit, I.LAT_RANGE)

    def screened(fixes: pd.DataFrame, found: list[tuple[int, str, float, float]]) -> pd.DataFrame:
        row, other, lat, lon = zip(*found)
        out = fixes.iloc[list(row)].assign(other_bus_id=other, other_lat=lat, other_lon=lon)
        near = _haversine_np(out["lat"], out["lon"], out["other_lat"], out["other_lon"]) <= limit
        return out.loc[near, _CANDIDATES.fieldNames()]

    def fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(ORDER, kind="stable")
        positions = _Positions()
        if state.exists:
            routes, buses, lats, lons = state.get
            for route, bus, cell, *at in zip(routes, buses, _cells(np.array(lats), np.array(lons), size), lats, lons):
                positions.move(route, bus, cell, tuple(at))
        found = []
        fixes = zip(pdf["route_id"], pdf["bus_id"], _cells(pdf["lat"].to_numpy(), pdf["lon"].to_numpy(), size), pdf["lat"], pdf["lon"])
        for i, (route, bus, cell, lat, lon) in enumerate(fixes):
            found.extend((i, other, *at) for other, at in positions.near(route, cell) if other != bus)
            positions.move(route, bus, cell, (lat, lon))
            if len(found) >= BLOCK:
                yield screened(pdf, found)
                found = []
        state.update(positions.columns())
        if found:
            yield screened(pdf, found)

    return fold


def bunching_stream(fixes: DataFrame, max_m: float = I.BUNCHING_MAX_M) -> DataFrame:
    """Bunching incidents on a fix stream (append output). Positions are kept
    per route in state and never expire, as in the batch detector. A fix is only
    compared with buses in the grid cells around it, however many the route has.
    A busy route's candidates leave the task that holds its positions, so that
    their incidents are written, and later read, in even parts."""
    v = I.valid_fixes(fixes).select(
        "seq", "route_id", "bus_id", "lat", "lon",
        F.unix_micros("arrived_at").alias("arrived_at"),
    )
    cand = v.withColumn("part", _part("route_id")).groupBy("part").applyInPandasWithState(
        _bunching_fold(max_m),
        outputStructType=_CANDIDATES,
        stateStructType=_POSITIONS_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    ).repartition("seq")
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = cand.select(
        "seq", "route_id", "bus_id", "other_bus_id",
        F.timestamp_micros("arrived_at").alias("arrived_at"),
        dist.alias("distance_m"),
    ).where(F.col("distance_m") <= F.lit(max_m))
    return I.bunching_incidents(pairs)
