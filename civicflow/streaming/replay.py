"""Replaying a stored feed table as a live stream.

A stored table is delivered to a file-stream folder one arrival-ordered slice
at a time. After each delivery the streaming job runs with an
``availableNow`` trigger and stops, so every slice is one or more
micro-batches and every slice boundary is a stop and a resume from the job's
checkpoint, exactly as a job restarted on a live feed would see it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SLICE_ROWS = 5_000_000
_SLOT_US = 10_000_000  # arrivals of the same ten seconds stay together


class TableReplay:
    """Delivers ``table`` to ``folder`` in slices ordered by the timestamp
    column ``order_col``: at least ``slices``, and more where one would hold
    over ``slice_rows`` rows.

    Slice bounds come from approximate quantiles of the order column, rounded
    to whole ten-second slots, so only one number per slice reaches the
    driver; each delivery is a filtered, distributed append that the Parquet scan prunes
    by row-group statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: DataFrame,
        folder: str,
        order_col: str = "arrived_at",
        slices: int = 4,
        slice_rows: int = SLICE_ROWS,
    ) -> None:
        self.spark = spark
        self.table = table
        self.folder = folder.rstrip("/")
        self.schema = table.schema
        self._order = F.col(order_col)
        slices = max(slices, -(-table.count() // slice_rows))
        probs = [i / slices for i in range(1, slices)]
        cuts = table.select(F.unix_micros(self._order).alias("t")).approxQuantile("t", probs, 0.1 / slices) if probs else []
        self.bounds = sorted({int(c) // _SLOT_US * _SLOT_US for c in cuts})
        self.delivered = 0

    @property
    def slices(self) -> int:
        return len(self.bounds) + 1

    def _slice(self, k: int) -> DataFrame:
        # The column itself is compared: Parquet has no statistics of a function of it.
        cond = F.lit(True)
        if k > 0:
            cond = cond & (self._order >= F.timestamp_micros(F.lit(self.bounds[k - 1])))
        if k < len(self.bounds):
            cond = cond & (self._order < F.timestamp_micros(F.lit(self.bounds[k])))
        return self.table.where(cond)

    def deliver_next(self) -> bool:
        """Appends the next slice to the folder; False when all are delivered."""
        if self.delivered >= self.slices:
            return False
        self._slice(self.delivered).write.mode("append").parquet(self.folder)
        self.delivered += 1
        return True

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The folder as a streaming DataFrame with the table's schema."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.folder)


def await_query(query: StreamingQuery) -> None:
    """Waits for an availableNow query to finish; raises its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def run_replay(
    replay: TableReplay, start: Sequence[Callable[[], StreamingQuery]]
) -> int:
    """Delivers every slice; after each, starts the given queries (each an
    availableNow run resuming from its own checkpoint) and waits for all of
    them. Returns the number of runs per query."""
    runs = 0
    while replay.deliver_next():
        queries = [s() for s in start]
        for q in queries:
            await_query(q)
        runs += 1
    return runs


def stop_within_batch(query: StreamingQuery) -> None:
    """Stops a query as soon as it works on a micro-batch. What the batch has
    done so far is lost; the next run does it again from the checkpoint."""
    while query.isActive and query.status["message"] != "Processing new data":
        time.sleep(0.005)
    query.stop()


def run_with_cuts(replay: TableReplay, start: Callable[[int], StreamingQuery]) -> int:
    """Delivers every slice and gives each a run of its own, numbered from 1;
    ``start`` is called with that number. Every other run but the last is
    stopped within its micro-batch. Returns the number of runs."""
    runs = 0
    while replay.deliver_next():
        runs += 1
        query = start(runs)
        if runs % 2 == 0 and replay.delivered < replay.slices:
            stop_within_batch(query)
        else:
            await_query(query)
    return runs
