"""Streaming sinks with exactly-once results.

Append-only outputs use Spark's file sink, whose commit log lists only the
files of committed batches, so a retried batch never shows twice. Outputs
that revise earlier rows (update mode) go through :class:`RevisionLog`: each
batch's rows are stored with the batch id and readers keep the highest id
per key, so a retried batch leaves the view as it was. :class:`CurrentTable`
keeps only the present row of each key instead of all revisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Starts ``df`` into a Parquet file sink at ``path`` (append output)."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


class RevisionLog:
    """foreachBatch sink storing every revision a batch emits with its
    ``batch_id``; empty batches write nothing."""

    def __init__(self, path: str) -> None:
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            if not rows.isEmpty():
                rows.write.mode("append").parquet(self.path)
        finally:
            rows.unpersist()


def start_revisions(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Starts an aggregating stream in update mode into a :class:`RevisionLog`."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(RevisionLog(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a revision log: per key, the row of the highest
    batch id (rows of one retried batch are identical copies)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct("batch_id", *values)).alias("r")
    return log.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"r.{c}").alias(c) for c in values], F.col("r.batch_id").alias("batch_id")
    )


class CurrentTable:
    """foreachBatch sink that upserts a stored table: per key, the row that is
    highest in ``order`` stays.

    Every batch merges its rows with the table as the batch before left it and
    writes the result beside it, so a batch that is done again starts from the
    same table and gives the same one. Two copies take turns within a run; the
    next run begins a folder of its own, so no run touches another's files."""

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str]) -> None:
        self.path, self.keys, self.order = path, keys, order
        self._own = f"{path}/run=r{uuid.uuid4().hex}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id > 0:
            rows = rows.unionByName(current_table(batch.sparkSession, self.path, before=batch_id))
        values = [c for c in batch.columns if c not in self.keys and c not in self.order]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *values)).alias("r")).select(*self.keys, "r.*")
        latest.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self._own}/copy={batch_id % 2}")


def current_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """What a :class:`CurrentTable` holds, or held ``before`` a batch. A reader
    has until the next batch but one of the same run to finish."""
    copies = spark.read.parquet(path)
    if before is not None:
        copies = copies.where(F.col("batch_id") < before)
    newest = copies.agg(F.max(F.struct("batch_id", "run", "copy")).alias("v")).first()["v"]
    if newest is None:
        return copies.drop("batch_id", "run", "copy")
    return spark.read.parquet(f"{path}/run={newest['run']}/copy={newest['copy']}").drop("batch_id")


def start_upserts(
    df: DataFrame,
    path: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str],
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Starts a stream into a :class:`CurrentTable`; the table is the only state."""
    return (
        df.writeStream.foreachBatch(CurrentTable(path, keys, order))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
