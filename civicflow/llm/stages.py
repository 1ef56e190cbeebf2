"""Steps of a job written as tables, so that what follows can be done again from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back. Its shuffle files go as soon as
    the table is complete, since nothing needs them any more."""
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def write_in_small_batches(df: DataFrame, path: str) -> None:
    """Writes ``df`` to ``path``. Its Python functions get their rows in batches of
    about 2 MB, since Spark and Python both hold a batch whole. By default a batch
    can be all of a task's rows."""
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_BYTES, None)
    conf.set(_BATCH_BYTES, str(2 << 20))
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_BATCH_BYTES)
        else:
            conf.set(_BATCH_BYTES, before)
