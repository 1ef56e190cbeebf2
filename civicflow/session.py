"""Session settings the jobs rely on, and the shared work location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Event times, window labels and day/hour buckets are all defined in UTC.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job depends on (time zone UTC)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for work files.

    Streaming checkpoints, written tables and lineage cuts go below it, so they
    survive the loss of any executor. It is ``spark.checkpoint.dir`` (or the
    checkpoint folder set on the SparkContext); a session that names neither
    uses a work folder below its ``spark.sql.warehouse.dir``, the storage the
    session already writes tables to.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir() or None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_civicflow_work"
        if path.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("executors don't share a local warehouse folder: set spark.checkpoint.dir to a shared one")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/civicflow/{name}-{uuid.uuid4().hex}"
