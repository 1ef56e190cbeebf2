"""Replays of stored tables, and what they read."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.plans import streams
from civicflow.session import new_run_dir
from civicflow.streaming.replay import TableReplay


def test_a_slice_reads_its_own_stretch_of_the_table(spark, capsys):
    run = new_run_dir(spark, "slices")
    at = F.timestamp_seconds(F.col("id") * 60)
    spark.range(1000).select(F.col("id").alias("seq"), at.alias("arrived_at")).write.parquet(f"{run}/in")
    replay = TableReplay(spark, spark.read.parquet(f"{run}/in"), f"{run}/out", slices=4)
    replay._slice(1).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(arrived_at," in plan and "LessThan(arrived_at," in plan
    while replay.deliver_next():
        pass
    assert replay.slices == 4
    assert sorted(r.seq for r in spark.read.parquet(f"{run}/out").collect()) == list(range(1000))


def test_staged_rows_can_be_skipped_by_time(spark):
    import pyarrow.parquet as pq
    from pathlib import Path

    run = new_run_dir(spark, "staged")
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    streams._staged(spark, spark.range(10).select(F.timestamp_seconds("id").alias("arrived_at")), f"{run}/in")
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
    file = next(Path(f"{run}/in").glob("*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).statistics.has_min_max
