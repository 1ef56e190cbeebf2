"""Live jobs that are stopped, also in the middle of a micro-batch, and resumed."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.plans import incidents, streams
from civicflow.session import new_run_dir
from civicflow.streaming.replay import stop_within_batch
from civicflow.streaming.sinks import CurrentTable, current_table, start_append


def test_incidents_survive_stops_within_batches(spark, small_dir):
    got = streams.incident_engine_restart(spark, small_dir).cache()
    cols = ["incident_type", "entity_id", "zone", "description", "source_seq", "payload"]
    want = incidents.incident_engine(spark, small_dir).select(*cols)
    assert got.count() == want.count() > 0
    assert got.select(*cols).exceptAll(want).count() == 0
    # Runs follow each other in order of arrival.
    tables = {"AQI": "air_readings", "GRIDLOCK": "signal_readings", "BUNCHING": "bus_fixes"}
    for kind, table in tables.items():
        rows = got.where(F.col("incident_type").contains(kind)).join(
            spark.read.parquet(f"{small_dir}/{table}.parquet").select(F.col("seq").alias("source_seq"), "arrived_at"), "source_seq")
        before = F.max("run").over(Window.partitionBy("incident_type").orderBy("arrived_at", "source_seq"))
        rows = rows.withColumn("before", before)
        assert rows.where("run < before").count() == 0 and rows.count() > 0
    assert got.select("run").distinct().count() >= 3


def test_a_batch_cut_off_is_done_again(spark):
    run = new_run_dir(spark, "cut")
    spark.range(1000).write.parquet(f"{run}/in")
    slow = F.udf(lambda i: __import__("time").sleep(0.002) or i, "bigint")
    start = lambda: start_append(
        spark.readStream.schema("id bigint").parquet(f"{run}/in").select(slow("id").alias("id")), f"{run}/out", f"{run}/checkpoint", {"availableNow": True})
    query = start()
    stop_within_batch(query)
    assert query.exception() is None and not query.recentProgress
    start().awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{run}/out").collect()) == list(range(1000))


def test_table_stays_the_same_when_a_batch_is_repeated(spark):
    path = new_run_dir(spark, "positions")
    sink = lambda: CurrentTable(path, ["bus"], ["at"])
    batch = lambda *rows: spark.createDataFrame(rows, "bus string, at int, lat double")
    table = lambda: sorted(map(tuple, current_table(spark, path).collect()))
    first, second, third = batch(("a", 1, 0.1), ("b", 5, 0.2)), batch(("a", 3, 0.3), ("a", 2, 0.4), ("b", 4, 0.5)), batch(("c", 1, 0.6))
    run = sink()
    run(first, 0)
    run(second, 1)
    want = [("a", 3, 0.3), ("b", 5, 0.2)]
    assert table() == want
    run(second, 1)
    assert table() == want
    restarted = sink()
    restarted(second, 1)
    assert table() == want
    restarted(batch(), 2)
    assert table() == want
    restarted(third, 3)
    restarted(batch(), 4)
    assert table() == [*want, ("c", 1, 0.6)]
