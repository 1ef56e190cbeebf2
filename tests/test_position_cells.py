"""Grid cells that bring buses near each other together."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators import incidents as I


def test_positions_are_repeated_into_few_cells(spark):
    reach = 0.002
    places = spark.range(4000).select((F.col("id") * 0.0001 - 0.1).alias("x"))
    near = places.select("x", I.cells_within(F.col("x"), reach).alias("cells"))
    assert near.agg(F.avg(F.size("cells"))).first()[0] < 1.6
    for away in (-reach, 0.0, reach):
        assert near.where(~F.array_contains("cells", I.cell(F.col("x") + away, reach))).isEmpty()
