"""Connected components of many small graphs at once, with DataFrame joins.

The edge set is rewritten by alternating two local steps until each
component is a star (the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014):

- large-star: every node links each larger neighbour straight to the
  smallest node of its neighbourhood;
- small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Both keep each component connected and never join two components, and in the
end every component is a star around its smallest node, reached in
O(log^2 n) rounds (usually a few; none if all are stars already). A node's
component is then the smaller of itself and its neighbours.

All work is joins and aggregations keyed by (graph, node): no graph, however
large, is gathered into one task. Each round's edges are written below the
shared checkpoint folder and read back, so the plan stays short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import new_run_dir


class _Rounds:
    """Materialises each round as Parquet below one fresh folder of the
    shared checkpoint location and reads it back. Reading files starts every
    round from a plain scan: no lineage and no inferred constraints carry
    over, so planning cost stays flat however many rounds run."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = new_run_dir(spark, "components")
        self.n = 0

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.n}"
        self.n += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _large_star(edges: DataFrame, g: list[str]) -> DataFrame:
    both = edges.select(*g, F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(*g, F.col("v").alias("x"), F.col("u").alias("y"))
    )
    low = both.groupBy(*g, "x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
    return (
        both.join(low, [*g, "x"])
        .where(F.col("y") > F.col("x"))
        .select(*g, F.col("y").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame, g: list[str]) -> DataFrame:
    down = edges.select(
        *g,
        F.greatest("u", "v").alias("x"),
        F.least("u", "v").alias("y"),
    )
    low = down.groupBy(*g, "x").agg(F.min("y").alias("m"))
    leaves = down.join(low, [*g, "x"]).select(*g, F.col("y").alias("u"), F.col("m").alias("v"))
    centre = low.select(*g, F.col("x").alias("u"), F.col("m").alias("v"))
    return leaves.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _all_stars(edges: DataFrame, g: list[str]) -> bool:
    """Whether every component is a star around its smallest node. Of distinct
    edges from ``u`` down to ``v``, each node then begins one, or only ends some."""
    ends = edges.select(*g, F.col("u").alias("x"), F.lit(1).alias("begins"), F.lit(0).alias("ends")).unionByName(
        edges.select(*g, F.col("v").alias("x"), F.lit(0).alias("begins"), F.lit(1).alias("ends"))
    )
    found = ends.groupBy(*g, "x").agg(F.sum("begins").alias("begins"), F.max("ends").alias("ends"))
    return found.where(F.col("begins") + F.col("ends") > 1).isEmpty()


def component_labels(edges: DataFrame, graph: Sequence[str], a: str = "a", b: str = "b") -> DataFrame:
    """One row per node of each graph: ``graph`` columns, ``node`` and
    ``label`` (the smallest node id of its component). ``edges`` holds
    undirected edges ``(a, b)`` within the graph; those with a null end or
    graph column and self-loops are ignored."""
    g = list(graph)
    rounds = _Rounds(edges.sparkSession)
    current = rounds.cut(
        edges.dropna(subset=[*g, a, b])
        .where(F.col(a) != F.col(b))
        .select(*g, F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    while not _all_stars(current, g):
        current = rounds.cut(_small_star(_large_star(current, g), g))
    both = current.select(*g, F.col("u").alias("node"), F.col("v").alias("nb")).unionByName(
        current.select(*g, F.col("v").alias("node"), F.col("u").alias("nb"))
    )
    return both.groupBy(*g, "node").agg(F.least(F.min("nb"), F.first("node")).alias("label"))


def components(edges: DataFrame, graph: Sequence[str], a: str = "a", b: str = "b") -> DataFrame:
    """Every node in some component with ``component`` (smallest node id) and
    ``size`` (its node count)."""
    g = list(graph)
    labels = component_labels(edges, g, a, b)
    sizes = labels.groupBy(*g, "label").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, [*g, "label"]).select(
        *g, "node", F.col("label").alias("component"), "size"
    )
