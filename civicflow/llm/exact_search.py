"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards of bounded size, each with a ball tree. No
vector in a ball has a larger product with a query than the product with the
ball's centre plus the query's length times the ball's radius. A query visits
balls in the order of that bound and stops when it falls below its k-th best
score. The first shard's k-th scores go along to all others, which so start
with a bound that already holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.vectors import best, matrix, ranked, valid_vectors
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
_LEAF = 128

_FOUND = "query_id bigint, vec_id bigint, score double"


class BallTree:
    """A binary tree of balls over the rows of a matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.nodes: list[tuple[np.ndarray, float, int, int, np.ndarray | None]] = []
        self._build(np.arange(len(rows)))
        self.centres = np.stack([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def _build(self, members: np.ndarray) -> int:
        own = self.rows[members]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        at = len(self.nodes)
        self.nodes.append((centre, float(away.max()), 0, 0, members if len(members) <= _LEAF else None))
        if len(members) > _LEAF:
            # Between the vector farthest from the centre and the one farthest from that.
            a = own[away.argmax()]
            b = own[np.linalg.norm(own - a, axis=1).argmax()]
            order = np.argsort(own @ (b - a), kind="stable")
            half = len(order) // 2
            left, right = self._build(members[order[:half]]), self._build(members[order[half:]])
            self.nodes[at] = (centre, self.nodes[at][1], left, right, None)
        return at

    def search(self, query: np.ndarray, ids: np.ndarray, own_id: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the rows with the ``k`` largest products, without
        those under ``floor``. The query's own id is left out."""
        length = np.linalg.norm(query)
        bounds = self.centres @ query + length * self.radii
        # Rounding must not hide a row that reaches its bound exactly.
        bounds += 1e-9 * (np.abs(bounds) + length * (self.radii + np.linalg.norm(self.centres, axis=1)) + 1e-300)
        found_ids, found = np.zeros(0, ids.dtype), np.zeros(0)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, at = waiting.pop()
            if -bound < floor:
                continue
            _, _, left, right, members = self.nodes[at]
            if members is None:
                # The more promising half is on top of the stack.
                waiting += sorted([(-bounds[left], left), (-bounds[right], right)], reverse=True)
                continue
            members = members[ids[members] != own_id]
            scores = self.rows[members] @ query
            hit = scores >= floor
            found_ids, found = np.append(found_ids, ids[members[hit]]), np.append(found, scores[hit])
            top = best(found, found_ids, k)
            found_ids, found = found_ids[top], found[top]
            if len(found) == k:
                floor = max(floor, found[-1])
        return found_ids, found


def _search_shard(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            ids = vectors.column("id").to_numpy()
            tree = BallTree(matrix(vectors.column("vector")))
            floors = queries.column("floor").to_numpy()
            for own, query, floor in zip(queries.column("id").to_numpy(), matrix(queries.column("vector")), floors, strict=True):
                near, scores = tree.search(query, ids, own, k, floor)
                out.append((np.full(len(near), own), near, scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, types, strict=True)})

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``k`` others with the
    largest inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` holds ``id``, ``vector`` and ``size``; only vectors of the
    same size meet. Ties go to the smaller id. Vectors that share the query's
    id are not its matches. Products are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "exact-search")
    vectors.withColumn("query", is_query).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    counts = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("q")).first()
    shards, query_blocks = max(1, -(-counts["n"] // SHARD_VECTORS)), max(1, -(-counts["q"] // QUERY_BLOCK))

    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    rows = vectors.withColumn("shard", deal(shards, "shard")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = vectors.where("query").withColumn("block", deal(query_blocks, "block"))
    keys = ["size", "shard", "block"]

    def search(rows: DataFrame, queries: DataFrame) -> DataFrame:
        queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # columns apart from those of rows
        return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_search_shard(k), _FOUND)

    first = search(rows.where("shard = 0"), queries.withColumns({"shard": F.lit(0), "floor": F.lit(float("-inf"))}))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    if shards == 1:
        return ranked(first, k, "query_id")
    floors = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    informed = (
        queries.join(floors.select(F.col("query_id").alias("id"), "kth"), "id", "left")
        .withColumn("floor", F.coalesce("kth", F.lit(float("-inf"))))
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
    )
    return ranked(first.unionByName(search(rows.where("shard > 0"), informed)), k, "query_id")


def best_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest products for every fiftieth vector,
    over components rounded down to 1/256."""
    table = valid_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    steps = table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = largest_products(steps, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("score").cast("long").alias("score"))
