"""Approximate search for the largest inner products along Hilbert curves.

Vectors are projected to a few random directions and numbered along a Hilbert
curve through them; vectors that lie close together tend to get close numbers.
Each curve has its own directions and its own shift, so what one curve tears
apart another keeps together. Spark deals the vectors of each curve into
ranges of its numbers. A query looks into its own range and its neighbours on
every curve, and the best of all these windows are ranked by their true
products. Equal vectors have equal numbers, so a range can hold any share of the
table; large ranges are dealt into parts, and a query looks into all of them.

How many curves and how wide a window it takes depends on the data. Both are
chosen by measurement: for some queries the true best matches are computed
over all vectors, and the cheapest setting that finds enough of them is used.
Where no curve helps, that is one window over everything, which is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended
from civicflow.llm.vectors import best, matrix, ranked, valid_vectors
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

CURVES = 8
RANGE_VECTORS = 4096
PART_RANGES = 2  # ranges' worth of vectors above which a range is dealt into parts
SAMPLE_VECTORS = 20_000  # from which curves are scaled and cut into ranges
SAMPLE_QUERIES = 128  # for which the true matches are computed
SAMPLE_RECALL = 0.97
QUERY_BLOCK = 2048

_DIRECTIONS = 6
_BITS = 10


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, one row of coordinates below
    2**bits for each (Skilling, 2004)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(x[i] & q, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            number = number << 1 | (x[i] >> bit & 1)
    return number


@dataclass(frozen=True)
class Curves:
    """``length`` is that of the longest sampled vector. Shorter ones get one
    more component that brings them up to it; a product with a query, which
    has 0 there, then falls as distance grows."""

    length: float
    directions: np.ndarray  # curve, component, direction
    low: np.ndarray
    width: np.ndarray
    cuts: np.ndarray  # curve, border between ranges

    def ranges(self, vectors: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """The range of each vector on each curve."""
        norms = np.linalg.norm(vectors, axis=1)
        if as_queries:
            scale = self.length / np.maximum(norms, 1e-300)
            whole = np.column_stack([vectors * scale[:, None], np.zeros(len(vectors))])
        else:
            whole = np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - norms**2, 0))])
        out = np.zeros((len(vectors), len(self.directions)), np.int32)
        for c in range(len(self.directions)):
            cells = (whole @ self.directions[c] - self.low[c]) / self.width[c]
            cells = np.clip(cells * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64)
            out[:, c] = np.searchsorted(self.cuts[c], hilbert_numbers(cells, _BITS), side="right")
        return out


def fit_curves(sample: np.ndarray, ranges: int, seed: int = 5) -> Curves:
    rng = np.random.default_rng(seed)
    length = float(np.linalg.norm(sample, axis=1).max())
    whole = np.column_stack([sample, np.sqrt(np.maximum(length**2 - np.linalg.norm(sample, axis=1) ** 2, 0))])
    directions = rng.normal(size=(CURVES, whole.shape[1], _DIRECTIONS)) / np.sqrt(whole.shape[1])
    seen = np.einsum("nd,cdk->cnk", whole, directions)
    spread = seen.max(1) - seen.min(1) + 1e-9
    # Room on both sides, of which each curve has another part below its vectors.
    low = seen.min(1) - spread * rng.uniform(0.05, 0.45, spread.shape)
    curves = Curves(length, directions, low, spread * 1.5, np.zeros((CURVES, 0), np.int64))
    numbers = [hilbert_numbers(np.clip((seen[c] - low[c]) / curves.width[c] * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS) for c in range(CURVES)]
    cuts = np.stack([np.quantile(n, np.arange(1, ranges) / ranges, method="nearest") for n in numbers])
    return Curves(length, directions, low, spread * 1.5, cuts)


def _with_ranges(table: DataFrame, curves: Curves, as_queries: bool) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = curves.ranges(matrix(batch.column("vector")), as_queries)
                ranges = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, ranges], [*batch.schema.names, "ranges"])

    return table.mapInArrow(place, extended(table, ranges="array<int>"))


def _best_of_block(ids: np.ndarray, rows: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's place, and places and scores of its ``k`` best rows."""
    rough = queries @ rows.T
    rough[own[:, None] == ids] = -np.inf
    reach = np.linalg.norm(rows, axis=1).max(initial=0)
    for i, scores in enumerate(rough):
        # Fast products differ in the last digits with the shape of the block. What could be among the best is computed again, alike everywhere.
        kth = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
        among = np.flatnonzero((scores >= kth - 1e-12 * (1 + reach * np.linalg.norm(queries[i]))) & (scores > -np.inf))
        exact = (rows[among] * queries[i]).sum(1)
        top = best(exact, ids[among], k)
        yield i, among[top], exact[top]


def _setting(table: DataFrame, queries: DataFrame, curves: Curves, ranges: int, k: int) -> tuple[int, int]:
    """The number of curves and the ranges to each side of a query's own that
    together find ``SAMPLE_RECALL`` of the true matches at the lowest cost."""
    sample = queries.orderBy(F.xxhash64("id", F.lit("recall"))).limit(SAMPLE_QUERIES).select("id", "vector").toPandas()
    own, asked = sample["id"].to_numpy(), np.stack(sample["vector"]).astype(float)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                found = list(_best_of_block(ids, matrix(batch.column("vector")), own, asked, k))
                at = np.concatenate([f[1] for f in found])
                columns = [np.repeat(np.arange(len(own)), [len(f[1]) for f in found]), ids[at], np.concatenate([f[2] for f in found])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("ranges").take(pa.array(at))], ["query", "vec_id", "score", "ranges"])

    true = ranked(table.select("id", "vector", "ranges").mapInArrow(exact, "query bigint, vec_id bigint, score double, ranges array<int>"), k, "query").toPandas()
    if not len(true):
        return 1, ranges
    distance = np.abs(np.stack(true["ranges"]) - curves.ranges(asked, as_queries=True)[true["query"].to_numpy()])
    options = []
    for used in range(1, CURVES + 1):
        nearest = distance[:, :used].min(1)
        for side in range(ranges):
            if (nearest <= side).mean() >= SAMPLE_RECALL:
                options.append((used * min(2 * side + 1, ranges), used, side))
                break
    return min([*options, (ranges, 1, ranges)])[1:]


def _search_window(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        own, ids, lists, scores = [], [], [], []
        if vectors.num_rows and queries.num_rows:
            all_ids, asking = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            for i, at, found in _best_of_block(all_ids, matrix(vectors.column("vector")), asking, matrix(queries.column("vector")), k):
                own.append(asking[i])
                lists.append(all_ids[at])
                scores.append(found)
        return pa.table({"query_id": pa.array(own, pa.int64()), "vec_ids": pa.array(lists, pa.list_(pa.int64())), "scores": pa.array(scores, pa.list_(pa.float64()))})

    return search


def near_products(table: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each vector that ``is_query`` picks, about the ``k`` others with the
    largest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``table`` holds ``id`` and ``vector``, all of one size. Scores are exact;
    ties go to the smaller id. Vectors that share the query's id are not its
    matches.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "nearest")
    table = table.select("id", "vector", is_query.alias("query"))
    n = table.count()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    ranges = max(1, -(-n // RANGE_VECTORS))
    sample = table.orderBy(F.xxhash64("id", F.lit("curves"))).limit(SAMPLE_VECTORS).select("vector").toPandas()["vector"]
    curves = fit_curves(np.stack(sample).astype(float), ranges)
    _with_ranges(table, curves, as_queries=False).write.parquet(folder)
    table = spark.read.parquet(folder)
    queries = table.where("query").select("id", "vector")
    used, side = _setting(table, queries, curves, ranges, k) if ranges > 1 else (1, 0)

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    first = lambda c: F.posexplode(F.slice(c, 1, used)).alias("curve", "range")
    placed = table.select("id", "vector", first("ranges"))
    parts = F.ceil(F.col("n") / (PART_RANGES * RANGE_VECTORS)).cast("int")
    large = F.broadcast(  # three numbers for each large range
        placed.groupBy("curve", "range").agg(F.count(F.lit(1)).alias("n")).select("curve", "range", parts.alias("parts")).where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    rows = (
        placed.join(large, ["curve", "range"], "left")
        .withColumn("part", F.pmod(F.xxhash64("id", "vector"), parts).cast("int"))
        .select("id", "vector", "curve", "range", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    )
    window = F.explode(F.sequence(F.greatest(F.lit(0), F.col("range") - side), F.least(F.lit(ranges - 1), F.col("range") + side)))
    asked = (
        _with_ranges(queries, curves, as_queries=True)
        .select("id", "vector", first("ranges"))
        .select("id", "vector", "curve", window.alias("range"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
        .join(large, ["curve", "range"], "left")
        .select("id", "vector", "curve", "range", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "block")
    )
    keys = ["curve", "range", "part", "block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search_window(k), "query_id bigint, vec_ids array<bigint>, scores array<double>")
    pairs = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("f")).select(
        "query_id", F.col("f.vec_ids").alias("vec_id"), F.col("f.scores").alias("score")
    )
    return ranked(pairs.distinct(), k, "query_id").select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one by inner product."""
    table = valid_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return near_products(table.where(F.exists("vector", lambda x: x != 0)), F.col("id") % 20 == 0, k=20)
