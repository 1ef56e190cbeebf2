"""A corpus sampled to target shares of its sources, languages and topics.

Documents are summed into cells, one for each combination of source, language
and topic. Iterative proportional fitting then rakes the cells: in turn for
each dimension, probabilities are scaled until the expected tokens match its
target shares, never above 1. Each document is kept with the probability of
its cell, decided by a hash, so that a rerun keeps the same ones.

Topics are groups of documents with similar words. Their centres are fitted over
all documents, and each round's sums are added up in Spark.

Cells stay distributed however many sources there are. Every round is written
to the shared work folder and read back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended, unused
from civicflow.llm.words import NON_SPACE, blocks, hashed_words
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
TOPICS = 8
KEEP_SHARE = 0.75  # of all tokens
TEMPER = 0.9  # target shares are the present ones to this power, which favours small groups

_BUCKETS = 512
_STEPS = (1 << 16) - 1  # of a stored word frequency between 0 and 1
_TOPIC_ROUNDS = 20
_ROUNDS = 15
_TOLERANCE = 0.002  # of all kept tokens, the largest miss of a target at which raking ends
_PROGRESS = 0.9  # raking also ends when a round leaves more than this share of the last miss


def _word_profiles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of hashed word frequencies, and the number of words."""
    words, first = hashed_words(text, NON_SPACE)
    counts = np.diff(first)
    cells = np.repeat(np.arange(len(text)), counts) * _BUCKETS + (words % np.uint64(_BUCKETS)).astype(np.int64)
    profile = np.sqrt(np.bincount(cells, minlength=len(text) * _BUCKETS).reshape(len(text), _BUCKETS).astype(np.float32))
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9), counts


def _stored_profiles(docs: DataFrame) -> DataFrame:
    """``order`` (a hash of id and text) and ``profile`` of all documents with
    words. Profiles are 16-bit whole numbers, whose sums don't depend on the
    order of adding."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, counts = _word_profiles(block.column("text"))
            steps = np.rint(found[counts > 0] * _STEPS).astype(np.uint16)
            order = block.column("order").filter(pa.array(counts > 0))
            yield pa.RecordBatch.from_arrays([order, pa.array([row.tobytes() for row in steps], pa.binary())], ["order", "profile"])

    folder = new_run_dir(docs.sparkSession, "mixing-profiles")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("order"), "text")
    texts.mapInArrow(profiles, "order bigint, profile binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _topic_sums(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre the sum of all profiles that are nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape, np.int64)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint16).reshape(-1, _BUCKETS)
            nearest = (rows.astype(np.float32) @ centres.T).argmax(1)
            for k in range(len(centres)):
                total[k] += rows[nearest == k].sum(0, dtype=np.int64)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    sums = np.zeros(centres.size)
    added = profiles.select("profile").mapInArrow(add, "cell bigint, value bigint").groupBy("cell").agg(F.sum("value").alias("value"))
    for row in added.collect():  # one number for each centre and bucket
        sums[row.cell] = row.value
    return sums.reshape(centres.shape)


def topic_centres(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of spherical k-means over the word profiles of all documents.
    It starts from a few documents chosen by a hash of id and text."""
    profiles = _stored_profiles(docs)
    start = profiles.orderBy("order", "profile").limit(topics).collect()
    if not start:
        return np.zeros((1, _BUCKETS), np.float32)
    unit = lambda rows: (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    centres = unit(np.stack([np.frombuffer(row.profile, np.uint16) for row in start]).astype(float))
    for _ in range(_TOPIC_ROUNDS):
        sums = _topic_sums(profiles, centres)
        moved = np.where(sums.any(1, keepdims=True), unit(sums), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``topic`` (number of the nearest centre; null for a text
    without words) and ``tokens`` (its words)."""
    kept = docs.drop("topic", "tokens")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            profiles, counts = _word_profiles(block.column(text))
            topic = pa.array((profiles @ centres.T).argmax(1), pa.int32(), mask=counts == 0)
            yield pa.RecordBatch.from_arrays([*block.columns, topic, pa.array(counts, pa.int64())], [*block.schema.names, "topic", "tokens"])

    return kept.mapInArrow(assign, extended(kept, topic="int", tokens="bigint"))


def _match(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """An equi-join in which null equals null."""
    other = {n: unused(left, f"_{n}") for n in names}
    renamed = right.withColumnsRenamed(other)
    on = [left[n].eqNullSafe(renamed[other[n]]) for n in names]
    return left.join(renamed, on, how).drop(*other.values())


def tempered_shares(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """Target shares of a dimension: its present token shares to a power,
    scaled to a sum of 1."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("share").alias("_all")))).select(  # one row
        dimension, (F.col("share") / F.col("_all")).alias("share")
    )


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep_share: float = KEEP_SHARE) -> DataFrame:
    """``cells`` with ``probability``.

    ``cells`` holds the dimensions and ``tokens``; ``targets`` gives for each
    dimension a table of its values and their ``share``. A value without a
    target gets probability 0, null is a value like any other, and cells
    without tokens keep theirs. Where targets can't all be met (a group has too
    few tokens), its documents are all kept and the rest comes as near as it can.
    """
    spark = cells.sparkSession
    folder = new_run_dir(spark, "mixing")

    def cut(df: DataFrame, name: object) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now = cut(cells.withColumn("probability", F.lit(float(keep_share))), "start")
    wanted = now.agg(F.sum("tokens").alias("n")).first().n or 0
    wanted *= keep_share
    shares = {name: cut(target, f"target-{name}") for name, target in targets.items()}
    last = float("inf")
    for n in range(_ROUNDS):
        miss = F.lit(0.0)
        for name, share in shares.items():
            sums = now.groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability")).alias("_sum"))
            factors = _match(sums, share, [name], "left").select(
                name, (F.coalesce("share", F.lit(0.0)) * wanted).alias("_wanted"), "_sum"
            )
            scaled = F.when(F.col("_sum") > 0, F.least(F.lit(1.0), F.col("probability") * F.col("_wanted") / F.col("_sum")))
            before = F.coalesce("_miss", F.lit(0.0)) if "_miss" in now.columns else miss
            now = _match(now, factors, [name]).select(
                *cells.columns,
                F.coalesce(scaled, "probability").alias("probability"),
                F.greatest(before, F.abs(F.col("_wanted") - F.col("_sum"))).alias("_miss"),
            )
        done = cut(now, n)
        now = done.drop("_miss")
        worst = done.agg(F.max("_miss").alias("x")).first().x or 0.0
        if worst <= _TOLERANCE * wanted or worst > _PROGRESS * last:
            break
        last = worst
    return now


def mix(docs: DataFrame, centres: np.ndarray, targets: Callable[[DataFrame, str], DataFrame] = tempered_shares, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``probability`` and ``sampled``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; nulls in
    these are values of their own. Rows with the same id and text share one
    decision. A text without words has no topic and weighs nothing; it is kept
    with the probability of its cell. Columns of the names added are replaced.
    """
    labelled = with_topics(docs.drop("probability", "sampled"), centres)
    cells = labelled.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells.write.parquet(folder := new_run_dir(docs.sparkSession, "mixing-cells"))
    cells = docs.sparkSession.read.parquet(folder)
    raked = rake(cells, {name: targets(cells, name) for name in DIMENSIONS}, keep_share)
    # From 0 up to 1, evenly spread and fixed for the document.
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return _match(labelled, raked.drop("tokens"), DIMENSIONS).withColumn("sampled", draw < F.col("probability"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the probability of its cell and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix(docs, topic_centres(docs)).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"
    )
