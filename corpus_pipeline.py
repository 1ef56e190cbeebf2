"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of the
documents, but for the last, which returns packed pieces. ``run`` writes every
stage's result below the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import mixing, near_duplicates, packing, passages, toxicity
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table


def _with_others_aside(docs: DataFrame, used: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` keeps of ``docs``. It sees the columns in ``used`` alone, so the
    others come through unchanged whatever their names."""
    others = [c for c in docs.columns if c not in used]
    aside = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    kept = work(docs.select(*used, aside.alias("others")))
    return kept.select(*(F.col(c) if c in used else F.col(f"others.c{others.index(c)}").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.toxicity_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    accepted = F.col("score") < toxicity.TOXIC_THRESHOLD
    return _with_others_aside(docs, ["text"], lambda d: toxicity.score_toxicity(d, model).where(accepted))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, the one that names it. Of
    rows with the same id (or none) and text one stays, unless the text has no
    words."""
    groups = near_duplicates.near_duplicate_groups(docs)
    linked = groups.where("n_shingles > 0")
    first = linked.groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    gone = linked.select("row").distinct().join(first, "row", "left_anti").withColumnRenamed("row", "_row")
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    once = (
        docs.where(has_words)
        .groupBy(F.xxhash64("doc_id", "text").alias("_row"))
        .agg(F.min(F.struct("*")).alias("_doc"))  # a fixed one, as other columns can differ
    )
    kept = once.join(gone, "_row", "left_anti").select("_doc.*")
    return kept.unionByName(docs.where(~has_words))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    cut = _with_others_aside(docs, ["doc_id", "text"], passages.remove_repeats)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled towards even shares of sources, languages and topics."""
    centres = mixing.topic_centres(docs)
    return _with_others_aside(docs, ["doc_id", "text", "source", "lang"], lambda d: mixing.mix(d, centres).where("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with token ids, and their places in sequences."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeats),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
