"""Labelled documents: folds by id, bounded training samples, score tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended
from civicflow.llm.words import blocks


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, 0 to ``folds`` - 1: the CRC-32 of its id's
    text, modulo ``folds``. A null id has no fold."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def held_out(doc_id: str, folds: int, out: int) -> Column:
    """Whether a document is in fold ``out``; a document without id is not."""
    return F.coalesce(fold(doc_id, folds) == out, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, out: int, max_rows: int, max_chars: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``max_rows`` labelled documents outside
    fold ``out``, chosen by a hash of the id. Texts over ``max_chars``
    characters, empty texts and null labels teach nothing. An id that is
    labelled twice counts as 1 if either label is."""
    chosen = (
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != out))
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .where((F.length("text") > 0) & (F.length("text") <= max_chars))
        .join(F.broadcast(chosen), "doc_id")  # max_rows ids at most
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(max_rows)
        .select("text", F.col("_label").alias("label"))
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, out: int, max_rows: int, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """Texts and labels of the :func:`training_rows`."""
    rows = training_rows(docs, labels, label, folds, out, max_rows, max_chars).toPandas()
    return list(rows["text"]), rows["label"].to_numpy(np.int64)


def with_scores(docs: DataFrame, scorer: Callable[[], Callable[[pa.Array], np.ndarray]], text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column, which replaces one of that name.
    ``scorer`` is called once in each task and gives the function that scores
    a block of texts."""
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = scorer()
        for block in blocks(batches, text):
            scores = pa.array(of(block.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*block.columns, scores], [*block.schema.names, "score"])

    return kept.mapInArrow(score, extended(kept, score="double"))
