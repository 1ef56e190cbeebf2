"""What both vector searches share: valid vectors, matrices, best rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``size`` of all rows with an id and a
    vector that is neither empty nor holds a null or non-finite component.
    Rows that repeat both id and vector count once."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        table.where(F.col(id_column).isNotNull() & v.isNotNull() & (F.size(v) > 0) & finite)
        .select(F.col(id_column).alias("id"), v.cast("array<double>").alias("vector"))
        .dropDuplicates(["id", "vector"])
        .withColumn("size", F.size("vector"))
    )


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one size as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to smaller ids."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= kth)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def ranked(found: DataFrame, k: int, *query: str) -> DataFrame:
    """The ``k`` best rows of ``found`` for each query, with ``rank``. Each
    part of the search has left its own ``k`` best at most."""
    order: list[Column] = [F.desc("score"), F.asc("vec_id")]
    place = F.row_number().over(Window.partitionBy(*query).orderBy(*order))
    return found.withColumn("rank", place).where(F.col("rank") <= k)
