"""Text quality by a small convolutional network over bytes.

Each byte has a learned vector. Learned filters look at overlapping chunks of
16 bytes that begin at every eighth byte and so cover the whole text; the
strongest answer of each filter anywhere in the text is kept, and a logistic
layer turns these into one probability. A text is never cut: memory depends
on the block being scored, time on its bytes.

Only the chunk with the strongest answer receives a filter's gradient, so
training costs little more than scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.labelled import held_out, training_sample, with_scores
from civicflow.llm.words import text_bytes
from civicflow.sources.tables import read_table

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_CHARS = 20_000
GOOD_THRESHOLD = 0.3

_STRIDE = 8  # bytes from one chunk to the next; a chunk is twice as long
_BYTE_SIZE = 8
_FILTERS = 32
_ROWS = 1 << 14  # strides that are looked at together
_EPOCHS = 12
_TEXTS = 32


@dataclass
class QualityModel:
    """Byte vectors, filters for both halves of a chunk, their bias, and the
    logistic layer with its bias last."""

    vectors: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    top: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.left, self.right, self.bias, self.top]


def _new_model(seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    half = _STRIDE * _BYTE_SIZE
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return QualityModel(
        normal(0.5, 256, _BYTE_SIZE),
        normal(half**-0.5, half, _FILTERS),
        normal(half**-0.5, half, _FILTERS),
        np.zeros(_FILTERS, np.float32),
        normal(0.1, _FILTERS + 1),
    )


def _laid_out(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in rows of one stride each, padded with zero bytes, each followed
    by a row of padding so that its last chunk is whole. Returns the rows and
    the first row of each text, with the end."""
    rows = np.maximum(1, -(-np.diff(bounds) // _STRIDE))
    first = np.concatenate([[0], np.cumsum(rows + 1)])
    out = np.zeros(first[-1] * _STRIDE, np.uint8)
    shift = np.repeat(first[:-1] * _STRIDE - bounds[:-1], np.diff(bounds))
    out[np.arange(len(data)) + shift] = data
    return out.reshape(-1, _STRIDE), first


def _strongest(model: QualityModel, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each text, and the row of its chunk."""
    best = np.full((len(first) - 1, _FILTERS), -np.inf, np.float32)
    where = np.zeros(best.shape, np.int64)
    for a in range(0, len(rows) - 1, _ROWS):
        b = min(a + _ROWS, len(rows) - 1)
        seen = model.vectors[rows[a : b + 1]].reshape(b + 1 - a, -1)
        answers = seen[:-1] @ model.left + seen[1:] @ model.right
        texts = np.arange(np.searchsorted(first, a, side="right") - 1, np.searchsorted(first, b))
        for t in texts:
            # The row of padding after a text begins no chunk.
            lo, hi = max(a, first[t]), min(b, first[t + 1] - 1)
            if lo < hi:
                own = answers[lo - a : hi - a]
                at = own.argmax(0)
                top = own[at, np.arange(_FILTERS)]
                better = top > best[t]
                best[t][better] = top[better]
                where[t][better] = at[better] + lo
    return best + model.bias, where


def _probability(model: QualityModel, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ model.top[:-1] + model.top[-1])))


def _gradients(model: QualityModel, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    pooled, where = _strongest(model, rows, first)
    error = ((_probability(model, pooled) - labels) / len(labels)).astype(np.float32)
    active = np.maximum(pooled, 0)
    back = error[:, None] * model.top[:-1] * (pooled > 0)
    left, right = model.vectors[rows[where]], model.vectors[rows[where + 1]]
    shape = (*where.shape, -1)
    vectors = np.zeros_like(model.vectors)
    for side, weights in ((0, model.left), (1, model.right)):
        to_bytes = (back[:, :, None] * weights.T).reshape(*where.shape, _STRIDE, _BYTE_SIZE)
        np.add.at(vectors, rows[where + side], to_bytes)
    return [
        vectors,
        np.einsum("tf,tfd->df", back, left.reshape(shape)),
        np.einsum("tf,tfd->df", back, right.reshape(shape)),
        back.sum(0),
        np.append(active.T @ error, error.sum()),
    ]


def fit(texts: Sequence[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Train on labelled texts with Adam. Without any text of one of the two
    labels, every text scores as the only label seen, or 0.5."""
    labels = np.asarray(labels, np.float32)
    model = _new_model(seed)
    if len(labels) == 0 or labels.min() == labels.max():
        model.top[:] = 0
        model.top[-1] = 0 if len(labels) == 0 else 20 * labels[0] - 10
        return model
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    rng = np.random.default_rng(seed)
    steps = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parts()]
    epochs = max(_EPOCHS, 1200 * _TEXTS // len(labels))  # small samples are seen more often
    total, n = epochs * -(-len(labels) // _TEXTS), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.split(order, range(_TEXTS, len(order), _TEXTS)):
            n += 1
            pieces = [data[bounds[i] : bounds[i + 1]] for i in chosen]
            rows, first = _laid_out(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]))
            rate = 0.005 * (1 - n / (total + 1))
            for p, g, (m, v) in zip(model.parts(), _gradients(model, rows, first, labels[chosen]), steps, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-7) + rate * 0.01 * p
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a whole text is of good
    quality. A null text scores as an empty one; equal texts score alike;
    other columns pass through."""

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: _probability(model, _strongest(model, *_laid_out(*text_bytes(texts)))[0])

    return with_scores(docs, scorer, text)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted``. The network is trained on at most ``MAX_TRAINING_ROWS``
    labelled documents of at most ``MAX_TRAINING_CHARS`` characters, outside
    the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels")
    model = fit(*training_sample(docs, labels, "quality", 5, 0, MAX_TRAINING_ROWS, MAX_TRAINING_CHARS))
    return score_quality(docs, model).select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_THRESHOLD).cast("int").alias("predicted"),
    )
