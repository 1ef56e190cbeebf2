"""Toxic documents by compression distance.

Two zstandard dictionaries are trained on labelled text: one on what marks
toxic documents off, one on ordinary words. Every word of a text is a window
that is compressed with both. A window that the toxic dictionary makes
shorter speaks for toxicity, and the bytes saved over a whole text are turned
into a probability by thresholds calibrated on labelled documents that the
dictionaries have not seen.

zstandard can't profit from a match of less than about four bytes, so windows
are spelled in four bytes per character, taken from the character and the one
before it. A few shared characters then already show in the length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.labelled import held_out, training_rows, with_scores
from civicflow.llm.words import ALPHANUMERIC, LOWER, mix, span_hashes, text_bytes, word_spans
from civicflow.sources.tables import read_table

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_CHARS = 20_000
TOXIC_THRESHOLD = 0.7

_GRAM = 4  # characters in a run whose spread over toxic and ordinary documents is compared
_CONTRAST = 20.0  # times as common in toxic documents as in ordinary ones
_EVIDENCE = 12.0  # log-likelihood from which a run is no chance find among all runs
_BEGINNINGS = range(3, 17)  # bytes of the beginnings of words that are compared likewise
_BEGINNING_CONTRAST = 40.0
_BEGINNING_EVIDENCE = 40.0  # more, as there are far more beginnings than runs
_DICTIONARY_BYTES = 8192
_WINDOW_CHARS = 48
_SAVED = (1, 6, 12)  # bytes saved by which windows are counted
_KNOWN_WORDS = 1 << 20
_RIDGE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def _plain(data: np.ndarray) -> np.ndarray:
    return np.where(ALPHANUMERIC[data], LOWER[data], np.uint8(0x20))


def _spell(plain: np.ndarray) -> np.ndarray:
    now = plain.astype(np.uint32)
    before = np.concatenate([np.full(1, 0x20, np.uint32), now[:-1]])[: len(now)]
    h = (now << np.uint32(8) | before) * np.uint32(0x9E3779B1)
    return (h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA77)


def _grams(plain: np.ndarray) -> np.ndarray:
    """The run of characters from each byte on as one number; 0 where it would
    hold the end of one word and the start of the next."""
    n = max(0, len(plain) - _GRAM + 1)
    out = np.zeros(n, np.uint32)
    crosses = np.zeros(n, bool)
    for i in range(_GRAM):
        part = plain[i : i + n]
        out |= part.astype(np.uint32) << np.uint32(8 * i)
        if 0 < i < _GRAM - 1:
            crosses |= part == 0x20
    out[crosses] = 0
    return out


def _toxic_runs(texts: Sequence[np.ndarray], labels: np.ndarray) -> Counter[bytes]:
    """Stretches of toxic texts made of runs that ordinary texts hardly hold."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        seen[label].update(np.unique(_grams(text)).tolist())
    toxic, ordinary = max(1, int(labels.sum())), max(1, int((labels == 0).sum()))
    contrast = {g: n / toxic / ((seen[0][g] + 0.5) / ordinary) for g, n in seen[1].items() if g}
    marks = np.array([g for g, c in contrast.items() if c > _CONTRAST and seen[1][g] * np.log(c) > _EVIDENCE], np.uint32)
    pieces: Counter[bytes] = Counter()
    for text in (t for t, label in zip(texts, labels, strict=True) if label):
        hits = np.isin(_grams(text), marks)
        covered = np.zeros(len(text) + 2, np.int8)
        for i in range(_GRAM):
            covered[1 + i : 1 + i + len(hits)] |= hits
        edges = np.flatnonzero(np.diff(covered))
        pieces.update(text[a:b].tobytes() for a, b in edges.reshape(-1, 2))
    return pieces


def _beginnings(plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first bytes of every word, at each of several lengths: a digest, one
    of them with the word before, and where they start and end."""
    starts, ends = word_spans(plain, np.array([0, len(plain)]), ALPHANUMERIC)
    before = np.append(np.zeros(1, np.uint64), span_hashes(plain, starts, ends))[: len(starts)]
    parts = [(ends - starts >= n, n) for n in _BEGINNINGS]
    before = np.concatenate([before[on] for on, _ in parts])
    ends = np.concatenate([starts[on] + n for on, n in parts])
    starts = np.concatenate([starts[on] for on, _ in parts])
    found = span_hashes(plain, starts, ends)
    return found, mix(found + mix(before)), starts, ends


def _toxic_beginnings(texts: Sequence[np.ndarray], labels: np.ndarray, held: Sequence[np.ndarray]) -> Counter[bytes]:
    """How words begin that toxic texts hold and ordinary texts hardly do. They
    find words whose short runs occur in ordinary words of the language too. Of
    the beginnings of one word, the one that tells most counts. ``held`` are the
    beginnings in each text, alone and with the word before. A beginning counts once
    behind each different word, so that copies of a passage don't count again."""

    def counted(label: int) -> tuple[np.ndarray, np.ndarray, int]:
        found, behind = np.concatenate([np.zeros((2, 0), np.uint64), *(h for h, x in zip(held, labels, strict=True) if x == label)], axis=1)
        once = np.unique(behind, return_index=True)[1]
        return *np.unique(found[once], return_counts=True), max(1, len(once))

    (marks, n, all_toxic), (others, m, all_ordinary) = counted(1), counted(0)
    others, m = np.append(others, ~np.uint64(0)), np.append(m, 0)
    at = np.searchsorted(others, marks)
    ordinary = np.where(others[at] == marks, m[at], 0)
    contrast = n / all_toxic / ((ordinary + 0.5) / all_ordinary)
    evidence = n * np.log(np.maximum(contrast, 1))
    evidence[contrast <= _BEGINNING_CONTRAST] = 0
    pieces: Counter[bytes] = Counter()
    for text in (t for t, label in zip(texts, labels, strict=True) if label):
        found, _, starts, ends = _beginnings(text)
        tells = evidence[np.searchsorted(marks, found)]
        best: dict[int, tuple[float, int]] = {}
        for a, b, e in zip(starts.tolist(), ends.tolist(), tells.tolist(), strict=True):
            if e > _BEGINNING_EVIDENCE:
                best[a] = max(best.get(a, (0.0, 0)), (e, b))
        pieces.update(b" " + text[a:b].tobytes() for a, (_, b) in best.items())
    return pieces


def _dictionary(pieces: Counter[bytes]) -> bytes:
    """The most frequent pieces, the first of them last, where zstandard's
    references to them are shortest."""
    chosen, size = [], 0
    for piece, _ in sorted(pieces.items(), key=lambda x: (-x[1], x[0])):
        spelled = _spell(np.frombuffer(piece, np.uint8))[1:].tobytes()
        if size + len(spelled) > _DICTIONARY_BYTES:
            break
        chosen.append(spelled)
        size += len(spelled)
    return b"".join(reversed(chosen)).rjust(8, b"\0")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, min_match=4
        ),
    )


def _saving(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """For a block of texts: how many windows of each text save how much."""
    compressors = [_compressor(model.ordinary), _compressor(model.toxic)]
    known, gains = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def lengths(compressor: zstandard.ZstdCompressor, windows: zstandard.BufferWithSegments) -> np.ndarray:
        done = compressor.multi_compress_to_buffer(windows, threads=1)
        return np.fromiter((len(x) for x in done), np.int64, len(done))

    def saved(text: pa.Array) -> np.ndarray:
        nonlocal known, gains
        data, bounds = text_bytes(text)
        starts, ends = word_spans(data, bounds, ALPHANUMERIC)
        # A word that is longer than a window goes on in the next one.
        pieces = np.maximum(1, -(-(ends - starts) // _WINDOW_CHARS))
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * _WINDOW_CHARS
        ends = np.minimum(np.repeat(ends, pieces), starts + _WINDOW_CHARS)
        windows, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(windows, known, assume_unique=True)
        if new.any():
            spelled = _spell(np.append(_plain(data), np.uint8(0x20)))
            a, b = starts[first[new]], ends[first[new]] + 1
            # The first character is spelled with whatever stands before it.
            segments = np.stack([a * 4, (b - a) * 4], 1).astype(np.uint64)
            buffer = zstandard.BufferWithSegments(spelled.tobytes(), segments.tobytes())
            gain = lengths(compressors[0], buffer) - lengths(compressors[1], buffer)
            if len(known) > _KNOWN_WORDS:
                known, gains = known[:0], gains[:0]
                return saved(text)
            known, gains = np.concatenate([known, windows[new]]), np.concatenate([gains, gain])
            order = np.argsort(known)
            known, gains = known[order], gains[order]
        gain = gains[np.searchsorted(known, windows)][inverse]
        owner = np.searchsorted(bounds, starts, side="right") - 1
        return np.stack([np.bincount(owner[gain >= s], minlength=len(text)) for s in _SAVED], 1)

    return saved


def _features(saved: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(saved)), np.log1p(saved)])


def _dictionaries(plain: Sequence[np.ndarray], labels: np.ndarray, held: Sequence[np.ndarray]) -> ToxicityModel:
    ordinary: Counter[bytes] = Counter()
    for text, label in zip(plain, labels, strict=True):
        if not label:
            ordinary.update(b" " + w + b" " for w in text.tobytes().split())
    return ToxicityModel(_dictionary(_toxic_runs(plain, labels) + _toxic_beginnings(plain, labels, held)), _dictionary(ordinary), np.zeros(len(_SAVED) + 1))


def fit(texts: Sequence[str], labels: np.ndarray) -> ToxicityModel:
    """Train both dictionaries on the sample. The thresholds are calibrated
    on each third of it with dictionaries of the other two. A sample without toxic or without ordinary texts gives a
    model that scores every text 0."""
    labels = np.asarray(labels, np.int64)
    if labels.min(initial=1) == labels.max(initial=0):
        return ToxicityModel(b"\0" * 8, b"\0" * 8, np.append(-50.0, np.zeros(len(_SAVED))))
    plain = [_plain(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    held = [np.stack(_beginnings(p)[:2]) for p in plain]
    part = np.arange(len(texts)) % 3
    x = np.zeros((len(texts), len(_SAVED) + 1))
    for out in range(3):
        rest = np.flatnonzero(part != out)
        model = _dictionaries([plain[i] for i in rest], labels[rest], [held[i] for i in rest])
        x[part == out] = _features(_saving(model)(pa.array([t for t, p in zip(texts, part, strict=True) if p == out], pa.string())))
    # The rarer class weighs more, but not as much as all of the other.
    balance = np.where(labels, labels.mean(), 1 - labels.mean()) ** -0.5
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of ridge logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + _RIDGE * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (balance * (labels - p)) - _RIDGE * w)
    return replace(_dictionaries(plain, labels, held), weights=w)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a whole text is toxic. A
    null or empty text scores as one without any toxic window; equal texts
    score alike; other columns pass through."""

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        saved = _saving(model)
        return lambda texts: 1 / (1 + np.exp(-_features(saved(texts)) @ model.weights))

    return with_scores(docs, scorer, text)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on at most ``MAX_TRAINING_ROWS`` labelled documents of
    at most ``MAX_TRAINING_CHARS`` characters, outside the held-out fold. A task
    fits it, so that only the model comes to the driver, not the texts."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            marks += batch.column("label").to_pylist()
        model = fit(texts, np.array(marks, np.int64))
        yield pa.RecordBatch.from_pylist([{"toxic": model.toxic, "ordinary": model.ordinary, "weights": model.weights.tolist()}])

    rows = training_rows(docs, labels, "toxic", 3, 1, MAX_TRAINING_ROWS, MAX_TRAINING_CHARS)
    row = rows.coalesce(1).mapInArrow(fitted, "toxic binary, ordinary binary, weights array<double>").first()
    if row is None:  # no task runs over an empty sample
        return fit([], np.zeros(0, np.int64))
    return ToxicityModel(bytes(row.toxic), bytes(row.ordinary), np.array(row.weights))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"),
    )
