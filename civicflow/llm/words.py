"""Words of whole Arrow text columns, found and hashed with numpy.

A block of texts is one stretch of UTF-8 bytes. Word borders are found for all
of its texts at once, and every word gets a 64-bit digest, so that counting,
joining and comparing words needs no Python object per word. Memory grows with
the block (or with the longest single text), never with the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# White space that ends a word: blank and the controls from tab to carriage return.
_SPACES = [0x20, *range(0x09, 0x0E)]
# Letters, digits and every non-ASCII character make up a word; the rest ends it.
_ALPHANUMERIC = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]

NON_SPACE = np.ones(256, bool)
NON_SPACE[_SPACES] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[_ALPHANUMERIC] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        kept = n <= 2 * BLOCK_BYTES
        table = np.full(1 << max(0, n - 1).bit_length() if kept else n, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if kept:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text
    each; a longer text is a block of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the bounds of each text in them. A
    null text is empty."""
    filled = pc.fill_null(text, "").cast(pa.large_string())
    _, bounds, data = filled.buffers()
    bounds = np.frombuffer(bounds, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of all words. ``inside`` marks the 256 byte values
    that words consist of; no word crosses from one text into the next."""
    within = inside[data]
    starts, ends = within.copy(), within.copy()
    starts[1:] &= ~within[:-1]
    ends[:-1] &= ~within[1:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = within[first]
    ends[first[1:] - 1] = within[first[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each span of 64-bit codes, wherever it stands."""
    n = len(codes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each span of bytes, with A-Z read as lower case."""
    return sequence_hashes(_CODES[data], starts, ends)


def hashed_words(text: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of a text column in order, and the bounds of each
    text's words in them."""
    data, bounds = text_bytes(text)
    starts, ends = word_spans(data, bounds, inside)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """Digests of all runs of ``k`` words; the i-th begins at word i. Runs that
    cross from one text into the next are for the caller to leave out."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rows of variable length as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
