"""Documents packed into training sequences of fixed length.

Texts become token ids and are cut only where they don't fit a sequence. The
pieces are then packed best-fit decreasing: longest first, each into the open
sequence that it fills most tightly. A segment tree over the free space of
open sequences finds that one in logarithmic time.

Every task packs the documents of its own partition, so no token is shuffled.
It works through them in blocks of bounded size and takes the least full
sequences of a block into the next one. What stays unfilled is a few sequences
for each partition.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended
from civicflow.llm.words import blocks
from civicflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # of the vocabulary, but not in its rank file

# How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_TOKENS = 4 << 20


class FreeSpace:
    """Open sequences by free space: a segment tree over 0 to ``size`` free
    tokens whose nodes count the open sequences below them."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, free: int, n: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._add(free, 1)

    def take(self, need: int) -> int | None:
        """Remove and return an open sequence with the least free space of at
        least ``need``; None if there is none."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            # Up to the first right-hand neighbour that holds any, then down its left edge.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.open[free].pop()


def best_fit_decreasing(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Positions in ``lengths`` of the pieces of each sequence, in order."""
    space, sequences, free = FreeSpace(size), [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = space.take(lengths[i])
        if at is None:
            at = len(sequences)
            sequences.append([])
            free.append(size)
        sequences[at].append(i)
        free[at] -= lengths[i]
        if free[at]:
            space.put(free[at], at)
    return sequences


@dataclass
class _Piece:
    row: dict
    piece: int
    start: int
    ids: np.ndarray = field(repr=False)


def _cut(row: dict, ids: np.ndarray, size: int) -> Iterator[_Piece]:
    """One document's pieces. Only the first can be shorter than a sequence."""
    edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        yield _Piece(row, k, a, ids[a:b])


def load_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """The token ids of a text. The name of a special token in it stands for
    that token."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def pack(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their places in packed sequences.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids`` (token ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset``. A sequence has no
    gaps and never more than ``size`` tokens. A document is its text's tokens
    and an end token; a null or empty text is the end token alone. Repeated
    rows and null ids are documents of their own.
    """
    kept = docs.select(F.col(id_column), F.col(text).alias("_text"))
    schema = extended(
        docs.select(id_column), piece="int", start="long", length="long", ids="binary", sequence_id="long", offset="long"
    )

    def emit(sequences: list[list[_Piece]], first: int, arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
        rows = []
        for n, pieces in enumerate(sequences):
            offset = 0
            for p in pieces:
                rows.append((p.row, p.piece, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), first + n, offset))
                offset += len(p.ids)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        following = TaskContext.get().partitionId() << 40
        waiting: list[_Piece] = []
        tokens, arrow = 0, None

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens, following
            filled = [[waiting[i] for i in s] for s in best_fit_decreasing([len(p.ids) for p in waiting], size)]
            filled.sort(key=lambda s: -sum(len(p.ids) for p in s))
            # The full ones leave; at most a quarter of the sequences gets another chance.
            done = len(filled)
            while not last and done > len(filled) * 3 // 4 and sum(len(p.ids) for p in filled[done - 1]) < size:
                done -= 1
            for a in range(0, done, 1024):
                yield from emit(filled[a : min(a + 1024, done)], following + a, arrow)
            following += done
            waiting = [p for s in filled[done:] for p in s]
            tokens = sum(len(p.ids) for p in waiting)

        for block in blocks(batches, "_text"):
            key = block.schema.field(0)
            arrow = arrow or pa.schema(
                [key, ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
            )
            for row, text_ in zip(block.column(0).to_pylist(), block.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text_ or ""), np.uint32(END_OF_TEXT))
                waiting.extend(_cut(row, ids, size))
                tokens += len(ids)
                if tokens >= _BLOCK_TOKENS:
                    yield from settle(last=False)
        if waiting:
            yield from settle(last=True)

    return kept.mapInArrow(packed, schema)


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file in a folder of tokenizers, by default the one that
    the environment variable TOKENIZER_DIR names. It is read where the job is
    started and sent to its tasks (under 1 MB)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a CRC-32 of
    each piece's ids in place of the ids."""
    docs = read_table(spark, base_dir, "documents")
    return pack(docs, read_vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
