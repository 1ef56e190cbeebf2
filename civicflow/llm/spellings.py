"""Words grouped with their frequent one-letter variants.

All words form a trie whose nodes are named by digests of their letters. Its
edges are a distributed table. A search state is a word, a position, a node and
the edits made so far:

- With no edit, a word walks its own path. The names of these nodes follow from
  its letters, so its states at every level are known without a join.
- A join with the edge table branches each of them: every other letter that leads
  on from the node is a replaced letter. A skipped letter stays at its node.
- After its edit a state can only follow the word's own letters, so it goes on to
  the level where they end at once. A join with the ends of words keeps the states
  that arrive at one: these are the neighbours.

Nodes that only one letter leaves can't branch, and states that end nowhere are
mostly known by a bitmap of all ends, so that few states move between tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.bitmaps import bitmap, holds
from civicflow.llm.words import LOWER, blocks, mix, span_hashes, text_bytes, word_spans
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

_LETTERS = np.zeros(256, bool)  # in ASCII
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8, and of nothing else

_ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
_PLACE = np.zeros(256, np.int64)
_PLACE[_ALPHABET] = np.arange(len(_ALPHABET))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, len(_ALPHABET), dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SHALLOW = 3  # levels with at most 1 + 90 + 90 * 90 nodes in all
_COUNTED = 1_000_000
_ONE_IN = 31  # occurrences with a letter missing

_crc_table = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _crc_table = np.where(_crc_table & 1, _crc_table >> 1 ^ np.uint32(0xEDB88320), _crc_table >> 1)


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, each going on from a CRC before it."""
    size = ends - starts
    order = np.argsort(-size)
    crc, at, size = ~before[order], starts[order], size[order]
    for i in range(min(64, int(size[0])) if len(size) else 0):
        n = np.searchsorted(-size, -i, side="left")  # spans of more than i bytes
        crc[:n] = _crc_table[(crc[:n] ^ data[at[:n] + i]) & 0xFF] ^ crc[:n] >> np.uint32(8)
    crc = ~crc
    for i in range(np.searchsorted(-size, -64, side="left")):
        crc[i] = zlib.crc32(data[at[i] + 64 : at[i] + size[i]].tobytes(), int(crc[i]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def _word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters, after
    a letter has gone from some occurrences."""

    def batch(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for block in blocks(batches):
            data, bounds = text_bytes(block.column("text"))
            lead = data == _LEAD
            inside = _LETTERS[data] | lead
            inside[1:] |= lead[:-1]
            starts, ends = word_spans(inside.view(np.uint8), bounds, np.array([False, True]))
            leads = np.concatenate([[0], np.cumsum(lead)])
            length = ends - starts - (leads[ends] - leads[starts])
            starts, ends, length = (x[length >= shortest] for x in (starts, ends, length))
            data = LOWER[data]
            ids = np.array([zlib.crc32(f"{i}:".encode()) for i in block.column("id").to_pylist()], np.uint32)
            crc = _crc32(data, starts, ends, ids[np.searchsorted(bounds, starts, side="right") - 1])
            cut = crc % _ONE_IN == 0
            text = data.tobytes()
            for a, b, gone in zip(starts[cut].tolist(), ends[cut].tolist(), (crc[cut] % length[cut]).tolist(), strict=True):
                word = text[a:b].decode()
                if len(word) > shortest:
                    counts[word[:gone] + word[gone + 1 :]] += 1
            starts, ends = starts[~cut], ends[~cut]
            _, at, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            for a, b, times in zip(starts[at].tolist(), ends[at].tolist(), n.tolist(), strict=True):
                counts[text[a:b].decode()] += times
            if len(counts) > _COUNTED:
                yield batch(counts)
                counts = Counter()
        yield batch(counts)

    return docs.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _paths(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Every position of these words: the word it is in, its place there, its
    letter, the sum of the letters before it, and each word's own sum. Digests
    are sums of the letters' codes times powers of their places."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = _PLACE[np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)]
    first = np.cumsum(length) - length
    word = np.repeat(np.arange(len(words)), length)
    at = np.arange(len(letters)) - first[word]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[letters] * _powers(int(length.max(initial=0)))[at])])
    return word, at, letters, total[:-1] - total[first][word], total[first + length] - total[first]


def _node(before: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(before + mix(at.astype(np.uint64)))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _edges(words: DataFrame) -> DataFrame:
    """Nodes that several letters leave: ``node``, ``level`` and the letters as
    bits of ``low`` and ``high``."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word"):
            _, at, letters, before, _ = _paths(block.column("word"))
            node = _node(before, at)
            order = np.argsort(node)
            first = np.flatnonzero(np.diff(node[order], prepend=~node[order[:1]]))
            bit = np.uint64(1) << (letters % 45).astype(np.uint64)
            part = lambda chosen: np.bitwise_or.reduceat(np.where(chosen, bit, np.uint64(0))[order], first)
            if len(node):
                yield _table(node=node[order[first]], level=at[order[first]], low=part(letters < 45), high=part(letters >= 45))

    found = words.select("word").mapInArrow(edges, "node bigint, level bigint, low bigint, high bigint")
    either = found.groupBy("node").agg(F.min("level").alias("level"), F.bit_or("low").alias("low"), F.bit_or("high").alias("high"))
    return either.where(F.bit_count("low") + F.bit_count("high") > 1)


def _keys(words: pa.Array) -> np.ndarray:
    return mix(_paths(words)[-1])


def _unedited(words: DataFrame, branching: np.ndarray) -> DataFrame:
    """States with no edit at nodes that may branch: ``node``, ``at``, ``letter``
    (the word's own there) and ``digest`` of the word."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word"):
            word, at, letters, before, whole = _paths(block.column("word"))
            node = _node(before, at)
            on = holds(branching, node)
            yield _table(node=node[on], at=at[on], letter=letters[on], digest=whole[word[on]])

    return words.select("word").mapInArrow(walk, "node bigint, at bigint, letter bigint, digest bigint")


def _replaced(states: DataFrame, ends: np.ndarray) -> DataFrame:
    """States with one letter replaced that may end at a word: ``key`` of the
    word they come from, and ``near``, the end they arrive at."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, letter, digest, low, high = (b.column(c).to_numpy() for c in ("at", "letter", "digest", "low", "high"))
            digest, power = digest.view(np.uint64), _powers(int(at.max(initial=0)))[at]
            without = digest - _CODES[letter] * power
            for i in range(len(_ALPHABET)):
                leads = np.flatnonzero(((low if i < 45 else high) >> (i % 45) & 1).astype(bool) & (letter != i))
                near = mix(without[leads] + _CODES[i] * power[leads])
                arrives = holds(ends, near)
                if arrives.any():
                    yield _table(key=mix(digest[leads[arrives]]), near=near[arrives])

    return states.mapInArrow(branch, "key bigint, near bigint")


def _skipped(words: DataFrame, ends: np.ndarray) -> DataFrame:
    """States with one letter skipped, likewise. As the other word has one
    more letter, each is a state of both."""

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word"):
            word, at, letters, before, whole = _paths(block.column("word"))
            after = whole[word] - before - _CODES[letters] * _powers(int(at.max(initial=0)))[at]
            near = mix(before + after * _BASE_INVERSE)
            # Of equal letters in a row only the last is skipped.
            again = np.append((letters[1:] == letters[:-1]) & (word[1:] == word[:-1]), np.zeros(min(1, len(word)), bool))
            on = holds(ends, near) & ~again
            key = mix(whole[word[on]])
            yield _table(key=np.concatenate([key, near[on]]), near=np.concatenate([near[on], key]))

    return words.select("word").mapInArrow(skip, "key bigint, near bigint")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word with the frequent word it is probably a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. One occurrence in 31 loses a letter, chosen by the CRC-32 of ``id:word``,
    as a steady supply of slips of the pen. Words of at least ``shortest`` letters
    that occur ``least`` times are near if one letter more, less or other makes
    them equal.

    Returns ``word``; ``form``, its most frequent near word (of several the first
    in order of code points) if that is ``ratio`` times as frequent, else null;
    ``root``, where forms lead in the end; ``n``, ``n_near`` (near words) and
    ``form_n``. Null and empty texts hold no words, a null id counts as empty,
    repeated rows count each time, and other columns don't matter.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "spellings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text"))
    counted = _word_counts(docs, shortest).where(F.col("n") >= least)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word"):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(_keys(block.column("word")).view(np.int64))], ["word", "n", "key"])

    words = stored(counted.mapInArrow(keyed, "word string, n bigint, key bigint"), "words")
    ends = bitmap(words, "key")
    edges = stored(_edges(words), "edges")
    states = _unedited(words, bitmap(edges, "node"))
    shallow = F.broadcast(edges.where(F.col("level") < _SHALLOW).drop("level"))  # 8,191 rows at most
    branched = (
        states.where(F.col("at") < _SHALLOW)
        .join(shallow, "node")
        .unionByName(states.where(F.col("at") >= _SHALLOW).join(edges.where(F.col("level") >= _SHALLOW).drop("level"), "node"))
    )
    pairs = _replaced(branched, ends).unionByName(_skipped(words, ends))
    best = F.min(F.struct((-F.col("n")).alias("less"), "word"))
    near = (
        pairs.join(words.withColumnRenamed("key", "near"), "near")
        .groupBy("key")
        .agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    frequent = -F.col("best.less") >= F.col("n") * ratio
    found = stored(
        words.join(near, "key", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each form is more frequent than the last, so chains end; every round doubles the steps taken.
    roots, n = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, n = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{n}"), n + 1
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants of the words of all documents."""
    return spelling_variants(read_table(spark, base_dir, "documents").select("doc_id", "text"))
