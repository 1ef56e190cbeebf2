"""Phrases whose words stand together more often than their parts explain.

The corpus is a weighted de Bruijn graph. From every word the longest gram that
can matter, of up to four words, is one edge, and equal edges are added up once.
An edge leads from the node of its first words to that of its last. A shorter
phrase isn't counted anew: its count is the flow through its node, which is the
sum of the edges that begin with it. Where a piece of text ends, edges end early,
and these short edges correct the flow.

Most grams are far too rare to be a phrase or a part of one. So grams of two and
then of three words are counted first, as packed digests, and an edge ends before
it would hold one that is rarer than the least count. It loses no phrase: all
grams within a frequent phrase are frequent.

A node that one way on (or back) carries in full is no phrase of its own. It is
compacted into the longer one, and so are nodes that a single way nearly fills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.bitmaps import bitmap, holds
from civicflow.llm.stages import write_in_small_batches
from civicflow.llm.words import blocks, grams, lists, mix, span_hashes, text_bytes, word_spans
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

LONGEST = 4

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_BREAKS
_INSIDE[[0x20, 0x09]] = False

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_BUCKET_BYTES = 2 << 20  # text whose grams one group counts
_GATHERED = 400_000  # grams that a task adds up before it passes them on
_SENT = 1 << 16  # edges handed to Spark at a time
_TEXT_BYTES = 1 << 19  # text whose words a task finds at once


def _linked_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all words, the language of each, whether the next one stands
    in the same piece, and the bytes with the start and end of each word."""
    data, bounds = text_bytes(block.column("text"))
    starts, ends = word_spans(data, bounds, _INSIDE)
    row = np.searchsorted(bounds, starts, side="right") - 1
    piece = np.cumsum(_BREAKS[data])[starts] if len(starts) else starts
    linked = np.zeros(len(starts), bool)
    linked[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    lang = block.column("lang_id").to_numpy(zero_copy_only=False).view(np.uint64)[row]
    return span_hashes(data, starts, ends), lang, linked, data, starts, ends


def _next(flags: np.ndarray) -> np.ndarray:
    return np.append(flags[1:], np.zeros(min(1, len(flags)), bool))


def _digests(words: np.ndarray, lang: np.ndarray, size: int) -> np.ndarray:
    """A digest of the gram from each word on and its language; 0 near the end."""
    found = grams(words, size)
    out = np.zeros(len(words), np.uint64)
    out[: len(found)] = mix(found ^ lang[: len(found)])
    return out


def _reaches(words: np.ndarray, lang: np.ndarray, linked: np.ndarray, frequent: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For grams of 2, 3, ... words, whether the one from each word on may be
    frequent. ``frequent`` holds a bitmap of those of 2, of 3 words and so on; one
    size further, both shorter grams within a gram must be frequent."""
    out = [linked]
    for size, known in enumerate(frequent, 2):
        out[-1] = out[-1] & holds(known, _digests(words, lang, size))
        out.append(out[-1] & _next(out[-1]))
    return out


def _frequent_grams(docs: DataFrame, least: int, shorter: Sequence[np.ndarray]) -> DataFrame:
    """``gram``: digests of the grams that occur ``least`` times, one word longer
    than those of the last bitmap in ``shorter``."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(4, int(size // _BUCKET_BYTES).bit_length())

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate(found), return_counts=True)
        bucket = (seen >> np.uint64(64 - bits)).astype(np.int64)
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        bounds = np.append(at, len(seen))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[at]), lists(seen.view(np.int64), bounds), lists(n.astype(np.int32), bounds)], ["bucket", "grams", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for block in blocks(batches, size=_TEXT_BYTES):
            words, lang, linked, *_ = _linked_words(block)
            found.append(_digests(words, lang, len(shorter) + 2)[_reaches(words, lang, linked, shorter)[-1]])
            size += len(found[-1])
            if size > _GATHERED:
                batch, found, size = packed(found), [], 0
                yield batch
        if size:
            yield packed(found)

    def frequent(group: pa.Table) -> pa.Table:
        seen, n = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("grams", "n"))
        order = np.argsort(seen)
        seen = seen[order]
        first = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]]))
        total = np.add.reduceat(n[order].astype(np.int64), first)
        return pa.table({"gram": seen[first][total >= least]})

    counted = docs.mapInArrow(count, "bucket bigint, grams array<bigint>, n array<int>")
    return counted.groupBy("bucket").applyInArrow(frequent, "gram bigint")


def _edges(docs: DataFrame, frequent: Sequence[np.ndarray]) -> DataFrame:
    """The edges: ``lang_id``, the digests ``w1`` to ``w4`` (0 where the edge has
    ended) and ``n``."""

    def added(parts: list[np.ndarray]) -> np.ndarray:
        column = lambda i: np.concatenate([p[i] for p in parts])  # one at a time, as all of them are large
        digest = np.zeros(sum(p.shape[1] for p in parts), np.uint64)
        for i in range(LONGEST + 1):
            digest = mix(digest + column(i))
        order = np.argsort(digest)
        first = np.flatnonzero(np.diff(digest[order], prepend=~digest[order[:1]]))
        out = np.empty((LONGEST + 2, len(first)), np.uint64)
        for i in range(LONGEST + 1):
            out[i] = column(i)[order[first]]
        out[-1] = np.add.reduceat(column(-1)[order], first)
        return out

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def sent(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, rows.shape[1], _SENT):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + _SENT].view(np.int64)) for c in rows], ["lang_id", *_WORDS, "n"])

        for block in blocks(batches, size=_TEXT_BYTES):
            words, lang, linked, *_ = _linked_words(block)
            if not len(words):
                continue
            rows = [lang, words]
            for i, reaches in enumerate(_reaches(words, lang, linked, frequent), 1):
                rows.append(np.where(reaches, np.append(words[i:], np.zeros(i, np.uint64))[: len(words)], np.uint64(0)))
            parts.append(added([np.stack([*rows, np.ones(len(words), np.uint64)])]))
            size += parts[-1].shape[1]
            if size > _GATHERED:
                rows, parts, size = added(parts), [], 0
                yield from sent(rows)
        if parts:
            yield from sent(added(parts))

    key = ["lang_id", *_WORDS]
    found = docs.mapInArrow(edges, ", ".join(f"{c} bigint" for c in [*key, "n"]))
    return found.groupBy(*key).agg(F.sum("n").alias("n"))


def _phrase(*words: Column | None) -> Column:
    """The key of a phrase: the digests of its words, 0 where it has none."""
    return F.struct(*((w if w is not None else F.lit(0).cast("long")).alias(c) for w, c in zip([*words, *[None] * LONGEST], _WORDS, strict=False)))


def _spellings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``id`` and ``word`` of the words whose digests a bitmap holds."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for block in blocks(batches, size=_TEXT_BYTES):
            words, _, _, data, starts, ends = _linked_words(block)
            ids, at = np.unique(words, return_index=True)
            new = holds(wanted, ids) & ~np.isin(ids, told)
            told = np.union1d(told, ids[new])
            text = data.tobytes()
            spelled = [text[a:b].lower().decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[new].view(np.int64)), pa.array(spelled, pa.string())], ["id", "word"])

    return docs.mapInArrow(spell, "id bigint, word string").dropDuplicates(["id"])


def _ratio(a: Column, parts: Column) -> Column:
    """floor(2,000,000 a / parts), exact beyond 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), parts.cast("decimal(20,0)"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at blanks and tabs; A-Z count as lower case. A phrase needs ``least``
    occurrences. Cut in two, it scores 2,000,000 times its count by the sum of
    its parts' counts, rounded down, and the cut with the lowest score counts (of
    several the first). A phrase within a longer one that has ``covered`` % of its
    occurrences is left out.

    Returns ``lang``, ``rank`` (by score, then count, then phrase), ``phrase``,
    ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (all words of
    the language) and ``score``. A null language is ``und``. Null and empty texts
    hold no words; repeated rows count each time; other columns don't matter.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_in_small_batches(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lang = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_id"), F.col(text).alias("text"))
    texts = docs.select("lang_id", "text")
    frequent: list[np.ndarray] = []
    for size in range(2, LONGEST):
        frequent.append(bitmap(stored(_frequent_grams(texts, least, frequent), f"grams-{size}"), "gram"))
    edges = stored(_edges(texts, frequent), "edges")

    def flow(size: int) -> DataFrame:
        """How often each phrase of this many words occurs."""
        words = _WORDS[:size]
        through = edges.where(F.col(words[-1]) != 0).groupBy("lang_id", *words).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        return through.select("lang_id", _phrase(*map(F.col, words)).alias("phrase"), F.lit(size).alias("size"), "f")

    counts = flow(1)
    for size in range(2, LONGEST + 1):
        counts = counts.unionByName(flow(size))
    counts = stored(counts, "counts")
    phrases = counts.where("size > 1")
    word = lambda i: F.col(f"phrase.{_WORDS[i]}")

    def runs(size: int, part: Callable[[int, int], bool]) -> Column:
        """The runs of words of a phrase of ``size`` words, by first and end."""
        return F.array(*(_phrase(*map(word, range(a, b))) for a in range(size) for b in range(a + 1, size + 1) if part(a, b)))

    # Phrases that a longer one covers are compacted into it.
    inner = F.when(F.col("size") == 3, runs(3, lambda a, b: b - a == 2)).otherwise(runs(4, lambda a, b: 2 <= b - a < 4))
    longer = phrases.where("size > 2").select("lang_id", F.explode(inner).alias("phrase"), "f").groupBy("lang_id", "phrase").agg(F.max("f").alias("longer"))
    own = phrases.join(longer, ["lang_id", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * covered)
    )

    def cuts(size: int) -> Column:
        return F.array(
            *(
                F.struct(F.lit(k).alias("k"), _phrase(*map(word, range(k))).alias("left"), _phrase(*map(word, range(k, size))).alias("right"))
                for k in range(1, size)
            )
        )

    cut = F.when(F.col("size") == 2, cuts(2)).when(F.col("size") == 3, cuts(3)).otherwise(cuts(4))
    part = lambda side, f: counts.select("lang_id", F.col("phrase").alias(side), F.col("f").alias(f))
    scored = (
        own.select("lang_id", "phrase", F.col("f").alias("a"), F.explode(cut).alias("cut"))
        .select("lang_id", "phrase", "a", "cut.*")
        .join(part("left", "l"), ["lang_id", "left"])
        .join(part("right", "r"), ["lang_id", "right"])
        .groupBy("lang_id", "phrase", "a")
        .agg(F.min(F.struct(_ratio(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang_id", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # Spelling only matters between equals, so most phrases need none.
    by_score = Window.partitionBy("lang_id").orderBy(F.desc("score"), F.desc("a"))
    best = stored(scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place"), "best")
    used = best.select("lang_id", "phrase", F.posexplode(F.array(*map(word, range(LONGEST)))).alias("at", "id")).where("id != 0")
    spelled = (
        used.join(stored(_spellings(texts, bitmap(used, "id", 1 << 24)), "spellings"), "id")
        .groupBy("lang_id", "phrase")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))  # four at most
        .select("lang_id", F.col("phrase").alias("key"), F.array_join("words.word", " ").alias("phrase"))
    )
    rank = F.row_number().over(Window.partitionBy("lang_id").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = edges.groupBy("lang_id").agg(F.sum("n").alias("n"))
    return (
        best.withColumnRenamed("phrase", "key")
        .join(spelled, ["lang_id", "key"])
        .withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang_id")
        .join(docs.select("lang_id", "lang").distinct(), "lang_id")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, base_dir, "documents").select("lang", "text"))
