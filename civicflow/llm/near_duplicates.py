"""Near-copies found by an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. No link is missed and none is guessed:

- Equal sets are joined first, so copies cost one comparison in all.
- N-grams are ordered from rare to frequent, by counts of the documents that
  hold them. Two sets that are similar enough share one of their first few n-grams,
  so only these prefixes are joined, without n-grams of a single document. A length filter and a positional filter apply within the join, and a filter on
  what follows the prefixes before any whole set is read.
- Each remaining pair is verified once, on the whole sets.

Large groups of near-copies don't lead to all of their pairs. In a first pass
the shortest document with a prefix n-gram stands for all that share it, and
each document meets only the one of these that shares most with it. Further passes
do so with others, as long as they connect groups. The full join then leaves out
pairs that are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.bitmaps import BITS, bitmap, holds, let_through
from civicflow.llm.schemas import extended
from civicflow.llm.stages import write_in_small_batches
from civicflow.llm.words import NON_SPACE, blocks, grams, hashed_words, lists, mix, sequence_hashes
from civicflow.operators.components import component_labels
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

_LEVELS = (2, 16, 128, 1024)  # documents from which an n-gram is one level more frequent
_RANGE_BYTES = 8 << 20  # text whose n-grams one group counts
_GATHERED = 1_500_000  # n-grams that a task adds up before it passes them on
_LEVEL_BITS = 6
_SPREAD = 16
_PARTS = 8
_WORTHWHILE = 10  # a pass is followed by another if one in so many of its pairs is similar
_ROW_BITS = 1 << 25
_SET_BYTES = 1 << 19  # text whose sets a task builds at once


def _gram_sets(text: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's k-word n-grams, with repeats, and the text of
    each. A text of fewer words is one n-gram as a whole."""
    words, first = hashed_words(text, NON_SPACE)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(text)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    found = [grams(words, k)] if len(words) >= k else [np.zeros(0, np.uint64)]
    owners = [owner[: len(found[0])]]
    whole = left[: len(found[0])] >= k
    found[0], owners[0] = found[0][whole], owners[0][whole]
    short = np.flatnonzero((counts > 0) & (counts < k))
    found.append(mix(sequence_hashes(words, first[short], first[short + 1]) + counts[short].astype(np.uint64)))
    owners.append(short)
    return np.concatenate(found), np.concatenate(owners)


@dataclass(frozen=True)
class _Spread:
    """How many documents hold an n-gram, as a level from 0 (one document) up.
    Each bitmap holds the n-grams that reach one more of ``_LEVELS``."""

    bits: int  # of a digest that count; more for a larger corpus
    bitmaps: list[np.ndarray]

    def levels(self, found: np.ndarray) -> np.ndarray:
        out = np.zeros(len(found), np.uint64)
        left, slots = np.arange(len(found)), mix(_short(found, self.bits))
        for known in self.bitmaps:
            on = holds(known, slots)
            left, slots = left[on], slots[on]
            out[left] += np.uint64(1)
        return out


def _short(found: np.ndarray, bits: int) -> np.ndarray:
    return mix(found) >> np.uint64(64 - bits)


def _gram_spread(docs: DataFrame, k: int) -> _Spread:
    """Counts the documents of every n-gram. Tasks pass on packed lists of short
    digests, of which each group adds up one range. The larger the corpus, the more
    ranges there are and the longer are the digests."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(4, int(size // _RANGE_BYTES).bit_length())

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(_short(np.concatenate(found), ranges + 32), return_counts=True)
        part = (seen >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.append(at, len(seen))
        columns = [pa.array(part[at]), lists(seen.astype(np.uint32).view(np.int32), bounds), lists(n.astype(np.int32), bounds)]
        return pa.RecordBatch.from_arrays(columns, ["part", "grams", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for block in blocks(batches, size=_SET_BYTES):
            grams_, owner = _gram_sets(block.column("text"), k)
            found.append(grams_[np.unique(grams_ + mix(owner.astype(np.uint64)), return_index=True)[1]])
            size += len(found[-1])
            if size > _GATHERED:
                yield packed(found)
                found, size = [], 0
        if size:
            yield packed(found)

    def several(group: pa.Table) -> pa.Table:
        grams_, n = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("grams", "n"))
        grams_ = grams_.view(np.uint32)
        order = np.argsort(grams_)
        grams_ = grams_[order]
        first = np.flatnonzero(np.concatenate([[True], grams_[1:] != grams_[:-1]]))
        total = np.add.reduceat(n[order].astype(np.int64), first)
        on = total >= _LEVELS[0]
        part = np.uint64(group.column("part")[0].as_py()) << np.uint64(32)
        digest = mix(part | grams_[first[on]].astype(np.uint64))
        return pa.table({"gram": digest.view(np.int64), "level": np.searchsorted(_LEVELS, total[on], side="right").astype(np.int32)})

    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "gram-spread")
    counted = docs.select("text").mapInArrow(count, "part bigint, grams array<int>, n array<int>")
    levels = counted.groupBy("part").applyInArrow(several, "gram bigint, level int")
    write_in_small_batches(levels, folder)
    known = spark.read.parquet(folder)
    of = lambda i: bitmap(known.where(F.col("level") > i), "gram", BITS if i == 0 else BITS >> 3)
    return _Spread(ranges + 32, [of(i) for i in range(len(_LEVELS))])


def _ordered_sets(text: pa.Array, k: int, spread: _Spread | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of n-grams, and the sets' bounds. With ``spread``, rare
    ones come first, and the numbers that stand for n-grams sort by that order."""
    found, owner = _gram_sets(text, k)
    key = mix(found) >> np.uint64(_LEVEL_BITS + 1)
    if spread is not None:
        key |= spread.levels(found) << np.uint64(63 - _LEVEL_BITS)
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[new], np.searchsorted(owner[new], np.arange(len(text) + 1))


def _describe(docs: DataFrame, k: int, percent: int, spread: _Spread) -> DataFrame:
    """One row per document: ``n`` (size of its set), ``set_id`` (digest of
    it), ``prefix`` (its first n-grams), ``skipped`` (how many stood before these,
    but are in no other document) and ``classes`` (counts of all by class)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_SET_BYTES):
            keys, first = _ordered_sets(block.column("text"), k, spread)
            n = np.diff(first)
            # A similar set shares at least percent % of this one, so one of these.
            head = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            alone = np.concatenate([[0], np.cumsum(keys < np.uint64(1 << 63 - _LEVEL_BITS))])
            skipped = np.minimum(alone[first[1:]] - alone[first[:-1]], head)
            head = head - skipped
            bounds = np.concatenate([[0], np.cumsum(head)])
            at = np.arange(bounds[-1]) + np.repeat(first[:-1] + skipped - bounds[:-1], head)
            classes = np.repeat(np.arange(len(n)), n) * _SPREAD + (keys % np.uint64(_SPREAD)).astype(np.int64)
            counts = np.bincount(classes, minlength=len(n) * _SPREAD).astype(np.int32)
            digest = sequence_hashes(keys, first[:-1], first[1:]) if len(keys) else np.zeros(len(n), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("row"),
                    pa.array(n, pa.int64()),
                    pa.array(digest.view(np.int64)),
                    pa.array(skipped, pa.int64()),
                    lists(keys[at].view(np.int64), bounds),
                    lists(counts, np.arange(len(n) + 1) * _SPREAD),
                ],
                ["doc_id", "row", "n", "set_id", "skipped", "prefix", "classes"],
            )

    schema = extended(docs.drop("text"), n="bigint", set_id="bigint", skipped="bigint", prefix="array<bigint>", classes="array<int>")
    return docs.mapInArrow(describe, schema)


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """The n-grams that sets of these sizes must share."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _sets_of(docs: DataFrame, k: int, rows: DataFrame, again: np.ndarray) -> DataFrame:
    """``row`` and ``grams``, the whole set, of the documents in ``rows`` (and
    of a few others), once each. ``again`` is a bitmap of the rows that came more
    than once; only their sets are sorted to drop repeats."""
    wanted = let_through(docs.select("row", "text"), rows, "row", _ROW_BITS)

    def sets(repeated: bool) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, size=_SET_BYTES):
                row = block.column("row").to_numpy(zero_copy_only=False).view(np.uint64)
                chosen = block.filter(pa.array(holds(again, row) == repeated))
                if chosen.num_rows:
                    keys, first = _ordered_sets(chosen.column("text"), k)
                    yield pa.RecordBatch.from_arrays([chosen.column("row"), lists(keys.view(np.int64), first)], ["row", "grams"])

        return wanted.mapInArrow(read, "row bigint, grams array<bigint>")

    return sets(False).unionByName(sets(True).dropDuplicates(["row"])) if again.any() else sets(False)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, k: int, percent: int, again: np.ndarray) -> DataFrame:
    """The pairs ``a``, ``b`` of ``pairs`` whose sets are similar enough."""
    folder = new_run_dir(docs.sparkSession, "pairs")
    about = sets.select("set_id", "row", "n", "classes")
    side = lambda x: about.select(F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("row", "n", "classes")))
    common = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    near = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(common >= _overlap(F.col("n_a"), F.col("n_b"), percent))
    near.select("a", "b", "row_a", "row_b").write.parquet(folder)
    near = docs.sparkSession.read.parquet(folder)
    whole = _sets_of(docs, k, near.select(F.explode(F.array("row_a", "row_b")).alias("row")), again)
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return (
        near.join(whole.select(F.col("row").alias("row_a"), F.col("grams").alias("grams_a")), "row_a")
        .join(whole.select(F.col("row").alias("row_b"), F.col("grams").alias("grams_b")), "row_b")
        .where(shared * 100 >= union * percent)
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``doc_id``, ``row``, ``n_shingles``,
    ``group`` (a number for each; null for an empty set) and ``component_id``.

    Words are split at white space and compared without regard to the case of
    A-Z. Documents link when their sets of ``k``-word n-grams are at least
    ``percent`` % similar. ``component_id`` is the smallest id that links lead
    to. A null or empty text links with nothing. Rows with the same id are
    documents of their own; a null id never names a group that has another.
    ``row`` is a digest of id and text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def cut(df: DataFrame, name: str) -> DataFrame:
        write_in_small_batches(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(F.col(id_column), F.col(text)).alias("row"), F.col(text).alias("text")
    )
    spread = _gram_spread(docs, k)
    described = cut(_describe(docs, k, percent, spread), "documents")
    again = bitmap(described.groupBy("row").count().where("count > 1"), "row", _ROW_BITS)
    sets = cut(
        described.where("n > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("row", "n", "skipped", "prefix", "classes")).alias("s"))
        .select("set_id", "doc_id", "s.*"),
        "sets",
    )
    entries = sets.select("set_id", "n", "skipped", F.posexplode("prefix").alias("place", "gram")).select(
        "set_id", "n", (F.col("skipped") + F.col("place")).alias("place"), "gram", "skipped"
    )
    # The shorter set of a pair needs fewer of its first n-grams than the longer one.
    indexed = F.col("place") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent) - 1e-9)

    def possible(a: DataFrame, b: DataFrame) -> Column:
        """Whether a, the shorter, can be similar to b by length and place."""
        rest = F.least(a["n"] - a["place"], b["n"] - b["place"])
        return (a["n"] * 100 >= b["n"] * percent) & (rest >= _overlap(a["n"], b["n"], percent))

    first = entries.where(indexed).groupBy("gram").agg(F.min(F.struct("n", "set_id", "place")).alias("s")).select("gram", "s.*").alias("a")
    b = entries.alias("b")
    shorter = lambda a, b: F.struct(a["n"], a["set_id"]) < F.struct(b["n"], b["set_id"])
    named = lambda df, p: df.select(*(F.col(c).alias(f"{p}_{c}") for c in df.columns))
    of = lambda p: {c: F.col(f"{p}_{c}") for c in ("n", "set_id", "place", "gram", "label")}
    met = (
        named(first, "a")
        .join(named(b, "b"), F.col("a_gram") == F.col("b_gram"))
        .where(shorter(of("a"), of("b")) & possible(of("a"), of("b")))
        .groupBy(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))
        .agg(F.count("*").alias("shared"))
        .groupBy("b")
        .agg(F.max(F.struct("shared", "a")).alias("best"))
        .select("best.a", "b")
    )
    met = cut(met, "first-pairs")
    links = cut(_verified(met, sets, docs, k, percent, again), "first-links")

    def still_open(links: DataFrame, name: str) -> DataFrame:
        """Entries of n-grams that sets of different groups share."""
        labels = component_labels(links, []).withColumnRenamed("node", "set_id")
        placed = cut(entries.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")), f"{name}-labels")
        split = placed.groupBy("gram").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("gram")
        return cut(placed.join(split, "gram"), name)

    open_entries, n = still_open(links, "open-0"), 0
    while True:
        # The fewer n-grams a copy has to itself, the more others are similar to it.
        # The best of each of some parts, dealt anew in each pass, stand for the rest.
        part = F.pmod(F.xxhash64("set_id", F.lit(n)), F.lit(_PARTS)).alias("part")
        one = open_entries.groupBy("gram", part).agg(F.min(F.struct("skipped", "n", "set_id", "label")).alias("one"))
        own, other = F.struct("n", "set_id"), F.struct("one.n", "one.set_id")
        partners = (
            open_entries.join(one, "gram")
            .where((F.col("label") != F.col("one.label")) & (F.least("n", "one.n") * 100 >= F.greatest("n", "one.n") * percent))
            .groupBy("part", F.col("set_id").alias("own"), F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
            .agg(F.count("*").alias("shared"))
            .groupBy("part", "own")
            .agg(F.max(F.struct("shared", "a", "b")).alias("best"))
            .select(F.col("best.a.set_id").alias("a"), F.col("best.b.set_id").alias("b"))
            .distinct()
        )
        n += 1
        partners = cut(partners.join(met, ["a", "b"], "left_anti"), f"pairs-{n}")
        new = cut(_verified(partners, sets, docs, k, percent, again), f"links-{n}")
        met, links = met.unionByName(partners), links.unionByName(new)
        found, tried = new.count(), partners.count()
        if found:
            open_entries = still_open(links, f"open-{n}")
        if found * _WORTHWHILE <= tried:
            break
    rest = (
        named(open_entries.where(indexed), "a")
        .join(named(open_entries, "b"), (F.col("a_gram") == F.col("b_gram")) & (F.col("a_label") != F.col("b_label")) & shorter(of("a"), of("b")) & possible(of("a"), of("b")))
        .select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))
    )
    known = links.select("a", "b")
    more = cut(_verified(rest.distinct().join(met, ["a", "b"], "left_anti"), sets, docs, k, percent, again), "more-links")
    labels = component_labels(known.unionByName(more), []).withColumnRenamed("node", "set_id")
    grouped = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    grouped = cut(grouped, "groups")
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.join(smallest, "label").select("set_id", "component_id", F.col("label").alias("group"))
    return described.select("doc_id", "row", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")).join(by_set, "set_id", "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), "group", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are at least 90 %
    similar."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, k=3, percent=90).drop("row", "group")
