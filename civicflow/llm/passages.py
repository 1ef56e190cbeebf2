"""Repeated passages removed from documents.

A text is split into units: lines, and sentences within lines. A sentence ends
before a blank that follows punctuation with one of . ! ? in it. Units are
compared by the digest of their words, so that case, spacing and punctuation
don't matter. The first document (by id) that holds a unit keeps it. Elsewhere
it goes, if it is part of a run of repeated units of at least ``min_words``
words; short phrases that many texts share stay.

Digests are grouped with partial aggregation. To find the places of repeated
ones, units are joined with them: by shuffle for most, and by broadcast for the
few that make up a notable share of all places, so that no task meets all places
of a line that very many texts hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended, unused
from civicflow.llm.stages import write_in_small_batches
from civicflow.llm.words import ALPHANUMERIC, NON_SPACE, blocks, lists, sequence_hashes, span_hashes, text_bytes, word_spans
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

MIN_WORDS = 25

# A digest with more than one part in this many of all repeated places is
# joined by broadcast. There can't be more such digests than this.
_HOT_SHARE = 2000

_UNIT_BYTES = 1 << 19  # text whose units a task finds at once

_LINE_END = 0x0A
_PUNCTUATION = NON_SPACE & ~ALPHANUMERIC
_SENTENCE_ENDS = np.zeros(256, bool)
_SENTENCE_ENDS[[0x2E, 0x21, 0x3F]] = True  # . ! ?


def _units(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of a block of texts: their start bytes (with the end of the data
    last), word counts and digests; the first unit of each text (with the end
    last); and the bounds of the texts."""
    data, bounds = text_bytes(text)
    lines = np.flatnonzero(data == _LINE_END) + 1
    opened, closed = word_spans(data, bounds, _PUNCTUATION)
    marks = np.flatnonzero(_SENTENCE_ENDS[data])
    sentences = closed[(np.searchsorted(marks, closed) > np.searchsorted(marks, opened)) & (np.append(data, 0)[closed] == 0x20)]
    starts = np.unique(np.concatenate([lines, sentences, bounds[:-1][np.diff(bounds) > 0]]))
    starts = starts[starts < len(data)]
    words, word_ends = word_spans(data, bounds, ALPHANUMERIC)
    first_word = np.searchsorted(words, np.append(starts, len(data)))
    digests = sequence_hashes(span_hashes(data, words, word_ends), first_word[:-1], first_word[1:])
    return np.append(starts, len(data)), np.diff(first_word), digests, np.searchsorted(starts, bounds), bounds


def _unit_digests(docs: DataFrame) -> DataFrame:
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _UNIT_BYTES):
            _, words, found, first, _ = _units(block.column("text"))
            # A unit without words is never repeated text.
            has_words = words > 0
            place = np.arange(len(found)) - np.repeat(first[:-1], np.diff(first))
            kept = np.concatenate([[0], np.cumsum(has_words)])[first]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), lists(found[has_words].view(np.int64), kept), lists(place[has_words].astype(np.int32), kept)],
                ["doc_id", "row", "digests", "places"],
            )

    found = docs.mapInArrow(digests, extended(docs.drop("text"), digests="array<bigint>", places="array<int>"))
    return found.select("doc_id", "row", F.explode(F.arrays_zip("digests", "places")).alias("u")).select(
        "doc_id", "row", F.col("u.digests").alias("digest"), F.col("u.places").alias("place")
    )


def _without(text: str, starts: np.ndarray, words: np.ndarray, repeated: list[int], min_words: int) -> tuple[str, list[dict]]:
    """The text without its long runs of repeated units, and their character
    spans. ``starts`` are the units' bytes in the text, with its end last."""
    gone = np.zeros(len(words), bool)
    gone[repeated] = True
    gone |= words == 0  # what has no words goes or stays with its neighbours
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8))).reshape(-1, 2)
    raw, kept, spans, at = text.encode(), [], [], 0
    chars = done = 0
    for a, b in edges:
        if words[a:b].sum() < min_words:
            continue
        lo, hi = int(starts[a]), int(starts[b])
        kept.append(raw[at:lo])
        chars, done = chars + len(raw[done:lo].decode()), lo
        start = chars
        chars, done = chars + len(raw[done:hi].decode()), hi
        spans.append({"start": start, "end": chars})
        at = hi
    return b"".join([*kept, raw[at:]]).decode(), spans


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``:
    the cut spans as character offsets in the original text.

    Documents rank by id, a null id first. A passage that repeats within one
    document keeps its first place there. Rows with the same id and text are
    one document delivered twice and are cut alike. A null text stays null; a
    copy of an earlier document becomes empty. Other columns pass through; one
    named ``removed`` is replaced.
    """
    row = F.xxhash64(F.col(id_column), F.col(text))
    own_row, own_places = unused(docs, "_row"), unused(docs, "_repeated")
    keyed = docs.select(F.col(id_column).alias("doc_id"), row.alias("row"), F.col(text).alias("text"))
    units = _unit_digests(keyed.where(F.length("text") > 0))
    folder = new_run_dir(docs.sparkSession, "passages")
    repeats = (
        units.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "n", F.col("first.row").alias("first_row"), F.col("first.place").alias("first_place"))
    )
    write_in_small_batches(repeats, folder)
    firsts = docs.sparkSession.read.parquet(folder)
    places = firsts.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > places / _HOT_SHARE
    often = F.broadcast(firsts.where(hot))
    seldom = firsts.where(~hot)
    found = units.join(often, "digest").unionByName(units.join(often, "digest", "left_anti").join(seldom, "digest"))
    repeated = (
        found.where("row != first_row or place != first_place")
        .groupBy(F.col("row").alias(own_row))
        .agg(F.collect_set("place").alias(own_places))
    )
    whole = docs.drop("removed").withColumn(own_row, row).join(repeated, own_row, "left").drop(own_row)
    schema = extended(docs.drop("removed"), removed="array<struct<start:int,end:int>>")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, _UNIT_BYTES):
            starts, words, _, first, bounds = _units(block.column(text))
            texts, removed = block.column(text).to_pylist(), []
            for i, places in enumerate(block.column(own_places).to_pylist()):
                spans: list[dict] = []
                if places:
                    own = np.append(starts[first[i] : first[i + 1]], bounds[i + 1]) - bounds[i]
                    texts[i], spans = _without(texts[i], own, words[first[i] : first[i + 1]], places, min_words)
                removed.append(spans)
            out = {**dict(zip(block.schema.names, block.columns, strict=True)), text: pa.array(texts, block.schema.field(text).type)}
            out.pop(own_places)
            yield pa.RecordBatch.from_arrays([*out.values(), pa.array(removed, span)], [*out, "removed"])

    return whole.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one already holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs)
