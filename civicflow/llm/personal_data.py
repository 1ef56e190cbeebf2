"""Personal data in texts, found by exact rules and by what stands before it.

Some identifiers follow fixed rules: e-mail and IP addresses, card numbers and
international phone numbers. Others are written in ways no rule covers. These are
found by bootstrapping from the first:

- What the rules find are the seeds. The one or two words before each are a
  pattern ("call me at").
- Patterns and identifiers form a graph. A pattern is trusted if it precedes
  several known identifiers of a kind, and seldom anything else in the corpus.
- Looser matches behind a trusted pattern are identifiers too. They become known,
  which can make other patterns trusted, and so on until nothing new is found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.bitmaps import bitmap, holds
from civicflow.llm.words import NON_SPACE, blocks, grams, mix, span_hashes, text_bytes, word_spans
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(rb"[0-9](?:[ ()./-]{0,2}[0-9])+")
_NO_DIGIT = bytes(set(range(256)) - set(b"0123456789"))
_AROUND = b"<>()[]{}\"'.,;:!?"

_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True

_MENTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("fits", pa.int32()), ("instance", pa.int64()), ("one", pa.int64()), ("two", pa.int64())])


def _digits(found: bytes) -> bytes:
    return found.translate(None, _NO_DIGIT)


def _luhn(digits: bytes) -> bool:
    values = [d - 0x30 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _low_parts(address: bytes) -> bool:
    parts = [p.lstrip(b"0") for p in address.split(b".")]
    return all(len(p) <= 3 and int(p or b"0") <= 255 for p in parts)


_RULES = (
    (1, _IP, _low_parts),
    (2, _CARD, lambda m: 13 <= len(d := _digits(m)) <= 19 and _luhn(d)),
    (3, _PHONE, lambda m: 9 <= len(_digits(m)) <= 15),
)


def _by_rules(text: bytes, ats: list[int], numbers: list[int], pluses: list[int]) -> list[tuple[int, int, int]]:
    """Kind, start and end byte of all that the rules find. Given are the places
    of all ``@``, of the first digit of every run of digits, and of all ``+``."""
    found, end, before = [], 0, 0
    for at in ats:
        local = text[max(end, before) : at]
        local = len(local) - len(local.rstrip(_LOCAL))
        before = at + 1
        if local and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append((0, at - local, end))
    for kind, rule, holds_for in _RULES:
        end = 0
        for at in pluses if kind == 3 else numbers:
            if at >= end and (m := rule.match(text, at)):
                end = m.end()
                if holds_for(m[0]):
                    found.append((kind, at, end))
    return found


def _loosely(text: bytes, ats: list[int], numbers: list[int], taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """What may be an identifier though no rule finds it: the kinds it could be
    of, as bits, and its start and end."""
    found, taken = [], sorted(taken)
    starts = [a for a, _ in taken]
    free = lambda a, b: not starts or (i := int(np.searchsorted(starts, b))) == 0 or max(e for _, e in taken[max(0, i - len(KINDS)) : i]) <= a
    end = 0
    for at in ats:
        if at < end:
            continue
        a = max(text.rfind(c, end, at) for c in (b" ", b"\n", b"\t", b"\r")) + 1 or end
        ends = [e for c in (b" ", b"\n", b"\t", b"\r") if (e := text.find(c, at)) >= 0]
        end = min(ends, default=len(text))
        word = text[a:end]
        a += len(word) - len(word.lstrip(_AROUND))
        b = a + len(word.strip(_AROUND))
        if a < at < b - 1 and free(a, b):
            found.append((1, a, b))
    end, words = 0, [(a, b) for _, a, b in found]
    for at in numbers:
        if at < end:
            continue
        m = _NUMBER.match(text, at)
        if not m:
            continue
        end = m.end()
        n = len(_digits(m[0]))
        fits = (8 if 7 <= n <= 15 else 0) | (4 if 12 <= n <= 19 else 0)
        alone = not (text[at - 1 : at].isalnum() or text[end : end + 1].isalnum() or text[at - 1 : at] > b"\x7f" or text[end : end + 1] > b"\x7f")
        if fits and alone and free(at, end) and not any(a < end and at < b for a, b in words):
            found.append((fits, at, end))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """Per document the counts by kind, ``base_sha256`` and ``mentions``: what
    the rules find (with its ``kind``) and what only may be an identifier, each with
    digests of itself and of the one and two words before it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, bounds = text_bytes(block.column("text"))
            digit = _DIGIT[data]
            digit[1:] &= ~digit[:-1] | np.isin(np.arange(1, len(data)), bounds)
            places = [np.flatnonzero(x) for x in (data == 0x40, digit, data == 0x2B)]
            cuts = [np.searchsorted(p, bounds) for p in places]
            point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
            starts, ends = word_spans(data, bounds, NON_SPACE)
            words = span_hashes(data, starts, ends)
            pairs = grams(words, 2)
            first = np.searchsorted(starts, bounds)
            counts, digests, mentions = np.zeros((block.num_rows, len(KINDS)), np.int64), [], []
            for i in range(block.num_rows):
                ats, numbers, pluses = ((p[c[i] : c[i + 1]] - bounds[i]).tolist() for p, c in zip(places, cuts, strict=True))
                found, rows = [], []
                if ats or numbers:
                    text = data[bounds[i] : bounds[i + 1]].tobytes()
                    found = _by_rules(text, ats, numbers, pluses)
                    loose = _loosely(text, ats, numbers, [(a, b) for _, a, b in found])
                    all_found = [(kind, 1 << kind, a, b) for kind, a, b in found] + [(-1, fits, a, b) for fits, a, b in loose]
                    for kind, fits, a, b in all_found:
                        counts[i, kind] += kind >= 0
                        said = text[a:b].lower() if fits == 1 else _digits(text[a:b])
                        instance = int.from_bytes(hashlib.blake2b(said, digest_size=8).digest(), "little", signed=True)
                        word = int(np.searchsorted(starts, bounds[i] + a, side="right")) - 1
                        one = int(words[word - 1].view(np.int64)) if word - 1 >= first[i] else None
                        two = int(pairs[word - 2].view(np.int64)) if word - 2 >= first[i] else None
                        origin = point[bounds[i]]
                        rows.append((int(point[bounds[i] + a] - origin), int(point[bounds[i] + b] - origin), kind, fits, instance, one, two))
                spans = ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k, *_ in sorted(rows, key=lambda r: (r[2], r[0])) if k >= 0)
                digests.append(hashlib.sha256(spans.encode()).hexdigest())
                mentions.append([dict(zip(_MENTION.names, r, strict=True)) for r in rows])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), *map(pa.array, counts.T), pa.array(digests, pa.string()), pa.array(mentions, pa.list_(_MENTION))],
                ["doc_id", "row", *(f"n_{k}" for k in KINDS), "base_sha256", "mentions"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    mention = "struct<start:bigint,end:bigint,kind:int,fits:int,instance:bigint,one:bigint,two:bigint>"
    return docs.mapInArrow(scan, f"doc_id {kind}, row bigint, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, mentions array<{mention}>")


def _occurrences(docs: DataFrame, patterns: np.ndarray) -> DataFrame:
    """How often each pattern of one or two words that a bitmap holds occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, bounds = text_bytes(block.column("text"))
            starts, ends = word_spans(data, bounds, NON_SPACE)
            words = span_hashes(data, starts, ends)
            last = np.searchsorted(starts, bounds[1:]) - 1
            pairs = np.delete(grams(words, 2), last[(last >= 0) & (last < len(words) - 1)])
            seen = np.concatenate([words, pairs])
            found, n = np.unique(seen[holds(patterns, seen)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pattern", "times"])

    return docs.select("text").mapInArrow(count, "pattern bigint, times bigint").groupBy("pattern").agg(F.sum("times").alias("times"))


def personal_data(docs: DataFrame, support: int = 5, share: float = 0.6, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The places of personal data in every whole text.

    A pattern of words is trusted for a kind if at least ``support`` different
    known identifiers of it follow the pattern, in ``share`` of all places where
    the pattern occurs.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, what the
    rules find; ``base_sha256``, the SHA-256 of these places; and ``spans``, all
    places. A place is ``kind:start:end`` in code points, the end exclusive; places
    are joined by commas in order of kind and start. Null and empty texts hold none.
    Repeated rows are reported each time; other columns don't matter.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "personal-data")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(F.col(id_column), F.col(text)).alias("row"), F.col(text).alias("text")
    )
    scanned = stored(_scan(docs), "scanned")
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = stored(
        mentions.select("instance", "kind", "fits", F.explode(F.array("one", "two")).alias("pattern"))
        .where("pattern is not null")
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind"), F.bit_or("fits").alias("fits"), F.count("*").alias("n")),
        "graph",
    )
    # Only these can ever be trusted.
    likely = stored(graph.groupBy("pattern").count().where(F.col("count") >= support).select("pattern"), "likely")
    times = stored(_occurrences(docs, bitmap(likely, "pattern")).join(likely, "pattern"), "patterns")
    graph = stored(graph.join(times, "pattern"), "weighted")

    known, n = stored(mentions.where("kind >= 0").select("instance", "kind").distinct(), "known-0"), 0
    while True:
        trusted = (
            graph.drop("kind")
            .join(known, "instance")
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), (F.sum("n") / F.first("times")).alias("score"))
            .where((F.col("support") >= support) & (F.col("score") >= share))
        )
        found = (
            graph.where("kind < 0")
            .drop("kind")
            .join(trusted, "pattern")
            .where("shiftright(fits, kind) & 1 = 1")
            .groupBy("instance")
            .agg(F.max(F.struct("score", "kind")).getField("kind").alias("kind"))
            .join(known.select("instance"), "instance", "left_anti")
        )
        n += 1
        found = stored(found, f"found-{n}")
        if found.isEmpty():
            break
        known = stored(known.unionByName(found), f"known-{n}")

    of_kind = known.groupBy("instance").agg(F.min("kind").alias("known_kind"))
    place = lambda kind: F.struct(kind.alias("kind"), "start", "end")
    discovered = (
        mentions.where("kind < 0")
        .join(of_kind, "instance")
        .where("shiftright(fits, known_kind) & 1 = 1")
        .groupBy("row")
        .agg(F.collect_set(place(F.col("known_kind"))).alias("more"))  # within one text
    )
    by_rules = F.transform(F.filter("mentions", lambda m: m.kind >= 0), lambda m: F.struct(m.kind.alias("kind"), m.start.alias("start"), m.end.alias("end")))
    every = F.array_sort(F.concat(by_rules, F.coalesce("more", F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>"))))
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_join(F.transform(every, lambda m: F.concat_ws(":", F.get(names, m.kind), m.start, m.end)), ",")
    return scanned.join(discovered, "row", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of personal data in all documents."""
    return personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
