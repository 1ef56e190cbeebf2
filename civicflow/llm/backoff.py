"""Log-probabilities of texts under a Katz back-off model of up to three words.

Good-Turing discounting takes some weight off rare n-grams. What the known
successors of a context leave over goes to all other words, in proportion to
their probability after the context without its first word:

    P(w | a b) = d(n(a b w)) n(a b w) / (n(a b) + 0.5)    if the n-gram is known
               = backoff(a b) P(w | b)                    if it isn't

and likewise from P(w | b) to P(w). ``backoff`` is computed from sums over all
known successors, each block's part of them kept to seven digits, so the
probabilities after every context sum to one. The half keeps a share for new words
where nothing was discounted. Pairs are known from one occurrence on, triples from
two.

Texts are scored in blocks of some megabytes. A block asks for each of its
distinct n-grams once. The n-grams are dealt by digest over many parts; a part
adds up what all blocks bring for an n-gram and answers each block in the order in
which it asked, so an answer needs no digest. First the blocks bring counts, then
the sums that back-off weights consist of. An n-gram takes one place per block,
however often it occurs, so no part gets long because of a frequent one. Digests
of pairs and triples are just so long that, at any size of the corpus, at most one
in a million shares its count with another; words have full ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.labelled import held_out
from civicflow.llm.stages import stored
from civicflow.llm.words import NON_SPACE, blocks, hashed_words, mix
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table

ORDERS = 3
LEAST = (1, 1, 2)  # occurrences from which n-grams of 1, 2 and 3 words are known
NEW_WORDS = 0.5  # what new words add to the count of each context
BLOCK_BYTES = 6 << 20
PART_TOKENS = 1 << 20  # tokens of the corpus per part
SPARE_BITS = 20  # digests of n-grams are this much longer than it takes to number all tokens

_END = np.uint64(1)  # digest of the end of a text, which also stands before its first word
_DISCOUNTED = 5  # counts up to this are discounted
_LEAST_SHARE = 1e-12

_ASKED = "part int, block bigint, digests binary, amounts binary"
_ANSWERED = "part int, block bigint, sums binary, first binary, totals array<bigint>"


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all lowest bytes, then all second ones and so on, so
    that the many zeros of the high ones stand together."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    found = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(found.reshape(size, -1).T).view(dtype).ravel()


def _distinct(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct digests, the first place of each, and which one stands at
    each place. Faster than asking numpy for the places too."""
    found, of = np.unique(digests, return_inverse=True)
    at = np.empty(len(found), np.int64)
    at[of[::-1]] = np.arange(len(of))[::-1]  # of repeated places the last one written stays
    return found, at, of


def _longer(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Digests of n-grams, from those of two parts of them."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows of the columns that a Spark schema such as ``_ASKED`` names."""
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    fields = [f.split() for f in names.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


# ------------------------------------------------------------------- blocks


def _as_blocks(docs: DataFrame) -> DataFrame:
    """One row per block: its documents, distinct words and tokens."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches, size=BLOCK_BYTES):
            digests, first = hashed_words(texts.column("text"), NON_SPACE)
            words, tokens = np.unique(np.insert(digests, first[1:], _END), return_inverse=True)
            ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.column("doc_id"))
            learned = texts.column("learned").to_numpy(zero_copy_only=False).astype(np.uint8)
            packed = [learned.tobytes(), _pack(np.diff(first) + 1), _pack(np.diff(words, prepend=np.uint64(0))), _pack(tokens.astype(np.uint32))]
            block = int.from_bytes(os.urandom(8), "little", signed=True)
            columns = [pa.array([block]), pa.array([len(tokens)], pa.int64()), ids, *(pa.array([p], pa.binary()) for p in packed)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "n_tokens", "doc_id", "learned", "lengths", "words", "tokens"])

    schema = f"block bigint, n_tokens bigint, doc_id array<{id_type}>, learned binary, lengths binary, words binary, tokens binary"
    return docs.select("doc_id", "learned", "text").mapInArrow(cut, schema)


@dataclass
class _Grams:
    """The distinct n-grams of one length in a block, sorted by digest."""

    digests: np.ndarray
    at: np.ndarray  # a token at which each ends
    of_token: np.ndarray  # the n-gram that ends at each token


class _Block:
    """A block's tokens and the n-grams that end at each of them."""

    def __init__(self, row: dict) -> None:
        self.id = row["block"]
        self.lengths = _unpack(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learned = np.repeat(np.frombuffer(row["learned"], np.uint8), self.lengths)
        words, tokens = np.cumsum(_unpack(row["words"], np.uint64), dtype=np.uint64), _unpack(row["tokens"], np.uint32).astype(np.int64)
        at = np.zeros(len(words), np.int64)
        at[tokens] = np.arange(len(tokens))
        self.grams = [_Grams(words, at, tokens)]
        # The token before; before the first of a text stands an end.
        self.before = np.concatenate([tokens[:1], tokens[:-1]])
        self.before[self.starts] = np.searchsorted(words, _END)
        pairs = _longer(words[self.before], words[tokens])
        # First tokens have no triple; a digest of their pair stands in its place.
        triples = _longer(np.concatenate([pairs[:1], pairs[:-1]]), pairs)
        self.has_triple = np.ones(len(tokens), bool)
        self.has_triple[self.starts] = False
        triples[self.starts] = pairs[self.starts]
        for found in (pairs, triples):
            self.grams.append(_Grams(*_distinct(found)))
        last = self.grams[1].of_token
        # What stands before each token, as places among the shorter n-grams; -1 for nothing.
        self.contexts = [None, self.before, np.where(self.has_triple, np.concatenate([last[:1], last[:-1]]), -1)]

    def ask(self, order: int, parts: int, digests: np.ndarray, amounts: np.ndarray, bits: int = 64) -> Iterator[tuple]:
        """Rows that ask for sums of ``amounts``, one row per kind, for the first
        ``bits`` of sorted ``digests``."""
        part = _part(digests, parts)
        digests = digests >> np.uint64(64 - bits)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(digests)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                steps = np.diff(digests[a:b], prepend=np.uint64(0))
                yield order * parts + int(part[a]), self.id, _pack(steps), _pack(amounts[:, a:b].ravel())


def _part(digests: np.ndarray, parts: int) -> np.ndarray:
    return (digests >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _backoff(sums: np.ndarray) -> np.ndarray:
    """Back-off weights from what known successors take of a context's
    probability, and what they have after the shorter context. Either is below
    one, unless n-grams share a digest."""
    return (np.maximum(1 - sums[0], _LEAST_SHARE) / np.maximum(1 - sums[1], _LEAST_SHARE)).astype(np.float32)


def _add_up(asked: DataFrame, of_contexts: bool = False) -> DataFrame:
    """Answers each block with the counts over all blocks, or with the back-off
    weights that all blocks' sums make, in the order in which it asked. ``first``
    tells for which n-grams it is the first block. ``totals``, once per part:
    n-grams that occur, all their occurrences, and how many occur once, twice and
    so on."""

    def answer(part: tuple, rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: r["block"])
        digests = [np.cumsum(_unpack(r["digests"], np.uint64), dtype=np.uint64) for r in rows]
        amounts = [_unpack(r["amounts"], np.float32 if of_contexts else np.int64).reshape(-1, len(d)) for r, d in zip(rows, digests, strict=True)]
        ends = np.cumsum([len(d) for d in digests])
        found, at, of = _distinct(np.concatenate(digests))
        sums = np.stack([np.bincount(of, x, len(found)) for x in np.concatenate(amounts, 1)])
        first = np.zeros(len(of), bool)
        first[at] = True
        n = sums[0].astype(np.int64)
        answers = _backoff(sums) if of_contexts else n
        totals = [int((n > 0).sum()), int(n.sum()), *(int((n == r).sum()) for r in range(1, _DISCOUNTED + 2))]
        out = []
        for r, a, b in zip(rows, [0, *ends[:-1]], ends, strict=True):
            out.append((r["part"], r["block"], _pack(answers[of[a:b]]), np.packbits(first[a:b]).tobytes(), None if out else totals))
        return pa.Table.from_batches([_rows(out, _ANSWERED)])

    return asked.groupBy("part").applyInArrow(answer, _ANSWERED)


def _read_answers(answers: list[dict], order: int, parts: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The answers for all n-grams of one length that a block asked for, and
    which of them it is first for."""
    own = sorted((a for a in answers if a["part"] // parts == order), key=lambda a: a["part"])
    found = [_unpack(a["sums"], dtype) for a in own]
    first = [np.unpackbits(np.frombuffer(a["first"], np.uint8), count=len(f)).astype(bool) for a, f in zip(own, found, strict=True)]
    return np.concatenate([np.zeros(0, dtype), *found]), np.concatenate([np.zeros(0, bool), *first])


# -------------------------------------------------------------------- model


def _kept(of: list[int]) -> np.ndarray:
    """The part of the counts 0, 1, 2 ... that Good-Turing discounting keeps, given
    how many n-grams occur once, twice and so on. The last holds for all higher counts.
    Where too few rare counts are known for it, a half is taken off each of them."""
    of = [0, *of]
    rest = (_DISCOUNTED + 1) * of[-1] / max(of[1], 1)
    kept = [((r + 1) * of[r + 1] / max(r * of[r], 1) - rest) / (1 - rest) if rest < 1 else 0 for r in range(1, _DISCOUNTED + 1)]
    if not all(0 < d < 1 for d in kept):
        kept = [1 - 0.5 / r for r in range(1, _DISCOUNTED + 1)]
    return np.array([0, *kept, 1])


@dataclass
class _Model:
    """What holds for the whole corpus."""

    parts: int
    bits: int  # of digests
    tokens: int
    distinct: int
    kept: list[np.ndarray]  # per length of n-grams
    unknown: float  # probability of a word that training texts don't hold

    def discounted(self, order: int, n: np.ndarray) -> np.ndarray:
        known = n * (n >= LEAST[order])
        return known * self.kept[order][np.minimum(known, _DISCOUNTED + 1).astype(np.int64)]

    def of_words(self, n: np.ndarray) -> np.ndarray:
        # One more than all tokens, so that unknown words always keep a share.
        return np.where(n > 0, self.discounted(0, n) / (self.tokens + 1), self.unknown)


def _fit(answers: DataFrame, parts: int, bits: int) -> _Model:
    """Adds up the totals of all parts: eight numbers for each length."""
    of_order = answers.where("totals is not null").groupBy(F.floor(F.col("part") / parts).alias("order"))
    sums = {r[0]: list(r[1:]) for r in of_order.agg(*(F.sum(F.col("totals")[i]) for i in range(_DISCOUNTED + 3))).collect()}
    sums = [sums.get(order, [0] * (_DISCOUNTED + 3)) for order in range(ORDERS)]
    kept = [_kept(s[2:]) for s in sums]
    distinct, tokens, *of = sums[0]
    taken = sum((1 - kept[0][r]) * r * of[r - 1] for r in range(1, _DISCOUNTED + 1))
    return _Model(parts, bits, tokens, distinct, kept, 1 - (tokens - taken) / (tokens + 1))


def _contexts(block: _Block, counts: list[np.ndarray], first: list[np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of n-grams of one length, as places among the shorter ones:
    those that the block has to ask for, the one of each token (-1 without one), and
    where each stands among those asked for (-1 for the others).

    A block asks where it holds an unknown successor, which needs the back-off
    weight, or is the first with a known one, which belongs in its sums. A context
    too rare for known successors has the weight 1."""
    own, shorter = block.grams[order], block.grams[order - 1]
    of_token = block.contexts[order]
    of_gram = of_token[own.at]
    matters = (of_gram >= 0) & (first[order] | (counts[order] < LEAST[order])) & (counts[order - 1][of_gram] >= LEAST[order])
    asked = np.unique(of_gram[matters])
    place = np.full(len(shorter.digests) + 1, -1)
    place[asked] = np.arange(len(asked))
    return asked, of_token, place


def _counts(block: _Block, answers: list[dict], parts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    found = [_read_answers(answers, order, parts, np.int64) for order in range(len(block.grams))]
    counts = [n for n, _ in found]
    for order in range(1, ORDERS):
        # Two n-grams that share a digest can seem more frequent than their parts.
        at, shorter = block.grams[order].at, counts[order - 1]
        parts_of = shorter[block.contexts[order][at]], shorter[block.grams[order - 1].of_token[at]]
        counts[order] = np.minimum(counts[order], np.minimum(*parts_of))
    return counts, [first for _, first in found]


def _successor_sums(model: _Model):
    """Asks for the back-off weight of each context of a block, and brings the
    shares of the known successors that the block is first for."""

    def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in rows.to_pylist():
            block = _Block(row)
            counts, first = _counts(block, answers.to_pylist(), model.parts)
            lower = model.of_words(counts[0])[block.grams[0].of_token]
            for order in range(1, ORDERS):
                own = block.grams[order]
                asked, of_token, place = _contexts(block, counts, first, order)
                whole = counts[order - 1][of_token] + NEW_WORDS
                p = model.discounted(order, counts[order])[own.of_token] / whole
                # The first block that holds an n-gram brings its share.
                new = own.at[first[order] & (counts[order] >= LEAST[order]) & (of_token[own.at] >= 0)]
                amounts = np.stack([np.bincount(place[of_token[new]], x[new], len(asked)) for x in (p, lower)]).astype(np.float32)
                out += block.ask(order, model.parts, block.grams[order - 1].digests[asked], amounts, model.bits)
                lower = p  # a known triple ends in a known pair, which needs no backing off
        return pa.Table.from_batches([_rows(out, _ASKED)])

    return ask


def _score(model: _Model, schema: pa.Schema):
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        answers = answers.to_pylist()
        for i, row in enumerate(rows.drop_columns(["doc_id"]).to_pylist()):
            block = _Block(row)
            counts, first = _counts(block, [a for a in answers if not a["of_contexts"]], model.parts)
            n = counts[0][block.grams[0].of_token]
            p = model.of_words(n)
            for order in range(1, ORDERS):
                _, of_token, place = _contexts(block, counts, first, order)
                backoff, _ = _read_answers([a for a in answers if a["of_contexts"]], order, model.parts, np.float32)
                backoff = np.append(backoff.astype(np.float64), 1.0)  # the last: not asked for
                known = model.discounted(order, counts[order])[block.grams[order].of_token] * (of_token >= 0)
                p = np.where(known > 0, known / (counts[order - 1][of_token] + NEW_WORDS), backoff[place[of_token]] * p)
            base = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
            add = lambda x: np.add.reduceat(x, block.starts)
            ids = rows.column("doc_id").slice(i, 1).combine_chunks().flatten()
            learned = np.frombuffer(row["learned"], np.uint8).astype(bool)
            tokens = np.full(len(learned), model.tokens)
            columns = [ids, learned, block.lengths, add((n > 0).astype(np.int64)), tokens, add(base), add(np.log10(p))]
            out.append(pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema))
        return pa.Table.from_batches(out, schema)

    return score


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probabilities of all texts, learned from the rows that meet
    ``training``.

    Words are split at white space, with A-Z in lower case; each text ends with
    one more token. Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens that training texts hold), ``train_tokens``, ``base_score`` (of single
    words, each count raised by 0.1) and ``score``. All unknown words count as one.
    A null or empty text is only an end. Repeated rows are scored one by one.
    Without training texts every token is certain to be unknown and scores 0.
    """
    folder = new_run_dir(docs.sparkSession, "backoff")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    texts = stored(_as_blocks(docs), f"{folder}/blocks")
    tokens = texts.agg(F.sum("n_tokens")).first()[0] or 1
    parts, bits = -(-tokens // PART_TOKENS), min(64, tokens.bit_length() + SPARE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch.slice(i, 1).to_pylist()[0])
                for order, g in enumerate(block.grams):
                    seen = block.learned if order < 2 else block.learned * block.has_triple
                    times = np.bincount(g.of_token, seen, len(g.digests)).astype(np.int64)
                    yield _rows(list(block.ask(order, parts, g.digests, times[None], bits if order else 64)), _ASKED)

    needed = texts.select("block", "learned", "lengths", "words", "tokens")
    counts = stored(_add_up(needed.mapInArrow(count, _ASKED)), f"{folder}/counts")
    model = _fit(counts, parts, bits)
    sums = needed.groupBy("block").cogroup(counts.drop("totals").groupBy("block")).applyInArrow(_successor_sums(model), _ASKED)
    weights = stored(_add_up(sums, of_contexts=True), f"{folder}/contexts")

    answers = counts.withColumn("of_contexts", F.lit(False)).unionByName(weights.withColumn("of_contexts", F.lit(True))).drop("totals")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = f"doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = _score(model, _arrow_schema(docs, names))
    return texts.drop("n_tokens").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, names)


def _arrow_schema(docs: DataFrame, names: str) -> pa.Schema:
    types = {"boolean": pa.bool_(), "bigint": pa.int64(), "double": pa.float64()}
    own = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id")
    return pa.schema([own, *(pa.field(n, types[t]) for n, t in (f.split() for f in names.split(", ")[1:]))])


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10-probabilities of all documents, learned from nine tenths of them:
    ``doc_id``, ``held_out`` and what ``score_texts`` returns."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~held_out("doc_id", 10, 0))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
