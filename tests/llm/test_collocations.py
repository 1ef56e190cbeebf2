"""Phrases of made-up texts against counts in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from civicflow.llm.collocations import _edges, collocations


def expected(rows, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        found = []
        for p, a in phrases.items():
            if not longer[p] or 100 * longer[p] < covered * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(5)
    some = ["the", "of", "New", "york", "Ünï", "city", "漢字", "a"]
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t\n.. "), (None, "und word " * 40), ("und", "und word"), ("fr", "x" * 50_000), ("en", "same same " * 20_000)]
    for _ in range(400):
        text = "".join(rng.choice(some) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ", "]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "fr", None]), text))
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS score", "3 AS phrase", "4 AS lang_id")
    for least, top in ((30, 2000), (3, 25)):
        got = collocations(docs, least=least, top=top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == expected(rows, least, 80, top)


def test_no_phrases_in_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


class Docs:
    """Keeps the function that Spark would run in its tasks."""

    def mapInArrow(self, work, schema):
        self.work = work
        return self

    groupBy = agg = lambda self, *_: self


every = np.full(8, 255, np.uint8)  # a bitmap that holds all grams


def test_edges_leave_a_task_in_small_batches(spark):
    n = 200_000
    text = " ".join(f"w{i}" for i in range(n))
    batch = pa.record_batch({"lang_id": pa.array([1], pa.int64()), "text": [text]})
    sent = list(_edges(Docs(), [every, every]).work(iter([batch])))
    assert sum(b.num_rows for b in sent) == n
    assert max(b.num_rows for b in sent) <= 1 << 16


def test_edges_are_added_up_in_little_memory(spark):
    rows, size = 1200, 1000
    texts = [" ".join(f"w{i}" for i in range(at * size, (at + 1) * size)) for at in range(rows)]
    batch = pa.record_batch({"lang_id": pa.array([1] * rows, pa.int64()), "text": texts})
    work = _edges(Docs(), [every, every]).work
    tracemalloc.start()
    try:
        sent = sum(b.num_rows for b in work(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent == rows * size
    assert peak < 125 << 20
