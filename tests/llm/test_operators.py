"""Corpus operators on small tables against plain Python. All texts are made up."""

import functools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civicflow.llm import ann, backoff, bitmaps, exact_search, licenses, mixing, near_duplicates, packing, passages, quality, toxicity
from civicflow.llm.vectors import valid_vectors

ODD = [(None, None), (None, ""), (901, None), (902, ""), (903, "  \n\t "), (904, "Ünï 漢字 🙂"), (905, "word " * 30_000), (906, "x" * 50_000)]


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    # Columns whose names operators use themselves.
    return docs.withColumns({c: F.lit(7) for c in ("score", "row", "word", "n", "rank", "piece_id", "_row", "_repeated", "_source")})


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = list(ODD)
    for i in range(60):
        base = words(rng, rng.randrange(1, 60)).split()
        for _ in range(rng.randrange(1, 4)):
            copy = [w if rng.random() > 0.02 else "new" for w in base]
            rows.append((len(rows) * 3 % 701, " ".join(copy)))
    rows.append(rows[-1])
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = lambda i: min((r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None), default=None)
    want = Counter((r[0], len(s), smallest(i) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    got = near_duplicates.near_duplicate_groups(table(spark, rows), k=3, percent=80).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_bitmap_lets_all_members_through(spark):
    rows = spark.range(3000).select(F.xxhash64("id").alias("row"), "id")
    some = rows.where("id % 7 = 0").select("row")
    want = bitmaps.holds(bitmaps.bitmap(some, "row", 1 << 16), np.array([r.row for r in rows.collect()]).view(np.uint64))
    got = {r.id for r in bitmaps.let_through(rows, some, "row", 1 << 16).collect()}
    assert got == set(np.flatnonzero(want).tolist()) and got >= set(range(0, 3000, 7)) and len(got) < 600


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


def test_one_of_repeated_rows_stays(spark):
    a, b, c = (words(random.Random(i), 30) for i in range(3))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, ""), (4, ""), (None, None), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], rows[3], *rows[5:]])


def plain_backoff(train):
    """The probability of a word after up to two others, by plain recursion. None
    is the end of a text, which also stands before its first word."""
    counts, successors = [Counter() for _ in range(3)], {}
    for text in train:
        tokens = [None, *text.split(), None]
        for i in range(1, len(tokens)):
            for order in range(min(i, 2) + 1):
                counts[order][tuple(tokens[i - order : i + 1])] += 1
    least = (1, 1, 2)
    for order in (1, 2):
        for gram, n in counts[order].items():
            if n >= least[order]:
                successors.setdefault(gram[:-1], []).append(gram[-1])

    def discounts(order):
        of = Counter(counts[order].values())
        rest = 6 * of[6] / max(of[1], 1)
        good_turing = {r: ((r + 1) * of[r + 1] / max(r * of[r], 1) - rest) / (1 - rest) if rest < 1 else 0 for r in range(1, 6)}
        return good_turing if all(0 < d < 1 for d in good_turing.values()) else {r: 1 - 0.5 / r for r in range(1, 6)}

    discount = [discounts(order) for order in range(3)]
    kept = lambda gram: counts[len(gram) - 1][gram] * discount[len(gram) - 1].get(counts[len(gram) - 1][gram], 1)
    total = sum(counts[0].values()) + 1
    unknown = 1 - sum(kept(g) for g in counts[0]) / total

    @functools.cache
    def backoff(context):
        known, all_ = successors.get(context, []), counts[len(context) - 1][context] + 0.5
        return (1 - sum(kept((*context, w)) for w in known) / all_) / (1 - sum(p(w, context[1:]) for w in known))

    @functools.cache
    def p(word, context):
        if not context:
            return kept((word,)) / total if counts[0][(word,)] else unknown
        if counts[len(context)][(*context, word)] >= least[len(context)]:
            return kept((*context, word)) / (counts[len(context) - 1][context] + 0.5)
        return backoff(context) * p(word, context[1:])

    return p, discount


@pytest.mark.parametrize(("size", "texts"), [(3, 6), (400, 500)])
def test_scores_equal_plain_backoff(spark, monkeypatch, size, texts):
    monkeypatch.setattr(backoff, "PART_TOKENS", 900)
    rng = random.Random(size)
    text = lambda: " ".join(f"w{int(size ** rng.random()) - 1}" for _ in range(rng.randrange(25)))
    rows = [(i, text()) for i in range(texts)] + [(1000 + i, text() + rng.choice(["", " new", " new new w0"])) for i in range(60)]
    p, discount = plain_backoff([t for i, t in rows if i < 1000])
    if size == 400:
        assert discount[0][1] != 0.5 or discount[1][1] != 0.5  # Good-Turing discounts are in use
    vocabulary = [None, "new", *{w for i, t in rows if i < 1000 for w in t.split()}]
    for context in [(), (None,), ("w0",), ("new",), (None, "w0"), ("w0", "w1"), ("w1", "w0"), ("new", "w0"), ("w0", "new")]:
        assert math.isclose(sum(p(w, context) for w in vocabulary), 1, rel_tol=1e-9)
    got = {r.doc_id: r.score for r in backoff.score_texts(table(spark, rows), F.col("doc_id") < 1000).collect()}
    for i, t in rows:
        tokens = [None, *t.split(), None]
        want = sum(math.log10(p(w, tuple(tokens[max(0, j - 2) : j]))) for j, w in enumerate(tokens) if j)
        assert math.isclose(got[i], want, rel_tol=1e-6), (i, t)  # back-off weights have seven digits


def test_backoff_with_many_shared_digests(spark, monkeypatch):
    """With far too short digests scores stay finite and counts of words exact."""
    monkeypatch.setattr(backoff, "SPARE_BITS", 0)
    rng = random.Random(9)
    rows = [(i, words(rng, 60)) for i in range(100)]
    for r in backoff.score_texts(table(spark, rows), F.col("doc_id") < 80).collect():
        assert r.n_tokens == 61 and r.train_tokens == 80 * 61 and -400 < r.score < 0


def test_backoff_counts_and_odd_texts(spark):
    rows = [*ODD, (1, "A b a"), (1, "A b a"), (2, "b Q")]
    out = backoff.score_texts(table(spark, rows), F.col("doc_id") == 1)
    got = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in out.collect())
    assert got[(1, 4, 4, 8)] == 2 and got[(2, 3, 2, 8)] == 1 and got[(905, 30_001, 1, 8)] == 1 and got[(None, 1, 1, 8)] == 2
    base = out.where("doc_id = 2").first().base_score
    p = lambda c: math.log10((c + 0.1) / (8 + 0.1 * 4))
    assert math.isclose(base, p(2) + p(0) + p(2), rel_tol=1e-9)
    assert out.where("score > 0 or isnan(score)").count() == 0
    assert backoff.score_texts(table(spark, []), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(1500, 12)).round(2)
    data[40:60] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [math.nan] * 12), (2003, [None] * 12), (2004, [math.inf] + [0.0] * 11)]
    return data, valid_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")


def nearest(data, q, k):
    scores = data @ data[q]
    return sorted((i for i in range(len(data)) if i != q), key=lambda i: (-round(scores[i], 9), i))[:k]


def test_exact_search_equals_brute_force(vectors):
    data, table = vectors
    table = table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    got = {}
    for r in exact_search.largest_products(table, F.col("id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    steps = np.floor(data * 256)
    assert {q: ids for q, ids in got.items() if q < 1500} == {q: nearest(steps, q, 5) for q in range(0, 1500, 50)}


def test_approximate_search_finds_nine_tenths(vectors):
    data, table = vectors
    rows = ann.near_products(table.where(F.exists("vector", lambda x: x != 0)), F.col("id") % 20 == 0, k=20).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    want = {(q, i) for q in range(0, 1500, 20) for i in nearest(data, q, 20)}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
    assert all(math.isclose(r.score, data[r.query_id] @ data[r.vec_id], abs_tol=1e-9) for r in rows)


def test_approximate_search_deals_out_equal_vectors(spark, monkeypatch):
    data = np.random.default_rng(4).normal(size=(900, 8)).round(2)
    data[100:400] = data[100]
    whole = ann._search_window

    def bounded(k):
        search = whole(k)

        def checked(vectors, queries):
            assert vectors.num_rows < 200
            return search(vectors, queries)

        return checked

    monkeypatch.setattr(ann, "_search_window", bounded)
    monkeypatch.setattr(ann, "RANGE_VECTORS", 50)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id bigint, vector array<double>")
    found = {(r.query_id, r.vec_id) for r in ann.near_products(rows, F.col("id") % 50 == 0, k=5).collect()}
    want = {(q, i) for q in range(0, 900, 50) for i in nearest(data, q, 5)}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_packing_loses_no_token(spark):
    rng = random.Random(2)
    vocabulary = packing.read_vocabulary(os.environ["TOKENIZER_DIR"])
    rows = [*((i, t) for i, (_, t) in enumerate(ODD)), *((100 + i, words(rng, rng.randrange(300))) for i in range(80))]
    pieces = packing.pack(table(spark, rows), vocabulary, size=256).collect()
    encode = packing.load_encoder(vocabulary)
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        seen = ids.setdefault(p.doc_id, [])
        assert p.start == len(seen) and 4 * p.length == len(p.ids)
        seen.extend(np.frombuffer(p.ids, "<u4"))
    assert ids == {i: [*encode(t or ""), 0] for i, t in rows}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256


def test_token_ids_are_those_of_the_full_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.load_encoder(packing.read_vocabulary(folder))
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [t or "" for _, t in ODD] + ["a<|endoftext|> b", "<|endoftext|><|endoftext|>\n", " <|endoftext|>", "<|endoftext|", "<|ENDOFTEXT|> it's 12\t\r\n  x "]
    assert [encode(t).tolist() for t in texts] == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_best_fit_takes_the_tightest_space():
    rng = random.Random(5)
    lengths = [rng.randrange(1, 60) for _ in range(300)]
    free, want = [], []
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        fits = [b for b in range(len(free)) if free[b] >= lengths[i]]
        at = min(fits, key=lambda b: free[b], default=None)
        if at is None:
            at = len(free)
            free.append(100)
        free[at] -= lengths[i]
    got = packing.best_fit_decreasing(lengths, 100)
    assert sorted(i for s in got for i in s) == list(range(300))
    assert sorted(100 - sum(lengths[i] for i in s) for s in got) == sorted(free)


def test_only_repeated_passages_go(spark):
    rng = random.Random(6)
    passage = words(rng, 60) + "."
    a, b = words(rng, 40) + ".", words(rng, 40) + "."
    rows = [*ODD, (1, f"{a}\n{passage}"), (2, f"{b}\n{passage}\n{a[:20]}."), (3, "All rights reserved."), (4, "All rights reserved.")]
    out = {(r.doc_id, r.text): r.removed for r in passages.remove_repeats(table(spark, rows)).collect()}
    text = {i: t for i, t in out}
    assert text[1] == rows[-4][1] and text[3] == text[4] == "All rights reserved."
    assert passage not in text[2] and b in text[2]
    [span] = out[(2, text[2])]
    assert rows[-3][1][span.start : span.end].strip() == passage
    assert (901, None) in out and text[905] == "word " * 30_000


def test_repeated_sentences_go_whatever_follows_their_full_stop(spark):
    a, b, c = (words(random.Random(i), 30) for i in range(3))
    rows = [(1, f"{a}. {b}."), (2, f'{a}.%%% {c}.") {b}!')]
    out = {r.doc_id: r.text for r in passages.remove_repeats(table(spark, rows)).collect()}
    assert out == {1: rows[0][1], 2: f' {c}.")'}


def test_stages_leave_other_columns_alone(spark):
    docs = table(spark, [(i, words(random.Random(i), 60)) for i in range(40)])
    extra = {"source": "a", "lang": "b", "removed": "c", "topic": "d", "tokens": "e", "sampled": "f", "probability": "g", "a.b": "h"}
    docs = docs.withColumns({c: F.lit(v) for c, v in extra.items()})
    for stage in (corpus_pipeline.drop_repeats, corpus_pipeline.mix_sources):
        rows = stage(spark, docs, "").collect()
        assert rows and {tuple(r[2:]) for r in rows} == {(*[7] * (len(docs.columns) - 2 - len(extra)), *extra.values())}


def test_raked_tokens_meet_their_targets(spark):
    rows = [(s, l, t, 100 + 40 * s + 10 * l * t) for s in range(3) for l in range(2) for t in range(2)]
    cells = spark.createDataFrame(rows, "source int, lang int, topic int, tokens bigint")
    targets = {d: mixing.tempered_shares(cells, d) for d in ("source", "lang", "topic")}
    raked = mixing.rake(cells, targets, keep_share=0.5).toPandas()
    kept = raked["probability"] * raked["tokens"]
    assert raked["probability"].between(0, 1).all() and math.isclose(kept.sum(), 0.5 * raked["tokens"].sum(), rel_tol=0.01)
    for d, shares in targets.items():
        want = {r[d]: r.share for r in shares.collect()}
        got = kept.groupby(raked[d]).sum() / kept.sum()
        assert all(abs(got[k] - v) < 0.01 for k, v in want.items())


def test_mixing_keeps_every_row_and_decides_once(spark):
    rng = random.Random(8)
    rows = [*ODD, *((i, words(rng, 30)) for i in range(100)), (5, "twice"), (5, "twice")]
    docs = table(spark, rows).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "a")).withColumn("lang", F.lit(None).cast("string"))
    out = mixing.mix(docs, mixing.topic_centres(docs)).collect()
    assert len(out) == len(rows) and all(0 <= r.probability <= 1 for r in out)
    assert len({r.sampled for r in out if r.text == "twice"}) == 1


def test_topics_of_long_texts_have_their_own_centre(spark):
    rng = random.Random(10)
    long = lambda: " ".join(f"long{rng.randrange(40)}" for _ in range(4000))
    rows = [(i, long() if i % 4 == 0 else words(rng, 200, 40)) for i in range(80)]
    docs = table(spark, rows)
    centres = mixing.topic_centres(docs)
    found = {(r.doc_id % 4 == 0, r.topic) for r in mixing.with_topics(docs, centres).collect()}
    assert not {t for is_long, t in found if is_long} & {t for is_long, t in found if not is_long}
    profiles = mixing._word_profiles(pa.array([text for i, text in rows if i % 4 == 0]))[0]
    assert (profiles @ centres.T).max(1).min() > 0.9


def test_license_names_and_notices(spark):
    rows = [
        *ODD,
        (1, "The MIT License, or the Apache-License. mit license"),
        (2, "Licensed under the fine Apache License, Version 2.0"),
        (3, "an apache. The license of mit"),
        (3, "an apache. The license of mit"),
    ]
    out = licenses.scan_licenses(table(spark, rows)).collect()
    got = {r.doc_id: r for r in out}
    assert len(out) == len(rows)
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 7, "apache,mit")
    assert got[2].base_labels == "apache" and "apache-2.0" in got[2].labels.split(",")
    assert (got[3].n_base, got[3].first_word, got[3].labels, got[3].n_words) == (0, None, "", 6)
    assert got[905].n_words == 30_000 and got[901].n_words == 0


def test_license_notices_with_one_word_changed(spark):
    rows = {
        "made by us, licensed under the Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "licensed under Apache License, Version 2.0": "apache,apache-2.0",
        "available under the MIT license": "mit",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "licensed under the GNU General Public License version 2": "gpl",
        "you can redistribute it and/or modify it under the terms of the Artistic License": "",
        "all rights": "",
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs.coalesce(1)).collect()}
    assert got == dict(enumerate(rows.values()))


@pytest.mark.parametrize(
    ("fit", "score", "mark"),
    [(toxicity.fit, toxicity.score_toxicity, "you scumbag"), (quality.fit, quality.score_quality, "")],
)
def test_classifiers_tell_new_texts_apart(spark, fit, score, mark):
    """Toxic texts hold an insult; good ones are prose and bad ones repeat a word."""
    rng = random.Random(9)

    def text(label):
        if mark:
            return words(rng, 20) + (f" {mark} " if label else " ") + words(rng, 20)
        return words(rng, 40) if label else "buy " * 40

    train = [(text(i % 2), i % 2) for i in range(300)]
    model = fit([t for t, _ in train], np.array([y for _, y in train]))
    rows = [*ODD, *((i, text(i % 2)) for i in range(100))]
    out = score(table(spark, rows), model).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    right = [(r.score >= 0.5) == r.doc_id % 2 for r in out if r.doc_id is not None and r.doc_id < 100]
    assert np.mean(right) >= 0.95
    one_class = fit(["a b"], np.array([1]))
    assert all(0 <= r.score <= 1 for r in score(table(spark, ODD), one_class).collect())


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(ann.hilbert_numbers(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
