"""Spelling variants of made-up words against a comparison of all words."""

import random
import re
import zlib
from collections import Counter

from civicflow.llm.spellings import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1 :]


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in around.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(around[word]), counts.get(form.get(word))))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("aabÉßÿ×z") for _ in range(rng.randrange(6, 11))) for _ in range(40)]
    base += ["x" * 3000, "x" * 3001, "x" * 70 + "y"]
    rows = [(None, None), (1, None), (2, ""), (3, "1 2 漢字 -- é"), (None, "nothing nothing")]
    for i in range(300):
        words = []
        for _ in range(rng.randrange(40)):
            word = rng.choice(base)
            at = rng.randrange(len(word))
            words.append(rng.choice([word] * 9 + [word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "É" + word[at + 1 :]]))
        rows.append((i % 250, rng.choice([" ", "1", "漢"]).join(words)))
    rows += [(1000 + i, "chained " * 10 + "chainedx" * (i < 40) + " chainedxy" * (i < 3)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS word", "2 AS n", "3 AS id", "4 AS key")
    got = spelling_variants(docs).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows)
    assert any(r.form and r.form != r.root for r in got)


def test_no_variants_in_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
