"""What marks toxic documents off from ordinary ones. All texts are made up."""

import random

import numpy as np

from civicflow.llm import toxicity
from civicflow.llm.labelled import training_sample


def test_beginnings_of_toxic_words_count_and_copied_passages_do_not():
    rng = random.Random(2)
    parts = ["ré", "eux", "çai", "elle", "oup", "an", "ment", "que", "tion", "la", "pa", "vi"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 4)))
    ordinary = lambda: [w for w in (word() for _ in range(60)) if not w.startswith("réeux")]
    passage = "several unusual sentences copied everywhere".split()
    texts, labels = [], []
    for i in range(300):
        words, label = ordinary(), int(i % 5 == 0)
        if label:
            words = passage + words
            for _ in range(5):
                words.insert(5 + rng.randrange(50), "réeux" + rng.choice(parts))
        texts.append(toxicity._plain(np.frombuffer(" ".join(words).encode(), np.uint8)))
        labels.append(label)
    held = [np.stack(toxicity._beginnings(t)[:2]) for t in texts]
    pieces = toxicity._toxic_beginnings(texts, np.array(labels), held)
    assert pieces and all(p.startswith(" réeux".encode()) for p in pieces)
    assert sum(pieces.values()) >= 300


def test_training_texts_stay_off_the_driver(spark, monkeypatch):
    text = "concat_ws(' ', 'plain words', id % 7, if(id % 3 = 0, 'xqzzy vrrkt', 'of the day'), id % 11)"
    docs = spark.range(300).selectExpr("id AS doc_id", f"{text} AS text")
    labels = spark.range(300).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    want = toxicity.fit(*training_sample(docs, labels, "toxic", 3, 1, toxicity.MAX_TRAINING_ROWS, toxicity.MAX_TRAINING_CHARS))
    monkeypatch.delattr(type(docs), "toPandas")
    for sample, model in ((labels, want), (labels.limit(0), toxicity.fit([], np.zeros(0)))):
        got = toxicity.toxicity_model(docs, sample)
        assert (got.toxic, got.ordinary, got.weights.tolist()) == (model.toxic, model.ordinary, model.weights.tolist())
