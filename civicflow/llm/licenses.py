"""License notices found by diagonal voting.

Pairs of neighbouring words of all documents are matched with the places of
the same pairs in short license notices. A match votes for a diagonal, the
distance between its place in the document and in the notice. Around each
diagonal with a vote, the notice's words are then looked up in order, and their
share decides. So a changed, added or missing word costs one word at most,
wherever it stands.

The notices are a small fixed table that every task knows, so nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.schemas import extended
from civicflow.llm.words import ALPHANUMERIC, blocks, grams, hashed_words
from civicflow.sources.tables import read_table

# Names that count wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common license notices, which may be quoted with small changes.
# Words marked with * tell a license from others and must be there.
NOTICES = {
    "licensed under the apache* license version 2* 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "licensed under the gnu general public license version 3*": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu* general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the general* public license": "gpl",
    "gnu lesser* general public license": "lgpl",
    "released under the mit* license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla* public license v 2* 0": "mpl-2.0",
    "licensed under cc by nc* 4* 0": "cc-by-nc-4.0",
    "licensed under cc by sa* 4* 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution* 4* 0 international license": "cc-by-4.0",
    "all rights reserved": "all-rights-reserved",
}

NOTICE_SHARE = 0.8  # of a notice's words that must be found in order
_DRIFT = 3  # words that may be added in one place
_MARKED = 1 << 10  # what a marked word weighs, more than all words of a notice


def _hashed(text: str) -> np.ndarray:
    return hashed_words(pa.array([text]), ALPHANUMERIC)[0]


def _phrase_places(words: np.ndarray, text_of: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where all words of a phrase stand in a row within one text."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase):
        at = at[words[at + i] == word]
    return at[text_of[at] == text_of[at + len(phrase) - 1]]


def _notice_shares(words: np.ndarray, first: np.ndarray, diagonals: np.ndarray, texts: np.ndarray, notice: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """The share of a notice's words found in order around each diagonal; 0
    where a marked word is missing."""
    weights = np.where(marked, _MARKED + 1, 1)
    # Words may be added in one place for every five pairs of words.
    room = _DRIFT * max(1, (len(notice) - 1) // 5)
    most = np.zeros((len(diagonals), len(notice) + 1), np.int64)  # by how much of the notice is used up
    for step in range(-room, len(notice) + room):
        at = diagonals + step
        inside = (at >= first[texts]) & (at < first[texts + 1])
        same = (words[np.where(inside, at, 0)][:, None] == notice) & inside[:, None]
        most[:, 1:] = np.maximum.accumulate(np.maximum(most[:, 1:], most[:, :-1] + same * weights), axis=1)
    return np.where(most[:, -1] // _MARKED == marked.sum(), most[:, -1] % _MARKED / len(notice), 0.0)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """License labels of every document, with the places of plain names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of names in
    ``PHRASES``), ``first_word`` and ``last_word`` (where the first and the last
    of them begin), ``base_labels``, ``labels`` (with those of ``NOTICES``) and
    ``score`` (the largest share of a notice found; 0 without any label). A
    text without words, null or not, has no labels.
    """
    phrases = [(_hashed(t), label) for t, label in PHRASES.items()]
    notices = [(_hashed(t), np.array([w.endswith("*") for w in t.split()]), label) for t, label in NOTICES.items()]
    known = np.unique(np.concatenate([grams(notice, 2) for notice, _, _ in notices]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, first = hashed_words(block.column("text"), ALPHANUMERIC)
            n = block.num_rows
            text_of = np.repeat(np.arange(n), np.diff(first))
            names, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            count, start, last, score = np.zeros(n, np.int64), np.full(n, len(words)), np.full(n, -1), np.zeros(n)
            for phrase, label in phrases:
                at = _phrase_places(words, text_of, phrase)
                texts = text_of[at]
                np.add.at(count, texts, 1)
                np.minimum.at(start, texts, at - first[texts])
                np.maximum.at(last, texts, at - first[texts])
                score[texts] = 1
                for i in np.unique(texts):
                    names[i].add(label)
                    labels[i].add(label)

            pairs = grams(words, 2)
            votes = np.flatnonzero(known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs)
            votes = votes[text_of[votes] == text_of[votes + 1]]
            for notice, marked, label in notices:
                voted = [votes[pairs[votes] == pair] for pair in grams(notice, 2)]
                texts = text_of[np.concatenate(voted)]
                diagonals = np.concatenate([at - place for place, at in enumerate(voted)])
                texts, diagonals = np.unique([texts, diagonals], axis=1)
                shares = _notice_shares(words, first, diagonals, texts, notice, marked) if len(texts) else np.zeros(0)
                texts, shares = texts[shares >= NOTICE_SHARE], shares[shares >= NOTICE_SHARE]
                np.maximum.at(score, texts, shares)
                for i in np.unique(texts):
                    labels[i].add(label)

            joined = lambda found: pa.array([",".join(sorted(x)) for x in found], pa.string())
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(count),
                    pa.array(start, pa.int64(), mask=none),
                    pa.array(last, pa.int64(), mask=none),
                    joined(names),
                    joined(labels),
                    pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    columns = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint", "base_labels": "string", "labels": "string", "score": "double"}
    return docs.mapInArrow(scan, extended(docs.drop("text"), **columns))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
