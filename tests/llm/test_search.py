"""Reversed search against scores worked out one by one."""

from __future__ import annotations

import collections
import math
import re

import pytest

from civicdesk.llm import search
from tests.llm.rows import documents, lower, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(texts, items, depth):
    counts = {i: collections.Counter(TERM.findall(lower(text))) for i, text in texts.items()}
    lengths = {i: terms.total() for i, terms in counts.items()}
    documents, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holding, found = collections.Counter(term for terms in counts.values() for term in terms), []
    for item, text in items:
        scores = collections.Counter()
        for term in TERM.findall(lower(text)):
            worth = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
            for i, terms in counts.items():
                if terms[term]:
                    penalty = 25 + 75 * lengths[i] * documents // total
                    scores[i] += worth * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * penalty))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:depth]
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("postings", "scores"), [(2_000_000, 4_000_000), (40, 4_000_000), (2_000_000, 30)])
def test_best_documents_match_plain_scores(spark, monkeypatch, postings, scores):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "BLOCK_SCORES", scores)
    texts = odd_texts() | {100 + i: prose(i % 40, 25) for i in range(80)} | {300: "word one ONE one2"}
    items = [(1, "the one"), (2, None), (3, " . "), (None, prose(7, 12)), (5, prose(3, 9) + " the the of"), (6, "nowhere"), (7, "one")]
    frame = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = [tuple(row) for row in search.search_corpus(documents(spark, texts), frame, depth=4).collect()]
    assert sorted(found, key=str) == expected(texts, items, 4)


def test_empty_tables_find_nothing(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search_corpus(documents(spark, {}), items).count() == 0
    assert search.search_corpus(documents(spark, odd_texts()), items.where("false")).count() == 0
