"""The audit of sources against plain counting."""

from __future__ import annotations

import collections
import re

import pytest

from civicdesk.llm import divergence
from tests.llm.rows import documents, lower, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def shares(counts, kept):
    total = sum(counts[term] for term in kept) + 5 * len(kept)
    return {term: 1 + 1_000_000_000 * (counts[term] + 5) // total for term in kept}


def expected(rows, least, ranks):
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, *group in rows:
        lang, source = (name or "" for name in group)
        terms = TERM.findall(lower(text))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    found = []
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= least]
        sources = [source for name, source in counts if name == lang]
        share = {source: shares(counts[lang, source], kept) for source in sources}
        whole = shares(sum((counts[lang, source] for source in sources), collections.Counter()), kept)
        for source, own in share.items():
            pairs = [(-sum(abs(own[t] - share[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:ranks]):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize(("least", "ranks", "block"), [(3, 7, 2_000_000), (3, 7, 100), (2, 1000, 2_000_000), (10_000, 5, 2_000_000)])
def test_ranks_match_plain_counting(spark, monkeypatch, least, ranks, block):
    monkeypatch.setattr(divergence, "BLOCK_SHARES", block)
    texts = {i: prose(i, 30) + " Éa ÉA b2c ties tie" + " x" * (i % 3) for i in range(90)} | {90: None, 91: "", 92: "7 !", 93: "the"}
    langs = {i: ["a", "b", None][i % 3 % (1 + i % 2 * 2)] for i in texts}
    sources = {i: ["s", "t", None, "ü", "u"][i * i % 7 % 5] for i in texts} | {92: "without terms"}
    frame = documents(spark, texts, langs, sources)
    found = [tuple(row) for row in divergence.audit_sources(frame, least, ranks).collect()]
    assert sorted(found) == expected([(texts[i], langs[i], sources[i]) for i in texts], least, ranks)


def test_shares_are_exact_beyond_64_bits(spark):
    import numpy as np

    n, total = 3 * 10**12 + 1, 7 * 10**14 + 3
    exact = 1 + 10**9 * (n + 5) // (total + 5 * 11)
    assert divergence._shares(np.array([n]), np.array([total + 55])).tolist() == [exact]
    row = spark.createDataFrame([(n, total, 11)], "n long, total long, terms long")
    assert row.select(divergence._share("n", "total", "terms")).first()[0] == exact


def test_no_documents_give_no_rows(spark):
    assert divergence.audit_sources(documents(spark, {})).count() == 0
