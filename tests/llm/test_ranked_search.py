"""Ranked search against scoring every document."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from tests.llm.plain import ascii_words, odd_texts, stored
from textpulse.llm import ranked_search as search


def plain_search(documents, items, count=10):
    docs = [(i, Counter(ascii_words(text))) for i, text in documents]
    n = sum(1 for _, found in docs if found)
    total = sum(found.total() for _, found in docs)
    holding = Counter(term for _, found in docs for term in found)
    rows = []
    for item, text in items:
        scores = []
        for i, found in docs:
            size = 10 + 90 * found.total() * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                * (10 ** 9 * found[t] // (1000 * found[t] + 8 * size))
                for t in set(ascii_words(text)) if found[t]), i))
        best = sorted(s for s in scores if s[0] < 0)[:count]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


def test_search_equals_scoring_everything(spark, tmp_path, monkeypatch):
    documents = list(enumerate(odd_texts(3, 400)))
    items = list(enumerate([None, "", "nowhere", "W1 w2", "É K", *odd_texts(4, 12)]))
    folder = stored(spark, tmp_path, documents, items)
    for characters, postings in ((1 << 20, 1 << 20), (2000, 50)):
        monkeypatch.setattr(search, "BLOCK_CHARACTERS", characters)
        monkeypatch.setattr(search, "INDEX_POSTINGS", postings)
        found = search.benchmark_search(spark, folder)
        assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"),
                                ("score", "bigint")]
        assert sorted(map(tuple, found.collect())) == plain_search(documents, items)


def test_bounds_are_the_highest_impacts():
    rng = np.random.default_rng(2)
    held = rng.random((5, 70)) < 0.4
    term, document = np.nonzero(held)
    impact = rng.integers(1, 50, len(term))
    index = search.ImpactIndex(document, term, impact, 5)
    dense = np.zeros(held.shape, int)
    dense[term, document] = impact
    size = index.size
    for low in range(0, size, 3):
        for high in range(low, size + 1, 5):
            places = [np.searchsorted(index.place, np.arange(5) * size + at)[None]
                      for at in (low, high)]
            assert index.bounds(*places)[0][0] == dense[:, low:high].max(1, initial=0).sum()


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (1, "a b", 1), (1, "a b", 1), (2, None, 1), (3, "c " * 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    items = spark.createDataFrame([("x", "a"), ("x", "a"), (None, "c")],
                                  "item_id string, text string")
    found = search.ranked_search(docs, items).collect()
    assert sorted((r.search_key or "", r["rank"], r.key or 0) for r in found) == [
        ("", 1, 3), ("x", 1, 1), ("x", 1, 1), ("x", 2, 1), ("x", 2, 1), ("x", 3, 0), ("x", 3, 0)]
    assert search.ranked_search(docs.limit(0), items).collect() == []
    assert search.ranked_search(docs, items.limit(0)).collect() == []
