"""The factorisation machine against its definition, and its held-out accuracy."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from textpulse.llm import quality_model as quality


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.1, rng.normal(size=50), rng.normal(size=(50, 4)) / 3)
    ids, x = rng.choice(50, 9, replace=False), rng.random(9)
    z = 0.1 + model.weights[ids] @ x + sum(
        model.vectors[ids[a]] @ model.vectors[ids[b]] * x[a] * x[b]
        for a, b in combinations(range(9), 2))
    assert np.isclose(model.score(ids, x), 1 / (1 + np.exp(-z)))


def corpus(seed: int, n: int = 500):
    """Made-up texts: prose, and junk that repeats words or ends them in symbols."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 7))) for _ in range(60)]
        if i % 4 == 0:
            words = [w for w in words[:12] for _ in range(5)]
        elif i % 4 == 1:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), int(i % 4 > 1), len(words)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id bigint, text string, quality int, n_words int"
    docs = spark.createDataFrame(corpus(2), schema)
    model = quality.fit_quality(docs, docs, metadata=("n_words",))
    odd = [(900, None, 0, None), (901, "", 0, 3), (None, "word " * 20000, 0, -1)]
    unseen = spark.createDataFrame(corpus(3) + odd, schema)
    scored = quality.score_quality(unseen, model, ("n_words",)).collect()
    right = sum((r.score >= 0.5) == bool(r.quality) for r in scored if (r.doc_id or 900) < 900)
    assert right / 500 > 0.97
    assert len(scored) == 503 and all(0 <= r.score <= 1 for r in scored)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    assert quality.fit_quality(docs, labels.limit(0)).score(*quality.encode("a")) == 0.5
    assert quality.fit_quality(docs, labels).score(*quality.encode("a")) > 0.99
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, labels)).collect() == []
