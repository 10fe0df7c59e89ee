"""Positive-unlabelled toxicity scores on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np

from textpulse.llm import toxicity


def corpus(seed: int, n: int = 600):
    """Made-up texts; a fifth of them hold one of two insults that no clean text has."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 6))) for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["Blockhead!", "numbskulls"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_finds_toxic_texts_among_the_unlabelled(spark):
    rows = corpus(1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    confirmed = docs.where("toxic = 1 AND doc_id % 2 = 0").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, confirmed, prior=0.2)
    unseen = corpus(2)
    right = sum((model.score(text) >= 0.3) == bool(toxic) for _, text, toxic in unseen)
    assert right / len(unseen) > 0.97


def test_risk_is_corrected_by_the_prior():
    rng = np.random.default_rng(3)
    positive = np.ones((200, 1))
    unlabelled = (rng.random((4000, 1)) < 0.3).astype(float)
    weights, bias = toxicity.fit_non_negative(positive, unlabelled, prior=0.3, decay=0.0)
    assert 1 / (1 + np.exp(-bias - weights[0])) > 0.9
    assert 1 / (1 + np.exp(-bias)) < 0.1


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "dim", None), (3, "dim " * 9000, "x")],
        "doc_id bigint, text string, score string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert [r.score for r in scored] == [0.0] * 5
    some = spark.createDataFrame([(3, 1), (3, None), (None, 1)], "doc_id bigint, toxic int")
    assert 0 < toxicity.fit_toxicity(docs, some).score(None) < 1
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
