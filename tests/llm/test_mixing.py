"""Source mixes: copy numbers follow a Poisson distribution and reach the target weights."""

from __future__ import annotations

import math
from collections import Counter

from textpulse.llm import mixing


def test_distribution_function(spark):
    for rate in (0.01, 1.0, 30.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(mixing.F.lit(rate)).alias("s")).first().s
        total = 0.0
        for k, step in enumerate(steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            assert math.isclose(step, total, rel_tol=1e-8, abs_tol=1e-12)
        assert math.isclose(total, 1, abs_tol=1e-9)


def test_mix_reaches_the_target_weights(spark):
    rows = [(i, "word" * 5, "big" if i % 4 else "small") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), ("small", 1.0), ("other", 5.0)],
                                    "source string, weight double")
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, weights)).collect()
    share = Counter(r.source for r in mixed)
    assert abs(share["small"] / len(mixed) - 0.75) < 0.02
    assert abs(len(mixed) / len(rows) - 1) < 0.05
    copies = Counter(Counter(r.doc_id for r in mixed if r.source == "small").values())
    for k in range(1, 7):
        assert abs(copies[k] / 5000 - math.exp(-3) * 3 ** k / math.factorial(k)) < 0.03
    assert {(r.doc_id, r["copy"]) for r in mixed} == {
        (i, c) for i, n in Counter(r.doc_id for r in mixed).items() for c in range(n)}


def test_odd_rows(spark):
    rows = [(1, None, None, 9), (2, "", "a", 9), (2, "", "a", 9), (None, "text" * 5000, "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copy int")
    rates = mixing.source_rates(docs, epochs=50.0)
    assert {r.source: r.rate for r in rates.collect()} == {None: 0.0, "a": 0.0, "b": 50.0}
    mixed = mixing.mix_sources(docs, rates)
    assert mixed.columns == docs.columns
    assert {r.source for r in mixed.collect()} == {"b"}
    every = mixing.mix_sources(docs, rates.withColumn("rate", mixing.F.lit(40.0))).collect()
    assert {r.source for r in every} == {None, "a", "b"}
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).collect() == []
