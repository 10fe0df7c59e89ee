"""Rule measures against plain counting, and policies applied to stored bits."""

from __future__ import annotations

import random
import re
from collections import Counter

from textpulse.llm import quality_rules as rules


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), len(lines),
            len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text)))


TEXTS = [None, "", " \n \t\n", "one", "a b c a b c", "a b c d a b c", "x\x85y \xa0 z\x1cq",
         "line\n line\nline\nline\r\n\n\n", "Ü # * $ % & | < > \U0001f600", "the end\n" * 9000]


def test_measures_match_plain_counts():
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab A#\n\t", k=rng.randint(1, 300))) for _ in range(200)]
    assert [rules.measure(t) for t in texts] == [plain_measures(t) for t in texts]


def test_ledger_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    texts = [*TEXTS, clean, clean.upper(), clean.replace(" ", " # "), "word " * 80]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, failed int")
    ledger = rules.rule_ledger(docs).cache()
    kept = {p: {r.doc_id for r in ledger.where(rules.passes(p)).collect()} for p in rules.POLICIES}
    assert kept["full"] == {len(TEXTS)}
    assert kept["basic"] == {len(TEXTS), len(TEXTS) + 1, len(TEXTS) + 2}
    assert ledger.count() == len(texts)
    for row in rules.rule_ablation(ledger).collect():
        fewer = {"fewer": tuple(r for r in rules.POLICIES[row.policy] if r != row.rule)}
        assert ledger.where(rules.passes("fewer", fewer)).count() - len(kept[row.policy]) == \
            row.n_only
        assert row.n_failed >= row.n_only
    ledger.unpersist()


def test_empty_table(spark):
    ledger = rules.rule_ledger(spark.createDataFrame([], "doc_id bigint, text string"))
    assert ledger.collect() == []
    assert {r.n_failed for r in rules.rule_ablation(ledger).collect()} == {0}
