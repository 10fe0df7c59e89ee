"""Personal data against plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from textpulse.llm import pii


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    checks = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+",
         lambda m: 12 <= size(m) <= 19 and pii.luhn(re.sub("[^0-9]", "", m[0]))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= size(m) <= 15))
    return sorted((m.start(), kind, m.end()) for kind, (pattern, check) in enumerate(checks)
                  for m in re.finditer(pattern, text) if check(m))


def test_luhn():
    assert pii.luhn("4539578763621486") and not pii.luhn("4539578763621487")


def test_patterns_match_plain_search():
    rng = random.Random(1)
    bits = ["a.b", "@", "x-1.com", ".", "+", "1", "255", "10.0.0.1", "4539 5787-6362 1486", " ",
            "(743) ", "555-3824", "é", "-", "\n", "٣", "00000000000"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def exact_marginals(field: pii.RandomField, graph: pii.Graph) -> np.ndarray:
    """Label probabilities by adding up all labellings."""
    size = len(pii.LABELS)
    found = np.zeros((len(graph.places), size))
    for labelling in np.ndindex(*[size] * len(graph.places)):
        score = 0.0
        for node, label in enumerate(labelling):
            bits = [graph.shapes[node] >> i & 1 for i in range(pii.SHAPE_BITS)] + [1]
            score += np.array(bits) @ field.shapes[:, label]
            score += pii.CLAMP * (label == graph.labels[node] != 0)
        for kind, a, b in graph.links:
            pairs = field.chain if kind == pii.CHAIN else field.skip
            score += pairs[labelling[a], labelling[b]]
        for node, label in enumerate(labelling):
            found[node, label] += np.exp(score)
    return found / found.sum(axis=1, keepdims=True)


def test_messages_are_exact_without_loops():
    rng = np.random.default_rng(2)
    chain, skip = (m + m.T for m in rng.normal(size=(2, 5, 5)) / 4)
    field = pii.RandomField(rng.normal(size=(pii.SHAPE_BITS + 1, 5)) / 2, chain, skip)
    graph = pii.Graph([(0, 1)] * 4, [3, 5, 130, 0], [0, 4, 0, 0],
                      [(pii.CHAIN, 0, 1), (pii.SKIP, 1, 2), (pii.SKIP, 2, 3)])
    assert np.allclose(field.marginals(graph), exact_marginals(field, graph), atol=5e-3)


def test_all_repeats_of_a_number_get_its_label():
    shapes = np.zeros((pii.SHAPE_BITS + 1, 5))
    shapes[-1, 0] = 2
    field = pii.RandomField(shapes, np.zeros((5, 5)), 5 * np.eye(5))
    text = "call +1 (743) 555-3824" + " or then 743-555-3824" * 50
    base, added = field.spans(text)
    assert [kind for _, kind, _ in base] == [3]
    assert [text[a:b] for a, kind, b in added if kind == 3] == ["743-555-3824"] * 50


def test_repeats_of_a_known_number_are_found(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = []
    for i in range(300):
        phone = number()
        texts.append(f"call +1 {phone} or mail a{i}@mail.example.com" if i % 3 else
                     f"version 4.{i % 9} of part {rng.randint(100, 999)}, ordered in 2019")
        if i % 30 == 1:
            texts[-1] += f", later again {phone.replace('(', '').replace(') ', '-')} at night"
    odd = [None, "", "1 " * 20000, "a@" * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + odd)] + [(0, None, 0)],
                                 "doc_id bigint, text string, spans int")
    field = pii.fit_field(docs)
    rows = pii.personal_spans(docs, field).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        base = [(s.start, pii.KINDS.index(s.kind), s.end) for s in row.spans if not s.added]
        assert base == plain_spans(row.text or "")
        added = [row.text[s.start:s.end] for s in row.spans if s.added]
        assert len(added) == ("again" in (row.text or ""))
    assert pii.personal_spans(docs.limit(0), pii.fit_field(docs.limit(0))).collect() == []
