"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from textpulse.llm import simhash
from textpulse.llm.components import connected_components


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: dict, linked) -> dict:
    """Component of each node, by comparing all pairs."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    order = sorted(nodes)
    for i, a in enumerate(order):
        for b in order[:i]:
            if linked(nodes[a], nodes[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one two three", "É Ü straße\x85x a b c d e",
             "a b " * 4000, *(" ".join(rng.choices(["Ab", "cd", "Ef", "gh", "ij"], k=k))
                              for k in range(1, 40))]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_golay_code_covers_every_word_within_three_bits():
    patterns = simhash.error_patterns()
    assert len(set(patterns.tolist())) == 2048
    words = np.random.default_rng(2).integers(0, 1 << 23, 5000)
    codes = words ^ patterns[simhash.syndromes(words)]
    assert not simhash.syndromes(codes).any()
    assert np.bitwise_count(words ^ codes).max() <= 3


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(3)
    patterns = simhash.error_patterns()
    values = rng.integers(0, 1 << 64, 4000, dtype=np.uint64)
    other = values.copy()
    for i in range(len(values)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    a, b = simhash.golay_keys(values, patterns), simhash.golay_keys(other, patterns)
    assert all(set(x) & set(y) for x, y in zip(a.tolist(), b.tolist()))


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", "   ", "short", "Short"]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 200))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, key string")
    got = [(r.doc_id, r.component) for r in simhash.near_duplicates(docs).collect()]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(got) == len(rows) + 1
    assert dict(got) == want
    assert len(set(want.values())) < len(want)


def test_dense_group_is_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = sorted({1 << b | 1 << c for b in range(12) for c in range(12)})
    rows = spark.createDataFrame([(v, v) for v in values], "fingerprint bigint, id bigint")
    links = simhash.fingerprint_links(rows, 4)
    found = connected_components(links).collect()
    assert {r.node for r in found} == set(values)
    assert {r.component for r in found} == {min(values)}


def test_rows_without_a_key_connect_others(spark, monkeypatch):
    prints = {"a": 0b0, "b": 0b1111, "c": 0b11111111, "d": 1 << 40 | 0xFF000000FF000000 >> 1}
    monkeypatch.setattr(simhash, "fingerprints", lambda rows, text, width: rows.withColumn(
        "fingerprint", F.create_map(*(F.lit(v) for pair in prints.items() for v in pair))[
            F.col("text")].cast("bigint")).drop(text))
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (3, "c"), (None, "d")],
                                 "doc_id bigint, text string")
    found = {(r.doc_id, r.component) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (None, 3), (3, 3), (None, None)}


def test_keys_seldom_meet_by_chance():
    values = np.random.default_rng(6).integers(0, 1 << 64, 20_000, dtype=np.uint64)
    keys = [np.unique(row) for row in simhash.golay_keys(values, simhash.error_patterns())]
    shared = np.unique(np.concatenate(keys), return_counts=True)[1]
    assert (shared > 1).mean() < 1e-4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (5, 5)],
                                  "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 90, 90: 90}
