"""Whole-table corpus jobs against plain versions over the same stored documents."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.plain import odd_texts, stored
from tests.llm.test_quality_rules import plain_measures
from textpulse.llm import quality_rules, repeats, simhash


@pytest.fixture(scope="module")
def documents():
    """Odd texts, and longer ones that share passages or differ in a few words."""
    rng = random.Random(9)
    prose = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(n))
    passage, base = prose(40), prose(400)
    near = [re.sub(r"\b[ab]7\d*\b", "x", base), base + " end", base]
    return list(enumerate([*odd_texts(8, 20), base, *near, *(
        f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(4)), f"{passage}\n{passage}"]))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    return stored(spark, tmp_path_factory.mktemp("corpus"), documents, [(0, "")])


def test_quality_rules(spark, documents, folder):
    rows = {r.doc_id: r for r in quality_rules.document_quality_rules(spark, folder).collect()}
    assert len(rows) == len(documents)
    for i, text in documents:
        measures = plain_measures(text)[:5]
        n_words, repeated = measures[0], measures[4]
        assert tuple(rows[i])[1:6] == measures
        assert rows[i].base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (rows[i].base_failed and rows[i].kept)


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, documents, folder):
    prints = {i: plain_fingerprint(text) for i, text in documents}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                component[a] = component[b] = min(component[a], component[b])
    rows = simhash.document_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_repeated_passages(spark, documents, folder):
    seen, want = set(), {}
    for i, text in documents:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   hashlib.sha256(kept).hexdigest())
    rows = repeats.document_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want
    assert sum(removed > 0 for _, removed, *_ in want.values()) > 5
