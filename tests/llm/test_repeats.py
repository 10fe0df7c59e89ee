"""Removal of repeated 100-byte strings, against a set of all strings seen so far."""

from __future__ import annotations

import random

import numpy as np
import pytest

from textpulse.llm import repeats


def plain_removal(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, bytes]]:
    seen, result = set(), {}
    for key, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[key] = (len(data), sum(gone), spans,
                       bytes(b for b, g in zip(data, gone) if not g))
    return result


def passages(seed: int, n: int = 90) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    text = lambda size: " ".join(word() for _ in range(size))
    shared = [text(rng.randint(10, 120)) for _ in range(8)]
    rows: list[tuple[int, str | None]] = [(-5, None), (-4, ""), (-3, "x" * 99), (-2, "x" * 101),
                                          (-1, "ab" * 400), (0, "x" * 100 + "ab" * 60)]
    for i in range(1, n):
        parts = [text(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(part)), 2))
            parts += [part[a:b] if rng.random() < 0.7 else part, text(rng.randint(0, 10))]
        rows.append((i, rng.choice([" ", ""]).join(parts)))
    return rows


@pytest.mark.parametrize("seed,most_sorted", [(1, repeats.SORTED_TOGETHER), (2, 4), (3, 1)])
def test_removes_exactly_what_was_seen_before(spark, seed, most_sorted):
    rows = passages(seed)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, doc int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.without_repeats(docs.repartition(5),
                                              most_sorted=most_sorted).collect()}
    assert found == plain_removal(rows)


def test_first_of_lines_repeated_back_to_back_stays(spark):
    rng = random.Random(5)
    line = lambda size: "".join(rng.choices("abcdef ", k=size))
    rows = [(i, line(rng.randint(0, 200)) + line(rng.randint(30, 140)) * rng.randint(2, 6)
             + line(rng.randint(0, 200))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.without_repeats(docs).collect()}
    assert found == plain_removal(rows)


def test_pieces_of_long_texts_cover_every_window_once(monkeypatch):
    data = "".join(random.Random(4).choices("ab cd", k=5000)).encode()
    whole = {c for _, c, _ in zip(*repeats.segments(data))}
    monkeypatch.setattr(repeats, "PIECE", 700)
    _, contents, places = repeats.segments(data)
    start, _, count = repeats.unpack(places)
    assert start[0] == 0 and (start[1:] == (start + count)[:-1]).all()
    assert start[-1] + count[-1] == len(data) - 99
    assert len(whole & set(contents)) > 0.9 * len(whole)


def test_suffixes_are_sorted():
    rng = random.Random(2)
    data = "".join(rng.choices("ab", k=3000)).encode()
    starts = np.array(rng.sample(range(2800), 700))
    limits = np.array([rng.randint(1, 150) for _ in starts])
    order = repeats.SuffixOrder(data, starts, limits).sort()
    parts = [data[a:a + n] for a, n in zip(starts.tolist(), limits.tolist())]
    assert [parts[i] for i in order] == sorted(parts)


def test_rows_that_share_a_key_are_searched(spark):
    text = "".join(random.Random(3).choices("abcdef", k=300))
    rows = [(None, text), (1, text), (1, text), (2, text), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [(r.doc_id, r.n_removed) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found, key=str) == [(1, 0), (1, 300), (2, 300), (3, 300), (None, 0)]
    assert repeats.without_repeats(docs.limit(0)).collect() == []


def test_a_load_that_came_twice_leaves_one_copy(spark):
    rows = passages(6)
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string").repartition(5)
    found = repeats.without_repeats(docs).collect()
    once = plain_removal(rows)
    for key, text in rows:
        size = len((text or "").encode())
        kept = sorted((bytes(r.kept) for r in found if r.doc_id == key), key=len)
        assert len(kept) == 2 and kept[1] == once[key][3]
        assert size < 100 or kept[0] == plain_removal([(0, text), (1, text)])[1][3]
