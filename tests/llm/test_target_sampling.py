"""Importance resampling against a plain version over the same documents."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

from tests.llm.plain import ascii_words, odd_texts, stored
from textpulse.llm import target_sampling as sampling


def plain_draw(documents, target):
    """Expected rows of the registered job, with ranks by falling score and then by id."""
    hashed = lambda text: [zlib.crc32(w.encode()) % 10000 for w in ascii_words(text)]
    docs = [(i, hashed(text)) for i, text in documents]
    corpus = Counter(b for _, found in docs for b in found)
    wanted = Counter(b for text in target for b in hashed(text))
    gain = lambda b: math.floor(1000 * math.log(
        (wanted[b] + 1) * (corpus.total() + 10000) / ((corpus[b] + 1) * (wanted.total() + 10000))))
    rows = []
    for i, found in docs:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        chance = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, weight + chance, None])
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:len(fit) // 10], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_draw_equals_plain_version(spark, tmp_path):
    documents = list(enumerate(odd_texts(1, 300)))
    target = [None, "", "w1 w2 W3 É", "w1 w1 w4"]
    folder = stored(spark, tmp_path, documents, list(enumerate(target)))
    rows = sampling.documents_like_benchmark(spark, folder)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {kind for _, kind in rows.dtypes} == {"bigint"}
    none_last = lambda row: tuple((value is None, value or 0) for value in row)
    assert sorted(map(tuple, rows.collect()), key=none_last) == sorted(
        plain_draw(documents, target), key=none_last)


def test_runs_of_words_cross_slices(monkeypatch):
    words = [f"w{i % 7}" for i in range(400)]
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    monkeypatch.setattr(sampling, "SLICE", 10)
    n_words, found = sampling.text_buckets(" ".join(words), 3, 500)
    assert n_words == 400
    assert found == Counter(zlib.crc32(run.encode()) % 500 for run in runs)
    assert sampling.text_buckets("x" * 1000, 2, 500)[0] == 1


def test_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text, 1, "a")] * 40 + [(None, text, 2, "b")] * 10
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rank int, key string")
    drawn = sampling.resample(docs, docs.limit(0), percent=50).collect()
    assert len(drawn) == 50
    assert sorted(r.rank for r in drawn if r.rank) == list(range(1, 26))
    assert sampling.resample(docs.limit(0), docs, percent=50).collect() == []


def test_target_words_are_preferred(spark):
    rows = [(i, " ".join([("sea " if i % 2 else "hill ") * 30, f"n{i}"])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = spark.createDataFrame([("sea " * 50,)], "text string")
    drawn = [r.key for r in sampling.resample(docs, target, percent=20).collect() if r.rank]
    assert len(drawn) == 400
    assert sum(i % 2 for i in drawn) > 300
