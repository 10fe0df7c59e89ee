"""The corpus pipeline as a whole, and its near-duplicate stage on rows that share an id."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from textpulse.llm.tables import corpus_table


def test_near_copy_takes_no_other_text_of_its_id_along(spark):
    rng = random.Random(1)
    first, second, third = (" ".join(str(rng.random()) for _ in range(300)) for _ in range(3))
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, first),
            (None, first), (None, second)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, first), (2, second), (3, third), (None, first), (None, second)], key=str)


def test_all_stages_take_effect(spark, data_dir):
    documents = {r.doc_id: r.text for r in corpus_table(spark, data_dir, "documents").collect()}
    items = [r.text for r in corpus_table(spark, data_dir, "benchmark").collect()]
    mixed = corpus_pipeline.run(spark, data_dir)
    rows = mixed.collect()
    kept = {r.doc_id: r.text for r in rows}
    assert 0 < len(kept) < len(documents) and kept.keys() <= documents.keys()
    assert len(rows) > len(kept)
    whole = [text for text in kept.values() if text]
    assert len(set(whole)) == len(whole)
    assert any(item in (text or "") for item in items for text in documents.values())
    assert not any(item in text for item in items for text in whole)
    secret = re.compile(r"(?i:password|secret|token|api_?key)[\"']? *[:=] *[\"']?[\w+/.=-]{12,}"
                        r"|AKIA[A-Z0-9]{14,}|[0-9a-f]{16,}")
    assert any(secret.search(text or "") for text in documents.values())
    assert not any(secret.search(text) for text in whole)
    changed = {i for i, text in kept.items() if text != documents[i]}
    assert changed and all("[secret]" in kept[i] for i in changed)
