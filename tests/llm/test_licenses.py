"""Licence rules: fixed phrases against plain counting, and which detections stay."""

from __future__ import annotations

import re

from tests.llm.plain import ascii_words, odd_texts, stored
from textpulse.llm import licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_base(text: str | None):
    words = ascii_words(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_fixed_phrases_equal_plain_counting(spark, tmp_path):
    notices = ["CC-BY", "cc by cc by", "General\nPublic  LICENSE", "All rights reserved.",
               "all, rights; reserved all rights reserved", "call rights reserved", "cc bye",
               "Kall rights reserved", "general public licenseé"]
    texts = [f"{before or ''} {notice} {before or ''}" for notice in notices
             for before in odd_texts(6, 4)]
    documents = list(enumerate([*odd_texts(5, 30), *notices, *texts, " ".join(notices * 3000)]))
    found = licenses.document_licenses(spark, stored(spark, tmp_path, documents, [(0, "")]))
    assert found.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word",
                             "base_labels", "labels", "score"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(documents) == found.count()
    for i, text in documents:
        assert tuple(rows[i])[1:6] == plain_base(text)
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[(d.label, d.start, d.end) for d in r.found if d.kept]
            for r in licenses.license_detections(docs).orderBy("key").collect()]


def test_the_widest_and_surest_detection_stays(spark):
    found = labels_of(spark, [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: GPL-3.0",
        "the MIT License and, apart from it, the GNU Lesser General Public License v2.1",
        "Released under CC BY-NC-SA 4.0",
        "mit der License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"])
    assert found == [[("apache-2.0", 0, 8)], [("gpl-3.0", 0, 6)],
                     [("mit", 1, 3), ("lgpl-2.1", 8, 15)],
                     [("cc-by-nc-sa-4.0", 0, 8)], [], [("mit", 0, 13)]]


def test_every_rule_finds_its_own_plainest_text(spark):
    """Dropping all optional parts and taking first choices gives a text that the rule matches."""
    rules = licenses.signature_rules()
    assert len(rules) > 200
    for rule in rules:
        core = rule["pattern"].removeprefix("(?<![^ ])").removesuffix("(?= )")
        while "(?:" in core:
            core = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\??)",
                          lambda m: "" if m[2] else m[1], core)
        around = f" {re.sub(r'\[(.)[^]]*\]', r'\1', core).replace('?', '')} "
        assert re.search(rule["pattern"], around), rule
        assert rule["literal"] in around and f"\n{rule['keyword']}" in around


def test_odd_rows(spark):
    rows = [(1, "MIT license", "x"), (1, "MIT license", "x"), (1, "isc license", "x"),
            (None, None, "x"), (None, "mit license", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label string")
    found = licenses.license_detections(docs).collect()
    assert sorted((r.key or 0, r.copies, r.n_words, [d.label for d in r.found])
                  for r in found) == [(0, 1, 0, []), (0, 1, 2, ["mit"]), (1, 1, 2, ["isc"]),
                                      (1, 2, 2, ["mit"])]
    assert licenses.license_detections(docs.limit(0)).collect() == []
