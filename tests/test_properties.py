"""Properties of scoring over generated texts."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textpulse.functions.text import tokens
from textpulse.operators import scoring
from textpulse.operators.scoring import (attach_row_scores, join_side, matched_word_scores,
                                         pooled_matched_scores, unique_word_scores)
from textpulse.sources import lexicon

# Made-up words and scores for the generated texts; each word is listed once.
WORDS = {"good": 3, "bad": -2, "meh": 0, "calm": 1, "awful": -4, "x1": 2}
PIECES = list(WORDS) + ["Good", "BAD", "other", "can't", "café", "é", "_", "a_b", "123", "!!",
                        ",", " ", "\t", "\n", "#bad", "@good"]

texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12)
                           .map(" ".join)), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts)
def test_modes_agree_when_ids_and_words_are_unique(spark, texts):
    lines = spark.createDataFrame(
        [(i + 1, f"{w}\t{s}") for i, (w, s) in enumerate(WORDS.items())],
        "line_no int, line string")
    entries = lexicon.lexicon_load(lines)
    matched = join_side(matched_word_scores(entries))
    unique = join_side(unique_word_scores(lexicon.lexicon_unique(entries)))
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                                 "id string, text string")

    by_all = {r.id: r for r in attach_row_scores(rows, "text", unique).collect()}
    by_matched = {r.id: r.sentiment
                  for r in pooled_matched_scores(rows, "id", "text", matched).collect()}
    got_tokens = {r.id: r.t for r in rows.select("id", tokens("text").alias("t")).collect()}

    for i, text in enumerate(texts):
        key = str(i)
        want_tokens = None if text is None else re.findall(r"[a-z0-9_]+", text.lower())
        assert got_tokens[key] == want_tokens
        scores = [WORDS[t] for t in (want_tokens or []) if t in WORDS]
        row = by_all[key]
        assert row.sentiment == sum(scores)
        assert row.passion == sum(abs(s) for s in scores) >= abs(row.sentiment)
        if scores:
            assert by_matched[key] == row.sentiment
        else:
            assert key not in by_matched


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_repeated_rows_match_their_counts(spark, monkeypatch, block):
    monkeypatch.setattr(scoring, "COPIES_PER_BLOCK", block)
    rows = spark.createDataFrame([("a", 1), ("b", 3), ("c", 7)], "name string, copies bigint")
    names = [r.name for r in scoring.repeated(rows, "copies").collect()]
    assert sorted(names) == sorted("a" + "b" * 3 + "c" * 7)
