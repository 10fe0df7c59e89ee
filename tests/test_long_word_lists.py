"""Word lists that are too long for a broadcast give the same scores, without a hot task."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.operators import word_join
from textpulse.operators.scoring import (join_side, matched_word_scores, pooled_matched_scores,
                                         text_stats, token_matches, token_occurrences)
from textpulse.plans import inputs, totals


@pytest.fixture
def few_frequent(monkeypatch):
    monkeypatch.setattr(word_join, "FREQUENT_TOKENS", 200)


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_scores_are_those_of_a_broadcast_list(spark, data_dir, few_frequent):
    posts, entries = inputs.posts(spark, data_dir), inputs.lexicon_entries(spark, data_dir)
    posts = posts.unionByName(posts.limit(3).withColumn("text", F.lit(None).cast("string")))
    scores = matched_word_scores(entries)
    short, long_side = join_side(scores), join_side(scores, max_rows=0)
    for score in (lambda side: pooled_matched_scores(posts, "id", "text", side),
                  lambda side: text_stats(posts, "text", side, by=("lang",), per_text=False)):
        assert rows_of(score(long_side)) == rows_of(score(short))
    found = token_occurrences(posts, "id", "text")
    assert rows_of(token_matches(found, entries, max_rows=0)) == rows_of(
        token_matches(found, entries))


def test_totals_with_a_long_list(spark, data_dir, few_frequent, monkeypatch):
    want = rows_of(totals.sentiment_totals(spark, data_dir))
    monkeypatch.setattr(totals, "word_side", lambda side, rows: word_join.word_side(side, rows, 0))
    assert rows_of(totals.sentiment_totals(spark, data_dir)) == want


def test_only_rare_tokens_are_shuffled(spark, data_dir, few_frequent):
    """One word makes up half of all tokens; the shuffled part is spread evenly all the same."""
    texts = inputs.statuses(spark, data_dir).select(F.concat(
        "text", F.lit(" the"), F.repeat(F.lit(" the"), F.size(tokens("text")))).alias("text"))
    found = texts.select(F.explode(tokens("text")).alias("_tok"))
    words = found.distinct().select(F.col("_tok").alias("_word"))
    joined = word_join.join_words(found, word_join.word_side(words, 1, max_rows=0), "left")
    assert joined.where("_word IS NULL").isEmpty()
    assert joined.count() == found.count()
    frequent = {r._frequent for r in word_join.frequent_words(found, words, "_tok", "_word")
                .collect()}
    assert "the" in frequent and len(frequent) == 200
    rare = found.where(~F.col("_tok").isin(*frequent)).repartition(8, "_tok")
    sizes = [r["count"] for r in rare.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * statistics.median(sizes)
    assert sum(sizes) < found.count() / 2


def test_empty_tables(spark):
    found = spark.createDataFrame([], "_tok string")
    words = spark.createDataFrame([("good", 1)], "_word string, _score int")
    side = word_join.word_side(words, 1, max_rows=0)
    assert word_join.join_words(found, side, "left").collect() == []
    one = spark.createDataFrame([("good",), (None,)], "_tok string")
    none = word_join.word_side(words.limit(0), 1, max_rows=0)
    assert word_join.join_words(one, none).collect() == []
    assert word_join.join_words(one, none, "left").count() == 2
