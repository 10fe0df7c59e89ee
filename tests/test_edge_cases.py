"""Edge cases of scoring, place parsing, word-list loading and JSON ingest on small rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from textpulse.functions.text import city_state
from textpulse.operators.scoring import (attach_row_scores, join_side, matched_word_scores,
                                         pooled_matched_scores, unique_word_scores)
from textpulse.sources import keyed, lexicon, raw_posts

# A made-up word list for the tests: real and invented words, a zero score, entries that can
# never match a token, and one word listed twice.
LINES = ["good\t3", "bad\t-2", "best\t4", "no\t-1", "die\t-3", "idiot\t-4", "stupid\t-2",
         "rewh\t2", "orre\t-2", "meh\t0", "not good\t-3", "GREAT\t3", "olé\t2", "rewh\t1"]


@pytest.fixture(scope="module")
def words(spark):
    lines = spark.createDataFrame(list(enumerate(LINES, start=1)), "line_no int, line string")
    entries = lexicon.lexicon_load(lines)
    return (join_side(matched_word_scores(entries)),
            join_side(unique_word_scores(lexicon.lexicon_unique(entries))))


# text, matched score (None: no row), all-mode score, passion
SCORING = [
    ("Good, GOOD! bad", 4, 4, 8),
    ("good stupid no", 0, 0, 6),
    ("meh", 0, 0, 0),
    ("nothing here", None, 0, 0),
    ("not good", 3, 3, 3),
    ("GREAT olé", None, 0, 0),
    ("rewh", 3, 1, 1),
    ("#best @no_one", 4, 4, 4),
    ("!!!", None, 0, 0),
    ("", None, 0, 0),
    (None, None, 0, 0),
]


def test_scoring_table(spark, words):
    matched, unique = words
    rows = spark.createDataFrame([(str(i), t) for i, (t, *_) in enumerate(SCORING)],
                                 "id string, text string")
    got_matched = {r.id: r.sentiment
                   for r in pooled_matched_scores(rows, "id", "text", matched).collect()}
    got_all = {r.id: (r.sentiment, r.passion)
               for r in attach_row_scores(rows, "text", unique).collect()}
    for i, (_, want_matched, want_all, want_passion) in enumerate(SCORING):
        assert got_matched.get(str(i)) == want_matched, SCORING[i]
        assert got_all[str(i)] == (want_all, want_passion), SCORING[i]


def test_duplicate_ids_pool_only_in_matched_mode(spark, words):
    matched, unique = words
    rows = spark.createDataFrame([("7", "good"), ("7", "bad")], "id string, text string")
    assert sorted(r.sentiment for r in
                  pooled_matched_scores(rows, "id", "text", matched).collect()) == [1, 1]
    assert sorted(r.sentiment for r in
                  attach_row_scores(rows, "text", unique).collect()) == [-2, 3]


CITY_CASES = [
    ("city", "Austin, TX", "Austin", "TX"),
    ("city", "Austin ,TX", "Austin", "TX"),
    ("city", "Austin, TX,", "Austin", "TX"),
    ("city", "Austin,", "", ""),
    ("city", "Austin, TX, USA", "", ""),
    ("city", "austin, TX", "", ""),
    ("admin", "Austin, TX", "", ""),
    ("city", None, "", ""),
]


def test_city_state(spark):
    df = spark.createDataFrame([(t, "Austin", f) for t, f, *_ in CITY_CASES],
                               "t string, n string, f string")
    city, state = city_state(F.col("t"), F.col("n"), F.col("f"))
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [(c, s) for *_, c, s in CITY_CASES]


def test_lexicon_bad_lines(spark):
    # Made-up lines: valid, a third column, no tab, decimal, leading space, empty parts, sign.
    lines = ["ok\t1", "extra\t2\tthird", "nospace 3", "dec\t3.0", "sp\t 2", "\t1", "empty\t",
             "big\t-7", "plus\t+2", "huge\t99999999999"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string")
    valid = {r.word: r.score for r in lexicon.lexicon_load(df).collect()}
    assert valid == {"ok": 1, "extra": 2, "big": -7, "plus": 2}
    rejected = {r.line_no for r in lexicon.lexicon_rejects(df).collect()}
    assert rejected == {3, 4, 5, 6, 7, 10}


def raw_line(drop: str | None = None, **override):
    # A made-up streaming-API status for the tests.
    post = {"id_str": "1", "text": "hi", "retweeted": False, "retweet_count": 1,
            "user": {"followers_count": 5, "lang": "fr"},
            "place": {"country_code": "FR", "place_type": "city", "full_name": "Paris, PA",
                      "name": "Paris"},
            "entities": {"hashtags": [{"text": "b"}, {"text": 7}, {"text": ""}, {"text": "B"},
                                      {"text": "b"}]},
            "created_at": "Mon Mar 04 10:15:22 +0000 2024"}
    post.update(override)
    post.pop(drop, None)
    return json.dumps(post)


def test_raw_post_reasons(spark):
    lines = [
        raw_line(),
        raw_line(id_str=1),
        raw_line(retweet_count="1"),
        raw_line(retweeted="false"),
        raw_line(place=None),
        raw_line(drop="entities"),
        "[1, 2]",
        '{"id_str": "1", "id_str": "2"}',
        '{"delete": {"status": {"id": 1}}}',
        raw_line()[:-5],
    ]
    df = spark.createDataFrame([(None, line) for line in lines],
                               "received_at timestamp, json string")
    reasons = [r.reason for r in raw_posts.classify_raw_posts(df).collect()]
    assert reasons == [None, "wrong_type", "wrong_type", "wrong_type", "missing_field", None,
                       "not_object", "malformed", "notice", "malformed"]
    posts = raw_posts.posts_from_json(df).collect()
    assert [p.hashtags for p in posts] == [["B", "b"], []]
    assert posts[0].city == "Paris" and posts[0].state_code == "PA"
    assert str(posts[0].ts) == "2024-03-04 10:15:22"


def test_keyed_values_that_do_not_fit(spark):
    good = ('{"id": "1", "text": "t", "retweet_count": 1, "followerCount": 2, "lang": "fr", '
            '"hashtags": ["b", "a"], "retweet": false, "countryCode": "", "stateCode": "", '
            '"city": ""}')
    values = [good, good.replace('"lang": "fr"', '"lang": null'),
              good.replace('"retweet_count": 1', '"retweet_count": "1"'),
              good.replace('["b", "a"]', '"b"'), good[:-3], "",
              good.replace(', "city": ""', "")]
    df = spark.createDataFrame([("k", v) for v in values], "key string, value string")
    posts = keyed.posts_from_keyed_json(df).collect()
    assert len(posts) == 1 and posts[0].hashtags == ["a", "b"]
    assert keyed.keyed_json_quarantine(df).count() == len(values) - 1


def test_language_selection(spark):
    from textpulse.operators.posts import posts_by_language

    rows = spark.createDataFrame([("1", "en"), ("2", "fr"), ("3", None), ("4", "EN")],
                                 "id string, lang string")
    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(posts_by_language(rows)) == ["2", "3", "4"]
    assert ids(posts_by_language(rows, include=["fr", "en"])) == ["1", "2"]
    assert ids(posts_by_language(rows, exclude=[])) == ["1", "2", "3", "4"]
