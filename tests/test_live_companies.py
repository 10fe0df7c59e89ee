"""Live company sentiment against computing the last day in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests import brute
from textpulse.plans import inputs, news
from textpulse.sources.tables import read_table
from textpulse.streaming.companies import live_company_sentiment


def plain_figures(spark, data_dir, span):
    scores = {r.word: r.score for r in inputs.unique_lexicon(spark, data_dir).collect()}
    score = lambda text: sum(scores.get(t, 0) for t in brute.tokens(text or ""))
    statuses = read_table(spark, data_dir, "statuses").collect()
    fetched = [r.fetched_at for r in read_table(spark, data_dir, "feed_docs").collect()]
    as_of = max([r.ts for r in statuses] + fetched)
    recent = lambda time: time is not None and as_of - span < time <= as_of
    figures = Counter()
    for r in filter(lambda r: recent(r.ts), statuses):
        for tag in {h.text.upper() for h in r.hashtag_entities if h.text and h.text.isascii()}:
            figures[tag, "posts"] += 1
            figures[tag, "post"] += score(r.text)
    for r in filter(lambda r: recent(r.published), news.distinct_news_items(
            spark, data_dir).collect()):
        figures[r.company, "items"] += 1
        figures[r.company, "news"] += score(r.description)
    return {(r.symbol, as_of, *(figures[r.symbol, k] for k in ("posts", "post", "items", "news")),
             figures[r.symbol, "post"] + figures[r.symbol, "news"])
            for r in read_table(spark, data_dir, "watchlist").collect()}


def test_figures_equal_plain_version(spark, data_dir):
    for span, hours in (("24 hours", 24), ("400 hours", 400)):
        found = live_company_sentiment(spark, data_dir, span=span)
        assert {tuple(r) for r in found.collect()} == plain_figures(
            spark, data_dir, dt.timedelta(hours=hours))
    assert found.where("posts > 0 AND news_items > 0").count() > 0


def test_order_of_arrival_and_restarts_change_nothing(spark, small_dir, tmp_path):
    parts = {name: read_table(spark, small_dir, name).repartition(3, F.rand(5)).randomSplit(
        [0.5, 0.5], seed=2) for name in ("statuses", "feed_docs")}
    for name in ("watchlist", "lexicon_lines"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for i in (0, 1):
        for name, halves in parts.items():
            halves[i].write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        found = live_company_sentiment(spark, str(tmp_path), f"{tmp_path}/job", span="200 hours")
    again = live_company_sentiment(spark, str(tmp_path), f"{tmp_path}/job", span="200 hours")
    want = plain_figures(spark, small_dir, dt.timedelta(hours=200))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in again.collect()} == want
