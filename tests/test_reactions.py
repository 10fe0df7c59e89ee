"""Post sentiment around news items against a search of every post for every item."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.brute import tokens
from tests.conftest import data_root
from textpulse.plans import lexicon, news, posts, reactions


@pytest.mark.parametrize("table,span", [
    ("sf0.01", dt.timedelta(hours=1)), ("sf0.01", dt.timedelta(hours=7, seconds=1)),
    ("odd", dt.timedelta(days=1))])
def test_every_item_against_every_post(spark, table, span):
    data_dir = str(data_root() / table)
    words = {r.word: r.score for r in lexicon.lexicon_unique(spark, data_dir).collect()}

    def score(text):
        return sum(words.get(t, 0) for t in tokens(text))

    tagged: dict = {}
    for r in posts.tagged_statuses(spark, data_dir).collect():
        tagged.setdefault(r._symbol, []).append((r.ts, score(r.text)))
    symbols = {r.symbol for r in spark.read.parquet(f"{data_dir}/watchlist.parquet").collect()}
    want = {}
    for item in news.distinct_news_items(spark, data_dir).collect():
        if item.company not in symbols or item.published is None:
            continue
        near = tagged.get(item.company, [])
        before = [s for ts, s in near if item.published - span <= ts < item.published]
        after = [s for ts, s in near if item.published <= ts < item.published + span]
        shift = (pytest.approx(sum(after) / len(after) - sum(before) / len(before))
                 if before and after else None)
        want[item.company, item.link] = (item.published, score(item.description), len(before),
                                         len(after), sum(before), sum(after), shift)
    found = reactions.company_news_reaction(spark, data_dir, span).collect()
    assert len(found) == len(want) > 0
    assert {(r.company, r.link): tuple(r)[2:] for r in found} == want
