"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from textpulse.plans import articles, ingest, lexicon, news, posts, totals
from textpulse.sources import feeds, keyed, raw_posts

NOT_SCALABLE = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    posts.post_sentiment_matched, posts.text_sentiment,
    posts.sentiment_by_hour, posts.company_post_sentiment, posts.user_emotion_summary,
    news.news_sentiment_matched, news.feed_fetch_sentiment, articles.article_search,
    lexicon.lexicon_word_contribution, lexicon.annotator_agreement, totals.scoring_counts,
])
def test_word_join_is_broadcast_and_nothing_unscalable(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert not [name for name in NOT_SCALABLE if name in plan]
    if job is not lexicon.annotator_agreement:
        assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [posts.post_sentiment_all, news.news_sentiment_all])
def test_rows_are_scored_where_they_stand(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = plan_of(posts.sentiment_by_country(spark, data_dir))
    assert "PushedFilters: [IsNotNull(place)]" in plan
    assert "ReadSchema: struct<text:string,place:struct<country:string>>" in plan


def test_each_document_is_parsed_once(spark, data_dir):
    cases = [
        (feeds.news_from_feeds(spark.read.parquet(f"{data_dir}/feed_docs.parquet")),
         "from_xml"),
        (raw_posts.posts_from_json(spark.read.parquet(f"{data_dir}/raw_posts.parquet")),
         "parseJson"),
        (keyed.posts_from_keyed_json(spark.read.parquet(f"{data_dir}/keyed_posts.parquet")),
         "parseJson"),
        (ingest.raw_post_rejects(spark, data_dir), "parseJson"),
    ]
    for df, parser in cases:
        evaluated = [line for line in plan_of(df).split("\n")
                     if parser in line and "FileScan" not in line]
        assert sum(line.count(parser) for line in evaluated) == 1, evaluated


@pytest.mark.parametrize("job", [posts.text_sentiment, posts.text_passion, posts.text_emotion,
                                 posts.approx_sentiment_quantiles])
def test_statuses_are_read_once(spark, data_dir, job):
    scans = [line for line in plan_of(job(spark, data_dir)).split("\n") if "FileScan" in line]
    assert sum("text:string" in line for line in scans) == 1
