"""Merge and stream jobs that are called again with the same folder."""

from __future__ import annotations

import pytest

from tests.compare import as_multiset
from textpulse.plans import news, posts
from textpulse.sources.tables import read_table
from textpulse.streaming import news as news_stream
from textpulse.streaming import posts as post_stream

MERGES = {posts.posts_latest_snapshot: "statuses", news.news_items_upsert: "feed_docs"}
STREAMS = {
    post_stream.post_stream_ingest: "statuses",
    post_stream.post_stream_sentiment: "statuses",
    post_stream.post_stream_running_total: "statuses",
    post_stream.post_stream_interval_sentiment: "statuses",
    post_stream.stream_post_dedup: "statuses",
    post_stream.stream_hashtag_window_counts: "statuses",
    post_stream.stream_country_emotion: "statuses",
    post_stream.stream_raw_posts_ingest: "raw_posts",
    post_stream.stream_post_withdrawals: "raw_posts",
    news_stream.stream_company_news_totals: "feed_docs",
    news_stream.stream_article_upsert: "search_responses",
}
#: Jobs whose rows depend on which rows arrived together, as a post's matches pool per batch.
BY_BATCH = {post_stream.post_stream_sentiment, post_stream.stream_post_dedup}


@pytest.mark.parametrize("job,table", (MERGES | STREAMS).items(), ids=lambda x: getattr(
    x, "__name__", x))
def test_continues_where_it_stopped(spark, small_dir, tmp_path, job, table):
    data, folder = tmp_path / "data", str(tmp_path / "job")
    read_table(spark, small_dir, "lexicon_lines").write.parquet(f"{data}/lexicon_lines.parquet")
    parts = read_table(spark, small_dir, table).randomSplit([0.5, 0.5], seed=1)
    parts[0].limit(0).write.parquet(f"{data}/{table}.parquet")
    empty = job(spark, str(data), folder=folder).collect()
    assert len(empty) <= 1
    parts[0].write.mode("append").parquet(f"{data}/{table}.parquet")
    first = as_multiset(job(spark, str(data), folder=folder).collect())
    assert first
    assert as_multiset(job(spark, str(data), folder=folder).collect()) == first
    parts[1].write.mode("append").parquet(f"{data}/{table}.parquet")
    both = as_multiset(job(spark, str(data), folder=folder).collect())
    if job not in BY_BATCH:
        assert both == as_multiset(job(spark, str(data)).collect())
    elif job is post_stream.stream_post_dedup:
        assert len(both) == read_table(spark, small_dir, table).select("id").distinct().count()
        assert not first - both
