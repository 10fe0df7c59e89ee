"""Spark parsers agree with plain-Python parsing of every stored document and line."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import as_multiset, diff
from tests.conftest import data_root
from textpulse.plans import articles, ingest, news
from textpulse.sources import feeds
from textpulse.streaming import posts as stream_posts


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return str(data_root() / request.param)


def rows_of(data_dir, name, columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*[table.column(c).to_pylist() for c in columns]))


def naive_utc(value):
    return value.replace(tzinfo=None) if value is not None and value.tzinfo else value


def test_news_from_feeds(spark, tables):
    docs = rows_of(tables, "feed_docs", ("fetch_id", "company", "fetched_at", "xml"))
    expected = brute.news_rows(docs)
    result = news.news_from_feeds(spark, tables).select(
        "id", "fetch_id", "pos", "company", "title", "link", "description", "published").collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_feed_parse_report(spark, tables):
    docs = rows_of(tables, "feed_docs", ("fetch_id", "company", "fetched_at", "xml"))
    totals = {}
    for fetch_id, company, _, xml in docs:
        kind, items = brute.feed_items(fetch_id, xml)
        t = totals.setdefault(company.strip(" ").upper(), [0, 0, 0, 0, 0, 0])
        t[0] += 1
        t[1] += kind is None
        t[2] += kind is not None and not items
        t[3] += len(items)
        t[4] += sum(1 for i in items if i[2] is None)
        t[5] += sum(1 for i in items if i[2] is not None and not any(ord(c) > 32 for c in i[2]))
    expected = [(k, *v) for k, v in totals.items()]
    result = news.feed_parse_report(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_posts_from_json_and_rejects(spark, tables):
    lines = [r[0] for r in rows_of(tables, "raw_posts", ("json",))]
    parsed = [brute.raw_post(line) for line in lines]
    expected_posts = [p for p, _ in parsed if p is not None]
    expected_reasons = Counter(r for _, r in parsed if r is not None)
    result = ingest.posts_from_json(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected_posts), diff(result, expected_posts)
    reasons = {r.reason: r.lines for r in ingest.raw_post_rejects(spark, tables).collect()}
    assert reasons == dict(expected_reasons)
    assert sum(reasons.values()) + len(result) == len(lines)


def test_articles_from_json(spark, tables):
    responses = rows_of(tables, "search_responses", ("request_id", "requested_at", "q", "json"))
    expected = [(r[0], naive_utc(r[1]), *r[2:]) for r in brute.article_rows(responses)]
    result = articles.articles_from_json(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_article_search(spark, tables):
    import datetime as dt

    responses = rows_of(tables, "search_responses", ("request_id", "requested_at", "q", "json"))
    best = {}
    for row in brute.article_rows(responses):
        request_id, requested_at, pos, article_id = row[:4]
        if article_id is None:
            continue
        order = (requested_at, request_id, -pos)
        if article_id not in best or order > best[article_id][0]:
            best[article_id] = (order, row)
    begin, end = dt.date(2024, 3, 6), dt.date(2024, 3, 7)
    expected = []
    for q in {r[2] for r in responses}:
        wanted = set(brute.tokens(q))
        if not wanted:
            continue
        for article_id, (_, row) in best.items():
            day = row[4]
            text_tokens = set()
            for field in (row[5], row[6], row[7]):
                text_tokens.update(brute.tokens(field))
            if day is not None and begin <= day <= end and wanted <= text_tokens:
                expected.append((q, article_id, day, row[5], row[6], row[7], row[8], row[9]))
    result = articles.article_search(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_unparsed_documents_are_set_aside(spark):
    # Made-up documents for the test: one RSS feed, one cut off mid-element, one HTML page.
    docs = spark.createDataFrame(
        [(1, " abc ", None, '<rss version="2.0"><channel><item><title>t</title></item>'
                            '</channel></rss>'),
         (2, "abc", None, '<rss version="2.0"><channel><item><title>t</ti'),
         (3, "ABC", None, "<html><body>Service Unavailable</body></html>")],
        "fetch_id bigint, company string, fetched_at timestamp, xml string")
    kinds = {r.fetch_id: r.kind for r in feeds.parse_feed_docs(docs).collect()}
    assert kinds == {1: "rss", 2: None, 3: None}
    report = feeds.feed_parse_report(docs).collect()
    assert [tuple(r) for r in report] == [("ABC", 3, 2, 0, 1, 1, 0)]
    items = feeds.news_from_feeds(docs).collect()
    assert [(r.title, r.description) for r in items] == [("t", "t")]


def test_withdrawn_posts_leave_and_stay_out(spark, tmp_path):
    """The lines are made up for the test."""
    def post(number):
        return json.dumps({
            "id_str": number, "text": "good", "retweeted": False, "retweet_count": 0,
            "user": {"followers_count": 1, "lang": "de"},
            "place": {"country_code": "DE", "place_type": "city", "full_name": "Ulm, BW",
                      "name": "Ulm"}})

    def notice(number):
        return json.dumps({"delete": {"status": {"id_str": number}}})

    def run(*lines):
        rows = [(dt.datetime(2024, 3, 4), line) for line in lines]
        (spark.createDataFrame(rows, "received_at timestamp, json string")
         .write.mode("append").parquet(f"{tmp_path}/raw_posts.parquet"))
        table = stream_posts.stream_post_withdrawals(spark, str(tmp_path), f"{tmp_path}/job")
        return sorted(r.id for r in table.collect())

    assert run(post("1"), post("2"), post("2"), notice("3"), notice("9")) == ["1", "2", "2"]
    assert run(post("3"), notice("1"), notice("1"), notice(2), post("4")) == ["2", "2", "4"]
    assert run(post("1"), notice("4") + "}", "[" + notice("4") + "]") == ["2", "2", "4"]
