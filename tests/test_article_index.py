"""Ranked article search against scoring every article in plain Python."""

from __future__ import annotations

import math
from collections import Counter

from tests import brute
from tests.compare import as_multiset
from textpulse.plans import articles, inputs
from textpulse.sources.articles import articles_from_json, latest_articles
from textpulse.sources.tables import read_table


def plain_ranks(rows, searches, top=20):
    """``{(q, article_id): (rank, relevance)}`` for one row per article."""
    held = {r.article_id: Counter(brute.tokens(" ".join(
        filter(None, (r.headline, r.abstract, r.lead_paragraph))))) for r in rows}
    mean = sum(c.total() for c in held.values()) / len(held)
    holding = Counter(token for found in held.values() for token in found)
    result = {}
    for q in searches:
        scores = {}
        for article, found in held.items():
            hits = [t for t in set(brute.tokens(q)) if found[t]]
            if hits:
                scores[article] = math.fsum(
                    math.log(1 + (len(held) - holding[t] + 0.5) / (holding[t] + 0.5)) * 2.2
                    * found[t] / (found[t] + 0.3 + 0.9 * found.total() / mean) for t in hits)
        for article, score in scores.items():
            rank = 1 + sum(other > score * (1 + 1e-9) for other in scores.values())
            if rank <= top:
                result[q, article] = rank, score
    return result


def check(found, want):
    rows = {(r.q, r.article_id): r for r in found}
    assert rows.keys() == want.keys() and len(rows) == len(found)
    for key, (rank, relevance) in want.items():
        assert rows[key]["rank"] == rank
        assert math.isclose(rows[key].relevance, relevance, rel_tol=1e-9)


def test_ranks_equal_scoring_every_article(spark, data_dir):
    responses = inputs.table(spark, data_dir, "search_responses")
    rows = latest_articles(articles_from_json(responses)).collect()
    searches = {r.q for r in responses.select("q").distinct().collect()}
    check(articles.article_ranked_search(spark, data_dir).collect(), plain_ranks(rows, searches))


def test_later_searches_and_replies(spark, small_dir, tmp_path):
    """Replies are added in two steps; later copies of an article lose and gain words."""
    table = read_table(spark, small_dir, "search_responses")
    changed = table.selectExpr("request_id + 1000000 AS request_id",
                               "requested_at + INTERVAL 1 DAY AS requested_at", "q",
                               "replace(json, ' the ', ' markets ') AS json")
    for name, rows in (("a", table), ("b", changed.where("request_id % 2 = 0"))):
        rows.write.parquet(f"{tmp_path}/{name}/search_responses.parquet")
    folder, searches = f"{tmp_path}/index", ["the Markets!", "markets", "", "?"]
    for name in ("a", "b", "a"):
        found = articles.article_ranked_search(spark, f"{tmp_path}/{name}", searches, folder)
    both = read_table(spark, f"{tmp_path}/a", "search_responses").unionByName(
        read_table(spark, f"{tmp_path}/b", "search_responses"))
    want = plain_ranks(latest_articles(articles_from_json(both)).collect(), searches)
    check(found.collect(), want)
    again = articles.search_article_index(spark, folder, articles.search_texts(spark, searches))
    assert as_multiset(again.collect()) == as_multiset(found.collect())


def test_search_for_given_texts(spark, data_dir):
    every = articles.article_search(spark, data_dir).collect()
    q = Counter(r.q for r in every).most_common(1)[0][0]
    found = articles.article_search(spark, data_dir, searches=[q, f"{q.upper()}!"]).collect()
    ids = {r.article_id for r in every if r.q == q}
    assert {r.article_id for r in found if r.q == q} == ids
    assert {r.article_id for r in found if r.q != q} == ids
