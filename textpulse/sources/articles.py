"""Stored article-search replies to one row per returned article.

A reply's ``docs`` array is read at the top level, or under ``response`` when absent there.
Replies that are not JSON objects, faults, or carry no ``docs`` array give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import utc_date, utc_timestamp, with_json_value, with_value_once

ARTICLE_FIELDS = ("article_id", "pub_date", "headline", "abstract", "lead_paragraph",
                  "news_desk", "byline")


def _docs(v: Column) -> Column:
    top = F.try_variant_get(v, "$.docs", "variant")
    nested = F.try_variant_get(v, "$.response.docs", "variant")
    chosen = F.when(top.isNotNull(), top).otherwise(nested)
    return F.try_variant_get(chosen, "$", "array<variant>")


def reply_rows(responses: DataFrame) -> DataFrame:
    """The articles of every reply, each with its reply's ``q``, and one row without an article for
    a reply that has none. ``readable`` is false for replies without a ``docs`` array."""
    parsed = with_value_once(with_json_value(responses, "json", "_v"), _docs(F.col("_v")), "_docs")
    exploded = parsed.select("request_id", "requested_at", "q",
                             F.col("_docs").isNotNull().alias("readable"),
                             F.posexplode_outer("_docs").alias("pos", "_d"))
    d = F.col("_d")

    def get(path: str) -> Column:
        return F.try_variant_get(d, path, "string")

    return exploded.select(
        "request_id", "requested_at", "q", "readable", "pos",
        get("$._id").alias("article_id"),
        utc_date(utc_timestamp(get("$.pub_date"))).alias("pub_date"),
        get("$.headline.main").alias("headline"),
        get("$.abstract").alias("abstract"),
        get("$.lead_paragraph").alias("lead_paragraph"),
        get("$.news_desk").alias("news_desk"),
        get("$.byline.original").alias("byline"))


def articles_from_json(responses: DataFrame) -> DataFrame:
    """``(request_id, requested_at, pos, article_id, pub_date, headline, abstract,
    lead_paragraph, news_desk, byline)``; an article in several replies gives several rows."""
    return articles_of(reply_rows(responses))


def articles_of(replies: DataFrame) -> DataFrame:
    """The article rows among the rows of :func:`reply_rows`."""
    return replies.where(F.col("pos").isNotNull()).drop("q", "readable")


def response_rejects(responses: DataFrame) -> DataFrame:
    """Replies set aside because they hold no readable ``docs`` array."""
    return rejects_of(reply_rows(responses))


def rejects_of(replies: DataFrame) -> DataFrame:
    """The replies without a ``docs`` array among the rows of :func:`reply_rows`."""
    return replies.where(~F.col("readable")).select("request_id", "requested_at", "q")


def latest_articles(articles: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per article_id: the copy from the latest reply (then the largest request_id,
    then the smallest position). ``max_by`` combines partially before the shuffle, so an
    article returned by very many replies costs one row per map task.

    With ``keep_order`` the winner's ``requested_at``, ``request_id`` and ``pos`` are kept, so
    winners of separate batches can be merged again later with the same rule."""
    order = F.struct(F.col("requested_at"), F.col("request_id"), (-F.col("pos")).alias("npos"))
    kept = list(ARTICLE_FIELDS[1:]) + (["requested_at", "request_id", "pos"] if keep_order else [])
    payload = F.struct(*[F.col(c) for c in kept])
    best = (articles.where(F.col("article_id").isNotNull())
            .groupBy("article_id").agg(F.max_by(payload, order).alias("_a")))
    return best.select("article_id", *[F.col("_a")[c].alias(c) for c in kept])
