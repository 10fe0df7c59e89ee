"""News scoring and the per-company news rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.scoring import (attach_row_scores, pooled_matched_scores,
                                         text_stats)

NEWS_SCORED_COLUMNS = ("id", "company", "title", "link", "description", "sentiment")


def news_sentiment_matched(news: DataFrame, matched_words: DataFrame) -> DataFrame:
    """Items whose description has at least one lexicon word, with the matched sum."""
    scored = pooled_matched_scores(news, "id", "description", matched_words)
    return scored.select(*NEWS_SCORED_COLUMNS)


def news_sentiment_all(news: DataFrame, unique_words: DataFrame) -> DataFrame:
    """Every item scored against the one-score-per-word list; no match gives 0."""
    return attach_row_scores(news, "description", unique_words).select(*NEWS_SCORED_COLUMNS)


def item_scores(items: DataFrame, matched_words: DataFrame, *item_key: str) -> DataFrame:
    """Per item (``item_key`` must identify one item): ``matches`` and matched ``sentiment``.

    Token occurrences collapse to one partial row per item on the map side."""
    stats = text_stats(items, "description", matched_words, by=item_key, per_text=False)
    return stats.select(*item_key, "matches", "sentiment")


def company_totals(scores: DataFrame, *keys: str) -> DataFrame:
    """``items``, ``scored_items`` (items with a match) and ``sentiment`` per group."""
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("matches") > 0).alias("scored_items"),
        F.coalesce(F.sum("sentiment"), F.lit(0)).cast("bigint").alias("sentiment"))


def news_item_sightings(news: DataFrame) -> DataFrame:
    """News rows with a link: the unit that item tables are merged from, keyed by
    ``(fetch_id, pos)``."""
    return news.where(F.col("link").isNotNull()).select(
        "fetch_id", "pos", "company", "link", "fetched_at", "title", "description", "published")


def merge_sightings(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Union of sightings with repeats of a ``(fetch_id, pos)`` removed, so merging the same
    fetches again, or in another order, changes nothing."""
    rows = new if existing is None else existing.unionByName(new)
    return rows.dropDuplicates(["fetch_id", "pos"])


def news_items(sightings: DataFrame) -> DataFrame:
    """One row per distinct (company, link) item with first and last sighting, sighting count
    and the latest copy's title, description and publication time (latest fetched_at, then
    largest fetch_id, then smallest position)."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("pos")).alias("npos"))
    payload = F.struct("title", "description", "published")
    grouped = sightings.groupBy("company", "link").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("fetches"),
        F.max_by(payload, order).alias("_latest"))
    return grouped.select("company", "link", "first_seen", "last_seen", "fetches",
                          "_latest.title", "_latest.description", "_latest.published")
