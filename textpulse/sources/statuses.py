"""Flatten stored status rows (the post stream as delivered) into flat posts.

Note on meaning: a status carries ``is_retweet`` ("this post is a retweet") and the place's
country *name*; both are kept as they come, in ``retweet`` and ``country_code``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import city_state, distinct_sorted

POST_COLUMNS = ("id", "ts", "text", "retweet_count", "follower_count", "lang", "hashtags",
                "retweet", "country_code", "state_code", "city")

POST_SCHEMA = (
    "id string, ts timestamp, text string, retweet_count bigint, follower_count bigint, "
    "lang string, hashtags array<string>, retweet boolean, country_code string, "
    "state_code string, city string")


def status_hashtags() -> Column:
    """Distinct hashtag texts as typed (case kept, '' kept), sorted by code point."""
    texts = F.transform(F.col("hashtag_entities"), lambda h: h["text"])
    return F.coalesce(distinct_sorted(texts), F.array().cast("array<string>"))


def place_city_state() -> tuple[Column, Column]:
    place = F.col("place")
    return city_state(place["place_type"], place["name"], place["full_name"])


def posts_from_status(statuses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One post per status whose place is not null (a place of only null fields is kept).
    ``keep`` names status columns carried along unchanged."""
    city, state = place_city_state()
    return statuses.where(F.col("place").isNotNull()).select(
        F.col("id").cast("string").alias("id"),
        "ts",
        "text",
        "retweet_count",
        F.col("user.followers_count").alias("follower_count"),
        F.col("user.lang").alias("lang"),
        status_hashtags().alias("hashtags"),
        F.col("is_retweet").alias("retweet"),
        F.coalesce(F.col("place.country"), F.lit("")).alias("country_code"),
        state.alias("state_code"),
        city.alias("city"), *keep)


def posts_hashtags(statuses: DataFrame) -> DataFrame:
    """``(id, hashtags)`` for every status row, repeats kept."""
    return statuses.select("id", status_hashtags().alias("hashtags"))


def posts_city_state(statuses: DataFrame) -> DataFrame:
    """``(id, city, state_code)`` for every status row that has a place."""
    city, state = place_city_state()
    return statuses.where(F.col("place").isNotNull()).select(
        "id", city.alias("city"), state.alias("state_code"))


def tag_set() -> Column:
    """Distinct non-empty hashtag texts of a status row, case-sensitive."""
    texts = F.transform(F.col("hashtag_entities"), lambda h: h["text"])
    return F.array_distinct(F.filter(texts, lambda t: t.isNotNull() & (t != "")))
