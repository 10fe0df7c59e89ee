"""Archived streaming-API lines (one JSON message per row) to typed posts, with a quarantine.

A line becomes a post only if it is a well-formed JSON object without repeated keys whose ten
required fields are present, non-null and of the right JSON type. Every other line gets the
first reason that applies: ``malformed``, ``not_object``, ``notice`` (delete/limit messages),
``missing_field`` or ``wrong_type``.

Parsing uses Spark's variant type: ``try_parse_json`` rejects malformed text and repeated
keys, and ``schema_of_variant`` reports each field's JSON type without coercion (a quoted
number stays a STRING), which a schema-driven ``from_json`` would hide.

Note on meaning: ``retweeted`` in a streaming-API message means "this viewer retweeted it";
it is kept as the post's ``retweet`` flag, as the service did.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import city_state, distinct_sorted, with_json_value

# Required JSON paths and the JSON type each must hold (integers are reported as BIGINT).
REQUIRED_FIELDS = (
    ("$.id_str", "STRING"),
    ("$.text", "STRING"),
    ("$.retweeted", "BOOLEAN"),
    ("$.retweet_count", "BIGINT"),
    ("$.user.followers_count", "BIGINT"),
    ("$.user.lang", "STRING"),
    ("$.place.country_code", "STRING"),
    ("$.place.place_type", "STRING"),
    ("$.place.full_name", "STRING"),
    ("$.place.name", "STRING"),
)

# Only a JSON object starts with "{" after optional JSON white space.
_OBJECT_START = "^[ \\t\\n\\r]*\\{"

# Streaming-API time stamps look like "Mon Mar 04 10:15:22 +0000 2024"; Spark parses no
# day-of-week names, so the leading day is cut off before parsing.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def json_type(v: Column, path: str) -> Column:
    """JSON type at ``path`` (null when absent, VOID when JSON null)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _reason(v: Column) -> Column:
    """The first reason a parsed line fails, or null for a valid post."""
    types = [json_type(v, path) for path, _ in REQUIRED_FIELDS]
    missing = _any([t.isNull() | (t == "VOID") for t in types])
    wrong = _any([t != expected for t, (_, expected) in zip(types, REQUIRED_FIELDS)])
    notice = (F.try_variant_get(v, "$.delete", "variant").isNotNull()
              | F.try_variant_get(v, "$.limit", "variant").isNotNull())
    return (F.when(v.isNull(), F.lit("malformed"))
            .when(~F.col("json").rlike(_OBJECT_START), F.lit("not_object"))
            .when(notice, F.lit("notice"))
            .when(missing, F.lit("missing_field"))
            .when(wrong, F.lit("wrong_type")))


def classify_raw_posts(raw: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for a valid post line) and ``_post``, the typed post.

    The line is parsed once per row (see :func:`textpulse.functions.text.with_json_value`);
    the type checks and the post columns all read that one parsed value."""
    parsed = with_json_value(raw, "json", "_v")
    v = F.col("_v")
    return parsed.select(*raw.columns, _reason(v).alias("reason"),
                         F.struct(*_post_columns(v)).alias("_post"))


def _hashtags(v: Column) -> Column:
    tags = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    texts = F.transform(tags, lambda h: F.when(
        json_type(h, "$.text") == "STRING", F.try_variant_get(h, "$.text", "string")))
    kept = F.filter(texts, lambda t: t.isNotNull() & (t != ""))
    return F.coalesce(distinct_sorted(kept), F.array().cast("array<string>"))


def _post_columns(v: Column) -> list[Column]:
    def get(path: str, typ: str = "string") -> Column:
        return F.try_variant_get(v, path, typ)

    city, state = city_state(get("$.place.place_type"), get("$.place.name"),
                             get("$.place.full_name"))
    created = get("$.created_at")
    ts = F.try_to_timestamp(F.regexp_replace(created, "^\\s*[A-Za-z]{3}\\s+", ""),
                            F.lit(CREATED_AT_FORMAT))
    return [
        get("$.id_str").alias("id"),
        ts.alias("ts"),
        get("$.text").alias("text"),
        get("$.retweet_count", "bigint").alias("retweet_count"),
        get("$.user.followers_count", "bigint").alias("follower_count"),
        get("$.user.lang").alias("lang"),
        _hashtags(v).alias("hashtags"),
        get("$.retweeted", "boolean").alias("retweet"),
        get("$.place.country_code").alias("country_code"),
        state.alias("state_code"),
        city.alias("city"),
    ]


def posts_from_json(raw: DataFrame) -> DataFrame:
    """Typed posts from valid lines; repeated lines give repeated posts."""
    classified = classify_raw_posts(raw)
    return classified.where(F.col("reason").isNull()).select("_post.*")


def raw_post_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected lines with their reason: ``(received_at, json, reason)``."""
    classified = classify_raw_posts(raw)
    return classified.where(F.col("reason").isNotNull()).select("received_at", "json", "reason")


def split_raw_posts(raw: DataFrame) -> DataFrame:
    """Posts and rejects in one pass: post columns plus ``reason``, ``received_at``, ``json``.

    Rows with a null ``reason`` are posts; the others are quarantine rows.
    """
    classified = classify_raw_posts(raw)
    return classified.select("_post.*", "reason", "received_at", "json")


#: Where a deletion notice names the post that it withdraws.
WITHDRAWN_ID = "$.delete.status.id_str"


def posts_and_withdrawals(raw: DataFrame) -> DataFrame:
    """Posts and deletion notices in one pass: post columns, ``received_at``, ``country``, the name
    of the place's country or '', and ``withdrawn``, the id that a notice withdraws (null for
    posts). Other lines are left out."""
    v = F.col("_v")
    text_at = lambda path: F.when(json_type(v, path) == "STRING",
                                  F.try_variant_get(v, path, "string"))
    lines = with_json_value(raw, "json", "_v").select(
        "received_at", _reason(v).alias("_reason"), text_at(WITHDRAWN_ID).alias("withdrawn"),
        F.coalesce(text_at("$.place.country"), F.lit("")).alias("country"),
        F.struct(*_post_columns(v)).alias("_post"))
    return (lines.where(F.col("_reason").isNull() | F.col("withdrawn").isNotNull())
            .select("_post.*", "received_at", "country", "withdrawn"))


def raw_post_rejects(raw: DataFrame) -> DataFrame:
    """Rejected line counts per first failing reason: ``(reason, lines)``."""
    return (raw_post_quarantine(raw).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines")))
