"""Flat posts as keyed JSON: the stream's export format, with the service's field names.

Export writes ``(key, json)`` pairs; import reads the JSON values back and drops (and
quarantines) values that do not fit the flat post schema exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import distinct_sorted, with_json_value
from textpulse.sources.raw_posts import json_type

# JSON field name, post column, and required JSON type of every exported field.
KEYED_FIELDS = (
    ("id", "id", "STRING"),
    ("text", "text", "STRING"),
    ("retweet_count", "retweet_count", "BIGINT"),
    ("followerCount", "follower_count", "BIGINT"),
    ("lang", "lang", "STRING"),
    ("hashtags", "hashtags", "ARRAY"),
    ("retweet", "retweet", "BOOLEAN"),
    ("countryCode", "country_code", "STRING"),
    ("stateCode", "state_code", "STRING"),
    ("city", "city", "STRING"),
)

_OBJECT_START = "^[ \\t\\n\\r]*\\{"


def posts_to_keyed_json(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, json)``: key is the post id, json holds exactly the ten flat fields.

    Nulls are written as JSON null so that every field is always present. ``keep`` names
    columns carried along next to the pair.
    """
    fields = [F.col(col).alias(name) for name, col, _ in KEYED_FIELDS]
    return posts.select(F.col("id").alias("key"),
                        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
                        *keep)


def _reason(v: Column, value_col: str) -> Column:
    checks = []
    for name, _, expected in KEYED_FIELDS:
        t = json_type(v, f"$.{name}")
        if expected == "ARRAY":
            ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(
                F.try_variant_get(v, f"$.{name}", "array<string>"), lambda x: x.isNotNull())
        else:
            ok = t == expected
        checks.append(F.coalesce(ok, F.lit(False)))
    fits = reduce(lambda a, b: a & b, checks)
    return (F.when(v.isNull(), F.lit("malformed"))
            .when(~F.col(value_col).rlike(_OBJECT_START), F.lit("not_object"))
            .when(~fits, F.lit("schema_mismatch")))


def _post(v: Column) -> Column:
    def get(name: str, typ: str = "string") -> Column:
        return F.try_variant_get(v, f"$.{name}", typ)

    return F.struct(
        get("id").alias("id"),
        get("text").alias("text"),
        get("retweet_count", "bigint").alias("retweet_count"),
        get("followerCount", "bigint").alias("follower_count"),
        get("lang").alias("lang"),
        distinct_sorted(get("hashtags", "array<string>")).alias("hashtags"),
        get("retweet", "boolean").alias("retweet"),
        get("countryCode").alias("country_code"),
        get("stateCode").alias("state_code"),
        get("city").alias("city"))


def classify_keyed_json(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``reason`` (null when the value fits) and ``post``, from one parse per row."""
    parsed = with_json_value(values, value_col, "_v")
    v = F.col("_v")
    return parsed.select(*values.columns, _reason(v, value_col).alias("reason"),
                         _post(v).alias("post"))


def posts_from_keyed_json(pairs: DataFrame, value_col: str = "value",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat posts from keyed JSON values that fit the schema; the key is not used.

    ``keep`` names columns of ``pairs`` carried along unchanged (for example ``ts``)."""
    classified = classify_keyed_json(pairs, value_col)
    return classified.where(F.col("reason").isNull()).select("post.*", *keep)


def keyed_json_quarantine(pairs: DataFrame, value_col: str = "value") -> DataFrame:
    """Values that do not fit the flat post schema, with the reason."""
    classified = classify_keyed_json(pairs, value_col)
    return classified.where(F.col("reason").isNotNull()).drop("post")
