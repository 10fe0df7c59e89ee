"""Post selections and post-level scoring built from the scoring operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.operators.scoring import (attach_row_scores, pooled_matched_scores,
                                         token_matches, token_occurrences)
from textpulse.sources.statuses import POST_COLUMNS


def posts_originals(posts: DataFrame) -> DataFrame:
    """Posts that are not retweets."""
    return posts.where(F.col("retweet") == F.lit(False))


def posts_by_language(posts: DataFrame, exclude: Iterable[str] | None = ("en",),
                      include: Iterable[str] | None = None) -> DataFrame:
    """Select posts by account language.

    With ``include`` only those codes are kept (a null language is dropped); otherwise codes
    in ``exclude`` are dropped and a null language is kept. Codes compare exactly.
    """
    lang = F.col("lang")
    if include is not None:
        return posts.where(lang.isin(list(include)))
    codes = list(exclude or ())
    if not codes:
        return posts
    return posts.where(lang.isNull() | ~lang.isin(codes))


def posts_with_location(posts: DataFrame) -> DataFrame:
    """Posts whose country, state and city are all non-empty (white space counts)."""
    return posts.where((F.col("country_code") != "") & (F.col("state_code") != "")
                       & (F.col("city") != ""))


def posts_with_country(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("country_code") != "")


def stream_ready(posts: DataFrame) -> DataFrame:
    """Original posts with text and language: what the live stream keeps."""
    return posts_originals(posts).where(F.col("text").isNotNull() & F.col("lang").isNotNull())


def post_sentiment_matched(posts: DataFrame, matched_words: DataFrame,
                           exclude: Iterable[str] | None = ("en",)) -> DataFrame:
    """The service's default post scoring: non-English posts with at least one match, each
    row carrying the pooled matched score of its id."""
    selected = posts_by_language(posts, exclude=exclude)
    scored = pooled_matched_scores(selected, "id", "text", matched_words)
    return scored.select(*POST_COLUMNS, "sentiment")


def post_sentiment_all(posts: DataFrame, unique_words: DataFrame) -> DataFrame:
    """Every post in any language scored on its own against the one-score-per-word list."""
    return attach_row_scores(posts, "text", unique_words).select(*POST_COLUMNS, "sentiment")


def post_token_scores(posts: DataFrame, entries: DataFrame,
                      exclude: Iterable[str] | None = ("en",)) -> DataFrame:
    """Every (token occurrence, lexicon entry) match behind the matched post scores."""
    selected = posts_by_language(posts, exclude=exclude)
    occ = token_occurrences(selected, "id", "text")
    return token_matches(occ, entries).select("id", "pos", "word", "line_no", "score")


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


SNAPSHOT_COLUMNS = ("id", "ts", "received_at", "text", "retweet_count", "followers_count",
                    "user_id", "lang", "is_retweet")


def snapshot_rows(statuses: DataFrame) -> DataFrame:
    """Status rows flattened to the columns of the snapshot table."""
    return statuses.select(
        "id", "ts", "received_at", "text", "retweet_count",
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.id").alias("user_id"), F.col("user.lang").alias("lang"), "is_retweet")


def latest_of(rows: DataFrame, columns: tuple[str, ...] = SNAPSHOT_COLUMNS[1:]) -> DataFrame:
    """One row per status id: the latest ``received_at``, then the larger retweet count. Only
    the ``columns`` asked for are carried along.

    Rows still tied are identical copies, so the choice does not matter. ``max_by`` combines
    partially per task, so an id delivered many times costs one row per map task. The rule
    is a total order, so merging the result with more rows again is idempotent and does not
    depend on the order of merges."""
    order = F.struct(F.col("received_at"), F.col("retweet_count"))
    payload = F.struct(*[F.col(c) for c in columns])
    best = rows.groupBy("id").agg(F.max_by(payload, order).alias("_s"))
    return best.select("id", *[F.col("_s")[c].alias(c) for c in columns])


def latest_snapshots(statuses: DataFrame) -> DataFrame:
    """Latest version of each status id of a status table."""
    return latest_of(snapshot_rows(statuses))


#: Where posts come from. The first source that has a post gives its values.
SOURCES = ("stream", "archive", "export")

COLLECTED_COLUMNS = ("ts", "text", "retweet_count", "follower_count", "lang", "hashtags",
                     "retweet", "country", "state_code", "city")


def collected_rows(posts: DataFrame, source: str) -> DataFrame:
    """Posts of one source as rows for :func:`best_of_sources`. ``posts`` have ``received_at``
    and ``country`` besides the post columns; ``withdrawn`` marks notices that name an id."""
    rank = SOURCES.index(source)
    notice = F.col("withdrawn") if "withdrawn" in posts.columns else F.lit(False)
    return posts.select(
        "id", F.struct(F.lit(-rank).alias("rank"), "received_at", "retweet_count").alias("order"),
        F.struct(*COLLECTED_COLUMNS).alias("post"),
        F.when(notice, F.lit(0)).otherwise(F.lit(1 << rank)).alias("sources"),
        notice.alias("withdrawn"))


def best_of_sources(rows: DataFrame) -> DataFrame:
    """One row per id: the post of the first source that has it, received last and then with the
    most retweets; all its sources as bits; and whether a notice withdraws it.

    A withdrawn id keeps its mark but no post. The rule can be applied to parts first and then to
    their union, in any order."""
    post = F.when(F.col("sources") > 0, F.col("order"))
    best = rows.groupBy("id").agg(
        F.max(post).alias("order"), F.max_by("post", post).alias("post"),
        F.bit_or("sources").alias("sources"), F.bool_or("withdrawn").alias("withdrawn"))
    return best.withColumn("post", F.when(~F.col("withdrawn"), F.col("post")))


def collected_posts(table: DataFrame) -> DataFrame:
    """The posts of a table merged by :func:`best_of_sources`, with the names of their sources."""
    names = [F.when(F.col("sources").bitwiseAND(F.lit(1 << rank)) > 0, F.lit(name))
             for rank, name in enumerate(SOURCES)]
    return (table.where(~F.col("withdrawn"))
            .select("id", F.array_compact(F.array(*names)).alias("sources"), "post.*"))
