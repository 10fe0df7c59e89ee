"""Ingest jobs: archived streaming-API lines and keyed JSON exports, with quarantines.

Jobs that set lines aside parse each input once: they store posts and rejects side by side in a
new job folder and read them back, so the parse is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import posts as post_ops
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources import keyed, raw_posts
from textpulse.sources.raw_posts import posts_and_withdrawals
from textpulse.sources.statuses import POST_COLUMNS, posts_from_status
from textpulse.sources.stored import KeptTable

RAW_POST_COLUMNS = POST_COLUMNS


def split_raw_archive(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """Parse the raw archive once and store it as ``<folder>/parsed``: post columns plus
    ``reason`` (null for posts), ``received_at`` and ``json`` (kept for rejects only)."""
    folder = job_folder(spark, job)
    split = raw_posts.split_raw_posts(inputs.table(spark, data_dir, "raw_posts"))
    split = split.withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json")))
    split.write.parquet(f"{folder}/parsed")
    return folder, spark.read.parquet(f"{folder}/parsed")


def posts_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts from the raw archive; rejected lines go to ``<folder>/quarantine``."""
    folder, parsed = split_raw_archive(spark, data_dir, "posts_from_json")
    (parsed.where(F.col("reason").isNotNull()).select("received_at", "json", "reason")
     .write.parquet(f"{folder}/quarantine"))
    return parsed.where(F.col("reason").isNull()).select(*RAW_POST_COLUMNS)


def raw_post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw lines counted by the first reason they fail."""
    return raw_posts.raw_post_rejects(inputs.table(spark, data_dir, "raw_posts"))


def post_archive_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw archive: valid posts that were not retweeted, non-English, with at least
    one matched word; rows sharing an id pool their matches. Writes ``quarantine`` and
    ``scored_posts`` under a new job folder and returns the stored scored posts."""
    folder, parsed = split_raw_archive(spark, data_dir, "post_archive_sentiment")
    (parsed.where(F.col("reason").isNotNull()).select("received_at", "json", "reason")
     .write.parquet(f"{folder}/quarantine"))
    posts = parsed.where(F.col("reason").isNull()).select(*RAW_POST_COLUMNS)
    kept = posts.where(~F.coalesce(F.col("retweet"), F.lit(False)))
    post_ops.post_sentiment_matched(kept, inputs.matched_words(spark, data_dir)).write.parquet(
        f"{folder}/scored_posts")
    return spark.read.parquet(f"{folder}/scored_posts")


def posts_to_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every post as ``(key, json)`` to a folder of Parquet files; returns the folder's
    contents."""
    folder = job_folder(spark, "posts_to_keyed_json")
    keyed.posts_to_keyed_json(inputs.posts(spark, data_dir)).write.parquet(f"{folder}/pairs")
    return spark.read.parquet(f"{folder}/pairs")


def posts_from_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import stored keyed JSON values; values that do not fit go to ``<folder>/quarantine``."""
    folder = job_folder(spark, "posts_from_keyed_json")
    pairs = inputs.table(spark, data_dir, "keyed_posts")
    keyed.classify_keyed_json(pairs).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    (parsed.where(F.col("reason").isNotNull()).drop("post")
     .write.parquet(f"{folder}/quarantine"))
    return parsed.where(F.col("reason").isNull()).select("post.*")


def post_stream_keyed_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original posts exported as keyed JSON and imported again: posts with null text or
    language are lost, everything else comes back unchanged (without ``ts``)."""
    originals = post_ops.posts_originals(inputs.posts(spark, data_dir))
    pairs = keyed.posts_to_keyed_json(originals)
    return keyed.posts_from_keyed_json(pairs, value_col="json")


def posts_all_sources(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The posts of the live stream, the raw archive and earlier exports, one row per post, merged
    into the table kept in ``folder``, or into a new one.

    A post found in several sources has the values of the first: stream, archive, export. Posts
    that their authors withdrew are left out, whatever their source, and stay out of later merges.
    """
    folder = folder or job_folder(spark, "posts_all_sources")
    stream = posts_from_status(inputs.statuses(spark, data_dir), keep=("received_at",))
    archive = posts_and_withdrawals(inputs.table(spark, data_dir, "raw_posts"))
    archive = archive.withColumns({"id": F.coalesce("withdrawn", "id"),
                                   "withdrawn": F.col("withdrawn").isNotNull()})
    export = keyed.posts_from_keyed_json(inputs.table(spark, data_dir, "keyed_posts")).withColumns(
        {"ts": F.lit(None).cast("timestamp"), "received_at": F.lit(None).cast("timestamp")})
    rows = [post_ops.collected_rows(posts, source) for posts, source in (
        (stream.withColumn("country", F.col("country_code")), "stream"), (archive, "archive"),
        (export.withColumn("country", F.col("country_code")), "export"))]
    table = KeptTable(spark, f"{folder}/posts", ["id"])
    table.merge(rows[0].unionByName(rows[1]).unionByName(rows[2]), post_ops.best_of_sources)
    return post_ops.collected_posts(table.rows())
