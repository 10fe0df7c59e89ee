"""Declared schemas of the stored input tables and readers for batch and streaming use.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder. Reading with a
declared schema avoids inference and keeps batch and streaming reads identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

STATUSES = (
    "id bigint, ts timestamp, received_at timestamp, text string, is_retweet boolean, "
    "retweet_count bigint, "
    "user struct<id:bigint, screen_name:string, followers_count:bigint, lang:string>, "
    "place struct<place_type:string, name:string, full_name:string, country:string, "
    "country_code:string>, "
    "hashtag_entities array<struct<text:string>>"
)
RAW_POSTS = "received_at timestamp, json string"
KEYED_POSTS = "key string, value string"
FEED_DOCS = "fetch_id bigint, company string, fetched_at timestamp, xml string"
SEARCH_RESPONSES = "request_id bigint, requested_at timestamp, q string, json string"
LEXICON_LINES = "line_no int, line string"
WATCHLIST = "symbol string, company_name string, exchange string, added_on date"
POST_LABELS = "status_id bigint, annotator string, polarity int, labeled_at timestamp"

SCHEMAS = {
    "statuses": STATUSES,
    "raw_posts": RAW_POSTS,
    "keyed_posts": KEYED_POSTS,
    "feed_docs": FEED_DOCS,
    "search_responses": SEARCH_RESPONSES,
    "lexicon_lines": LEXICON_LINES,
    "watchlist": WATCHLIST,
    "post_labels": POST_LABELS,
}


#: Session setting with the number of partitions that stored tables are dealt out to.
SPREAD_SETTING = "spark.textpulse.spreadPartitions"

#: Most bytes of files that a micro-batch reads, so that a long backlog is done in steps.
MAX_BYTES_PER_TRIGGER = 16 << 30


def spread(df: DataFrame) -> DataFrame:
    """The frame dealt out to as many partitions as ``SPREAD_SETTING`` says; by default as it is.

    A Parquet file with one row group is scanned by one task, whatever its size. Where tables
    are stored that way, the setting lets parsing and tokenising use every core, at the price of
    a shuffle of the table."""
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Bound a micro-batch by its number of files or, without one, by their size."""
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table as a file stream with its declared schema.

    The path is given as a one-name glob, so the same call works whether the table is a
    folder that keeps receiving files or a single Parquet file.
    """
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    path = table_path(data_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files that all carry table ``name``'s schema."""
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    return reader.parquet(folder)
