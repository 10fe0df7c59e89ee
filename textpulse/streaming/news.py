"""Structured Streaming jobs over arriving feed fetches and article-search replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.operators import news as news_ops
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources.articles import ARTICLE_FIELDS, articles_from_json, latest_articles
from textpulse.sources.feeds import news_from_feeds
from textpulse.sources.stored import KeptTable
from textpulse.sources.tables import spread, stream_table
from textpulse.streaming.runner import await_all, start, trigger

COMPANY_SCHEMA = "company string, items bigint, scored_items bigint, sentiment bigint"
ARTICLE_SCHEMA = ("article_id string, pub_date date, headline string, abstract string, "
                  "lead_paragraph string, news_desk string, byline string")


def company_partials(batch: DataFrame, matched_words: DataFrame) -> DataFrame:
    """Per company totals of one micro-batch of fetches. Items never span fetches, so
    per-batch totals add up to the totals over all fetches."""
    scores = news_ops.item_scores(news_from_feeds(batch), matched_words, "company", "id")
    return news_ops.company_totals(scores, "company")


def company_table(spark: SparkSession, folder: str) -> KeptTable:
    """The company totals kept in a job folder."""
    return KeptTable(spark, f"{folder}/companies", ["company"])


def added_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("company").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("items", "scored_items", "sentiment")])


def start_company_news_totals(feed_docs: DataFrame, matched_words: DataFrame, folder: str,
                              **trigger) -> StreamingQuery:
    """Add each micro-batch's totals to those of its companies."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        company_table(batch.sparkSession, folder).merge(
            company_partials(spread(batch), matched_words), added_totals, batch_id)

    return start(feed_docs.writeStream.foreachBatch(merge), f"{folder}/checkpoint", **trigger)


def read_company_totals(spark: SparkSession, folder: str) -> DataFrame:
    stored = company_table(spark, folder).rows()
    return spark.createDataFrame([], COMPANY_SCHEMA) if stored is None else stored


def stream_company_news_totals(spark: SparkSession, data_dir: str,
                               folder: str | None = None, every: str | None = None) -> DataFrame:
    """Per-company matched news totals maintained as feed fetches arrive."""
    folder = folder or job_folder(spark, "stream_company_news_totals")
    await_all(start_company_news_totals(stream_table(spark, data_dir, "feed_docs"),
                                        inputs.matched_words(spark, data_dir), folder,
                                        **trigger(every)))
    return read_company_totals(spark, folder)


def article_table(spark: SparkSession, folder: str) -> KeptTable:
    """The article table kept in a job folder, keyed by article id."""
    return KeptTable(spark, f"{folder}/articles", ["article_id"])


def start_article_upsert(responses: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Merge each micro-batch's articles into the table. The latest copy of an article wins by a
    rule that doesn't depend on batches, so a replayed batch changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        article_table(batch.sparkSession, folder).merge(
            articles_from_json(spread(batch)), lambda rows: latest_articles(rows, keep_order=True))

    return start(responses.writeStream.foreachBatch(merge), f"{folder}/checkpoint", **trigger)


def stream_article_upsert(spark: SparkSession, data_dir: str,
                          folder: str | None = None, every: str | None = None) -> DataFrame:
    """Article table kept current from arriving search replies, one row per article id. The
    table is stored as ``<folder>/articles``."""
    folder = folder or job_folder(spark, "stream_article_upsert")
    await_all(start_article_upsert(stream_table(spark, data_dir, "search_responses"), folder,
                                   **trigger(every)))
    stored = article_table(spark, folder).rows()
    if stored is None:  # nothing has arrived yet
        stored = spark.createDataFrame([], ARTICLE_SCHEMA)
    return stored.select(*ARTICLE_FIELDS)
