"""Live sentiment of each watchlist company, kept current while posts and feeds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.text import utc_hour_start
from textpulse.operators.posts import ascii_upper
from textpulse.operators.scoring import text_stats
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources.feeds import news_from_feeds
from textpulse.sources.statuses import tag_set
from textpulse.sources.stored import KeptTable
from textpulse.sources.tables import read_table, spread, stream_table
from textpulse.streaming.runner import await_all, start, trigger

FIGURES = ("symbol string, as_of timestamp, posts bigint, post_sentiment bigint, "
           "news_items bigint, news_sentiment bigint, total_sentiment bigint")


def arrivals(statuses: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Both streams as one, so that each micro-batch moves posts, news and the clock together.
    ``at`` is when a post was written or a feed fetched; feeds have an ``xml``."""
    none = lambda kind: F.lit(None).cast(kind)
    posts = statuses.select(
        F.col("ts").alias("at"), "text", F.transform(tag_set(), ascii_upper).alias("tags"),
        none("bigint").alias("fetch_id"), none("string").alias("company"),
        none("string").alias("xml"))
    feeds = feed_docs.select(
        F.col("fetched_at").alias("at"), none("string").alias("text"),
        none("array<string>").alias("tags"), "fetch_id", "company", "xml")
    return posts.unionByName(feeds)


def tagged_sums(batch: DataFrame, symbols: DataFrame, words: DataFrame) -> DataFrame:
    """Posts and their sentiment per tagged company and time of writing."""
    tagged = (batch.where(F.col("xml").isNull())
              .select("at", "text", F.explode(F.array_distinct("tags")).alias("symbol"))
              .join(F.broadcast(symbols), "symbol", "left_semi"))
    stats = text_stats(tagged, "text", words, by=("symbol", "at"), per_text=False)
    return stats.select(utc_hour_start(F.col("at")).alias("hour_start"), "symbol", "at",
                        F.col("copies").alias("posts"), "sentiment")


def added_posts(sums: DataFrame) -> DataFrame:
    return sums.groupBy("hour_start", "symbol", "at").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("posts", "sentiment")])


def scored_items(batch: DataFrame, words: DataFrame) -> DataFrame:
    """News items with their sentiment; the order of their copies travels along."""
    fetched = batch.where(F.col("xml").isNotNull()).withColumnRenamed("at", "fetched_at")
    items = news_from_feeds(fetched).where(F.col("link").isNotNull()).withColumn(
        "copy", F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("npos")))
    return text_stats(items, "description", words, by=("company", "link", "copy", "published"),
                      per_text=False).select("company", "link", "copy", "published", "sentiment")


def latest_items(items: DataFrame) -> DataFrame:
    """One row per company and link, from the latest copy."""
    values = F.struct("published", "sentiment")
    return items.groupBy("company", "link").agg(
        F.max("copy").alias("copy"), F.max_by(values, "copy").alias("_v")).select(
        "company", "link", "copy", "_v.*")


class LiveTables:
    """What a live job keeps in its folder: sums of tagged posts, by hour; the news items; the
    latest time of each micro-batch; and the figures."""

    def __init__(self, spark: SparkSession, folder: str):
        self.posts = KeptTable(spark, f"{folder}/posts", ["hour_start"])
        self.news = KeptTable(spark, f"{folder}/news", ["company", "link"])
        self.clock = KeptTable(spark, f"{folder}/clock", ["name"], buckets=1)
        self.figures = KeptTable(spark, f"{folder}/figures", ["symbol"], buckets=1)

    def refresh(self, symbols: DataFrame, span: str) -> None:
        """Store the figures of the ``span`` of time that ends with the latest arrival."""
        latest = self.clock.rows().agg(F.max(F.unix_micros("as_of"))).first()[0]
        as_of = F.timestamp_micros(F.lit(latest).cast("bigint"))
        begin = as_of - F.expr(f"INTERVAL {span}")
        within = lambda time: (F.col(time) > begin) & (F.col(time) <= as_of)
        hours = symbols.sparkSession.range(1).select(F.explode(F.sequence(
            utc_hour_start(begin), as_of, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
        posts = (self.posts.rows_with(hours).where(within("at"))
                 .groupBy(F.col("symbol").alias("_tag")).agg(
                     F.sum("posts").alias("posts"), F.sum("sentiment").alias("post_sentiment")))
        news = (self.news.rows().where(within("published"))
                .groupBy(F.col("company").alias("symbol")).agg(
                    F.count(F.lit(1)).alias("news_items"),
                    F.sum("sentiment").alias("news_sentiment")))
        joined = (symbols.join(posts, ascii_upper(F.col("symbol")) == F.col("_tag"), "left")
                  .join(news, "symbol", "left").withColumn("as_of", as_of)
                  .fillna(0, ["posts", "post_sentiment", "news_items", "news_sentiment"]))
        total = F.col("post_sentiment") + F.col("news_sentiment")
        figures = joined.select("symbol", "as_of", "posts", "post_sentiment", "news_items",
                                "news_sentiment", total.alias("total_sentiment"))
        self.figures.replace_all(figures)


def start_live_sentiment(statuses: DataFrame, feed_docs: DataFrame, symbols: DataFrame,
                         words: DataFrame, folder: str, span: str = "24 hours",
                         **when) -> StreamingQuery:
    """Merge each micro-batch into the tables in ``folder`` and store the figures anew. A batch
    that is replayed after a failure is merged once."""
    tags = symbols.select(ascii_upper(F.col("symbol")).alias("symbol")).distinct()

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables, rows = LiveTables(batch.sparkSession, folder), spread(batch)
        tables.posts.merge(tagged_sums(rows, tags, words), added_posts, batch_id)
        tables.news.merge(scored_items(rows, words), latest_items)
        tables.clock.merge(rows.select(F.lit("latest").alias("name"), F.col("at").alias("as_of")),
                           lambda times: times.groupBy("name").agg(F.max("as_of").alias("as_of")))
        tables.refresh(symbols, span)

    return start(arrivals(statuses, feed_docs).writeStream.foreachBatch(merge),
                 f"{folder}/checkpoint", **when)


def live_company_sentiment(spark: SparkSession, data_dir: str, folder: str | None = None,
                           every: str | None = None, span: str = "24 hours") -> DataFrame:
    """Post and news sentiment of each watchlist company over the last 24 hours, or another
    ``span``, kept current while posts and feeds arrive.

    The span ends with the latest post or fetch, and late rows count if they fall into it. The
    figures in ``<folder>/figures`` are stored anew with every micro-batch; without ``every`` the
    job ends once all input is read."""
    folder = folder or job_folder(spark, "live_company_sentiment")
    await_all(start_live_sentiment(
        stream_table(spark, data_dir, "statuses"), stream_table(spark, data_dir, "feed_docs"),
        read_table(spark, data_dir, "watchlist").select("symbol"),
        inputs.unique_words(spark, data_dir), folder, span, **trigger(every)))
    figures = LiveTables(spark, folder).figures.rows()
    return spark.createDataFrame([], FIGURES) if figures is None else figures
