"""Alerts on days when a company's sentiment leaves its usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import utc_date
from textpulse.operators.posts import ascii_upper
from textpulse.operators.scoring import text_stats
from textpulse.plans import inputs
from textpulse.plans.news import company_daily_news_sentiment
from textpulse.plans.posts import tagged_statuses
from textpulse.session import job_folder
from textpulse.sources.tables import read_table

#: Differences this close to the limit, as a share of it, are rounding and no alert.
TOLERANCE = 1e-9


def daily_company_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(symbol, source, day, sentiment)`` per watchlist symbol, for its news and for the posts
    that tag it. Days without items or posts have no row."""
    watch = read_table(spark, data_dir, "watchlist").select("symbol")
    news = company_daily_news_sentiment(spark, data_dir).where(F.col("day").isNotNull())
    posts = text_stats(tagged_statuses(spark, data_dir).withColumn("day", utc_date(F.col("ts"))),
                       "text", inputs.unique_words(spark, data_dir), by=("_symbol", "day"),
                       per_text=False)
    return (watch.join(news, F.col("symbol") == F.col("company"))
            .select("symbol", F.lit("news").alias("source"), "day", "sentiment")
            .unionByName(watch.join(posts, ascii_upper(F.col("symbol")) == F.col("_symbol"))
                         .select("symbol", F.lit("posts").alias("source"), "day", "sentiment")))


def company_sentiment_alerts(spark: SparkSession, data_dir: str, days: int = 7,
                             band: float = 2.0) -> DataFrame:
    """Days on which a watchlist company's news or tagged-post sentiment differs from the average
    of the ``days`` calendar days before by more than ``band`` standard deviations.

    Fewer than two earlier values give no alert. The windows run over daily sums, so a busy
    company has one row a day. Alerts are written as a table in a new job folder."""
    before = (Window.partitionBy("symbol", "source").orderBy(F.unix_date("day"))
              .rangeBetween(-days, -1))
    series = daily_company_sentiment(spark, data_dir).select(
        "symbol", "source", "day", "sentiment", F.avg("sentiment").over(before).alias("average"),
        F.stddev_samp("sentiment").over(before).alias("deviation"),
        F.count("sentiment").over(before).alias("_values"))
    beyond = F.abs(F.col("sentiment") - F.col("average")) \
        > band * F.col("deviation") * (1 + TOLERANCE)
    folder = job_folder(spark, "company_sentiment_alerts")
    series.where((F.col("_values") > 1) & beyond).drop("_values").write.parquet(folder)
    return spark.read.parquet(folder)
