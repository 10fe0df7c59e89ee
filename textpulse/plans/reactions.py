"""How posts about a company react to its news."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.operators import news as news_ops
from textpulse.operators.aggregates import mean
from textpulse.operators.scoring import text_stats
from textpulse.plans import inputs
from textpulse.plans.news import news_for_company
from textpulse.plans.posts import tagged_statuses


def company_news_reaction(spark: SparkSession, data_dir: str,
                          span: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per dated news item of a watchlist company: posts tagging the company within ``span``
    before and after its publication, and how their mean sentiment shifts.

    Items are never paired with posts. Posts are summed per company and moment, and time is cut
    into slices as long as the span. A span that begins inside a slice ends inside the next one,
    so its sum is the rest of the first slice plus the beginning of the second. Each task holds
    the moments of one company and slice."""
    words = inputs.unique_words(spark, data_dir)
    length = span // dt.timedelta(microseconds=1)
    posts = text_stats(tagged_statuses(spark, data_dir), "text", words, by=("_symbol", "ts"),
                       per_text=False).select(
        F.col("_symbol").alias("company"), F.unix_micros("ts").alias("_at"),
        F.col("copies").alias("posts"), "sentiment")
    items = news_ops.news_items(news_ops.news_item_sightings(news_for_company(spark, data_dir)))
    edges = text_stats(items.where(F.col("published").isNotNull()), "description", words,
                       by=("company", "link", "published"), per_text=False).select(
        "company", "link", "published", F.col("sentiment").alias("news_sentiment"),
        F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_edge")).withColumn(
        "_at", F.unix_micros("published") + F.col("_edge") * F.lit(length))

    timeline = posts.unionByName(edges, allowMissingColumns=True).withColumn(
        "_slice", F.col("_at") - F.pmod(F.col("_at"), F.lit(length)))
    whole = Window.partitionBy("company", "_slice")
    earlier = whole.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)

    def total(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    sums = timeline.select("*", *[total(c, earlier).alias(f"_begin_{c}")
                                  for c in ("posts", "sentiment")],
                           *[(total(c, whole) - total(c, earlier)).alias(f"_rest_{c}")
                             for c in ("posts", "sentiment")]).where(F.col("_edge").isNotNull())

    def between(name: str, start: int) -> Column:
        return F.sum(F.when(F.col("_edge") == start, F.col(f"_rest_{name}"))
                     .when(F.col("_edge") == start + 1, F.col(f"_begin_{name}"))).cast("bigint")

    return sums.groupBy("company", "link", "published", "news_sentiment").agg(
        between("posts", -1).alias("posts_before"), between("posts", 0).alias("posts_after"),
        between("sentiment", -1).alias("sentiment_before"),
        between("sentiment", 0).alias("sentiment_after")).withColumn(
        "shift", mean("sentiment_after", "posts_after") - mean("sentiment_before", "posts_before"))
