"""An inverted index over articles, kept in a folder and searched by relevance.

The index has three kept tables: the articles, their lengths in tokens, and the postings, one row
per token and article, cut into buckets by token. A search reads the lengths and the buckets of its
own tokens. When a later copy of an article replaces an earlier one, tokens that it no longer has
get a posting with no occurrences, so nothing has to be looked up and deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.session import checkpoint_root
from textpulse.sources.articles import latest_articles
from textpulse.sources.stored import KeptTable

#: Relevance is summed in whole units of this size, so equal articles get equal sums whatever the
#: order in which their tokens are added.
UNIT = 1e-12

TEXT_FIELDS = ("headline", "abstract", "lead_paragraph")


def article_tokens(copy: str = "") -> Column:
    """All token occurrences of an article's headline, abstract and lead paragraph."""
    return tokens(F.concat_ws(" ", *(copy + field for field in TEXT_FIELDS)))


def copy_order(copy: str) -> Column:
    """What decides between copies of an article: the latest reply, then the first place in it."""
    return F.struct(F.col(f"{copy}requested_at"), F.col(f"{copy}request_id"),
                    (-F.col(f"{copy}pos")).alias("npos"))


def latest_postings(postings: DataFrame) -> DataFrame:
    """One posting per token and article, from the article's latest copy."""
    return postings.groupBy("token", "article_id").agg(
        F.max("copy").alias("copy"), F.max_by("found", "copy").alias("found"))


class ArticleIndex:
    """The index kept in ``folder``, with any number of articles already in it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.articles = KeptTable(spark, f"{folder}/articles", ["article_id"])
        self.lengths = KeptTable(spark, f"{folder}/lengths", ["article_id"])
        self.postings = KeptTable(spark, f"{folder}/postings", ["token"])

    def add(self, articles: DataFrame) -> None:
        """Add article rows; adding the same ones again, or in another order, changes nothing.

        Postings are stored first: if that is all a run gets done, the next one finds the same
        articles new and repeats it."""
        checkpoint_root(self.spark)
        combine = lambda rows: latest_articles(rows, keep_order=True)
        new = combine(articles).checkpoint()
        stored = self.articles.rows()
        old = (new.limit(0) if stored is None else stored).alias("old")
        later = F.col("old.article_id").isNull() | (copy_order("new.") > copy_order("old."))
        changed = new.alias("new").join(old, "article_id", "left").where(later)
        words = changed.select(
            "article_id", copy_order("new.").alias("copy"),
            article_tokens("new.").alias("words"),
            F.array_distinct(article_tokens("old.")).alias("before"))
        marked = lambda words, present: F.transform(words, lambda word: F.struct(
            word.alias("token"), F.lit(present).alias("present")))
        occurrences = words.select(
            "article_id", "copy", F.size("words").alias("length"),
            F.inline(F.concat(marked("words", True), marked("before", False))))
        found = F.struct(F.count_if("present").alias("n"), F.max("length").alias("length"))
        self.postings.merge(
            occurrences.groupBy("token", "article_id", "copy").agg(found.alias("found")),
            latest_postings)
        self.lengths.merge(
            words.select("article_id", "copy", F.size("words").alias("length")),
            lambda rows: rows.groupBy("article_id").agg(
                F.max("copy").alias("copy"), F.max_by("length", "copy").alias("length")))
        self.articles.merge(new, combine)

    def search(self, searches: DataFrame, top: int) -> DataFrame:
        """``(q, article_id, rank, relevance)`` of the ``top`` most relevant articles for each text
        in column ``q``, ties included. Null texts and those without tokens find nothing."""
        articles, mean_length = self.lengths.rows().agg(F.count(F.lit(1)), F.avg("length")).first()
        wanted = (searches.select("q").distinct()
                  .select("q", F.explode(F.array_distinct(tokens("q"))).alias("token")))
        held = self.postings.rows_with(wanted.select("token")).where("found.n > 0")
        hits = held.join(wanted, "token").select("q", "token", "article_id", "found.*")
        holding = (held.join(wanted.select("token").distinct(), "token", "left_semi")
                   .groupBy("token").agg(F.count(F.lit(1)).alias("holding")))
        rarity = F.log(1 + (articles - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
        weight = rarity * 2.2 * F.col("n") / (
            F.col("n") + 0.3 + 0.9 * F.col("length") / (mean_length or 1))
        scored = (hits.join(holding, "token").groupBy("q", "article_id").agg(
                      (F.sum(F.round(weight / UNIT).cast("bigint")) * UNIT).alias("relevance")))
        best = Window.partitionBy("q").orderBy(F.desc("relevance"))
        return scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
