"""Article jobs over stored article-search replies: parsing, keyword search and desk rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.operators.article_index import ArticleIndex, article_tokens
from textpulse.operators.news import company_totals
from textpulse.operators.scoring import MAX_BROADCAST_WORDS, text_stats
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources import articles as article_src
from textpulse.sources.tables import read_table

DEFAULT_BEGIN = dt.date(2024, 3, 6)
DEFAULT_END = dt.date(2024, 3, 7)


def articles_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article element of every stored reply."""
    return inputs.articles(spark, data_dir)


def articles_with_words(articles: DataFrame, searches: DataFrame, key: str,
                        text: str) -> DataFrame:
    """``(key, article_id)`` for each article whose headline, abstract and lead paragraph together
    contain every token of a search's ``text``. A search without tokens finds nothing.

    Articles and searches meet on the search's rarest token only, so a common word beside it
    pairs nothing; the other tokens are looked up in the article's own. ``articles`` are read
    twice, so they should be stored.
    """
    held = articles.select("article_id", F.array_distinct(article_tokens()).alias("_held"))
    wanted = (searches.select(key, F.array_distinct(tokens(text)).alias("_words")).distinct()
              .where(F.size("_words") > 0))
    each = wanted.select(key, "_words", F.explode("_words").alias("tok"))
    side = F.broadcast if each.count() <= MAX_BROADCAST_WORDS else lambda rows: rows
    counts = (held.select(F.explode("_held").alias("tok"))
              .join(side(each.select("tok").distinct()), "tok", "left_semi")
              .groupBy("tok").agg(F.count(F.lit(1)).alias("_articles")))
    rarest = (each.join(counts, "tok", "left").groupBy(key, "_words").agg(
        F.min_by("tok", F.struct(F.coalesce("_articles", F.lit(0)), "tok")).alias("tok")))
    return (held.select("article_id", "_held", F.explode("_held").alias("tok"))
            .join(side(rarest), "tok")
            .where(F.size(F.array_except("_words", "_held")) == 0).select(key, "article_id"))


def search_articles(articles: DataFrame, queries: DataFrame) -> DataFrame:
    """Articles (one per id) whose headline, abstract and lead paragraph together contain every
    token of a query ``q``."""
    hits = articles_with_words(articles, queries.select("q").distinct(), "q", "q")
    return hits.join(articles, "article_id").select(
        "q", "article_id", "pub_date", "headline", "abstract", "lead_paragraph", "news_desk",
        "byline")


def search_texts(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(text,) for text in texts], "q string")


def article_search(spark: SparkSession, data_dir: str, begin: dt.date = DEFAULT_BEGIN,
                   end: dt.date = DEFAULT_END, searches: list[str] | None = None) -> DataFrame:
    """The given search texts, by default every stored request keyword, searched over the distinct
    articles in the date range.

    Replies are parsed once, into a new job folder; those without a readable ``docs`` array are
    set aside in ``<folder>/rejects``."""
    folder = job_folder(spark, "article_search")
    responses = inputs.table(spark, data_dir, "search_responses")
    article_src.reply_rows(responses).write.parquet(f"{folder}/replies")
    replies = spark.read.parquet(f"{folder}/replies")
    article_src.rejects_of(replies).write.parquet(f"{folder}/rejects")
    wanted = replies if searches is None else search_texts(spark, searches)
    unique = article_src.latest_articles(article_src.articles_of(replies))
    dated = unique.where(F.col("pub_date").between(F.lit(begin), F.lit(end)))
    dated.write.parquet(f"{folder}/articles")
    return search_articles(spark.read.parquet(f"{folder}/articles"), wanted)


def article_ranked_search(spark: SparkSession, data_dir: str, searches: list[str] | None = None,
                          folder: str | None = None, top: int = 20) -> DataFrame:
    """The most relevant articles for each of the given search texts, by default for every stored
    request keyword.

    The stored replies are added to the index kept in ``folder``, or to a new one, and the index
    answers the searches; :func:`search_article_index` asks it again without adding anything."""
    folder = folder or job_folder(spark, "article_ranked_search")
    responses = inputs.table(spark, data_dir, "search_responses")
    ArticleIndex(spark, folder).add(article_src.articles_from_json(responses))
    wanted = responses.select("q") if searches is None else search_texts(spark, searches)
    return search_article_index(spark, folder, wanted, top)


def search_article_index(spark: SparkSession, folder: str, searches: DataFrame,
                         top: int = 20) -> DataFrame:
    """The most relevant articles of the index kept in ``folder`` for each text in column ``q``."""
    index = ArticleIndex(spark, folder)
    fields = index.articles.rows().select("article_id", "headline", "pub_date")
    return index.search(searches, top).join(fields, "article_id").select(
        "q", "article_id", "rank", "relevance", "headline", "pub_date")


def article_sentiment_by_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news desk: distinct articles, those with a matched word in the lead paragraph, and
    their matched sentiment."""
    unique = inputs.unique_articles(spark, data_dir)
    stats = text_stats(unique, "lead_paragraph", inputs.matched_words(spark, data_dir),
                       by=("news_desk", "article_id"), per_text=False)
    totals = company_totals(stats, "news_desk")
    return totals.select("news_desk", F.col("items").alias("articles"),
                         F.col("scored_items").alias("scored"), "sentiment")


def company_article_sentiment(spark: SparkSession, data_dir: str,
                              searches: dict[str, str] | None = None) -> DataFrame:
    """Per watchlist symbol: distinct articles about the company, those with a matched word in
    the lead paragraph, and their matched sentiment; zeros if none is found.

    An article is about a company if it contains every word of its name, or of the text that
    ``searches`` gives for its symbol. Articles are parsed once, into a new job folder."""
    folder = job_folder(spark, "company_article_sentiment")
    inputs.unique_articles(spark, data_dir).write.parquet(f"{folder}/articles")
    articles = spark.read.parquet(f"{folder}/articles")
    watch = read_table(spark, data_dir, "watchlist").select("symbol", "company_name")
    if searches:
        given = F.create_map(*[F.lit(text) for pair in searches.items() for text in pair])
        watch = watch.withColumn("company_name", F.coalesce(
            F.try_element_at(given, F.col("symbol")), F.col("company_name")))
    found = (articles_with_words(articles, watch, "symbol", "company_name")
             .join(articles.select("article_id", "lead_paragraph"), "article_id"))
    stats = text_stats(found, "lead_paragraph", inputs.matched_words(spark, data_dir),
                       by=("symbol", "article_id"), per_text=False)
    totals = watch.select("symbol").join(company_totals(stats, "symbol"), "symbol", "left")
    return totals.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).alias(name) for c, name in (
        ("items", "articles"), ("scored_items", "scored"), ("sentiment", "sentiment"))])
