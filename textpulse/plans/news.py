"""Company news jobs over stored feed documents.

Feeds are parsed once per job with ``from_xml``; items are scored with the broadcast word
table and rolled up per company, per fetch, per distinct item or per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import tokens, utc_date
from textpulse.operators import news as news_ops
from textpulse.operators.scoring import text_stats
from textpulse.plans import inputs
from textpulse.plans.posts import company_post_sentiment
from textpulse.session import job_folder
from textpulse.sources import feeds
from textpulse.sources.lexicon import lexicon_rejects
from textpulse.sources.stored import KeptTable
from textpulse.sources.tables import read_table

NEWS_JSON_SCHEMA = ("id string, company string, title string, link string, "
                    "description string, published timestamp")


def news_from_feeds(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """One news row per item or entry of every parsed feed document: those of the stored table, or
    those in a folder of feed ``files``."""
    return feeds.news_from_feed_files(spark, files) if files else inputs.news(spark, data_dir)


def news_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items whose description has a visible character, returned untrimmed."""
    return feeds.news_descriptions(inputs.news(spark, data_dir))


def company_docs(spark: SparkSession, data_dir: str,
                 symbols: list[str] | None = None) -> DataFrame:
    """Stored feed documents of the given ticker symbols; by default every watchlist symbol."""
    wanted = symbols if symbols is not None else read_table(spark, data_dir, "watchlist")
    return feeds.docs_for_company(inputs.table(spark, data_dir, "feed_docs"), wanted)


def news_for_company(spark: SparkSession, data_dir: str,
                     symbols: list[str] | None = None) -> DataFrame:
    """News items of the given ticker symbols; by default every watchlist symbol. Only their
    documents are parsed."""
    return feeds.news_from_feeds(company_docs(spark, data_dir, symbols))


def feed_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: fetches, unparsed and empty documents, items, and items lacking a
    usable description."""
    return feeds.feed_parse_report(inputs.table(spark, data_dir, "feed_docs"))


def news_sentiment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items whose description contains a word-list word, with the matched sum."""
    return news_ops.news_sentiment_matched(inputs.stored_news(spark, data_dir),
                                           inputs.matched_words(spark, data_dir))


def news_sentiment_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news item scored against the one-score-per-word list; no match gives 0."""
    return news_ops.news_sentiment_all(inputs.stored_news(spark, data_dir),
                                       inputs.unique_words(spark, data_dir))


def company_news_sentiment_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: item rows (one per item per fetch), items with a match, matched sum."""
    items = inputs.news(spark, data_dir)
    scores = news_ops.item_scores(items, inputs.matched_words(spark, data_dir), "company", "id")
    return news_ops.company_totals(scores, "company")


def company_news_sentiment(spark: SparkSession, data_dir: str,
                           symbols: list[str] | None = None) -> DataFrame:
    """The per-company news figure, written as a table with its quarantines.

    Writes, under a new job folder: ``lexicon_rejects`` (malformed word-list lines),
    ``parsed`` (every document's items), ``feed_rejects`` (documents that are not RSS 2.0 or
    Atom) and ``company_sentiment``. Documents are parsed once, into the shared folder, and read
    back from there. With ``symbols`` only the documents of these companies are read. Returns
    the stored result.
    """
    folder = job_folder(spark, "company_news_sentiment")
    lexicon_rejects(read_table(spark, data_dir, "lexicon_lines")).write.parquet(
        f"{folder}/lexicon_rejects")
    docs = (inputs.table(spark, data_dir, "feed_docs") if symbols is None
            else company_docs(spark, data_dir, symbols))
    feeds.parse_feed_docs(docs).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    (parsed.where(F.col("kind").isNull()).select("fetch_id", "company", "fetched_at")
     .write.parquet(f"{folder}/feed_rejects"))
    items = feeds.items_of(parsed).select(*feeds.NEWS_COLUMNS)
    scores = news_ops.item_scores(items, inputs.matched_words(spark, data_dir), "company", "id")
    news_ops.company_totals(scores, "company").write.parquet(f"{folder}/company_sentiment")
    return spark.read.parquet(f"{folder}/company_sentiment")


def feed_fetch_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matched-sentiment result per stored fetch; unparsed or empty fetches give 0s."""
    docs = inputs.table(spark, data_dir, "feed_docs")
    items = feeds.news_from_feeds(docs)
    scores = news_ops.item_scores(items, inputs.matched_words(spark, data_dir), "fetch_id", "id")
    per_fetch = news_ops.company_totals(scores, "fetch_id").withColumnRenamed(
        "fetch_id", "_fetch")
    fetches = docs.select("fetch_id", feeds.company_symbol(F.col("company")).alias("company"),
                          "fetched_at")
    joined = fetches.join(per_fetch, fetches["fetch_id"] == per_fetch["_fetch"], "left")
    return joined.select("fetch_id", "company", "fetched_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("items", "scored_items", "sentiment")])


def news_items_upsert(spark: SparkSession, data_dir: str,
                      folder: str | None = None) -> DataFrame:
    """Distinct news items with first and last sighting, as a stored table keyed by company and
    link.

    With ``folder`` the fetches are merged into the tables kept there, otherwise into new ones.
    Sightings are keyed by ``(fetch_id, pos)``, so merging the same fetches again, or in another
    order, changes nothing. Both tables are cut into buckets by company and link, and only the
    items of buckets with new sightings are derived again."""
    folder = folder or job_folder(spark, "news_items_upsert")
    sightings = KeptTable(spark, f"{folder}/sightings", ["company", "link"])
    items = KeptTable(spark, f"{folder}/items", ["company", "link"])
    changed = sightings.merge(news_ops.news_item_sightings(inputs.news(spark, data_dir)),
                              lambda rows: news_ops.merge_sightings(None, rows))
    if changed:
        items.replace(news_ops.news_items(sightings.rows(changed)), changed)
    return items.rows()


def distinct_news_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item view computed directly from all fetches (no stored table)."""
    sightings = news_ops.news_item_sightings(inputs.news(spark, data_dir))
    return news_ops.news_items(sightings)


def company_unique_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company news sentiment counted once per distinct item (latest copy's description)."""
    items = distinct_news_items(spark, data_dir)
    scores = news_ops.item_scores(items, inputs.matched_words(spark, data_dir), "company", "link")
    return news_ops.company_totals(scores, "company")


def company_daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and UTC publication day: distinct items, all-mode sentiment, passion."""
    items = distinct_news_items(spark, data_dir).withColumn("day", utc_date(F.col("published")))
    stats = text_stats(items, "description", inputs.unique_words(spark, data_dir),
                       by=("company", "day"), per_text=False)
    return stats.select("company", "day", F.col("copies").alias("items"), "sentiment", "passion")


def company_news_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each company's distinct-item news sentiment.

    From the daily figures (distinct items by UTC publication day, all-mode scores), each
    company day is compared with the company's previous day that had items: ``change`` is
    the difference in sentiment, null on a company's first day. Items without a publication
    time have no day and are left out. The window runs over daily aggregates, one row per
    company and day, so a company with many items still has few rows to order."""
    daily = company_daily_news_sentiment(spark, data_dir).where(F.col("day").isNotNull())
    order = Window.partitionBy("company").orderBy("day")
    previous = daily.withColumn("previous_day", F.lag("day").over(order)).withColumn(
        "previous_sentiment", F.lag("sentiment").over(order))
    return previous.select("company", "day", "items", "sentiment", "previous_day",
                           (F.col("sentiment") - F.col("previous_sentiment")).alias("change"))


def company_news_keywords(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The words that set each company's news apart from the news of all other companies.

    Distinct items holding a word are counted per company; words more common in the company's
    items than in the others' are ranked by the log-likelihood ratio of the two shares. Only
    counts are joined and ranked, at most one row per company and word."""
    words = F.array_distinct(tokens(F.concat_ws(" ", "title", "description")))
    items = distinct_news_items(spark, data_dir).select("company", words.alias("words"))
    path = f"{job_folder(spark, 'company_news_keywords')}/items"
    items.write.parquet(path)
    items = spark.read.parquet(path)
    sizes = items.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    every = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    held = (items.select("company", F.explode("words").alias("word"))
            .groupBy("company", "word").agg(F.count(F.lit(1)).alias("items")))
    both = held.withColumn("j", F.sum("items").over(Window.partitionBy("word")) - F.col("items"))
    k, j, n, m = F.col("items"), F.col("j"), F.col("n"), F.lit(every) - F.col("n")
    share = (k + j) / F.lit(every)
    score = 2 * (k * F.log(k / (n * share))
                 + F.when(j > 0, j * F.log(j / (m * share))).otherwise(0.0))
    best = Window.partitionBy("company").orderBy(F.desc("score"), "word")
    return (both.join(sizes, "company").where(k * m > j * n).withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("company", "word", "rank", "items", j.alias("other_items"), "score"))


def news_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every news row as JSON lines and read the files back with a declared schema.

    Nulls are written explicitly and timestamps keep microseconds, so the rows come back
    unchanged."""
    folder = job_folder(spark, "news_json_roundtrip")
    news = inputs.news(spark, data_dir).select("id", "company", "title", "link", "description",
                                               "published")
    (news.write.option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(f"{folder}/news_json"))
    return (spark.read.schema(NEWS_JSON_SCHEMA)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST")
            .json(f"{folder}/news_json"))


def company_combined_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist symbol: tagged-post sentiment plus per-company news sentiment."""
    post = company_post_sentiment(spark, data_dir)
    news = company_news_sentiment_frame(spark, data_dir).select(
        F.col("company").alias("_company"), F.col("items").alias("news_items"),
        F.col("sentiment").alias("news_sentiment"))
    joined = post.join(news, post["symbol"] == news["_company"], "left")
    return joined.select(
        "symbol", "posts", F.col("sentiment").alias("post_sentiment"),
        F.coalesce("news_items", F.lit(0)).cast("bigint").alias("news_items"),
        F.coalesce("news_sentiment", F.lit(0)).cast("bigint").alias("news_sentiment"),
        (F.col("sentiment") + F.coalesce("news_sentiment", F.lit(0))).cast("bigint")
        .alias("total_sentiment"))
