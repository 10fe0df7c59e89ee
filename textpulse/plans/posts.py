"""Post jobs over the stored status table: ingest views, scoring and rollups.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import seconds_between, tokens, utc_date, utc_hour_start
from textpulse.operators import posts as post_ops
from textpulse.operators.aggregates import emotion_means as means_of
from textpulse.operators.aggregates import mean, ranked_within
from textpulse.operators.scoring import per_row, repeated, text_stats
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources import statuses as status_src
from textpulse.sources.stored import KeptTable
from textpulse.sources.tables import read_table


def posts_from_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat posts of every status that has a place."""
    return inputs.posts(spark, data_dir)


def posts_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status row's distinct hashtags as typed."""
    return status_src.posts_hashtags(inputs.statuses(spark, data_dir))


def posts_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state code of every status with a place."""
    return status_src.posts_city_state(inputs.statuses(spark, data_dir))


def posts_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that are not retweets."""
    return post_ops.posts_originals(inputs.posts(spark, data_dir))


def posts_by_language(spark: SparkSession, data_dir: str,
                      exclude=("en",), include=None) -> DataFrame:
    """Posts selected by account language; English is left out by default."""
    return post_ops.posts_by_language(inputs.posts(spark, data_dir), exclude, include)


def posts_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose country, state and city are all known."""
    return post_ops.posts_with_location(inputs.posts(spark, data_dir))


def posts_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that name a country."""
    return post_ops.posts_with_country(inputs.posts(spark, data_dir))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered token occurrences ``(id, pos, token)`` of every status text."""
    st = inputs.statuses(spark, data_dir)
    return st.select("id", F.posexplode(tokens("text")).alias("pos", "token"))


def _status_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every status row. Equal rows are scored together and then repeated, so the table
    is read once and its texts are never shuffled."""
    stats = text_stats(inputs.statuses(spark, data_dir), "text",
                       inputs.unique_words(spark, data_dir), by=("id",))
    return repeated(per_row(stats, "id"), "copies")


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, sentiment)`` per status row against the one-score-per-word list."""
    return _status_scores(spark, data_dir).select("id", "sentiment")


def text_passion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, passion)``: the sum of absolute word scores per status row."""
    return _status_scores(spark, data_dir).select("id", "passion")


def text_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, sentiment, passion, count = 1)`` per status row."""
    return _status_scores(spark, data_dir).select(
        "id", "sentiment", "passion", F.lit(1).cast("bigint").alias("count"))


def post_sentiment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-English posts with a matched word, each row carrying its id's pooled score."""
    return post_ops.post_sentiment_matched(inputs.posts(spark, data_dir),
                                           inputs.matched_words(spark, data_dir))


def post_sentiment_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post in any language scored on its own; unknown words count 0."""
    return post_ops.post_sentiment_all(inputs.posts(spark, data_dir),
                                       inputs.unique_words(spark, data_dir))


def token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lexicon entry matched by a token of a non-English post."""
    return post_ops.post_token_scores(inputs.posts(spark, data_dir),
                                      inputs.lexicon_entries(spark, data_dir))


def emotion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion triples of all posts added up per account language."""
    stats = text_stats(inputs.posts(spark, data_dir), "text",
                       inputs.unique_words(spark, data_dir), by=("lang",), per_text=False)
    return stats.select("lang", "sentiment", "passion", F.col("copies").alias("count"))


def emotion_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post count and mean passion and sentiment per account language."""
    return means_of(emotion_rollup(spark, data_dir), "lang")


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, sentiment, passion and mean sentiment per country of posts with a place."""
    stats = text_stats(inputs.posts(spark, data_dir), "text",
                       inputs.unique_words(spark, data_dir), by=("country_code",),
                       per_text=False)
    return stats.select("country_code", F.col("copies").alias("posts"), "sentiment", "passion",
                        mean("sentiment", "copies").alias("mean_sentiment"))


def sentiment_by_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, sentiment and passion per (country, state, city) of fully located posts."""
    located = post_ops.posts_with_location(inputs.posts(spark, data_dir))
    stats = text_stats(located, "text", inputs.unique_words(spark, data_dir),
                       by=("country_code", "state_code", "city"), per_text=False)
    return stats.select("country_code", "state_code", "city", F.col("copies").alias("posts"),
                        "sentiment", "passion")


CUBE_DIMENSIONS = {"lang": "by_lang", "country_code": "by_country", "hour_start": "by_hour"}


def emotion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, sentiment and passion for every combination of account language, country and UTC
    hour, with all subtotals, as one stored table.

    The flags ``by_lang``, ``by_country`` and ``by_hour`` tell what a row is split by; the other
    dimensions are null and stand for all values. Tokens are summed once, per full combination;
    the subtotals add those sums up."""
    rows = inputs.posts(spark, data_dir).withColumn("hour_start", utc_hour_start(F.col("ts")))
    stats = text_stats(rows, "text", inputs.unique_words(spark, data_dir),
                       by=tuple(CUBE_DIMENSIONS), per_text=False)
    totals = stats.cube(*CUBE_DIMENSIONS).agg(
        *[(F.grouping(column) == 0).alias(flag) for column, flag in CUBE_DIMENSIONS.items()],
        F.sum("copies").alias("posts"), F.sum("sentiment").alias("sentiment"),
        F.sum("passion").alias("passion"))
    path = f"{job_folder(spark, 'emotion_cube')}/totals"
    (totals.select(*CUBE_DIMENSIONS.values(), *CUBE_DIMENSIONS, "posts", "sentiment", "passion")
     .write.parquet(path))
    return spark.read.parquet(path)


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion totals per hashtag: rows are first summed per distinct tag set, then each
    set's sums are credited to each of its tags."""
    tagged = inputs.posts(spark, data_dir).where(F.exists("hashtags", lambda t: t != ""))
    stats = text_stats(tagged, "text", inputs.unique_words(spark, data_dir), by=("hashtags",),
                       per_text=False)
    per_tag = stats.select(F.explode(F.filter("hashtags", lambda t: t != "")).alias("hashtag"),
                           "copies", "sentiment", "passion")
    totals = per_tag.groupBy("hashtag").agg(
        F.sum("copies").cast("bigint").alias("posts"),
        F.sum("sentiment").cast("bigint").alias("sentiment"),
        F.sum("passion").cast("bigint").alias("passion"))
    return totals.withColumn("mean_sentiment", mean("sentiment", "posts"))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series over every status row; ``scored`` counts rows with a lexicon word."""
    st = inputs.statuses(spark, data_dir).withColumn("hour_start", utc_hour_start(F.col("ts")))
    stats = text_stats(st, "text", inputs.unique_words(spark, data_dir), by=("hour_start",))
    return stats.groupBy("hour_start").agg(
        F.sum("copies").cast("bigint").alias("posts"),
        F.sum(F.when(F.col("matches") > 0, F.col("copies")).otherwise(0))
        .cast("bigint").alias("scored"),
        F.sum("sentiment").cast("bigint").alias("sentiment"),
        F.sum("passion").cast("bigint").alias("passion"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows arriving more than 5 minutes late and the longest delay per hour of ts."""
    st = inputs.statuses(spark, data_dir)
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return st.groupBy(utc_hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 300.0).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))


def posts_latest_snapshot(spark: SparkSession, data_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Latest version of each status id, merged into a stored table keyed by id: the one kept in
    ``folder``, or a new one.

    The merge keeps, per id, the row with the latest ``received_at`` and then the larger retweet
    count, a total order, so merging the same rows again, or in another order, leaves the table
    unchanged."""
    folder = folder or job_folder(spark, "posts_latest_snapshot")
    table = KeptTable(spark, f"{folder}/snapshots", ["id"])
    table.merge(post_ops.snapshot_rows(inputs.statuses(spark, data_dir)), post_ops.latest_of)
    return table.rows().drop("is_retweet")


def user_emotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author over distinct statuses (latest snapshot of each id): posts, retweets,
    sentiment, passion and mean sentiment."""
    latest = post_ops.latest_snapshots(inputs.statuses(spark, data_dir))
    stats = text_stats(latest, "text", inputs.unique_words(spark, data_dir), by=("user_id",),
                       per_text=False, row_counts={"retweets": F.col("is_retweet")})
    return stats.select("user_id", F.col("copies").alias("posts"), "retweets", "sentiment",
                        "passion", mean("sentiment", "copies").alias("mean_sentiment"))


def author_burst_report(spark: SparkSession, data_dir: str, factor: float = 3.0,
                        min_posts: int = 5) -> DataFrame:
    """Hours in which an author posted far above their usual rate, to expose automated
    accounts.

    Over distinct statuses (latest snapshot of each id), posts are counted per author and UTC
    hour. An author's usual rate is the median of those hourly counts over the hours in
    which they posted (the lower median, from a mergeable quantile sketch). A burst hour has
    at least ``min_posts`` posts and more than ``factor`` times that median. Hourly counts
    are aggregated before the median, so even the busiest account has one row per hour."""
    latest = post_ops.latest_of(post_ops.snapshot_rows(inputs.statuses(spark, data_dir)),
                                ("user_id", "ts"))
    hourly = latest.groupBy("user_id", utc_hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"))
    usual = hourly.groupBy("user_id").agg(
        F.percentile_approx("posts", 0.5, 10000).alias("median_hourly"),
        F.count(F.lit(1)).alias("active_hours"))
    joined = hourly.join(usual, "user_id")
    burst = (F.col("posts") >= min_posts) & (F.col("posts") > F.col("median_hourly") * factor)
    return joined.where(burst).select(
        "user_id", "hour_start", "posts", F.col("median_hourly").cast("bigint"),
        "active_hours", (F.col("posts") / F.col("median_hourly")).alias("ratio"))


def _tagged_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    st = inputs.statuses(spark, data_dir)
    return st.withColumn("tags", status_src.tag_set())


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of each UTC day, ties included."""
    st = _tagged_statuses(spark, data_dir)
    uses = st.select(utc_date(F.col("ts")).alias("day"), F.explode("tags").alias("hashtag"))
    counts = uses.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return ranked_within(counts, "day", "posts", 10).withColumn("rank", F.col("rank").cast("int"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses carrying each unordered pair of distinct hashtags (tag_a < tag_b).

    Pairs are formed inside one status's own small tag set with array functions, then
    counted with partial aggregation."""
    st = _tagged_statuses(spark, data_dir).select(F.array_sort("tags").alias("tags"))
    pairs = F.flatten(F.transform(
        "tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                         lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = st.where(F.size("tags") > 1).select(F.explode(pairs).alias("p"))
    return exploded.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts"))


def approx_top_hashtags(spark: SparkSession, data_dir: str,
                        min_share: float = 0.01) -> DataFrame:
    """Hashtags carried by at least ``min_share`` of all status rows, with their counts.

    Counts are combined per task before the shuffle, so only one row per distinct tag and
    task crosses the network; the row total is a scalar subquery, not a join.
    """
    st = _tagged_statuses(spark, data_dir)
    total = st.select(F.count(F.lit(1))).scalar()
    counts = st.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts_estimate"))
    return counts.where(F.col("posts_estimate") >= total * F.lit(min_share))


def approx_distinct_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct authors per
    country among statuses with a place; null and '' countries form one group ''."""
    st = inputs.statuses(spark, data_dir).where(F.col("place").isNotNull())
    return st.groupBy(F.coalesce(F.col("place.country"), F.lit("")).alias("country")).agg(
        F.approx_count_distinct("user.id", rsd=0.01).cast("double").alias("users_estimate"))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of status sentiment per account language.

    Rows are counted per language and sentiment. A language has few different sentiments, so the
    values are read off its running counts without a sketch's error."""
    st = inputs.statuses(spark, data_dir).withColumn("lang", F.col("user.lang"))
    stats = text_stats(st, "text", inputs.unique_words(spark, data_dir), by=("lang",))
    counts = per_row(stats, "lang").groupBy("lang", "sentiment").agg(
        F.sum("copies").alias("rows"))
    group = Window.partitionBy("lang")
    ranked = counts.select("lang", "sentiment", F.sum("rows").over(group).alias("total"),
                           F.sum("rows").over(group.orderBy("sentiment")).alias("upto"))
    return ranked.groupBy("lang").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("sentiment")))
        .alias(f"p{percent}") for percent in (50, 90, 99)])


def tagged_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(text, ts, _symbol)`` for each status row and watchlist symbol that it tags, ASCII case
    ignored. Other rows are dropped before their text is split into tokens."""
    tracked = read_table(spark, data_dir, "watchlist").select(
        post_ops.ascii_upper(F.col("symbol")).alias("_symbol")).distinct()
    tags = F.array_distinct(F.transform(status_src.tag_set(), lambda t: post_ops.ascii_upper(t)))
    return (inputs.statuses(spark, data_dir).select("text", "ts", F.explode(tags).alias("_symbol"))
            .join(tracked, "_symbol", "left_semi"))


def company_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist symbol: status rows tagging it (ASCII case ignored), their sentiment
    and passion; symbols without posts get zeros."""
    watch = read_table(spark, data_dir, "watchlist").select("symbol")
    stats = text_stats(tagged_statuses(spark, data_dir), "text",
                       inputs.unique_words(spark, data_dir), by=("_symbol",), per_text=False)
    per_symbol = stats.withColumnRenamed("copies", "posts")
    joined = watch.join(per_symbol, post_ops.ascii_upper(watch["symbol"]) == per_symbol["_symbol"],
                        "left")
    return joined.select(
        "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("posts", "sentiment", "passion")])
