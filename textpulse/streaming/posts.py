"""Structured Streaming jobs over the status stream and the raw streaming-API lines.

Each ``start_*`` function takes a streaming DataFrame (a file stream of the stored table) and
a job folder, and starts one query with its checkpoint under that folder. The ``(spark,
data_dir)`` wrappers run the query over the stored table until it has consumed everything
and return the stored result.

State and restarts: progress lives in the checkpoint; running aggregates keep their state in
the state store (RocksDB when configured by :mod:`textpulse.session`); micro-batch outputs
are written per batch id with overwrite, so a replayed batch replaces its own output. A stop
and restart from the same folder therefore neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.text import tokens, utc_hour_start
from textpulse.operators.posts import (post_sentiment_matched, posts_by_language,
                                       stream_ready)
from textpulse.operators.scoring import repeated, text_stats
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources import keyed
from textpulse.sources.raw_posts import posts_and_withdrawals, split_raw_posts
from textpulse.sources.statuses import POST_COLUMNS, POST_SCHEMA, posts_from_status, tag_set
from textpulse.sources.stored import KeptTable
from textpulse.sources.tables import spread, stream_table
from textpulse.streaming.runner import (await_all, batch_writer, read_batches, running_state,
                                         start, stored_batch, trigger)

SCORED_POST_SCHEMA = POST_SCHEMA + ", sentiment bigint"
INTERVAL_MICROS = 10_000_000


def stream_posts(statuses: DataFrame) -> DataFrame:
    """Original posts with a place, text and language: the stream's post rows."""
    return stream_ready(posts_from_status(statuses))


# --- ingest -------------------------------------------------------------------------------

def start_post_ingest(statuses: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Append the stream's post rows to ``<folder>/posts`` (an exactly-once file sink)."""
    writer = stream_posts(statuses).writeStream.format("parquet").outputMode("append")
    return start(writer, f"{folder}/checkpoint", path=f"{folder}/posts", **trigger)


def post_stream_ingest(spark: SparkSession, data_dir: str,
                       folder: str | None = None, every: str | None = None) -> DataFrame:
    """Original posts with a place, text and language, appended from the status stream."""
    folder = folder or job_folder(spark, "post_stream_ingest")
    await_all(start_post_ingest(stream_table(spark, data_dir, "statuses"), folder,
                                **trigger(every)))
    return spark.read.schema(POST_SCHEMA).parquet(f"{folder}/posts")


# --- scored posts per micro-batch and the running total -----------------------------------

def roundtrip_batch(batch: DataFrame) -> DataFrame:
    """One micro-batch's non-English post rows after the keyed-JSON export and import that
    the stream applies as its codec step; ``ts`` travels next to the pair."""
    posts = posts_by_language(stream_posts(batch))
    pairs = keyed.posts_to_keyed_json(posts, keep=("ts",))
    back = keyed.posts_from_keyed_json(pairs, value_col="json", keep=("ts",))
    return back.select(*POST_COLUMNS)


def start_post_sentiment(statuses: DataFrame, matched_words: DataFrame, folder: str,
                         **trigger) -> StreamingQuery:
    """Write each micro-batch's scored posts to ``<folder>/scored_posts/batch_id=<n>``.

    The round-tripped posts are read twice (token matches and the join back), so they are stored
    in between, under ``<folder>/posts``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        posts = stored_batch(roundtrip_batch(spread(batch)), f"{folder}/posts", batch_id)
        (post_sentiment_matched(posts, matched_words).write.mode("overwrite")
         .parquet(f"{folder}/scored_posts/batch_id={batch_id}"))

    return start(statuses.writeStream.foreachBatch(write), f"{folder}/checkpoint_scores",
                 **trigger)


def start_running_total(statuses: DataFrame, matched_words: DataFrame, folder: str,
                        **trigger) -> StreamingQuery:
    """Cumulative matched sentiment of the non-English stream posts, kept as streaming state.

    Every token occurrence is joined to the static, broadcast word table and summed into a
    single running aggregate. The total is read from the state, so nothing else is stored."""
    posts = posts_by_language(stream_posts(statuses))
    occ = posts.select(F.explode(tokens("text")).alias("_tok"))
    matched = occ.join(matched_words, occ["_tok"] == matched_words["_word"], "inner")
    total = matched.agg(F.sum("_score").alias("total_sentiment"))
    writer = total.writeStream.outputMode("update").format("noop")
    return start(writer, f"{folder}/checkpoint_total", **trigger)


def read_total(spark: SparkSession, folder: str) -> DataFrame:
    total = running_state(spark, f"{folder}/checkpoint_total", "", "total_sentiment: bigint")
    return total.agg(F.coalesce(F.sum("total_sentiment"), F.lit(0)).cast("bigint")
                     .alias("total_sentiment"))


def post_stream_sentiment(spark: SparkSession, data_dir: str,
                          folder: str | None = None, every: str | None = None) -> DataFrame:
    """Scored posts of every micro-batch, with the running total kept from the same stream."""
    folder = folder or job_folder(spark, "post_stream_sentiment")
    words = inputs.matched_words(spark, data_dir)
    statuses = stream_table(spark, data_dir, "statuses")
    await_all(start_post_sentiment(statuses, words, folder, **trigger(every)),
              start_running_total(statuses, words, folder, **trigger(every)))
    return read_batches(spark, f"{folder}/scored_posts", SCORED_POST_SCHEMA)


def post_stream_running_total(spark: SparkSession, data_dir: str,
                              folder: str | None = None, every: str | None = None) -> DataFrame:
    """Cumulative matched sentiment of the filtered post stream, kept as streaming state."""
    folder = folder or job_folder(spark, "post_stream_running_total")
    await_all(start_running_total(stream_table(spark, data_dir, "statuses"),
                                  inputs.matched_words(spark, data_dir), folder, **trigger(every)))
    return read_total(spark, folder)


# --- 10-second intervals ------------------------------------------------------------------

INTERVAL_SCHEMA = "window_start timestamp, scored_posts bigint, sentiment bigint"


def interval_partials(batch: DataFrame, matched_words: DataFrame) -> DataFrame:
    """Per 10-second interval of post time in one micro-batch: rows with a match and their
    matched sum. Rows are scored per distinct text, so copies are counted, never pooled."""
    posts = posts_by_language(stream_posts(batch)).withColumn(
        "window_start",
        F.timestamp_micros(F.floor(F.unix_micros("ts") / INTERVAL_MICROS) * INTERVAL_MICROS))
    stats = text_stats(posts, "text", matched_words, by=("window_start",))
    return stats.groupBy("window_start").agg(
        F.sum(F.when(F.col("matches") > 0, F.col("copies")).otherwise(0))
        .cast("bigint").alias("scored_posts"),
        F.sum("sentiment").cast("bigint").alias("sentiment"))


def interval_table(spark: SparkSession, folder: str) -> KeptTable:
    """The interval totals kept in a job folder. Intervals of one hour lie together, so a
    micro-batch rewrites the hours that it has posts of and leaves closed ones alone."""
    return KeptTable(spark, f"{folder}/intervals", ["hour_start"])


def added_intervals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hour_start", "window_start").agg(
        F.sum("scored_posts").cast("bigint").alias("scored_posts"),
        F.sum("sentiment").cast("bigint").alias("sentiment"))


def start_interval_sentiment(statuses: DataFrame, matched_words: DataFrame, folder: str,
                             **trigger) -> StreamingQuery:
    """Add each micro-batch's totals to those of its intervals, however late its posts are."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = interval_partials(spread(batch), matched_words).where("scored_posts > 0")
        interval_table(batch.sparkSession, folder).merge(
            totals.withColumn("hour_start", utc_hour_start(F.col("window_start"))),
            added_intervals, batch_id)

    return start(statuses.writeStream.foreachBatch(merge), f"{folder}/checkpoint", **trigger)


def read_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Interval totals over all micro-batches, late rows included."""
    totals = interval_table(spark, folder).rows()
    if totals is None:
        totals = spark.createDataFrame([], INTERVAL_SCHEMA)
    return totals.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + INTERVAL_MICROS).alias("window_end"),
        "scored_posts", "sentiment")


def post_stream_interval_sentiment(spark: SparkSession, data_dir: str,
                                   folder: str | None = None,
                                   every: str | None = None) -> DataFrame:
    """Matched sentiment of the filtered post stream per 10-second interval of post time."""
    folder = folder or job_folder(spark, "post_stream_interval_sentiment")
    await_all(start_interval_sentiment(stream_table(spark, data_dir, "statuses"),
                                       inputs.matched_words(spark, data_dir), folder,
                                       **trigger(every)))
    return read_intervals(spark, folder)


# --- first arrival of each status id ------------------------------------------------------

DEDUP_SCHEMA = "id bigint, ts timestamp, received_at timestamp, text string, retweet_count bigint"


def start_post_dedup(statuses: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Keep the first arrival of each status id.

    Each micro-batch is cut down to the earliest row per id, and ids stored by earlier batches
    are left out. The stored ids are the only memory: no text is kept as streaming state. A
    batch that is replayed looks only at the batches before it and replaces its own output."""
    def store(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("id").agg(
            F.min_by(F.struct("ts", "received_at", "text", "retweet_count"),
                     "received_at").alias("_first")).select("id", "_first.*")
        seen = read_batches(batch.sparkSession, f"{folder}/first_arrivals", "id bigint",
                            numbered=True).where(F.col("batch_id") < batch_id).select("id")
        (firsts.join(seen, "id", "left_anti").write.mode("overwrite")
         .parquet(f"{folder}/first_arrivals/batch_id={batch_id}"))

    return start(statuses.writeStream.foreachBatch(store), f"{folder}/checkpoint", **trigger)


def stream_post_dedup(spark: SparkSession, data_dir: str,
                      folder: str | None = None, every: str | None = None) -> DataFrame:
    """First arrival of each status id from the status stream."""
    folder = folder or job_folder(spark, "stream_post_dedup")
    await_all(start_post_dedup(stream_table(spark, data_dir, "statuses"), folder, **trigger(every)))
    return read_batches(spark, f"{folder}/first_arrivals", DEDUP_SCHEMA)


# --- running keyed aggregates (read from the streams' state) --------------------------------

HASHTAG_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, posts bigint"


def start_hashtag_windows(statuses: DataFrame, folder: str, lateness: str | None = None,
                          **trigger) -> StreamingQuery:
    """Hashtag uses in one-hour windows sliding every 15 minutes, as running state.

    By default every late row is counted, so the state keeps all windows. With ``lateness`` (for
    example "7 hours", sized from the late-arrival report) a window is closed once posts are that
    much later: it is written to ``<folder>/closed`` and leaves the state, and rows that come
    later still are ignored."""
    def counted(posts: DataFrame) -> DataFrame:
        tags = posts.select("ts", F.explode(tag_set()).alias("hashtag"))
        return (tags.groupBy(F.window("ts", "1 hour", "15 minutes").alias("w"), "hashtag")
                .agg(F.count(F.lit(1)).alias("posts")))

    if not lateness:
        writer = counted(statuses).writeStream.outputMode("update").format("noop")
        return start(writer, f"{folder}/checkpoint", **trigger)
    closed = batch_writer(f"{folder}/closed", lambda windows: windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag",
        "posts"))
    counts = counted(statuses.withWatermark("ts", lateness))
    return start(counts.writeStream.outputMode("append").foreachBatch(closed),
                 f"{folder}/checkpoint", **trigger)


def read_hashtag_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the windows that are still open and of those already closed."""
    open_windows = running_state(spark, f"{folder}/checkpoint",
                                 "w: struct<start: timestamp, end: timestamp>, hashtag: string",
                                 "posts: bigint")
    closed = read_batches(spark, f"{folder}/closed", HASHTAG_WINDOW_SCHEMA)
    return open_windows.select(F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), "hashtag",
                               "posts").unionByName(closed)


def stream_hashtag_window_counts(spark: SparkSession, data_dir: str,
                                 folder: str | None = None, every: str | None = None) -> DataFrame:
    """Hashtag uses per one-hour window sliding every 15 minutes, from the status stream."""
    folder = folder or job_folder(spark, "stream_hashtag_window_counts")
    await_all(start_hashtag_windows(stream_table(spark, data_dir, "statuses"), folder,
                                    **trigger(every)))
    return read_hashtag_windows(spark, folder)


def start_country_emotion(statuses: DataFrame, unique_words: DataFrame, folder: str,
                          **trigger) -> StreamingQuery:
    """Running emotion triple per country of the stream's post rows. Token occurrences are
    joined to the static word table and added straight into the per-country state."""
    posts = stream_posts(statuses)
    occ = posts.select("country_code",
                       F.posexplode_outer(tokens("text")).alias("_pos", "_tok"))
    joined = occ.join(unique_words, occ["_tok"] == unique_words["_word"], "left")
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    totals = joined.groupBy("country_code").agg(
        F.sum("_score").alias("sentiment"), F.sum("_abs_score").alias("passion"),
        F.count_if(first).alias("count"))
    writer = totals.writeStream.outputMode("update").format("noop")
    return start(writer, f"{folder}/checkpoint", **trigger)


def read_country_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Current emotion triple of each country; countries without a word-list word have zeros."""
    totals = running_state(spark, f"{folder}/checkpoint", "country_code: string",
                           "sentiment: bigint, passion: bigint, count: bigint")
    return totals.fillna(0, ["sentiment", "passion"])


def stream_country_emotion(spark: SparkSession, data_dir: str,
                           folder: str | None = None, every: str | None = None) -> DataFrame:
    """Running emotion totals per country over the stream's post rows."""
    folder = folder or job_folder(spark, "stream_country_emotion")
    await_all(start_country_emotion(stream_table(spark, data_dir, "statuses"),
                                    inputs.unique_words(spark, data_dir), folder, **trigger(every)))
    return read_country_emotion(spark, folder)


# --- raw streaming-API lines --------------------------------------------------------------

def start_raw_ingest(raw: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Split each micro-batch of raw lines into posts and quarantined lines with a reason."""
    def write(batch: DataFrame, batch_id: int) -> None:
        split = split_raw_posts(spread(batch)).withColumn(
            "json", F.when(F.col("reason").isNotNull(), F.col("json")))
        split = stored_batch(split, f"{folder}/parsed", batch_id)
        (split.where(F.col("reason").isNull()).select(*POST_COLUMNS)
         .write.mode("overwrite").parquet(f"{folder}/posts/batch_id={batch_id}"))
        (split.where(F.col("reason").isNotNull()).select("received_at", "json", "reason")
         .write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}"))

    return start(raw.writeStream.foreachBatch(write), f"{folder}/checkpoint", **trigger)


def stream_raw_posts_ingest(spark: SparkSession, data_dir: str,
                            folder: str | None = None, every: str | None = None) -> DataFrame:
    """Posts from arriving raw streaming-API lines; rejected lines go to a quarantine."""
    folder = folder or job_folder(spark, "stream_raw_posts_ingest")
    await_all(start_raw_ingest(stream_table(spark, data_dir, "raw_posts"), folder,
                               **trigger(every)))
    return read_batches(spark, f"{folder}/posts", POST_SCHEMA)


def without_withdrawn(lines: DataFrame) -> DataFrame:
    """Posts whose id no notice names, whichever of the two arrived first, and one notice per id.
    Equal posts are one row with their number, ``copies``."""
    columns = [c for c in lines.columns if c != "copies"]
    different = lines.groupBy(*columns).agg(F.sum("copies").alias("copies"))
    gone = F.max("withdrawn").over(Window.partitionBy("id"))
    return (different.withColumn("_gone", gone).where(F.col("withdrawn") | ~F.col("_gone"))
            .drop("_gone"))


def withdrawal_lines(batch: DataFrame) -> DataFrame:
    """Posts and notices of one micro-batch under the id that they are about."""
    notice = F.col("withdrawn").isNotNull()
    own = [F.when(~notice, F.col(c)).alias(c) for c in POST_COLUMNS if c != "id"]
    return posts_and_withdrawals(batch).select(
        F.coalesce("withdrawn", "id").alias("id"), *own, notice.alias("withdrawn"),
        F.lit(1).cast("bigint").alias("copies"))


def post_table(spark: SparkSession, folder: str) -> KeptTable:
    return KeptTable(spark, f"{folder}/posts", ["id"])


def start_post_withdrawals(raw: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Merge each micro-batch's posts and deletion notices into the table kept in ``folder``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        post_table(batch.sparkSession, folder).merge(
            withdrawal_lines(spread(batch)), without_withdrawn, batch_id)

    return start(raw.writeStream.foreachBatch(merge), f"{folder}/checkpoint", **trigger)


def stream_post_withdrawals(spark: SparkSession, data_dir: str,
                            folder: str | None = None, every: str | None = None) -> DataFrame:
    """Posts from arriving raw streaming-API lines, without those that a deletion notice
    withdraws.

    The table is kept as ``<folder>/posts``. A notice takes posts out of it in the micro-batch in
    which it arrives and keeps them out later; earlier versions of the files hold them until these
    are deleted."""
    folder = folder or job_folder(spark, "stream_post_withdrawals")
    await_all(start_post_withdrawals(stream_table(spark, data_dir, "raw_posts"), folder,
                                     **trigger(every)))
    stored = post_table(spark, folder).rows()
    if stored is None:  # nothing has arrived yet
        return spark.createDataFrame([], POST_SCHEMA)
    return repeated(stored.where(~F.col("withdrawn")), "copies").select(*POST_COLUMNS)
