"""Word-list jobs: loading with a quarantine, quality checks, coverage and label agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.operators.aggregates import mean
from textpulse.operators.posts import latest_snapshots
from textpulse.operators.scoring import text_stats
from textpulse.plans import inputs
from textpulse.session import job_folder
from textpulse.sources import lexicon as lex_src
from textpulse.sources.tables import read_table

# Only words made of these characters can ever equal a token.
MATCHABLE_WORD = "^[a-z0-9_]+\\z"
SCORE_MIN, SCORE_MAX = -5, 5


def lexicon_load(spark: SparkSession, data_dir: str, folder: str | None = None,
                 file: str | None = None) -> DataFrame:
    """Valid entries of the stored word list, or of a text file, duplicates kept. Malformed lines are stored with their
    line number, text and reason in ``<folder>/quarantine``, and their number is reported in
    ``<folder>/metrics``."""
    lines = (lex_src.lexicon_file_lines(spark, file) if file
             else read_table(spark, data_dir, "lexicon_lines"))
    folder = folder or job_folder(spark, "lexicon_load")
    lex_src.lexicon_rejects(lines).write.parquet(f"{folder}/quarantine")
    spark.read.parquet(f"{folder}/quarantine").agg(
        F.count("*").alias("malformed_lines")).write.parquet(f"{folder}/metrics")
    return lex_src.lexicon_load(lines)


def lexicon_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per word-list word, the entry listed last winning."""
    return inputs.unique_lexicon(spark, data_dir)


def lexicon_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (entry, issue): ``duplicate``, ``unmatchable`` or ``out_of_range``.

    The word list is small and fixed; the duplicate check is a window over words."""
    entries = inputs.lexicon_entries(spark, data_dir)
    dup = F.count(F.lit(1)).over(Window.partitionBy("word")) > 1
    flagged = entries.select(
        "line_no", "word", "score",
        F.array_compact(F.array(
            F.when(dup, F.lit("duplicate")),
            F.when(~F.col("word").rlike(MATCHABLE_WORD), F.lit("unmatchable")),
            F.when((F.col("score") < SCORE_MIN) | (F.col("score") > SCORE_MAX),
                   F.lit("out_of_range")))).alias("issues"))
    return flagged.select("line_no", F.explode("issues").alias("issue"), "word", "score")


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account language: token occurrences, those equal to a word-list word, and the
    share covered (null when there are no tokens)."""
    st = inputs.statuses(spark, data_dir).withColumn("lang", F.col("user.lang"))
    stats = text_stats(st, "text", inputs.unique_words(spark, data_dir), by=("lang",),
                       per_text=False)
    return stats.select("lang", "tokens", F.col("matches").alias("matched"),
                        mean("matches", "tokens").alias("share"))


def unmatched_word_frequency(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent tokens that are not word-list words (ties by token)."""
    st = inputs.statuses(spark, data_dir)
    occ = st.select(F.explode(tokens("text")).alias("token"))
    words = inputs.unique_words(spark, data_dir)
    unknown = occ.join(words, occ["token"] == words["_word"], "left_anti")
    counts = unknown.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    best = counts.orderBy(F.col("occurrences").desc(), F.col("token")).limit(top)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("token"))
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


def _word_counts(records: DataFrame, text_col: str, words: DataFrame, name: str) -> DataFrame:
    occ = records.select(F.explode(tokens(text_col)).alias("_tok"))
    hits = occ.join(words, occ["_tok"] == words["_word"], "inner")
    return hits.groupBy(F.col("_word").alias("word")).agg(F.count(F.lit(1)).alias(name))


def lexicon_word_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word-list word: its occurrences in status texts and news descriptions, and its
    total contribution (score times occurrences)."""
    unique = inputs.unique_lexicon(spark, data_dir)
    words = inputs.unique_words(spark, data_dir)
    post = _word_counts(inputs.statuses(spark, data_dir), "text", words, "post_occurrences")
    news = _word_counts(inputs.news(spark, data_dir), "description", words, "news_occurrences")
    joined = unique.join(post, "word", "left").join(news, "word", "left")
    p = F.coalesce("post_occurrences", F.lit(0)).cast("bigint")
    n = F.coalesce("news_occurrences", F.lit(0)).cast("bigint")
    return joined.select("word", "score", p.alias("post_occurrences"),
                         n.alias("news_occurrences"),
                         (F.col("score").cast("bigint") * (p + n)).alias("contribution"))


def status_labels(labels: DataFrame) -> DataFrame:
    """One label per status id: the latest ``labeled_at``, then the smallest annotator."""
    order = F.struct((-F.unix_micros("labeled_at")).alias("newest"), F.col("annotator"))
    return labels.groupBy("status_id").agg(F.min_by("polarity", order).alias("label"))


def labelled_statuses(spark: SparkSession, data_dir: str, with_text: bool = False) -> DataFrame:
    """``(status_id, label, lang, sentiment, passion, matches, tokens)`` for every labelled
    status that exists, and its ``text`` if asked for.

    Text and language come from the status's latest snapshot; sentiment follows the
    one-score-per-word rules."""
    labels = status_labels(inputs.table(spark, data_dir, "post_labels"))
    st = inputs.statuses(spark, data_dir)
    labelled = st.join(labels.select(F.col("status_id").alias("id")), "id", "left_semi")
    latest = latest_snapshots(labelled).select(F.col("id").alias("status_id"), "text", "lang")
    joined = latest.join(labels, "status_id")
    stats = text_stats(joined, "text", inputs.unique_words(spark, data_dir),
                       by=("status_id", "label", "lang"), per_text=False)
    columns = ("status_id", "label", "lang", "sentiment", "passion", "matches", "tokens")
    if with_text:
        return stats.join(joined.select("status_id", "text"), "status_id").select(*columns, "text")
    return stats.select(*columns)


def lexicon_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account language: labelled statuses and how often the sign of the lexicon score
    equals the hand label."""
    rows = labelled_statuses(spark, data_dir)
    agree = F.signum("sentiment").cast("int") == F.col("label")
    return rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(agree).alias("agree")).withColumn("accuracy", mean("agree", "labelled"))


def lexicon_label_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account language and word: hand-labelled statuses containing the word, how many are
    positive and negative, their mean label, and the word's score in the word list, if any.

    A status counts once per language and word, however often it was delivered."""
    labels = status_labels(inputs.table(spark, data_dir, "post_labels"))
    labelled = inputs.statuses(spark, data_dir).join(
        labels.withColumnRenamed("status_id", "id"), "id")
    support = labelled.select("id", "label", F.col("user.lang").alias("lang"),
                              F.explode(F.array_distinct(tokens("text"))).alias("word")).distinct()
    counts = support.groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == -1).alias("negative"))
    words = inputs.unique_words(spark, data_dir)
    return counts.join(words, counts["word"] == words["_word"], "left").select(
        "lang", "word", "posts", "positive", "negative",
        ((F.col("positive") - F.col("negative")).cast("double") / F.col("posts"))
        .alias("mean_label"), F.col("_score").cast("int").alias("score"))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: pairs with another annotator on the same status and agreements.

    No pairs are materialised: for a label (status s, polarity p) the pairs are the other
    labels of s and the agreements the other labels of s with polarity p, so two grouped
    counts joined back on their keys give both numbers whatever the size of a status group."""
    labels = (inputs.table(spark, data_dir, "post_labels")
              .dropDuplicates(["status_id", "annotator"])
              .select("status_id", "annotator", "polarity"))
    per_status = labels.groupBy("status_id").agg(F.count(F.lit(1)).alias("_n"))
    per_polarity = labels.groupBy("status_id", "polarity").agg(F.count(F.lit(1)).alias("_same"))
    joined = labels.join(per_status, "status_id").join(per_polarity, ["status_id", "polarity"])
    per_label = joined.select("annotator", (F.col("_n") - 1).alias("pairs"),
                              (F.col("_same") - 1).alias("agree"))
    totals = per_label.groupBy("annotator").agg(F.sum("pairs").cast("bigint").alias("pairs"),
                                                F.sum("agree").cast("bigint").alias("agree"))
    return totals.where(F.col("pairs") > 0).withColumn("agreement", mean("agree", "pairs"))

