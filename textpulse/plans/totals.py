"""Overall figures: the four scoring totals and the records entering and leaving scoring.

Both reports come from one pass over each source's token occurrences. Every occurrence is
joined once to a word table carrying both scorings (a word's summed entries for matched mode,
its last entry for all mode) and summed per record id. The per-id sums give every figure: in
matched mode each of an id's k rows carries the id's pooled sum, so the id adds k times that
sum, and only ids with at least one match count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.operators.scoring import matched_word_scores, unique_word_scores
from textpulse.operators.word_join import join_words, word_side
from textpulse.plans import inputs
from textpulse.sources.lexicon import lexicon_unique


def both_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join side ``(_word, _mscore, _uscore, _uabs)`` with both scorings of every word,
    broadcast after the same size check as the single-scoring word tables."""
    entries = inputs.lexicon_entries(spark, data_dir)
    matched = matched_word_scores(entries).select("word", F.col("score").alias("_mscore"))
    unique = unique_word_scores(lexicon_unique(entries)).select(
        "word", F.col("score").alias("_uscore"), F.col("abs_score").alias("_uabs"))
    side = matched.join(unique, "word").withColumnRenamed("word", "_word")
    return word_side(side, inputs.lexicon_line_count(spark, data_dir))


def source_totals(records: DataFrame, id_col: str, text_col: str, eligible: Column,
                  words: DataFrame) -> DataFrame:
    """One row of sums for a source.

    ``entering`` counts rows eligible for matched scoring; ``matched_*`` cover those rows
    whose id has a match (rows, pooled sentiment, all-mode passion); ``all_*`` cover every
    row scored on its own. Partial sums per id combine on the map side, so a hot id costs
    one row per task."""
    occ = records.select(F.col(id_col).alias("_id"), eligible.alias("_m"),
                         F.posexplode_outer(tokens(text_col)).alias("_pos", "_tok"))
    joined = join_words(occ, words, "left")
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    m = F.coalesce(F.col("_m"), F.lit(False))
    per_id = joined.groupBy("_id").agg(
        F.count_if(first & m).alias("k"),
        F.coalesce(F.sum(F.when(m, F.col("_mscore"))), F.lit(0)).alias("pooled"),
        F.count_if(m & F.col("_mscore").isNotNull()).alias("hits"),
        F.coalesce(F.sum(F.when(m, F.col("_uabs"))), F.lit(0)).alias("m_passion"),
        F.count_if(first).alias("rows"),
        F.coalesce(F.sum("_uscore"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("_uabs"), F.lit(0)).alias("passion"))
    scored = F.col("hits") > 0

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    return per_id.agg(
        total(F.col("k"), "entering"),
        total(F.when(scored, F.col("k")), "matched_rows"),
        total(F.when(scored, F.col("k") * F.col("pooled")), "matched_total"),
        total(F.when(scored, F.col("m_passion")), "matched_passion"),
        total(F.col("rows"), "all_rows"),
        total(F.col("total"), "all_total"),
        total(F.col("passion"), "all_passion"))


def _sources(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    words = both_scores(spark, data_dir)
    posts = inputs.posts(spark, data_dir)
    not_english = F.col("lang").isNull() | (F.col("lang") != "en")
    return [("posts", source_totals(posts, "id", "text", not_english, words)),
            ("news", source_totals(inputs.news(spark, data_dir), "id", "description",
                                   F.lit(True), words))]


def sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of posts and news in matched and all modes: rows, sum of sentiment, passion."""
    parts = []
    for source, sums in _sources(spark, data_dir):
        modes = F.array(*(F.struct(
            F.lit(source).alias("source"), F.lit(mode).alias("mode"),
            F.col(f"{mode}_rows").alias("rows"), F.col(f"{mode}_total").alias("total"),
            F.col(f"{mode}_passion").alias("passion")) for mode in ("matched", "all")))
        parts.append(sums.select(F.inline(modes)))
    return parts[0].unionByName(parts[1])


def scoring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records entering matched scoring and records scored, for posts and for news."""
    parts = [sums.select(F.lit(source).alias("source"), F.col("entering").alias("records"),
                         F.col("matched_rows").alias("scored"))
             for source, sums in _sources(spark, data_dir)]
    return parts[0].unionByName(parts[1])
