"""The word list: one ``word<TAB>score`` line per entry, stored one row per file line.

``lexicon_load`` keeps every valid line, duplicates included, and sets malformed lines aside;
``lexicon_unique`` keeps one score per word, the entry listed last winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A score is an optional sign followed by ASCII digits only (no spaces, no decimals).
SCORE_PATTERN = "^[+-]?[0-9]+\\z"


def lexicon_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a word-list text file, numbered from 1.

    Large files are read by several tasks. Each split's lines are counted, and the counts of the
    splits before it are added to the line's place in its own."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"))
    splits = lines.groupBy("split").agg(F.min("place").alias("first"),
                                        F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy("split")) - F.col("lines")
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return (lines.join(F.broadcast(splits.withColumn("before", before)), "split")
            .select(number.cast("int").alias("line_no"), "line"))


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    word = F.get(parts, 0)
    score_text = F.get(parts, 1)
    reason = (F.when(F.col("line").isNull(), F.lit("null_line"))
              .when(F.size(parts) < 2, F.lit("no_tab"))
              .when(word == "", F.lit("empty_word"))
              .when(score_text == "", F.lit("empty_score"))
              .when(~score_text.rlike(SCORE_PATTERN), F.lit("bad_score"))
              .when(score_text.try_cast("int").isNull(), F.lit("score_out_of_int_range")))
    return lines.select("line_no", "line", word.alias("word"),
                        score_text.try_cast("int").alias("score"), reason.alias("reason"))


def lexicon_load(lines: DataFrame) -> DataFrame:
    """Valid entries ``(line_no int, word string, score int)``, duplicates kept.

    The word is the first tab-separated field exactly as written; fields after the score
    are ignored. Scores outside -5..5 and words that can never equal a token are kept.
    """
    return (_fields(lines).where(F.col("reason").isNull())
            .select("line_no", "word", "score"))


def lexicon_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines ``(line_no, line, reason)``: the quarantine of :func:`lexicon_load`."""
    return (_fields(lines).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def lexicon_unique(entries: DataFrame) -> DataFrame:
    """One ``(word, score)`` per distinct word, from the entry with the largest line_no."""
    return entries.groupBy("word").agg(F.max_by("score", "line_no").alias("score"))
