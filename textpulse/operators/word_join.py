"""Joins token occurrences with a table of words, whatever the table's length.

A table within ``MAX_BROADCAST_WORDS`` is broadcast. With a longer one, tokens are split by how
frequent they are. A few thousand frequent words make up most of a text, so their rows are
broadcast and their occurrences stay where they are. Only the rare tokens are shuffled, and none of
these is frequent enough to fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.session import checkpoint_root

# Largest word table that is broadcast as a whole.
MAX_BROADCAST_WORDS = 2_000_000

# Number of tokens that count as frequent, and the share of occurrences that they are found in.
FREQUENT_TOKENS = 10_000
SAMPLE_SHARE = 0.05

# Column that marks a table as too long for a broadcast.
LONG = "_long_table"


def word_side(words: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """The word table as a side of :func:`join_words`. ``rows`` is its length or a bound on it."""
    return F.broadcast(words) if rows <= max_rows else words.withColumn(LONG, F.lit(True))


def frequent_words(occurrences: DataFrame, words: DataFrame, token: str, word: str) -> DataFrame:
    """The most frequent tokens as ``_frequent``, with their rows of the word table if they have
    any. Stored, because both parts of the join must agree on which tokens are frequent."""
    checkpoint_root(occurrences.sparkSession)
    top = (occurrences.where(F.col(token).isNotNull()).select(F.col(token).alias("_frequent"))
           .sample(SAMPLE_SHARE, seed=1).groupBy("_frequent").count()
           .orderBy(F.desc("count"), "_frequent").limit(FREQUENT_TOKENS).drop("count"))
    return top.join(words, F.col("_frequent") == F.col(word), "left").checkpoint()


def join_words(occurrences: DataFrame, words: DataFrame, how: str = "inner",
               token: str = "_tok", word: str = "_word") -> DataFrame:
    """``occurrences`` with the columns of the words that equal their token.

    ``how`` is ``inner`` or ``left``. Null tokens match nothing. Streams can't be read ahead to find
    their frequent tokens, so with a long table all their tokens are shuffled, and so they are if
    the frequent words have more than ``MAX_BROADCAST_WORDS`` rows.
    """
    same = F.col(token) == F.col(word)
    if LONG not in words.columns:
        return occurrences.join(words, same, how)
    words = words.drop(LONG)
    if occurrences.isStreaming:
        return occurrences.join(words, same, how)
    known = frequent_words(occurrences, words, token, word)
    if known.count() > MAX_BROADCAST_WORDS:
        return occurrences.join(words, same, how)
    is_frequent = F.col(token) == F.col("_frequent")
    # Texts without tokens have a null one. These rows stay in place as well.
    in_place = (occurrences.join(F.broadcast(known), is_frequent, "left")
                .where(F.col("_frequent").isNotNull() | F.col(token).isNull()).drop("_frequent"))
    if how == "inner":
        in_place = in_place.where(F.col(word).isNotNull())
    rare = (occurrences.where(F.col(token).isNotNull())
            .join(F.broadcast(known.select("_frequent").distinct()), is_frequent, "left_anti"))
    return in_place.unionByName(rare.join(words, same, how))
