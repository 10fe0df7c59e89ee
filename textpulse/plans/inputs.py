"""Shared inputs of the batch jobs: stored tables, the word list and derived record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.operators.scoring import (join_side, matched_word_scores,
                                         unique_word_scores)
from textpulse.sources.articles import articles_from_json, latest_articles
from textpulse.sources.feeds import news_from_feeds
from textpulse.sources.lexicon import lexicon_load, lexicon_unique
from textpulse.sources.statuses import posts_from_status
from textpulse.session import checkpoint_root
from textpulse.sources.tables import read_table, spread


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table; all but the fixed ones follow the session's spread setting."""
    df = read_table(spark, data_dir, name)
    return df if name in ("lexicon_lines", "watchlist") else spread(df)


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_load(read_table(spark, data_dir, "lexicon_lines"))


def unique_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_unique(lexicon_entries(spark, data_dir))


def lexicon_line_count(spark: SparkSession, data_dir: str) -> int:
    """Stored word-list lines: an upper bound on distinct words, read from Parquet footers."""
    return read_table(spark, data_dir, "lexicon_lines").count()


def matched_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join side for matched-mode scoring (a word's score summed over all its entries)."""
    return join_side(matched_word_scores(lexicon_entries(spark, data_dir)),
                     row_bound=lexicon_line_count(spark, data_dir))


def unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join side for all-mode scoring (one score per word, the last entry winning)."""
    return join_side(unique_word_scores(unique_lexicon(spark, data_dir)),
                     row_bound=lexicon_line_count(spark, data_dir))


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "statuses")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_from_status(statuses(spark, data_dir))


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_from_feeds(table(spark, data_dir, "feed_docs"))


def stored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """News rows parsed once and checkpointed to the shared checkpoint folder, for jobs that
    read them more than once: the XML parse is not repeated, and a lost executor re-reads the
    stored rows instead of re-parsing documents."""
    checkpoint_root(spark)
    return news(spark, data_dir).checkpoint(eager=True)


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_from_json(table(spark, data_dir, "search_responses"))


def unique_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_articles(articles(spark, data_dir))
