"""Lexicon scoring: token occurrences, the broadcast word join and per-record sums.

Two scoring modes exist:

* **matched** - every token occurrence matches every lexicon entry with an equal word, so a
  word listed twice counts twice; records without a match are dropped; rows sharing a record
  id pool their matches.
* **all** - one score per word (the last entry wins), unknown tokens count 0, and every
  record is scored on its own.

Both reduce to a join against a table with one row per word: in matched mode a word's score
is the sum of all its entries. That table is usually small (the word list), so after a
size check it is broadcast and token occurrences are never shuffled; only one partial
aggregate row per record (or per group) crosses the network. With a long word list, only
occurrences of rare tokens are shuffled (see :mod:`textpulse.operators.word_join`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import text_key, tokens, with_value_once
from textpulse.operators.word_join import MAX_BROADCAST_WORDS, join_words, word_side


def matched_word_scores(entries: DataFrame) -> DataFrame:
    """``(word, score, abs_score, entries)`` with a word's score summed over all its entries."""
    return entries.groupBy("word").agg(
        F.sum("score").cast("bigint").alias("score"),
        F.sum(F.abs("score")).cast("bigint").alias("abs_score"),
        F.count(F.lit(1)).alias("entries"))


def unique_word_scores(unique: DataFrame) -> DataFrame:
    """``(word, score, abs_score, entries)`` from a one-score-per-word lexicon."""
    return unique.select("word", F.col("score").cast("bigint").alias("score"),
                         F.abs("score").cast("bigint").alias("abs_score"),
                         F.lit(1).cast("bigint").alias("entries"))


def join_side(words: DataFrame, max_rows: int = MAX_BROADCAST_WORDS,
              row_bound: int | None = None) -> DataFrame:
    """The word table as a join side: broadcast when its row count is within ``max_rows``.

    ``row_bound`` is a known upper bound on the rows (for a word list, its number of lines);
    without one the rows are counted. Either way the size is checked before the broadcast,
    and of a larger word list only the frequent words are broadcast, so memory use never
    depends on an unchecked size.
    """
    words = words.select(F.col("word").alias("_word"), F.col("score").alias("_score"),
                         F.col("abs_score").alias("_abs_score"))
    rows = row_bound if row_bound is not None else words.count()
    return word_side(words, rows, max_rows)


def token_occurrences(records: DataFrame, id_col: str, text_col: str,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the id, ``pos`` (0-based) and ``token``.

    Records with null or token-free text give no rows.
    """
    return records.select(F.col(id_col).alias("id"), *keep,
                          F.posexplode(tokens(text_col)).alias("pos", "token"))


def token_matches(occurrences: DataFrame, entries: DataFrame,
                  max_rows: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """Every (occurrence, lexicon entry) pair with equal word: the evidence behind a score.

    ``entries`` is the lexicon with duplicates (``line_no, word, score``); a token that
    equals two entries gives two rows.
    """
    side = word_side(entries.select("line_no", "word", "score"), entries.count(), max_rows)
    return join_words(occurrences, side, token="token", word="word")


def record_score_sum(matches: DataFrame, id_col: str = "id") -> DataFrame:
    """Sum of matched scores per record id (partial sums are combined before the shuffle)."""
    return matches.groupBy(id_col).agg(F.sum("score").cast("bigint").alias("sentiment"),
                                       F.count(F.lit(1)).alias("matches"))


def scores_attach(records: DataFrame, scores: DataFrame, id_col: str) -> DataFrame:
    """Inner join of per-id scores back onto the full records.

    Every copy of an id receives the id's pooled score. A hot id is handled by adaptive
    execution, which splits the skewed join partition.
    """
    scores = scores.withColumnRenamed(id_col, "_score_id")
    joined = records.join(scores, records[id_col] == scores["_score_id"], "inner")
    return joined.drop("_score_id")


def pooled_matched_scores(records: DataFrame, id_col: str, text_col: str,
                          words: DataFrame) -> DataFrame:
    """Matched-mode scoring: records with at least one match, plus ``sentiment``.

    ``words`` is a join side built by :func:`join_side` over :func:`matched_word_scores`.
    Token occurrences are joined to the word table without a shuffle, summed per record id
    (:func:`record_score_sum`) and joined back (:func:`scores_attach`); rows sharing an id
    pool their matches, so each of k rows with one id gets the id's total.
    """
    occ = records.select(F.col(id_col).alias("_rid"), F.explode(tokens(text_col)).alias("_tok"))
    matched = join_words(occ, words).select(
        F.col("_rid").alias(id_col), F.col("_score").alias("score"))
    per_id = record_score_sum(matched, id_col).drop("matches")
    return scores_attach(records, per_id, id_col)


def text_stats(records: DataFrame, text_col: str, words: DataFrame,
               by: tuple[str | Column, ...] = (), per_text: bool = True,
               row_counts: dict[str, Column] | None = None,
               row_sums: dict[str, Column] | None = None) -> DataFrame:
    """Scores summed per ``by`` group (and, with ``per_text``, per distinct text in it).

    Columns: ``by``..., with ``per_text`` also ``_k1``, ``_k2`` (the 128-bit text key), then
    ``copies`` (input rows), ``tokens``, ``matches``, ``sentiment`` and ``passion``, plus one
    count per ``row_counts`` entry (rows where that condition holds) and one sum per
    ``row_sums`` entry (a per-row value summed over rows). With ``per_text``,
    dividing a sum by ``copies`` gives the value of one row exactly, because all copies share
    one text. Only the short ``by`` columns and the key travel with each token occurrence;
    partial aggregation collapses them to one row per group before any shuffle.
    """
    row_counts = row_counts or {}
    row_sums = row_sums or {}
    keys: list[Column] = [F.col(c) if isinstance(c, str) else c for c in by]
    if per_text:
        k1, k2 = text_key(F.col(text_col))
        keys += [k1.alias("_k1"), k2.alias("_k2")]
    flags = [cond.alias(f"_flag_{name}") for name, cond in row_counts.items()]
    flags += [value.alias(f"_flag_sum_{name}") for name, value in row_sums.items()]
    occ = records.select(*keys, *flags,
                         F.posexplode_outer(tokens(text_col)).alias("_pos", "_tok"))
    joined = join_words(occ, words, "left")
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    group_cols = [F.col(c) for c in occ.columns if c not in ("_pos", "_tok")
                  and not c.startswith("_flag_")]
    return joined.groupBy(*group_cols).agg(
        F.count_if(first).alias("copies"),
        F.count("_tok").alias("tokens"),
        F.count("_word").alias("matches"),
        F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("sentiment"),
        F.coalesce(F.sum("_abs_score"), F.lit(0)).cast("bigint").alias("passion"),
        *[F.count_if(first & F.coalesce(F.col(f"_flag_{name}"), F.lit(False))).alias(name)
          for name in row_counts],
        *[F.coalesce(F.sum(F.when(first, F.col(f"_flag_sum_{name}"))), F.lit(0))
          .cast("bigint").alias(name) for name in row_sums])


def per_row(stats: DataFrame, *extra: str) -> DataFrame:
    """Turn :func:`text_stats` group sums into the values of one row of that text."""
    def one_row(name: str) -> Column:
        return F.expr(f"{name} div copies").cast("bigint").alias(name)

    return stats.select(*extra, "_k1", "_k2", "copies", one_row("tokens"), one_row("matches"),
                        one_row("sentiment"), one_row("passion"))


#: Copies of a row that are made from one array.
COPIES_PER_BLOCK = 10_000


def repeated(rows: DataFrame, count: str) -> DataFrame:
    """Each row as often as its column ``count`` says. Copies are made block by block, so no
    array grows with the count."""
    blocks = rows.withColumn("_done", F.explode(F.expr(
        f"sequence(0L, {count} - 1, {COPIES_PER_BLOCK}L)")))
    return blocks.withColumn("_copy", F.explode(F.expr(
        f"sequence(1L, least({count} - _done, {COPIES_PER_BLOCK}L))"))).drop("_done", "_copy")


#: Longest word list that is written into a query itself.
MAX_INLINE_WORDS = 20_000


def with_row_scores(records: DataFrame, text_col: str, scores: dict[str, int]) -> DataFrame:
    """``records`` plus ``sentiment``, ``passion`` and ``matches`` of each row's text.

    The few tokens that are in the list are picked by a hash set and then replaced by their scores.
    So a row is scored where it stands, without a join or a shuffle."""
    # Other words can't equal a token.
    scores = {word: score for word, score in scores.items() if re.fullmatch("[a-z0-9_]+", word)}
    by_score: dict[int, list[str]] = {}
    for word, score in sorted(scores.items()):
        by_score.setdefault(score, []).append(f"'{word}'")
    known = ", ".join(f"'{word}'" for word in sorted(scores)) or "null"
    cases = " ".join(f"WHEN token IN ({', '.join(words)}) THEN {score}L"
                     for score, words in by_score.items()) or "WHEN false THEN 0L"
    found = F.expr(f"transform(filter(_tokens, token -> token IN ({known})), "
                   f"token -> CASE {cases} END)")
    scored = with_value_once(records.withColumn("_tokens", tokens(text_col)), found, "_found")
    total = lambda value: F.coalesce(F.aggregate(
        "_found", F.lit(0).cast("bigint"), lambda so_far, score: so_far + value(score)), F.lit(0))
    matches = F.coalesce(F.size("_found"), F.lit(0)).cast("bigint")
    return scored.select(*records.columns, total(lambda score: score).alias("sentiment"),
                         total(F.abs).alias("passion"), matches.alias("matches"))


def attach_row_scores(records: DataFrame, text_col: str, words: DataFrame) -> DataFrame:
    """All-mode scoring of every record on its own: adds ``sentiment``, ``passion`` and
    ``matches``.

    A word list of usual size goes into the query. With a longer one, scores are computed once per
    distinct text and joined back on the 128-bit text key, so repeated rows get equal scores and
    never pool.
    """
    listed = words.select("_word", "_score").limit(MAX_INLINE_WORDS + 1).collect()
    if len(listed) <= MAX_INLINE_WORDS:
        return with_row_scores(records, text_col, {r._word: r._score for r in listed})
    stats = per_row(text_stats(records, text_col, words)).drop("copies", "tokens")
    k1, k2 = text_key(F.col(text_col))
    keyed = records.withColumn("_k1", k1).withColumn("_k2", k2)
    joined = keyed.join(stats.where("matches > 0"), ["_k1", "_k2"], "left")
    return joined.drop("_k1", "_k2").fillna(0, ["sentiment", "passion", "matches"])
