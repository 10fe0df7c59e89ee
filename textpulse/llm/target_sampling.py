"""Documents drawn towards a target distribution by importance resampling.

Words and short runs of words are hashed into buckets. Buckets that are more frequent in the
target texts than in the corpus raise a document's weight, others lower it. A repeatable random
number is added to each weight, and the documents with the highest sums are drawn: like a draw
without replacement in which heavier documents come first more often.

Texts are split once, on Spark's Python workers, and stored as bucket counts. Everything after
that reads those counts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from textpulse.llm.tables import corpus_table
from textpulse.session import job_folder

BUCKETS = 10_000

#: Documents with fewer words are never drawn.
MIN_WORDS = 20

#: Everything between words, once ASCII letters are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

GAP = re.compile(BETWEEN_WORDS)

#: Characters that are split at a time, so that a very long text needs no more memory.
SLICE = 1 << 20

#: Copies of a drawn row that are numbered in one array.
COPIES_PER_BLOCK = 10_000


def word_slices(text: str) -> Iterator[list[str]]:
    """The words of a text in order, slice by slice. Slices end between words."""
    splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")
    lowered, start = text.encode().lower().decode(), 0
    while start < len(lowered):
        gap = GAP.search(lowered, start + SLICE)
        part = lowered[start:gap.start() if gap else None]
        yield [part[begin:end] for _, (begin, end) in splitter.pre_tokenize_str(part)]
        start += len(part)


def text_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, Counter]:
    """Number of words, and how often each bucket occurs among all runs of 1 to ``longest``
    consecutive words. A null text has none."""
    n_words, found, before = 0, Counter(), []
    for words in word_slices(text or ""):
        n_words += len(words)
        runs = Counter(words)
        for length in range(2, longest + 1):
            joined = before[len(before) - length + 1:] + words if before else words
            runs.update(" ".join(run) for run in zip(*(joined[i:] for i in range(length))))
        for run, count in runs.items():
            found[zlib.crc32(run.encode()) % buckets] += count
        before = (before + words)[-longest + 1:] if longest > 1 else []
    return n_words, found


def with_buckets(rows: DataFrame, text: str, longest: int, buckets: int,
                 *kept: str) -> DataFrame:
    """``kept``, ``n_words``, and ``bucket`` and ``n``: arrays with the buckets of the row's
    features and their counts."""
    kind = pa.struct([("n_words", pa.int64()), ("bucket", pa.list_(pa.int32())),
                      ("n", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_words bigint, bucket array<int>, n array<bigint>>")
    def hashed(texts: pa.Array) -> pa.Array:
        rows = (text_buckets(t.as_py(), longest, buckets) for t in texts)
        return pa.array([{"n_words": n_words, "bucket": list(found), "n": list(found.values())}
                         for n_words, found in rows], kind)

    return rows.select(*kept, hashed(F.col(text)).alias("_b")).select(*kept, "_b.*")


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows together; one number per bucket."""
    totals = np.zeros(buckets, np.int64)
    pairs = hashed.select(F.inline(F.arrays_zip("bucket", "n")))
    for row in pairs.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target and in the corpus, rounded
    down. Every bucket counts once more than it occurs, so none is impossible."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gain(gains: np.ndarray) -> Column:
    """Mean gain of the features in columns ``bucket`` and ``n``, rounded down; 0 without any."""
    @F.arrow_udf("bigint")
    def weigh(found: pa.Array, counts: pa.Array) -> pa.Array:
        sizes = found.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(found)), sizes)
        n = counts.flatten().to_numpy()
        total, features = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        np.add.at(total, row, gains[found.flatten().to_numpy()] * n)
        np.add.at(features, row, n)
        return pa.array(total // np.maximum(features, 1))

    return weigh("bucket", "n")


def chance(key: str, seed: str) -> Column:
    """A repeatable Gumbel-distributed number per key, in thousandths and rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def ranked_draw(scored: DataFrame, percent: int) -> DataFrame:
    """The stored rows with ``rank``: 1, 2, 3... by falling score, then by key, for the highest
    ``percent`` of the rows that are ``fit``; null for all others.

    Scores are whole numbers in a narrow range, so counting them is cheap: the counts tell where
    each score's ranks begin, and only rows of one score have to be put in order together.
    """
    counts = scored.where("fit").groupBy("score").count()
    falling = Window.orderBy(F.desc("score"))
    begins = (counts.withColumn("upto", F.sum("count").over(falling))
              .select("score", (F.col("upto") - F.col("count")).alias("_before")))
    fit = scored.where("fit").count()
    draw = fit * percent // 100
    placed = scored.join(F.broadcast(begins.where(F.col("_before") < draw)), "score", "left")
    drawn = F.col("fit") & F.col("_before").isNotNull()
    columns = scored.columns
    same_score = Window.partitionBy("score").orderBy("key", "weight", "n_features")
    groups = (placed.where(drawn).groupBy(*columns, "_before").agg(F.count("*").alias("_copies"))
              .withColumn("_upto", F.sum("_copies").over(same_score) + F.col("_before")))
    blocks = groups.withColumn("_first", F.explode(F.expr(
        f"sequence(_upto - _copies + 1, _upto, {COPIES_PER_BLOCK}L)")))
    numbered = blocks.withColumn("rank", F.explode(F.expr(
        f"sequence(_first, least(_first + {COPIES_PER_BLOCK - 1}, _upto))")))
    rank = F.when(F.col("rank") <= draw, F.col("rank")).alias("rank")
    return numbered.select(*columns, rank).unionByName(
        placed.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def resample(documents: DataFrame, target: DataFrame, percent: int, text: str = "text",
             key: str = "doc_id", target_text: str = "text", longest: int = 2,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: str = "2024") -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every document; ``rank`` is null
    unless the document is drawn.

    ``longest`` is the length of the longest run of words that is a feature. Null and empty texts
    have weight 0 and are never drawn, nor are texts under ``min_words``. Repeated rows count and
    are drawn as documents of their own; a null key is drawn like any other. An empty target
    makes rare features gain and common ones lose. Other columns of the input are left out.
    """
    folder = job_folder(documents.sparkSession, "target_sampling")
    read = documents.sparkSession.read
    keyed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    with_buckets(keyed, "text", longest, buckets, "key").write.parquet(f"{folder}/buckets")
    hashed = read.parquet(f"{folder}/buckets")
    wanted = with_buckets(target, target_text, longest, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets))
    n_features = F.aggregate("n", F.lit(0).cast("bigint"), lambda total, n: total + n)
    weighed = hashed.select("key", "n_words", n_features.alias("n_features"),
                            mean_gain(gains).alias("weight"))
    (weighed.withColumn("score", F.col("weight") + chance("key", seed))
     .withColumn("fit", F.col("n_words") >= min_words).write.parquet(f"{folder}/scores"))
    return ranked_draw(read.parquet(f"{folder}/scores"), percent).drop("fit")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the stored documents, drawn towards the word use of the benchmark texts, with
    every document's weight and score."""
    drawn = resample(corpus_table(spark, data_dir, "documents"),
                     corpus_table(spark, data_dir, "benchmark"), percent=10, longest=1)
    return drawn.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
