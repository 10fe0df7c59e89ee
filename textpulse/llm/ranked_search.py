"""The most relevant documents for each of a set of search texts.

A document is scored by the terms that it shares with a search text: rare terms count more,
repeats count less each time, and long documents are held back. The scores are whole numbers, so
every run ranks alike.

Documents are split once into the terms that the searches use. Each task then indexes a bounded
number of documents at a time. A posting list holds a term's documents with the score that the
term gives each, and a table over it tells the highest score between any two documents. Summed
over the terms of a search, these give a bound for every interval of documents. The interval
with the highest bound is opened first: its best document is scored, and what lies on either
side is bounded anew. The search ends when no interval can reach the documents already found.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table
from textpulse.session import job_folder

#: Runs of ASCII letters, digits and other characters that aren't ASCII, in lower case.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Characters of search texts that are answered in one pass over the documents.
BLOCK_CHARACTERS = 1 << 20

#: Postings that a task indexes at a time.
INDEX_POSTINGS = 1 << 20

#: Intervals that are opened together.
OPENED = 32

#: Groups that the tasks' results are ranked in before those of a search text come together.
RANK_GROUPS = 64

#: Weight of a document's length, in hundredths.
LENGTH_SHARE = 90

FOUND = "search int, score bigint, key {kind}"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats; a null text has none."""
    return TERM.findall((text or "").encode().lower())


def search_blocks(searches: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """Keys and different terms of the search texts, in lists of bounded total length."""
    block, size = [], 0
    for row in searches.select(F.col(key), F.col(text)).toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((row[0], sorted(set(terms(row[1])))))
        size += len(row[1] or "")
    if block:
        yield block


def with_postings(documents: DataFrame, text: str, key: str, wanted: dict[bytes, int]) -> DataFrame:
    """``(key, length, term, n)``: the number of terms in each text, and those in ``wanted`` with
    how often they occur."""
    kind = pa.struct([("length", pa.int64()), ("term", pa.list_(pa.int32())),
                      ("n", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<length bigint, term array<int>, n array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = terms(value.as_py())
            found = [(wanted[w], n) for w, n in Counter(words).items() if w in wanted]
            rows.append({"length": len(words), "term": [t for t, _ in found],
                         "n": [n for _, n in found]})
        return pa.array(rows, kind)

    return documents.select(F.col(key).alias("key"), counted(F.col(text)).alias("_p")).select(
        "key", "_p.*")


def term_weight(n_documents: int, holding: int) -> int:
    """How much a term counts if ``holding`` documents have it."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))


class ImpactIndex:
    """Posting lists of some documents, with the highest score in every stretch of a list."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.size = int(document.max(initial=-1)) + 1
        order = np.argsort(term * self.size + document)
        self.place = (term * self.size + document)[order]
        self.impact = impact[order]
        self.begins = np.searchsorted(self.place, np.arange(n_terms + 1) * self.size)
        longest = int(np.diff(self.begins).max(initial=0))
        # best[k, i] is the place of the highest impact among the 2**k postings from i on.
        self.best = np.zeros((longest.bit_length() or 1, len(order)), np.int32)
        self.best[0] = np.arange(len(order))
        for k in range(1, len(self.best)):
            half = 2 ** (k - 1)
            left, right = self.best[k - 1, :-half], self.best[k - 1, half:]
            self.best[k, :-half] = np.where(self.impact[left] >= self.impact[right], left, right)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For stretches from ``low`` to ``high``, one row per interval and one column per term:
        the sum of each row's highest impacts, and the document with the highest of them."""
        length = high - low
        level = np.frexp(np.maximum(length, 1))[1] - 1
        left = self.best[level, np.minimum(low, len(self.place) - 1)]
        right = self.best[level, np.maximum(high - (1 << level), 0)]
        place = np.where(self.impact[left] >= self.impact[right], left, right)
        impact = np.where(length > 0, self.impact[place], 0)
        top = place[np.arange(len(low)), impact.argmax(axis=1)]
        return impact.sum(axis=1), self.place[top] % self.size

    def search(self, wanted: np.ndarray, least: int, count: int) -> list[tuple[int, int]]:
        """``(score, document)`` of all documents that can be among the ``count`` best and score
        ``least`` or more."""
        if not len(wanted) or not len(self.place):
            return []
        best: list[int] = []
        found: list[tuple[int, int]] = []
        queue: list[tuple] = []
        number = itertools.count()

        def add(low: np.ndarray, high: np.ndarray) -> None:
            bound, middle = self.bounds(low, high)
            for i in np.flatnonzero(bound >= least):
                heapq.heappush(queue, (-int(bound[i]), next(number), int(middle[i]), low[i],
                                       high[i]))

        add(self.begins[wanted][None], self.begins[wanted + 1][None])
        while queue and -queue[0][0] >= least:
            opened = [heapq.heappop(queue) for _ in range(min(OPENED, len(queue)))]
            middle = np.array([entry[2] for entry in opened])
            low, high = (np.stack([entry[side] for entry in opened]) for side in (3, 4))
            split = np.searchsorted(self.place, wanted * self.size + middle[:, None])
            held = split < high
            held &= self.place[np.where(held, split, 0)] == wanted * self.size + middle[:, None]
            scores = np.where(held, self.impact[np.where(held, split, 0)], 0).sum(axis=1)
            for score, document in zip(scores.tolist(), middle.tolist()):
                if score >= least:
                    found.append((score, document))
                    heapq.heappush(best, score)
                    if len(best) > count:
                        heapq.heappop(best)
                    if len(best) == count:
                        least = max(least, best[0])
            add(np.concatenate([low, split + held]), np.concatenate([split, high]))
        return [(score, document) for score, document in found if score >= least]


def impacts(length: np.ndarray, n: np.ndarray, weight: np.ndarray, n_documents: int,
            n_terms: int) -> np.ndarray:
    """Score of each posting: its term's weight, damped by repeats and the document's length."""
    size = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_documents // n_terms
    return weight * (1_000_000_000 * n // (1000 * n + 8 * size))


def best_of_task(batches: Iterable[pa.RecordBatch], searches: list[np.ndarray],
                 weight: np.ndarray, n_documents: int, n_terms: int,
                 count: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for every search, as rows of search, score and key."""
    best: list[list[tuple]] = [[] for _ in searches]
    for batch in batches:
        keys, lengths, found, counts = batch.columns
        ends = found.offsets.to_numpy() - found.offsets[0].as_py()
        start = 0
        while start < len(keys):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + INDEX_POSTINGS, "right"))
                       - 1)
            sizes = np.diff(ends[start:stop + 1])
            document = np.repeat(np.arange(stop - start), sizes)
            term = found.flatten().to_numpy()[ends[start]:ends[stop]].astype(np.int64)
            n = counts.flatten().to_numpy()[ends[start]:ends[stop]].astype(np.int64)
            length = lengths.to_numpy()[start:stop][document]
            index = ImpactIndex(document, term, impacts(length, n, weight[term], n_documents,
                                                        n_terms), len(weight))
            for number, wanted in enumerate(searches):
                mine = best[number]
                least = mine[-1][0] if len(mine) == count else 1
                mine += [(score, keys[start + place].as_py())
                         for score, place in index.search(wanted, least, count)]
                mine.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
                del mine[count:]
            start = stop
        key_type = keys.type
    rows = [(number, *hit) for number, hits in enumerate(best) for hit in hits]
    if rows:
        search, score, key = zip(*rows)
        yield pa.record_batch([pa.array(search, pa.int32()), pa.array(score, pa.int64()),
                               pa.array(key, key_type)], ["search", "score", "key"])


def top_ranked(hits: DataFrame, count: int) -> DataFrame:
    """The ``count`` best hits of each search with their ``rank``; equal scores go by key. Hits
    are thinned out in groups first, so no task gets those of all tasks."""
    falling = (F.desc("score"), F.asc_nulls_last("key"))
    group = Window.partitionBy("search", "_group").orderBy(*falling)
    thinned = (hits.withColumn("_group", F.spark_partition_id() % RANK_GROUPS)
               .withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= count))
    whole = Window.partitionBy("search").orderBy(*falling)
    return (thinned.withColumn("rank", F.row_number().over(whole))
            .where(F.col("rank") <= count).drop("_group"))


def search_block(documents: DataFrame, block: list[tuple], text: str, key: str,
                 count: int, folder: str) -> DataFrame:
    """``(search, score, key, rank)`` of one block; ``search`` is the number within it."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(t for _, t in block))))}
    with_postings(documents, text, key, vocabulary).write.parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    n_documents, n_terms = stored.agg(F.count_if(F.col("length") > 0),
                                      F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = Counter({row.term: row["count"] for row in
                       stored.select(F.explode("term").alias("term")).groupBy("term").count()
                       .collect()})
    weight = np.array([term_weight(n_documents, holding[i]) for i in range(len(vocabulary))],
                      np.int64)
    # Terms that no document holds, or that count nothing, cannot change a score.
    useful = lambda found: [i for i in map(vocabulary.get, found) if holding[i] and weight[i]]
    searches = [np.array(useful(found), np.int64) for _, found in block]
    kind = stored.schema["key"].dataType.simpleString()
    hits = stored.mapInArrow(
        lambda batches: best_of_task(batches, searches, weight, n_documents, n_terms, count),
        FOUND.format(kind=kind))
    return top_ranked(hits, count)


def ranked_search(documents: DataFrame, searches: DataFrame, count: int = 10, text: str = "text",
                  key: str = "doc_id", search_text: str = "text",
                  search_key: str = "item_id") -> DataFrame:
    """The ``count`` best documents of each search text, as columns ``search_key``, ``rank``,
    ``key`` and ``score``.

    Only documents that share a term with a search text are found, so a null or empty search text
    finds none. Equal scores go by key, null keys last; repeated documents are ranked one by one,
    and so are repeated searches. Other columns of both inputs are left out. Search texts are
    answered in blocks of bounded length, each in its own pass.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "ranked_search")
    item, document = (rows.schema[name].dataType.simpleString()
                      for rows, name in ((searches, search_key), (documents, key)))
    found = []
    for block in search_blocks(searches, search_key, search_text):
        path = f"{folder}/block_{len(found)}"
        hits = search_block(documents, block, text, key, count, f"{path}/postings")
        keys = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                     f"search int, search_key {item}")
        hits.join(F.broadcast(keys), "search").write.parquet(f"{path}/hits")
        found.append(f"{path}/hits")
    result = f"search_key {item}, rank int, key {document}, score bigint"
    return (spark.read.schema(result).parquet(*found) if found
            else spark.createDataFrame([], result))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored documents most like each benchmark item, to see where an item or its topic
    turns up in the corpus."""
    found = ranked_search(corpus_table(spark, data_dir, "documents"),
                          corpus_table(spark, data_dir, "benchmark"))
    return found.select(F.col("search_key").alias("item_id"), "rank",
                        F.col("key").alias("doc_id"), "score")
