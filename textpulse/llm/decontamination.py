"""Benchmark passages in training text, found even when a few characters were changed.

An item that may have e edits is cut into e + 1 pieces, so at least one piece survives
unchanged. Pieces are looked up at every position of a text; where one is found, the stretch
around it is compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table
from textpulse.session import job_folder

#: Edits allowed per character of an item.
ERROR_RATE = 0.05

#: Shortest piece in characters. Shorter items must occur unchanged, as whole words.
MIN_PIECE = 8
WORD = re.compile(r"\w")
WORD_START = re.compile(r"(?<!\w)\S")

#: Characters of items that are searched for at once.
BLOCK_CHARS = 4_000_000

#: Bits of the table that rules out positions where no piece starts.
TABLE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: str | None) -> str:
    """Lower case with single spaces; a null text is empty."""
    return " ".join((text or "").lower().split())


def least_edits(item: str, text: str) -> int:
    """Fewest insertions, deletions and substitutions that turn the item into some part of the
    text: Myers' algorithm, one column of the distance table per text character."""
    masks: dict[str, int] = defaultdict(int)
    for i, character in enumerate(item):
        masks[character] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, best = full, 0, len(item), len(item)
    for character in text:
        same = masks.get(character, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rises = down | (full & ~(horizontal | up))
        falls = up & horizontal
        edits += bool(rises & last) - bool(falls & last)
        best = min(best, edits)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | (full & ~(vertical | rises)), rises & vertical
    return best


class ItemSearch:
    """Finds the given ``(id, text)`` items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.ids = [key for key, _ in items]
        self.items = {}
        self.short: dict[str, list[int]] = defaultdict(list)
        self.pieces: dict[bytes, list[tuple[bytes, int, int]]] = defaultdict(list)
        for key, (_, text) in enumerate(items):
            item = normalise(text)
            if len(item) < MIN_PIECE:
                if WORD.search(item):
                    self.short[item].append(key)
                continue
            budget = min(int(len(item) * error_rate), len(item) // MIN_PIECE - 1)
            self.items[key] = (item, budget)
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                piece = item[a:b].encode()
                self.pieces[piece[:8]].append((piece, key, len(item[:a].encode())))
        self.short_lengths = sorted({len(item) for item in self.short})
        self.table = np.zeros(1 << TABLE_BITS, bool)
        starts = np.frombuffer(b"".join(self.pieces), "<u8")
        self.table[self.slots(starts)] = True

    @staticmethod
    def slots(starts: np.ndarray) -> np.ndarray:
        return (starts * MIX) >> np.uint64(64 - TABLE_BITS)

    def stretches(self, data: bytes) -> dict[int, list[list[int]]]:
        """Per item, the byte ranges in which a surviving piece places it; ranges that meet
        are joined."""
        if len(data) < 8:
            return {}
        found = defaultdict(list)
        starts = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        for at in np.flatnonzero(self.table[self.slots(starts)]).tolist():
            for piece, key, offset in self.pieces.get(data[at:at + 8], ()):
                if data.startswith(piece, at):
                    item, budget = self.items[key]
                    a = max(0, at - offset - 4 * budget)
                    b = at - offset + len(item.encode()) + 4 * budget
                    ranges = found[key]
                    if ranges and ranges[-1][0] <= a <= ranges[-1][1]:
                        ranges[-1][1] = max(b, ranges[-1][1])
                    else:
                        ranges.append([a, b])
        return found

    def short_matches(self, text: str) -> set[int]:
        """Items of fewer than ``MIN_PIECE`` characters that stand in the text as whole words."""
        found = set()
        for start in WORD_START.finditer(text) if self.short else ():
            for length in self.short_lengths:
                end = start.start() + length
                keys = self.short.get(text[start.start():end])
                if keys and not WORD.match(text, end):
                    found.update(keys)
        return found

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """``(id, edits)`` for every id with a text within its error budget, by id."""
        text = normalise(text)
        data, found = text.encode(), {self.ids[key]: 0 for key in self.short_matches(text)}
        for key, ranges in self.stretches(data).items():
            item, budget = self.items[key]
            parts = [data[a:b].decode(errors="ignore") for a, b in ranges]
            edits = 0 if any(item in p for p in parts) else min(least_edits(item, p)
                                                                for p in parts)
            if edits <= budget:
                found[self.ids[key]] = min(edits, found.get(self.ids[key], edits))
        return sorted(found.items())


def block_matches(items: list[tuple[int, str]], error_rate: float):
    """``ItemSearch.matches`` as a function of a text column."""
    search = ItemSearch(items, error_rate)

    @F.arrow_udf("array<struct<item:bigint,edits:int>>")
    def run(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32())]))
        return pa.array([search.matches(t.as_py()) for t in texts], kind)

    return run


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                           item: str = "item_id", item_text: str = "text",
                           matches: str = "matches",
                           error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents with the benchmark items that they contain, as an array of
    ``(item, edits)`` in column ``matches``, which replaces one of that name.

    Case and the amount of white space don't count. Null and empty texts contain nothing. Items
    without id or text, or without a letter or digit in fewer than ``MIN_PIECE`` characters, are
    left out; an id with several texts is found by any of them.

    A benchmark of more than ``BLOCK_CHARS`` characters is searched for block by block, each in a
    pass of its own over the texts. So neither the driver nor a task ever holds more than one block,
    and what is stored between passes are the matches alone.
    """
    spark = documents.sparkSession
    items = (benchmark.select(F.col(item).cast("bigint").alias("id"),
                              F.col(item_text).alias("text")).dropna().distinct())
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1

    def search(block: int):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        return block_matches([tuple(r) for r in rows], error_rate)(F.col(text))

    if blocks == 1:
        return documents.withColumn(matches, search(0))
    folder = job_folder(spark, "benchmark_matches")
    text_hash = (F.xxhash64(text), F.xxhash64(F.lit("second"), text))
    for block in range(blocks):
        (documents.select(text_hash[0].alias("_h1"), text_hash[1].alias("_h2"),
                          search(block).alias("found"))
         .select("_h1", "_h2", F.inline("found")).write.parquet(f"{folder}/block={block}"))
    found = (spark.read.parquet(folder).groupBy("_h1", "_h2", "item")
             .agg(F.min("edits").alias("edits")).groupBy("_h1", "_h2")
             .agg(F.sort_array(F.collect_list(F.struct("item", "edits"))).alias("_found")))
    same = (text_hash[0] == F.col("_h1")) & (text_hash[1] == F.col("_h2"))
    listed = F.coalesce("_found", F.array().cast("array<struct<item:bigint,edits:int>>"))
    return (documents.drop(matches).join(found, same, "left")
            .select(*(c for c in documents.columns if c != matches), listed.alias(matches)))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored documents contain which benchmark items, so that test questions stay out
    of the training data."""
    found = with_benchmark_matches(corpus_table(spark, data_dir, "documents"),
                                   corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches").alias("item_id", "edits"))
