"""Near-duplicate documents by 64-bit fingerprints and Golay-code keys.

The binary Golay code has a word within three bits of every 23-bit string, so the code word
next to a string survives small changes. A fingerprint is cut into three segments. When two
fingerprints differ in at most four bits, some pair of segments holds at most two of these;
flipping one bit on either side then leads both to the same two code words, at the same place
beside them. Each fingerprint therefore gets what is reached with no or one flip as join keys, and
every pair that shares a key is checked by its real bit distance. With the places, keys have over 40
bits, so different documents seldom share one by chance, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from textpulse.llm.components import connected_components
from textpulse.llm.tables import corpus_table
from textpulse.session import checkpoint_root

#: Bit position and length of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = tuple(combinations(range(len(SEGMENTS)), 2))

#: Most bits in which linked fingerprints may differ: what the keys are built for.
MAX_DISTANCE = 4

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

#: Fingerprints that are compared with each other in one piece; larger groups are cut up.
BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles; 0 without words.

    Letters A-Z are lower-cased and words are runs without ASCII white space. A bit is set if
    it is set in more than half of the shingles' XXH64 values (seed 42), repeats included. A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    stops = ends[width - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(),
                          "little")


def fingerprints(documents: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """The documents with ``fingerprint``, a signed 64-bit integer, in place of their text."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return documents.withColumn("fingerprint", simhash(F.col(text))).drop(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit strings modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


def error_patterns() -> np.ndarray:
    """For each remainder, the one pattern of at most three bits that has it."""
    patterns = np.array([sum(1 << b for b in bits)
                         for size in range(4) for bits in combinations(range(23), size)])
    table = np.zeros(2048, np.int64)
    table[syndromes(patterns)] = patterns
    return table


def code_numbers(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The 12-bit number of the code word nearest to each 23-bit string."""
    return (words ^ patterns[syndromes(words)]) >> 11


def code_places(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The number of the nearest code word and the remainder, which says where beside it a 23-bit
    string lies."""
    return code_numbers(words, patterns) << 11 | syndromes(words)


def golay_keys(values: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """One row of keys per fingerprint, repeats included: for every pair of segments, the code
    words reached with no flip or with one flip in either segment."""
    near = []
    for start, length in SEGMENTS:
        segment = (values >> np.uint64(start)).astype(np.int64) & ((1 << length) - 1)
        flips = np.array([0, *(1 << b for b in range(length))])
        near.append(code_places(segment[:, None] ^ flips, patterns))
    keys = []
    for number, (a, b) in enumerate(SEGMENT_PAIRS):
        keys += [number << 46 | near[a] << 23 | near[b][:, :1],
                 number << 46 | near[a][:, :1] << 23 | near[b][:, 1:]]
    return np.concatenate(keys, axis=1)


@F.arrow_udf(ArrayType(LongType()))
def key_lists(fingerprint: pa.Array) -> pa.Array:
    """The different keys of each fingerprint."""
    patterns, lists = error_patterns(), []
    values = fingerprint.to_numpy(zero_copy_only=False).view(np.uint64)
    for at in range(0, len(values), 4096):
        rows = np.sort(golay_keys(values[at:at + 4096], patterns), axis=1)
        first = np.ones(rows.shape, bool)
        first[:, 1:] = rows[:, 1:] != rows[:, :-1]
        offsets = np.concatenate([[0], np.cumsum(first.sum(axis=1))])
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(rows[first], pa.int64())))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


def forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect whatever the pairs within the distance connect.

    Grows each component from one member by comparing it with all that are not reached yet,
    so a dense group gives fewer links than members and not one for each pair.
    """
    waiting, links = np.arange(len(values)), []
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            near = np.bitwise_count(values[waiting] ^ values[at]) <= distance
            links += [(at, n) for n in waiting[near]]
            queue += waiting[near].tolist()
            waiting = waiting[~near]
    return links


def link_groups(distance: int):
    """Links within each group of rows ``(group, fingerprint)`` that come sorted by group."""
    def linked(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cuts = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])
        sizes = np.diff(cuts)
        pairs = cuts[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
        links = [np.stack([pairs, pairs + 1], axis=1)]
        for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
            found = forest(values[start:start + size], distance)
            links.append(start + np.array(found, np.int64).reshape(-1, 2))
        ends = values[np.concatenate(links)].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            columns[1] = columns[1].view(np.uint64)
            rest = [np.concatenate(pair) for pair in zip(rest, columns)]
            whole = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0
            if whole:
                yield linked(*(c[:whole] for c in rest))
                rest = [c[whole:] for c in rest]
        if len(rest[0]):
            yield linked(*rest)

    return run


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints, enough to connect all pairs within the distance.
    ``distinct`` has each ``fingerprint`` once.

    A key that more than ``BLOCK`` fingerprints share is cut into blocks, and each pair of
    blocks is compared on its own, so no task gets the whole group and no pair is left out.
    """
    keyed = distinct.select(F.explode(key_lists("fingerprint")).alias("key"), "fingerprint")
    large = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    groups = F.when(F.col("blocks").isNull(), F.array(F.xxhash64("key"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                    lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))))
    return (keyed.join(large, "key", "left")
            .select(F.explode(groups).alias("group"), "fingerprint")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(link_groups(distance), "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(key, fingerprint, component)`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits (4 at
    most); ``component`` is the smallest integer key that can be reached over links. Texts
    without words, null ones too, have fingerprint 0 and are linked like any other. Repeated
    rows each get their own row. Rows with a null key join a component and connect others, but never
    name one: a component of such rows alone has the name null.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents.select(F.col(key).alias("key"), F.col(text).alias("text")),
                          "text", shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_distance))
    grouped = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"), "id"))
    named = (grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component")), "group")
             .select("fingerprint", "component"))
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint",
                                                    "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents, to keep one of each in a corpus."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), F.col("component").alias("component_id"))
