"""Removal of every 100-byte string that also starts earlier in the corpus.

Each 100-byte window has an anchor: the 24 bytes in it with the smallest hash. Equal windows have
equal anchors, so only windows whose anchor occurs twice can repeat. Windows that share an anchor
form a segment, and segments are compared in two steps:

* Equal segments, the inside of copied passages, are recognised by their hashes. All but the
  first are removed whole.
* Segments with the same anchor but other surroundings, the edges of copied passages, are sorted
  by the suffixes that begin at their anchors. The sort compares two suffixes by their common
  extension, which a binary search finds on prefix polynomial hashes. Neighbours in this order
  show which windows are equal, and the bytes of these are compared before they are removed.

Where too many different segments share an anchor to be sorted in one task, each of their windows
becomes a segment of its own. Equal windows are then equal segments, as in the first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table, numbered_rows
from textpulse.session import job_folder

LENGTH = 100
ANCHOR = 24
#: Anchors that begin in a window, which is also the most windows in a segment.
STARTS = LENGTH - ANCHOR + 1

#: Windows that are looked at together; a longer text is handled in pieces.
PIECE = 1 << 19

#: Segments from which a task starts to sort, once the last anchor's are complete. Also the most
#: segments of one anchor that are sorted.
SORTED_TOGETHER = 20_000

A, B, BASE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` of a number modulo 2^64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, np.uint64(base)))])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * B
    return x ^ (x >> np.uint64(29))


def letters(data: bytes) -> np.ndarray:
    """A number for the 8 bytes from each position."""
    return mixed(np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)) * A)


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which that of any substring follows."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, len(values).bit_length())
        self.sums = np.concatenate([[np.uint64(0)],
                                    np.cumsum(values * powers(int(BASE), size)[:len(values)])])
        self.back = powers(pow(int(BASE), -1, 1 << 64), size)

    def of(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hash of ``length`` values from ``start``, the same wherever they stand."""
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash and place of every segment; a place packs the start, the
    anchor's distance from it and the number of windows."""
    found = []
    for offset in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[offset:offset + PIECE + LENGTH - 1]
        values = letters(part)
        n = len(part) - ANCHOR + 1
        anchors = mixed((values[:n] * A + values[8:n + 8]) * A + values[16:n + 16])
        least = anchors & ~np.uint64(0xFFFFF) | np.arange(n, dtype=np.uint64)
        span = 1
        while 2 * span <= STARTS:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < STARTS:
            least = np.minimum(least[:span - STARTS], least[STARTS - span:])
        at = (least & np.uint64(0xFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        counts = np.diff(np.append(starts, len(at)))
        at = at[starts]
        content = PrefixHashes(values).of(starts, counts + LENGTH - 8)
        content = mixed(content + (at - starts).astype(np.uint64) * A)
        found.append((anchors[at], content,
                      (starts + offset) << 16 | (at - starts) << 8 | counts))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return places >> 16, places >> 8 & 0xFF, places & 0xFF


SEGMENT = "anchor bigint, content bigint, doc bigint, place bigint"


def marked_segments(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray,
                    place: np.ndarray) -> pa.RecordBatch:
    """``SEGMENT`` rows. One that repeats an earlier segment of these is marked as known and given
    a key of its own, so copies don't gather under one key."""
    order = np.lexsort((place, doc, content, anchor))
    doc, anchor, content, place = (x[order] for x in (doc, anchor, content, place))
    known = np.zeros(len(doc), bool)
    known[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
    anchor = np.where(known, mixed(doc.view(np.uint64) * A + place.view(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc),
         pa.array(np.where(known, ~place, place))], ["anchor", "content", "doc", "place"])


def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of ``(id, text)`` rows."""
    for batch in batches:
        ids, hashes, contents, places = [], [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            anchor, content, place = segments((text.as_py() or "").encode())
            ids.append(np.full(len(place), key, np.int64))
            hashes.append(anchor)
            contents.append(content)
            places.append(place)
        if ids:
            yield marked_segments(*map(np.concatenate, (hashes, contents, ids, places)))


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of ``(doc, place, segment)`` rows as a segment of its own."""
    for batch in batches:
        doc, place = (batch.column(n).to_numpy() for n in ("doc", "place"))
        parts = batch.column("segment").to_pylist()
        if not parts:
            continue
        data = b"".join(parts)
        start, _, count = unpack(place)
        row = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = np.cumsum([0, *map(len, parts[:-1])])[row] + within
        values = letters(data)
        halves = [PrefixHashes(v).of(at, np.full(len(at), LENGTH - 7))
                  for v in (values, mixed(values * A + B))]
        yield marked_segments(*map(mixed, halves), doc[row], start[row] + within << 16 | 1)


def judge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, place, whole)`` from segments sorted by anchor, content, document and place:
    repeats of a segment, to be removed whole, and the first ones of anchors with several
    contents, to be compared. Only one row is remembered, however many share an anchor."""
    last, waiting, several = None, None, False
    for batch in batches:
        anchor, content, doc, place = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        known = place < 0
        out = [(doc[known], ~place[known], np.ones(known.sum(), bool))]
        anchor, content, doc, place = (x[~known] for x in (anchor, content, doc, place))
        if len(anchor):
            new_anchor, new_content = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
            new_anchor[1:] = anchor[1:] != anchor[:-1]
            new_content[1:] = new_anchor[1:] | (content[1:] != content[:-1])
            if last is not None:
                new_anchor[0] = anchor[0] != last[0]
                new_content[0] = new_anchor[0] or content[0] != last[1]
            group = np.cumsum(new_anchor)
            contents = np.bincount(group, new_content, group[-1] + 1)
            if not new_anchor[0] and (several or contents[0]):
                contents[0] += 1 + several
                if waiting is not None:
                    out.append(tuple(np.array([x]) for x in (*waiting, False)))
                    waiting, several = None, True
            edge = new_content & (contents[group] > 1)
            out += [(doc[~new_content], place[~new_content], np.ones((~new_content).sum(), bool)),
                    (doc[edge], place[edge], np.zeros(edge.sum(), bool))]
            if group[-1] or last is None:
                several = bool(contents[-1] > 1)
                begin = np.flatnonzero(new_anchor)[-1]
                waiting = None if several else (doc[begin], place[begin])
            last = anchor[-1], content[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                         ["doc", "place", "whole"])


class SuffixOrder:
    """Suffixes of a text that begin at given positions, sorted by their first bytes."""

    def __init__(self, data: bytes, starts: np.ndarray, limits: np.ndarray):
        self.bytes = np.frombuffer(data, np.uint8)
        # One value per byte: extensions are found to the byte.
        self.hashes = PrefixHashes(mixed((self.bytes.astype(np.uint64) + np.uint64(1)) * A))
        self.starts, self.limits = starts, limits

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``most``, the text has in common from positions a and b: a
        binary search on substring hashes."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.hashes.of(a, half) == self.hashes.of(b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; a suffix that is part of another is first."""
        most = np.minimum(self.limits[a], self.limits[b])
        same = self.common(self.starts[a], self.starts[b], most)
        end = same == most
        next_a = self.bytes[np.where(end, 0, self.starts[a] + same)]
        next_b = self.bytes[np.where(end, 0, self.starts[b] + same)]
        return np.where(end, self.limits[a] < self.limits[b], next_a < next_b)

    def sort(self) -> np.ndarray:
        """Mergesort in which all merges of a level run together: each suffix finds its rank in
        the other half of its run by binary search."""
        n, width = len(self.starts), 1
        order = np.arange(n)
        while width < n:
            at = np.arange(n)
            run = at // (2 * width) * (2 * width)
            right = at - run >= width
            other = np.where(right, run, np.minimum(run + width, n))
            low, high = other.copy(), np.where(right, run + width, np.minimum(run + 2 * width, n))
            while (open_ := np.flatnonzero(low < high)).size:
                half = (low[open_] + high[open_]) // 2
                own, its = order[at[open_]], order[half]
                # Equal suffixes keep their order: those of the left half come first.
                passed = np.where(right[open_], ~self.before(own, its), self.before(its, own))
                low[open_] = np.where(passed, half + 1, low[open_])
                high[open_] = np.where(passed, high[open_], half)
            sorted_ = np.empty_like(order)
            sorted_[at - np.where(right, width, 0) + low - other] = order
            order, width = sorted_, 2 * width
        return order


def repeated_windows(data: bytes, at: np.ndarray, doc: np.ndarray,
                     place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of windows that equal one which starts earlier. ``data`` holds the
    segments one after another, and ``at`` says where each begins."""
    start, left, count = unpack(place)
    suffixes = SuffixOrder(data, at + left, count - 1 + LENGTH - left)
    order = suffixes.sort()
    at, doc, start, left, count = (x[order] for x in (at, doc, start, left, count))
    anchor, limit = suffixes.starts[order], suffixes.limits[order]
    shared = suffixes.common(anchor[:-1], anchor[1:], np.minimum(limit[:-1], limit[1:]))
    found_docs, found_starts = [], []
    for before in range(STARTS):
        # Windows that begin this far before the anchor, and the run of suffixes each is in.
        has = np.flatnonzero((left >= before) & (before > left - count))
        if len(has) < 2:
            continue
        run = np.concatenate([[0], np.cumsum(shared < LENGTH - before)])[has]
        ahead = suffixes.hashes.of(anchor[has] - before, np.full(len(has), before))
        ranked = np.lexsort((start[has] + left[has], doc[has], ahead, run))
        has, run, ahead = has[ranked], run[ranked], ahead[ranked]
        first = np.ones(len(has), bool)
        first[1:] = (run[1:] != run[:-1]) | (ahead[1:] != ahead[:-1])
        origin = has[np.maximum.accumulate(np.where(first, np.arange(len(has)), 0))][~first]
        again = has[~first]
        same = [data[a:a + LENGTH] == data[b:b + LENGTH] for a, b in
                zip((anchor[again] - before).tolist(), (anchor[origin] - before).tolist())]
        again = again[np.array(same, bool)]
        found_docs.append(doc[again])
        found_starts.append(start[again] + left[again] - before)
    if not found_docs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_docs), np.concatenate(found_starts)


def runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows with successive starts joined to ``(doc, first start, last start)``."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    last = np.append(new[1:], True)[:len(doc)]
    return doc[new], start[new], start[last]


def compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, first, last)`` starts of repeated windows, from rows ``(anchor, doc, place,
    segment)`` sorted by anchor."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        parts = table.column("segment").to_pylist()
        at = np.cumsum([0, *map(len, parts[:-1])])
        found = runs(*repeated_windows(b"".join(parts), at, table.column("doc").to_numpy(),
                                       table.column("place").to_numpy()))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "first", "last"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rest) >= SORTED_TOGETHER:
            anchors = rest.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield compared(rest[:whole])
                rest = rest[whole:]
    if rest is not None and len(rest):
        yield compared(rest)


def edge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments at ``edges`` in ``(doc, text, edges)`` rows, with a hash of
    their anchors."""
    for batch in batches:
        rows = []
        for doc, text, edges in zip(*(batch.column(n) for n in ("doc", "text", "edges"))):
            data = text.as_py().encode()
            places = np.array(edges.as_py(), np.int64)
            for place, start, left, count in zip(places.tolist(),
                                                 *(x.tolist() for x in unpack(places))):
                anchor = data[start + left:start + left + ANCHOR]
                rows.append((xxhash.xxh64_intdigest(anchor) - (1 << 63), doc.as_py(), place,
                             data[start:start + count - 1 + LENGTH]))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["anchor", "doc", "place", "segment"])


RESULT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def removed_bytes(size: int, whole: list[int], first: list[int], last: list[int]) -> np.ndarray:
    """Which bytes are covered by whole segments or by windows from ``first`` to ``last``."""
    start, _, count = unpack(np.array(whole, np.int64))
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.concatenate([start, np.array(first, np.int64)]), 1)
    np.add.at(change, np.concatenate([start + count - 1, np.array(last, np.int64)]) + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def judged(rows: DataFrame) -> DataFrame:
    """What becomes of ``SEGMENT`` rows: see :func:`judge_segments`."""
    return (rows.repartition("anchor")
            .sortWithinPartitions("anchor", "content", "doc", "place")
            .mapInArrow(judge_segments, "doc bigint, place bigint, whole boolean"))


def repeated_in_edges(edges: DataFrame, most_sorted: int) -> DataFrame:
    """``(doc, first, last)`` starts of repeated windows in rows ``(anchor, doc, place, segment)``.
    Anchors with more than ``most_sorted`` segments are handled window by window."""
    span = "doc bigint, first bigint, last bigint"
    large = (edges.groupBy("anchor").count().where(F.col("count") > most_sorted)
             .select("anchor").checkpoint())
    windows = None
    if not large.isEmpty():
        start = F.shiftright("place", 16)
        windows = (judged(edges.join(large, "anchor", "left_semi").select("doc", "place", "segment")
                          .mapInArrow(window_rows, SEGMENT))
                   .where("whole").select("doc", start.alias("first"), start.alias("last")))
        edges = edges.join(large, "anchor", "left_anti")
    found = (edges.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare_segments, span))
    return found if windows is None else found.unionByName(windows)


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id",
                    most_sorted: int = SORTED_TOGETHER) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` per document: its size in UTF-8, the bytes
    and maximal runs removed, and the bytes that are left.

    A byte is removed if a 100-byte string that covers it also starts earlier: in a document with
    a smaller integer key, or before in the same one. Rows that share a key follow each other by
    the hash of their text. Strings are judged on the texts as given and never reach over their
    ends. Null texts are empty. Rows whose key is null have no place in this order: they stay
    whole and remove nothing elsewhere.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "repeats")
    rows = documents.select(F.col(key).cast("bigint").alias("doc"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = rows.groupBy("doc").count()
    unplaced, shared = counts.agg(F.max(F.col("doc").isNull()),
                                  F.max(F.col("doc").isNotNull() & (F.col("count") > 1))).first()
    others = rows.where("doc IS NULL") if unplaced else None
    rows = rows.where("doc IS NOT NULL").select("doc", "text", F.col("doc").alias("key"))
    if shared:
        numbered_rows(rows, "key", "text", "doc").write.parquet(f"{folder}/rows")
        rows = spark.read.parquet(f"{folder}/rows")

    places = (judged(rows.mapInArrow(segment_rows, SEGMENT)).groupBy("doc").agg(
        F.collect_list(F.when(F.col("whole"), F.col("place"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole"), F.col("place"))).alias("edges")))
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    texts = rows.repartition("doc")
    (texts.join(places.where(F.size("edges") > 0).select("doc", "edges").hint("shuffle_hash"), "doc")
     .mapInArrow(edge_segments, "anchor bigint, doc bigint, place bigint, segment binary")
     .write.parquet(f"{folder}/edges"))
    windows = (repeated_in_edges(spark.read.parquet(f"{folder}/edges"), most_sorted)
               .groupBy("doc").agg(F.collect_list("first").alias("first"),
                                   F.collect_list("last").alias("last")))
    marks = places.select("doc", "whole").join(windows, "doc", "full")
    found = texts.join(marks.hint("shuffle_hash"), "doc", "left")

    @F.arrow_udf(RESULT)
    def cut(texts: pa.Array, *marks: pa.Array) -> pa.Array:
        results = []
        for value, *places in zip(texts, *marks):
            data = value.as_py().encode()
            gone = removed_bytes(len(data), *(p.as_py() or [] for p in places))
            edges = np.diff(gone.astype(np.int8), prepend=0)
            results.append({"n_bytes": len(data), "n_removed": int(gone.sum()),
                            "n_spans": int((edges == 1).sum()),
                            "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
        return pa.array(results, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                            ("n_spans", pa.int64()), ("kept", pa.binary())]))

    result = found.select("key", cut("text", "whole", "first", "last").alias("r"))
    if others is not None:
        none = F.lit(None).cast("array<bigint>")
        result = result.unionByName(others.select(F.col("doc").alias("key"),
                                                  cut("text", none, none, none).alias("r")))
    return result.select(F.col("key").alias(key), "r.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document once passages that occurred before are cut out."""
    found = without_repeats(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
