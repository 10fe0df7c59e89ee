"""Quality scores from a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector; the score adds the weights and the dot products
of all pairs of vectors. The pairs are never formed: per component, half of the squared sum
minus the sum of squares gives the same number in one pass over the features.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table, hashed_sample, held_out

#: Buckets for words, levels of each structure or metadata statistic, length of the vectors.
WORD_BUCKETS = 1 << 14
LEVELS = 12
RANK = 6

#: Most labelled documents that a model is fitted on.
MAX_EXAMPLES = 8000

STRUCTURE = ("words", "word_length", "capitals", "digits", "symbols", "marks", "repeats",
             "variety", "line_length")

#: Byte classes that the structure statistics count.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=_{}[]^~\\", b".,;:!?")


def structure(data: bytes, words: list[bytes], different: int) -> list[float]:
    """Statistics of a text, each made to fall between 0 and 1 for ordinary texts."""
    n, size = max(1, len(words)), max(1, len(data))
    shares = [(len(data) - len(data.translate(None, c))) / size for c in CLASSES]
    repeats = sum(map(eq, words, words[1:])) / n
    return [np.log1p(len(words)) / 12, size / n / 20, shares[0], 4 * shares[1], 4 * shares[2],
            4 * shares[3], repeats, different / n, np.log1p(size / (1 + data.count(b"\n"))) / 12]


def encode(text: str | None, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray,
                                                                              np.ndarray]:
    """Feature numbers and values of one document.

    Word values have length 1 together, so long and short texts weigh the same. Each statistic
    switches on one of its levels; metadata numbers do so by their logarithm, and missing ones
    have a level of their own. A null text counts as empty.
    """
    data = (text or "").encode()
    words = data.split()
    counts = Counter(words)
    hashed = np.fromiter((crc32(w.lower()) % WORD_BUCKETS for w in counts), np.int64, len(counts))
    values = np.sqrt(np.fromiter(counts.values(), float, len(counts)))
    values /= max(1e-9, float(np.sqrt((values ** 2).sum())))
    levels = [min(LEVELS - 2, int(max(0.0, s) * (LEVELS - 1)))
              for s in structure(data, words, len(counts))]
    levels += [LEVELS - 1 if m is None else min(LEVELS - 2, int(np.log2(1 + abs(m)) / 2))
               for m in metadata]
    switched = WORD_BUCKETS + np.arange(len(levels)) * LEVELS + np.array(levels)
    return np.concatenate([hashed, switched]), np.concatenate([values, np.ones(len(levels))])


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, weights and vectors; all features share one numbering."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1, in time linear in the number of features."""
        v = self.vectors[features] * values[:, None]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        z = self.bias + float(self.weights[features] @ values) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int,
                epochs: int = 12, batch: int = 64, rate: float = 0.1,
                decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by Adagrad on the logistic loss. Without rows of both labels the scores are 0, 1 or,
    with no rows at all, 0.5."""
    if not len(labels) or labels.min() == labels.max():
        bias = 0.0 if not len(labels) else 60.0 * (2 * float(labels[0]) - 1)
        return FactorisationMachine(bias, np.zeros(n_features), np.zeros((n_features, RANK)))
    rng = np.random.default_rng(seed)
    # The last column is the weight, the others the vector; the bias is a value of its own.
    table = np.concatenate([rng.normal(0, 0.05, (n_features, RANK)),
                            np.zeros((n_features, 1))], axis=1)
    seen = np.full_like(table, 1e-6)
    bias, bias_seen = float(np.log(labels.mean() / (1 - labels.mean()))), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            ids = np.concatenate([rows[i][0] for i in chosen])
            x = np.concatenate([rows[i][1] for i in chosen])[:, None]
            sizes = [len(rows[i][0]) for i in chosen]
            starts = np.cumsum([0, *sizes[:-1]])
            part = table[ids]
            v = part[:, :RANK] * x
            total = np.add.reduceat(v, starts)
            z = bias + np.add.reduceat(part[:, RANK] * x[:, 0], starts) + 0.5 * (
                total ** 2 - np.add.reduceat(v ** 2, starts)).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(z, -60, 60))) - labels[chosen]
            each = np.repeat(error, sizes)[:, None] / len(chosen)
            slope = np.concatenate([each * x * (np.repeat(total, sizes, axis=0) - v), each * x],
                                   axis=1)
            used, where = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(where, slope[:, k], len(used))
                                 for k in range(RANK + 1)], axis=1) + decay * table[used]
            seen[used] += gradient ** 2
            table[used] -= rate * gradient / np.sqrt(seen[used])
            bias_seen += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(bias_seen)
    return FactorisationMachine(float(bias), table[:, RANK].copy(), table[:, :RANK].copy())


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                metadata: tuple[str, ...] = (), text: str = "text", key: str = "doc_id",
                max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """A model of a 0-or-1 label, from at most ``max_examples`` labelled documents: those whose
    keys have the smallest hashes. A key labelled twice counts as 1 if any label is."""
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    sample = known.join(F.broadcast(hashed_sample(known, key, max_examples)), key)
    found = (documents.select(key, F.col(text).alias("text"),
                              F.array(*(F.col(m).cast("double") for m in metadata))
                              .cast("array<double>").alias("metadata"))
             .join(F.broadcast(sample), key)
             .select("label", encoded("text", "metadata").alias("x")).toPandas())
    rows = [(np.array(x["features"], np.int64), np.array(x["values"], float)) for x in found["x"]]
    n_features = WORD_BUCKETS + LEVELS * (len(STRUCTURE) + len(metadata))
    return fit_machine(rows, found["label"].to_numpy(float), n_features)


def encoded(text: str, metadata: str):
    """``encode`` as a column of feature numbers and values."""
    @F.arrow_udf("struct<features:array<int>,values:array<float>>")
    def run(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = [encode(t.as_py(), tuple(m.as_py())) for t, m in zip(texts, numbers)]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.list_(pa.int32())),
             pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["features", "values"])

    return run(F.col(text), F.col(metadata))


def score_quality(documents: DataFrame, model: FactorisationMachine,
                  metadata: tuple[str, ...] = (), text: str = "text",
                  score: str = "score") -> DataFrame:
    """The documents with their quality between 0 and 1 in column ``score``, which replaces one
    of that name. ``metadata`` names the numeric columns that the model was fitted with."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), *(n.to_pylist() for n in numbers))
        return pa.array([model.score(*encode(t, tuple(m))) for t, *m in rows], pa.float64())

    return documents.withColumn(score, scored(F.col(text), *(F.col(m).cast("double")
                                                             for m in metadata)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, with a fold of the labels held out to measure it."""
    documents, labels = (corpus_table(spark, data_dir, t) for t in ("documents", "labels"))
    fold = held_out("doc_id", 3, 1)
    metadata = ("n_chars",)
    model = fit_quality(documents.where(~fold), labels.where(~fold), metadata=metadata)
    scored = score_quality(documents.select("doc_id", "text", *metadata), model, metadata)
    return scored.select("doc_id", fold.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
