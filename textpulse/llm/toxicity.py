"""Toxicity scores learned from confirmed toxic documents and unlabelled ones.

Nobody marks the toxic documents among the unlabelled, so treating those as clean would teach
the classifier to miss them. Non-negative positive-unlabelled learning corrects the risk
instead: with the class prior p, the clean part of the unlabelled risk is what remains after p
times the risk of calling the confirmed examples clean. That remainder cannot be negative in
truth; where a fit drives it below zero, it has begun to memorise and is stepped back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from textpulse.llm.tables import corpus_table, hashed_sample, held_out, sigmoid
from textpulse.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+")

#: Letters of a word's beginning that count as a feature of their own, marked by a hyphen.
STEM = 4

#: Largest share of documents in either sample that a score may be fitted on.
MAX_POSITIVES = 2000
MAX_UNLABELLED = 6000

#: Most features of a classifier, and in how many confirmed documents each must occur.
MAX_FEATURES = 2000
MIN_DOCUMENTS = 4

THRESHOLD = 0.3


def features(text: str | None) -> set[str]:
    """The different words of a text in lower case and their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


@F.arrow_udf(ArrayType(StringType()))
def feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array([list(features(t.as_py())) for t in texts], pa.list_(pa.string()))


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over the presence of words and word beginnings."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets that of the bias alone."""
        found = self.weights.keys() & features(text)
        return sigmoid(self.bias + sum(self.weights[f] for f in sorted(found)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 400, rate: float = 0.05,
                     decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk, by
    Adam over all rows at once."""
    x = np.concatenate([positive, unlabelled]).astype(np.float32)
    n = len(positive)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = x @ w[:-1].astype(np.float32) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -60, 60)))
        clean_loss = np.logaddexp(0, z)
        clean_risk = clean_loss[n:].mean() - prior * clean_loss[:n].mean()
        slope = np.concatenate([-prior * p[:n] / n, p[n:] / len(unlabelled)])
        if clean_risk < 0:
            slope = -slope
        else:
            slope[:n] += prior * (p[:n] - 1) / n
        gradient = np.append(slope.astype(np.float32) @ x, slope.sum())
        gradient[:-1] += decay * w[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 text: str = "text", key: str = "doc_id", prior: float | None = None,
                 max_positives: int = MAX_POSITIVES,
                 max_unlabelled: int = MAX_UNLABELLED) -> Classifier:
    """A classifier from the documents with label 1 and a sample of all documents.

    The samples are those keys with the smallest hashes, up to the two bounds. Features are the
    words and word beginnings that are more frequent in confirmed documents than in the
    sample. ``prior`` is the share of toxic documents; by default it is the share among the
    labelled ones, between 0.001 and 0.5. Without a confirmed document every score is 0.
    """
    confirmed = labels.groupBy(key).agg(F.max(label).alias("label"))
    if prior is None:
        share = confirmed.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
        prior = min(0.5, max(0.001, share))
    sample = hashed_sample(confirmed.where("label = 1"), key, max_positives) \
        .select(key, F.lit(True).alias("confirmed")) \
        .unionByName(hashed_sample(documents, key, max_unlabelled)
                     .select(key, F.lit(False).alias("confirmed")))
    checkpoint_root(documents.sparkSession)
    rows = (documents.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key)
            .select("confirmed", feature_lists("text").alias("features")).checkpoint())
    sizes = {r.confirmed: r["count"] for r in rows.groupBy("confirmed").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return Classifier({}, -np.inf)
    share = F.count_if("confirmed") / sizes[True]
    other = (F.count_if(~F.col("confirmed")) + 0.5) / sizes[False]
    chosen = (rows.select("confirmed", F.explode("features").alias("feature")).groupBy("feature")
              .agg(share.alias("share"), other.alias("other"))
              .where((F.col("share") >= MIN_DOCUMENTS / sizes[True])
                     & (F.col("share") > 2 * F.col("other")))
              .orderBy(F.desc(F.col("share") * F.log(F.col("share") / F.col("other"))), "feature")
              .limit(MAX_FEATURES))
    names = [r.feature for r in chosen.collect()]
    if not names:
        return Classifier({}, float(np.log(prior / (1 - prior))))
    found = rows.select("confirmed", F.array_intersect(
        "features", F.array(*map(F.lit, names))).alias("features")).toPandas()
    place = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((len(found), len(names)), np.float32)
    for row, present in enumerate(found["features"]):
        matrix[row, [place[f] for f in present]] = 1
    positive = found["confirmed"].to_numpy(bool)
    weights, bias = fit_non_negative(matrix[positive], matrix[~positive], prior)
    return Classifier(dict(zip(names, weights.tolist())), bias)


def score_toxicity(documents: DataFrame, classifier: Classifier, text: str = "text",
                   score: str = "score") -> DataFrame:
    """The documents with their toxicity between 0 and 1 in column ``score``, which replaces
    one of that name. Null texts are scored as empty ones."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([classifier.score(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn(score, scored(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, with a fold of the labels held out to measure it."""
    documents, labels = (corpus_table(spark, data_dir, t) for t in ("documents", "labels"))
    fold = held_out("doc_id", 4, 2)
    classifier = fit_toxicity(documents.where(~fold), labels.where(~fold))
    scored = score_toxicity(documents.select("doc_id", "text"), classifier)
    return scored.select("doc_id", fold.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
