"""Corpora mixed to target weights by repeating documents a random number of times.

A source whose documents should appear r times on average gets a Poisson-distributed number of
copies with mean r for each document. The number comes from inverting the distribution at a
hash of the document, so a rerun, or a task run again after a failure, makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table
from textpulse.session import checkpoint_root

#: Power of a source's size that its default weight follows: 1 keeps the natural shares and 0
#: makes all sources equal.
TEMPER = 0.5

#: Most sources whose rates are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 10_000


def source_rates(documents: DataFrame, weights: DataFrame | None = None, source: str = "source",
                 text: str = "text", epochs: float = 1.0, temper: float = TEMPER) -> DataFrame:
    """``(source, rate)``: how often each source's documents should appear on average.

    Weights are shares of the mix in characters, from ``weights(source, weight)`` or, without
    it, from the sizes of the sources. The mix is ``epochs`` times as long as the documents.
    Sources without a positive weight or without text get rate 0; a null source is one of its
    own. A source that is weighted twice counts with the sum.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("size")).checkpoint()
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        given = weights.groupBy(F.col("source").alias("name")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    weighted = weighted.withColumn(
        "weight", F.when((F.col("weight") > 0) & (F.col("size") > 0), F.col("weight"))
        .otherwise(0.0))
    all_weight, all_size = weighted.agg(F.sum("weight"), F.sum("size")).first()
    rate = F.col("weight") / F.col("size") * (epochs * (all_size or 0.0) / (all_weight or 1.0))
    return weighted.select("source", F.when(F.col("weight") > 0, rate).otherwise(0.0)
                           .alias("rate"))


def poisson_steps(rate):
    """Distribution function of a Poisson variable at 0, 1, 2 and so on, up to where double
    precision can't tell it from 1."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"),
                     F.array(F.exp(-rate)).alias("steps"))

    def add(so_far, k):
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"),
                        F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda end: end["steps"])


def mix_sources(documents: DataFrame, rates: DataFrame, source: str = "source",
                text: str = "text", key: str = "doc_id", seed: int = 42,
                copy: str = "copy") -> DataFrame:
    """The documents, each repeated by its Poisson number and shuffled over all partitions.

    ``copy`` counts the copies of a row from 0 and replaces a column of that name. Rows with
    the same key and text get the same number of copies. Null sources, keys and texts are
    values like any other; documents whose source has no rate are left out.
    """
    steps = rates.where("rate > 0").select(F.col("source").alias("_source"),
                                           poisson_steps(F.col("rate")).alias("_steps"))
    if steps.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    place = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(1 << 53)) / F.lit(float(1 << 53))
    passed = F.size(F.filter("_steps", lambda step: step <= F.col("_place")))
    columns = [c for c in documents.columns if c.lower() != copy.lower()]
    counted = (documents.select(*columns)
               .join(steps, F.col(source).eqNullSafe(F.col("_source")))
               .withColumn("_place", place).withColumn("_copies", passed).where("_copies > 0"))
    copies = counted.select(*columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
                            .alias(copy))
    order = F.xxhash64(F.lit(seed + 1), key, copy, text)
    return (copies.withColumn("_order", order).repartition("_order")
            .sortWithinPartitions("_order").drop("_order"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents as one shuffled training mix in which large sources weigh less than
    their size."""
    documents = corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents))
