"""Inputs shared by the corpus jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table, with the columns it was written with."""
    return spark.read.parquet(table_path(data_dir, name))


def numbered_rows(rows: DataFrame, key: str, text: str, number: str) -> DataFrame:
    """The rows with a ``number`` of their own, in the order of key and text hash. Numbers differ
    from run to run, so the result has to be stored before it is used twice."""
    order = [key, "_hash", "_second", "_copy"]
    return (rows.withColumns({"_hash": F.xxhash64(text),
                              "_second": F.xxhash64(F.lit("second"), text),
                              "_copy": F.monotonically_increasing_id()})
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn(number, F.monotonically_increasing_id()).drop(*order[1:]))


def held_out(key: str, folds: int, fold: int):
    """True for rows of one hash fold, by the CRC-32 of the key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct keys, those with the smallest hashes, so that a rerun takes
    the same ones. Null keys are never taken."""
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(key), key).limit(size)


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0
