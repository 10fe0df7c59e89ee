"""Cleans a document corpus and mixes it for training, one stored stage after another.

Each stage is a function of the session, the documents that the stage before kept, and the
folder with the other tables. It returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.decontamination import with_benchmark_matches
from textpulse.llm.mixing import mix_sources, source_rates
from textpulse.llm.secrets import mask_secrets
from textpulse.llm.simhash import near_duplicates
from textpulse.llm.tables import corpus_table, numbered_rows
from textpulse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from textpulse.session import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold."""
    classifier = fit_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return (score_toxicity(docs, classifier, score="_toxicity")
            .where(F.col("_toxicity") < THRESHOLD).drop("_toxicity"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that share an id are documents of their own, told apart by a number. Rows without an id
    are dropped only if they repeat another such row.
    """
    number = F.col("doc_id")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    rows = docs
    if not shared.isEmpty():
        path = f"{job_folder(spark, 'near_duplicates')}/rows"
        numbered_rows(docs, "doc_id", "text", "_number").write.parquet(path)
        rows, number = spark.read.parquet(path), F.when(number.isNotNull(), F.col("_number"))
    rows = rows.withColumn("_row", number)
    extra = near_duplicates(rows, key="_row").where("_row <> component").select("_row")
    return (rows.join(extra, "_row", "left_anti").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text"]).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = corpus_table(spark, data_dir, "benchmark")
    return (with_benchmark_matches(docs, benchmark, matches="_matches")
            .where(F.size("_matches") == 0).drop("_matches"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated towards the sources' target weights, in random order."""
    return mix_sources(docs, source_rates(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents after all stages. Each stage's result is kept as Parquet in the
    job's folder, so a later stage never repeats an earlier one."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
