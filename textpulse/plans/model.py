"""Polarity classifier trained on hand-labelled statuses, compared with the lexicon-sign rule.

Features are the lexicon scores of the text's tokens (sentiment, its sign, passion, matched
and total token counts), the account language and the tokens themselves, hashed. Most labelled
texts are short and single words say little, so token features are scaled down: the penalty on
the weights then holds them back more than the others. A multinomial logistic regression from
Spark ML is trained on the labelled statuses whose id is not a multiple of 5 and predicts the
others, so no label feeds its own row's prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (ElementwiseProduct, HashingTF, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import tokens
from textpulse.plans.lexicon import labelled_statuses
from textpulse.session import job_folder

HOLDOUT_MODULUS = 5

TOKEN_BUCKETS = 1024
TOKEN_SCALE = 0.1


def polarity_features(rows: DataFrame) -> DataFrame:
    sign = F.signum("sentiment")
    return rows.select(
        "status_id", "label",
        (F.col("label") + 1).cast("double").alias("label_index"),
        F.when(F.col("lang").isNull() | (F.col("lang") == ""), F.lit("(none)"))
        .otherwise(F.col("lang")).alias("lang_key"),
        F.col("sentiment").cast("double").alias("sentiment_d"),
        (sign < 0).cast("double").alias("is_negative"),
        (sign == 0).cast("double").alias("is_neutral"),
        (sign > 0).cast("double").alias("is_positive"),
        F.col("passion").cast("double").alias("passion_d"),
        F.col("matches").cast("double").alias("matches_d"),
        F.log1p(F.col("tokens").cast("double")).alias("log_tokens"),
        F.coalesce(tokens("text"), F.array().cast("array<string>")).alias("words"))


def polarity_pipeline() -> Pipeline:
    lang = StringIndexer(inputCol="lang_key", outputCol="lang_index", handleInvalid="keep")
    lang_vec = OneHotEncoder(inputCol="lang_index", outputCol="lang_vec", handleInvalid="keep")
    hashed = HashingTF(inputCol="words", outputCol="word_counts", numFeatures=TOKEN_BUCKETS,
                       binary=True)
    scaled = ElementwiseProduct(inputCol="word_counts", outputCol="word_vec",
                                scalingVec=Vectors.dense([TOKEN_SCALE] * TOKEN_BUCKETS))
    assembled = VectorAssembler(
        inputCols=["sentiment_d", "is_negative", "is_neutral", "is_positive", "passion_d",
                   "matches_d", "log_tokens", "lang_vec", "word_vec"],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label_index",
                               family="multinomial", regParam=0.01, elasticNetParam=0.0,
                               maxIter=200, standardization=False)
    return Pipeline(stages=[lang, lang_vec, hashed, scaled, assembled, model])


def post_polarity_model(spark: SparkSession, data_dir: str,
                        folder: str | None = None) -> DataFrame:
    """Predicted polarity of every held-out labelled status (``status_id % 5 = 0``).

    The fitted pipeline is saved under ``<folder>/model``; ``<folder>/metrics`` reports the
    held-out accuracy next to that of the lexicon-sign rule on the same rows."""
    folder = folder or job_folder(spark, "post_polarity_model")
    rows = labelled_statuses(spark, data_dir, with_text=True)
    rows.write.parquet(f"{folder}/labelled")
    features = polarity_features(spark.read.parquet(f"{folder}/labelled"))
    held_out = F.col("status_id") % HOLDOUT_MODULUS == 0
    fitted = polarity_pipeline().fit(features.where(~held_out))
    fitted.write().overwrite().save(f"{folder}/model")
    predicted = fitted.transform(features.where(held_out)).select(
        "status_id", F.col("label").cast("int").alias("label"),
        (F.col("prediction") - 1).cast("int").alias("predicted"),
        F.signum("sentiment_d").cast("int").alias("lexicon_sign"))
    predicted.write.parquet(f"{folder}/predictions")
    stored = spark.read.parquet(f"{folder}/predictions")
    right = lambda guess: F.avg((F.col(guess) == F.col("label")).cast("double"))
    stored.agg(right("predicted").alias("accuracy"), right("lexicon_sign").alias("sign_accuracy"),
               F.count("*").alias("rows")).write.parquet(f"{folder}/metrics")
    return stored.select("status_id", "label", "predicted")
