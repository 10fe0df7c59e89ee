"""Influence of accounts: who is mentioned and retweeted by accounts that are influential."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.plans import inputs
from textpulse.session import job_folder

#: A name after an @ that doesn't follow a letter, digit or underscore.
MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

DAMPING = 0.85

#: The iteration ends once all influences together change by less.
TOLERANCE = 1e-11


def account_name(name: Column) -> Column:
    """The name with its ASCII letters in lower case."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def mention_links(statuses: DataFrame) -> DataFrame:
    """``(author, name)`` once for each name that an author mentions, their own included, and once
    with a null name for each author."""
    named = statuses.where(F.col("user.screen_name") != "").select(
        account_name(F.col("user.screen_name")).alias("author"),
        account_name(F.col("text")).alias("text"))
    mentioned = F.coalesce(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)), F.array())
    names = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(mentioned))
    return named.select("author", F.explode(names).alias("name")).distinct()


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of all authors and mentioned names over the links from authors to the names that
    they mention, and the number of authors that link to each.

    Only names that link to others pass anything on, so the iteration runs over these alone; the
    influence of all names follows from theirs in a last step. Every step is stored, so none is
    computed twice."""
    folder = job_folder(spark, "author_influence")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = kept(mention_links(inputs.statuses(spark, data_dir)), "found")
    nodes = kept(found.select(F.coalesce("name", "author").alias("name")).distinct(), "nodes")
    count = nodes.count()
    links = found.where("name <> author")
    shares = links.groupBy("author").agg((1.0 / F.count(F.lit(1))).alias("share"))
    links = kept(links.join(shares, "author"), "links")
    linking = kept(links.select(F.col("author").alias("name")).distinct(), "linking")
    inner = kept(links.join(linking, "name", "left_semi"), "inner_links")

    def step(names: DataFrame, among: DataFrame, influence: DataFrame, passed_on: float):
        """The next influence of ``names``, given that of all names that link to others."""
        base = (1 - DAMPING + DAMPING * (1 - passed_on)) / max(count, 1)
        received = (among.join(influence.withColumnRenamed("name", "author"), "author")
                    .select("name", (F.col("influence") * F.col("share") * DAMPING)
                            .alias("influence")))
        return (names.select("name", F.lit(base).alias("influence")).unionByName(received)
                .groupBy("name").agg(F.sum("influence").alias("influence")))

    influence = linking.withColumn("influence", F.lit(1.0 / max(count, 1)))
    passed_on, change, number = linking.count() / max(count, 1), 1.0, 0
    while change > TOLERANCE:
        number += 1
        before = influence.withColumnRenamed("influence", "before")
        following = step(linking, inner, influence, passed_on).join(before, "name")
        stored = kept(following, f"step_{number}")
        passed_on, change = stored.agg(
            F.coalesce(F.sum("influence"), F.lit(0.0)),
            F.coalesce(F.sum(F.abs(F.col("influence") - F.col("before"))), F.lit(0.0))).first()
        influence = stored.drop("before")
    mentions = links.groupBy("name").agg(F.count(F.lit(1)).alias("mentioned_by"))
    return (step(nodes, links, influence, passed_on).join(mentions, "name", "left")
            .select("name", F.coalesce("mentioned_by", F.lit(0)).cast("bigint")
                    .alias("mentioned_by"), "influence"))
