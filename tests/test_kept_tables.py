"""Tables that are merged bucket by bucket."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from textpulse.sources.stored import KeptTable


def largest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def files(folder) -> set[str]:
    return {str(p) for p in Path(folder).rglob("*.parquet") if "versions" not in p.parts}


def stored(table) -> dict[int, int]:
    return {r.id: r.value for r in table.rows().collect()}


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = KeptTable(spark, str(tmp_path), ["id"])
    assert table.rows() is None
    first = spark.range(1000).select("id", (F.col("id") % 7).alias("value"))
    assert len(table.merge(first, largest)) == 16
    before = files(tmp_path)
    one = spark.createDataFrame([(5, 100), (5, 3)], "id bigint, value bigint")
    touched = table.merge(one, largest)
    assert len(touched) == 1
    assert before < files(tmp_path)
    assert {Path(f).parent.name for f in files(tmp_path) - before} == {f"bucket={touched[0]}"}
    assert set(table.rows().inputFiles()) & {f"file://{f}" for f in before}
    assert stored(table) == {i: i % 7 for i in range(1000)} | {5: 100}
    table.merge(one, largest)
    assert stored(table)[5] == 100 and table.rows().count() == 1000


def test_order_of_merges_and_empty_tables(spark, tmp_path):
    rows = [spark.range(0, 60, step).select("id", F.lit(step).cast("bigint").alias("value"))
            for step in (1, 2, 3)]
    results = []
    for name, order in (("a", (0, 1, 2)), ("b", (2, 1, 0, 2))):
        table = KeptTable(spark, f"{tmp_path}/{name}", ["id"])
        table.merge(rows[0].limit(0), largest)
        assert stored(table) == {}
        for i in order:
            table.merge(rows[i], largest)
        assert table.merge(rows[0].limit(0), largest) == []
        results.append(stored(table))
    assert results[0] == results[1] and len(results[0]) == 60


def test_a_bucket_can_become_empty(spark, tmp_path):
    table = KeptTable(spark, str(tmp_path), ["id"])
    table.merge(spark.range(100), lambda rows: rows)
    gone = table.merge(spark.range(1), lambda rows: rows.where("id > 1000"))
    assert gone == []
    table.replace(spark.range(0), range(16))
    assert table.rows().collect() == []


def test_a_replayed_batch_is_not_added_again(spark, tmp_path):
    added = lambda rows: rows.groupBy("id").agg(F.sum("value").alias("value"))
    table = KeptTable(spark, str(tmp_path), ["id"])
    rows = spark.createDataFrame([(1, 2), (1, 3), (2, 5)], "id bigint, value bigint")
    for batch in (0, 0, 1, 1, 0):
        table.merge(rows, added, batch)
    assert stored(table) == {1: 10, 2: 10}
