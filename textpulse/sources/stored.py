"""Tables that jobs keep in a folder and merge new rows into."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.session import checkpoint_root

#: Session setting with the number of buckets of new tables; a table keeps the number it began with.
BUCKETS_SETTING = "spark.textpulse.tableBuckets"
BUCKETS = 16

VERSIONS = "version int, buckets int, bucket int, name string, columns string, batch bigint"


class KeptTable:
    """A table cut into buckets by a hash of its key columns.

    Each bucket has a version of its own. A merge reads and writes only the buckets that new rows
    fall into, and lists them as one small file once all of them are written. So a run that fails
    leaves the table as it was, and readers go on with the files that they began with: earlier
    versions stay. One run at a time may change a table.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Iterable[str],
                 buckets: int | None = None):
        self.spark, self.folder, self.keys, self.buckets = spark, folder, list(keys), buckets

    def _current(self) -> dict[int, tuple]:
        """``(version, buckets, name, columns, batch)`` of every bucket; empty before the first
        merge. A bucket without rows has no name."""
        versions = self.spark.read.schema(VERSIONS)
        try:
            listed = versions.parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        last = F.max(F.struct("version", "buckets", "name", "columns", "batch")).alias("last")
        return {row.bucket: tuple(row.last) for row in listed.groupBy("bucket").agg(last).collect()}

    @staticmethod
    def _last(current: dict[int, tuple]) -> tuple:
        return max(current.values(), key=lambda bucket: bucket[0])

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table's rows, or those of some buckets; None before the first merge."""
        current = self._current()
        if not current:
            return None
        columns = StructType.fromJson(json.loads(self._last(current)[3]))
        wanted = current if buckets is None else buckets
        paths = [f"{self.folder}/rows/{current[b][2]}/bucket={b}" for b in wanted if current[b][2]]
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*paths)

    def rows_with(self, keys: DataFrame) -> DataFrame | None:
        """The rows of all buckets that may hold one of the given keys."""
        current = self._current()
        if not current:
            return None
        return self.rows([row.bucket for row in
                          keys.select(self._bucket(current)).distinct().collect()])

    def replace(self, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Store ``rows`` as all rows of the given buckets."""
        self._write(rows, list(buckets), self._current())

    def replace_all(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        current = self._current()
        self._write(rows, list(range(self._count(current))), current)

    def _bucket(self, current: dict[int, tuple]):
        return F.pmod(F.hash(*self.keys), F.lit(self._count(current))).alias("bucket")

    def _count(self, current: dict[int, tuple]) -> int:
        if current:
            return self._last(current)[1]
        return self.buckets or int(self.spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))

    def _write(self, rows: DataFrame, buckets: list[int], current: dict[int, tuple],
               batch: int | None = None) -> None:
        name = uuid.uuid4().hex
        path = f"{self.folder}/rows/{name}"
        # Rebalancing gives each bucket few files and still splits a bucket that is large.
        dealt = rows.select("*", self._bucket(current)).hint("rebalance", "bucket")
        dealt.write.partitionBy("bucket").parquet(path)
        filled = {row.bucket for row in self.spark.read.schema(dealt.schema).parquet(path)
                  .select("bucket").distinct().collect()}
        version = self._last(current)[0] + 1 if current else 1
        listed = [(version, self._count(current), b, name if b in filled else None,
                   rows.schema.json(), batch) for b in buckets]
        (self.spark.createDataFrame(listed, VERSIONS).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/versions"))

    def merge(self, new: DataFrame, combine: Callable[[DataFrame], DataFrame],
              batch: int | None = None) -> list[int]:
        """Merge new rows into the table and return the buckets that they fall into.

        ``combine`` turns any rows of some keys into the rows to keep. It has to give the same
        when it is applied to parts first and then to their union, whatever the order. New rows
        are combined before they meet stored ones, so repeats never travel far.

        With ``batch``, the growing number of a stream's micro-batch, a batch that is already in
        the table is left out. So sums stay right when a stream replays its last batch.
        """
        current = self._current()
        if batch is not None and any(b[4] is not None and b[4] >= batch for b in current.values()):
            return []
        if not current:
            every = list(range(self._count(current)))
            self._write(combine(new), every, current, batch)
            return every
        checkpoint_root(self.spark)
        arrived = combine(new).checkpoint()
        touched = [row.bucket for row in arrived.select(self._bucket(current)).distinct().collect()]
        if touched:
            self._write(combine(self.rows(touched).unionByName(arrived)), touched, current, batch)
        return touched
