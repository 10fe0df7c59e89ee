"""Running streaming jobs to completion and replay-safe per-batch output.

Every job writes under one job folder: ``checkpoint/`` for progress and state, plus its
output tables. ``foreachBatch`` sinks write each micro-batch to ``<table>/batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own earlier output instead of
adding to it; together with the checkpoint this gives exactly-once tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textpulse.sources.tables import spread


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint. ``available_now`` processes what is there and stops;
    otherwise a processing-time trigger keeps it running."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()


def trigger(every: str | None) -> dict:
    """Arguments of :func:`start`: a micro-batch at every such interval until the query is stopped,
    or, without one, all that is there and then an end."""
    return {"available_now": every is None, "processing_time": every}


def await_all(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended; the first failure ends the wait and is raised."""
    while True:
        running = [query for query in queries if query.isActive]
        for query in queries:
            if not query.isActive and query.exception() is not None:
                raise query.exception()
        if not running:
            return
        running[0].awaitTermination(5)


def batch_writer(table: str, build: Callable[[DataFrame], DataFrame]
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing ``build(batch)`` as ``<table>/batch_id=<n>``.

    A micro-batch read from few single-row-group files is spread over the task slots first."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(spread(batch)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def stored_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows of a micro-batch that are used more than once, written to ``<table>/batch_id=<n>``
    and read back, so they are computed once and a lost executor takes none of them along."""
    path = f"{table}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_batches(spark: SparkSession, table: str, schema: str,
                 numbered: bool = False) -> DataFrame:
    """All stored micro-batch outputs of ``table`` (empty when no batch ran), if ``numbered``
    with their ``batch_id``."""
    if numbered:
        schema += ", batch_id bigint"
    reader = spark.read.schema(schema)
    try:
        stored = reader.parquet(table)
        return stored if numbered else stored.drop("batch_id")
    except AnalysisException as error:
        # The folder exists only once a micro-batch has written to it.
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def running_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The running aggregates of a stream as of its last finished micro-batch, read from the state
    in its checkpoint; empty before the first.

    ``keys`` and ``values`` are the names and types of the grouping columns and of the aggregates,
    in the order in which the stream computes them."""
    state = spark.read.format("statestore")
    try:
        rows = state.load(checkpoint)
    except Exception as error:
        condition = getattr(error, "getCondition", lambda: None)() or ""
        if not condition.startswith("STDS_"):
            raise
        return spark.createDataFrame([], ", ".join(filter(None, (keys, values))))
    parts = [("key", keys)] if keys else []
    return rows.select(*(F.col(part).cast(f"struct<{columns}>").alias(part)
                         for part, columns in (*parts, ("value", values)))).select(
        *(f"{part}.*" for part, _ in parts), "value.*")
