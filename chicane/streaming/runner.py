"""Streaming query runner and ``foreachBatch`` sinks.

Spark replays the uncommitted micro-batch after a failure, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chicane.session import SHUFFLE_PARTITIONS, shuffle_width
from chicane.sources.database import DatabaseTables
from chicane.sources.store import Store
from chicane.tables import Table

Sink = Callable[[DataFrame, int], None]


def insert_into(target: Store | DatabaseTables, table: Table) -> Sink:
    """Return a sink that appends each micro-batch to a table, skipping keys that already exist."""
    return lambda batch_df, _: target.insert_new(table, batch_df)


def upsert_into(store: Store, table: Table) -> Sink:
    """Return a sink that upserts each micro-batch into a table by key."""
    return lambda batch_df, _: store.upsert(table, batch_df)


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A query captures this setting at startup and commits that many state stores per micro-batch.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    state_partitions = shuffle_width(spark)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def run_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Write a stream to a sink, resuming from the offsets and state saved under ``checkpoint_path``.

    If ``trigger_interval`` is set (e.g. ``"2 seconds"``), return the running query. Otherwise, process all
    available data and return the query once it terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
    )
    with _override_state_partitions(df.sparkSession):
        query = writer.trigger(**trigger).start()
    if not trigger_interval:
        query.awaitTermination()
    return query
