"""Ingest live messages into the store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chicane.operators.keyed import first_per_key, union_all
from chicane.session import cached, run_concurrently
from chicane.sources.store import Store
from chicane.streaming.messages import (
    CAR_FEED,
    FEEDS,
    POSITION_FEED,
    decode_messages,
    feed_events,
)
from chicane.streaming.runner import run_stream
from chicane.tables import (
    CAR_KEY,
    CAR_DATA,
    CAR_EVENTS,
    POSITION_EVENTS,
    REJECTED_MESSAGES,
)

EVENT_TABLES = {POSITION_FEED.topic: POSITION_EVENTS, CAR_FEED.topic: CAR_EVENTS}


def run_decoding(
    messages: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid events to their topic's table, and the rest to ``REJECTED_MESSAGES`` with their payload."""
    # A stream delivers each message once, so only tables with rows from an earlier run need a duplicate check.
    writers = {
        table: store.append if store.is_empty(table) else store.insert_new
        for table in (*EVENT_TABLES.values(), REJECTED_MESSAGES)
    }

    def route_batch(batch_df: DataFrame, _: int) -> None:
        is_valid = F.col("verdict") == "ok"
        with cached(
            batch_df.withColumn("payload", F.when(~is_valid, F.col("payload")))
        ) as decoded_df:
            dfs_by_table = {
                table: decoded_df.filter(is_valid & (F.col("topic") == topic))
                for topic, table in EVENT_TABLES.items()
            }
            dfs_by_table[REJECTED_MESSAGES] = decoded_df.filter(~is_valid)
            run_concurrently(
                store.spark,
                (
                    partial(writers[table], table, df)
                    for table, df in dfs_by_table.items()
                ),
            )

    return run_stream(decode_messages(messages), route_batch, checkpoint, every)


def read_decoded_messages(store: Store) -> DataFrame:
    """Return every message that ``run_decoding`` accepted or rejected, with its ``verdict``."""
    events = (
        store.read(table).withColumns({"topic": F.lit(topic), "verdict": F.lit("ok")})
        for topic, table in EVENT_TABLES.items()
    )
    value_columns = (name for feed in FEEDS for name in feed.values)
    return union_all([*events, store.read(REJECTED_MESSAGES)]).select(
        "message_id",
        "topic",
        "verdict",
        *CAR_KEY,
        "event_time",
        "event_second",
        *value_columns,
    )


def run_car_data_append(
    car_messages: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append live telemetry, including late events, keeping existing rows and the earliest message per new key.

    Rows are deduplicated against the table itself, so the stream is stateless.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        store.insert_new(
            CAR_DATA,
            first_per_key(batch_df, CAR_DATA.key, ["received_at", "message_id"]),
        )

    samples = feed_events(car_messages, CAR_FEED, include_late=True).withColumnRenamed(
        "event_time", "date"
    )
    return run_stream(
        samples.select(*CAR_DATA.columns, "received_at", "message_id"),
        append_batch,
        checkpoint,
        every,
    )
