"""Replay historical data to the live topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chicane.functions.json_text import encode_object
from chicane.functions.times import lookback_dates, floor_time, in_utc, shift_time
from chicane.operators.keyed import union_all
from chicane.operators.temporal import filter_trailing_window
from chicane.plans.telemetry import FEED_SLICE
from chicane.sources.exports import Tables
from chicane.sources.topics import Topics
from chicane.streaming.messages import FEEDS, Feed
from chicane.streaming.runner import run_stream
from chicane.tables import DRIVER_SESSION


def assign_publish_slices(
    df: DataFrame, feed: Feed, slice_duration: timedelta = FEED_SLICE
) -> DataFrame:
    """Add the feed's ``topic`` and set ``received_at`` to the end of each time slice a row is published in."""
    slice_start = floor_time("date", slice_duration)
    slice_end = shift_time(slice_start, slice_duration)
    boundary_slice_ends = (
        F.array(slice_start, slice_end)
        if feed.resends_boundary
        else F.array(slice_start)
    )
    slice_ends = F.when(slice_start == F.col("date"), boundary_slice_ends).otherwise(
        F.array(slice_end)
    )
    return df.select(
        F.explode(slice_ends).alias("received_at"),
        F.lit(feed.topic).alias("topic"),
        *df.columns,
    )


def _read_feed_slices(
    tables: Tables,
    feed: Feed,
    slice_duration: timedelta,
    period: Sequence[datetime] | None,
) -> DataFrame:
    if not period:
        return assign_publish_slices(tables.read(feed.table), feed, slice_duration)
    start, end = map(in_utc, period)
    lookback = end - start + slice_duration
    feed_df = filter_trailing_window(
        tables.read(feed.table, lookback_dates(end, lookback)),
        "date",
        end,
        lookback,
        include_start=True,
    )
    return filter_trailing_window(
        assign_publish_slices(feed_df, feed, slice_duration),
        "received_at",
        end,
        end - start,
        include_start=False,
    )


def publish_history(
    tables: Tables,
    topics: Topics,
    feeds: Sequence[Feed] = FEEDS,
    slice_duration: timedelta = FEED_SLICE,
    period: Sequence[datetime] | None = None,
) -> None:
    """Publish each feed's stored rows as JSON messages, ordered by time slice.

    If ``period`` is given as ``(start, end)``, only slices ending in ``(start, end]`` are published.
    """
    slices_df = union_all(
        _read_feed_slices(tables, feed, slice_duration, period) for feed in feeds
    )
    payload = F.coalesce(
        *(
            F.when(F.col("topic") == feed.topic, encode_object(feed.fields))
            for feed in feeds
        )
    )
    topics.publish(slices_df, payload, then_by=["date", *DRIVER_SESSION])


def republish(messages_df: DataFrame, topics: Topics) -> None:
    """Republish recorded messages unchanged, preserving their original arrival order."""
    topics.publish(messages_df, F.col("payload"), then_by=["message_id"])


def relay(
    messages_df: DataFrame,
    output_log: Topics,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Copy a stream to a single log in arrival order, for a downstream stateful job to consume.

    With rate-limited micro-batches, a backlog is read partition by partition, so one topic can run far ahead and
    make the other's messages appear late. The relay is stateless, so ``messages_df`` should have no rate limit:
    each micro-batch then contains all available messages and is globally sorted. Replaying a micro-batch after
    a failure produces duplicate messages, which the live jobs ignore.
    """
    return run_stream(
        messages_df,
        lambda batch_df, _: republish(batch_df, output_log),
        checkpoint_path,
        trigger_interval,
    )
