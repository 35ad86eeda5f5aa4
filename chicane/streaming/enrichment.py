"""Enrich live position updates with telemetry from the same car and second."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chicane.sources.topics import FolderTopics
from chicane.streaming.messages import (
    CAR_FEED,
    FEEDS,
    NO_SLACK,
    Feed,
    decode_messages,
    with_state_watermark,
    feed_events,
)
from chicane.streaming.runner import Sink, run_stream
from chicane.tables import CAR_KEY, CAR_SECONDS, POSITION_SPEED, UNMATCHED_POSITIONS

CAR_SECOND_KEY = [*CAR_KEY, "event_second"]
END_TOPIC = "end_of_feeds"


def downsample_telemetry(
    car_messages: DataFrame, slack: timedelta = NO_SLACK
) -> DataFrame:
    """Downsample on-time telemetry to the first sample received for each car and second."""
    samples = feed_events(car_messages, CAR_FEED).select(*CAR_SECONDS.columns)
    return with_state_watermark(
        samples, "event_second", car_messages, slack
    ).dropDuplicates(CAR_SECOND_KEY)


def _aggregate_feeds_by_second(
    messages: DataFrame, feeds: tuple[Feed, Feed], slack: timedelta
) -> DataFrame:
    """Aggregate a stream of both feeds into the distinct ``updates`` and one ``sample`` per car and second.

    Unlike a stream-stream join, this reduces high-frequency or duplicate telemetry before the shuffle, and
    uses one state store instead of six.
    """
    is_update, is_sample = (F.col("topic") == feed.topic for feed in feeds)
    is_end_marker = F.col("topic") == END_TOPIC
    update = F.struct(F.col("event_time").alias("position_time"), "position")
    # Order by batch timestamp first so that neither a later batch nor a replayed one changes the chosen sample.
    sample = F.struct(F.current_timestamp().alias("batch_time"), "event_time", "speed")
    events = (
        decode_messages(messages, feeds)
        .filter((F.col("verdict") == "ok") | is_end_marker)
        .select(
            *CAR_KEY,
            F.when(is_end_marker, F.col("received_at"))
            .otherwise(F.col("event_second"))
            .alias("event_second"),
            F.when(is_update, update).alias("update"),
            F.when(is_sample, sample).alias("sample"),
        )
    )
    by_car_second = with_state_watermark(
        events, "event_second", messages, slack
    ).groupBy(*CAR_SECOND_KEY)
    return by_car_second.agg(
        F.collect_set("update").alias("updates"), F.min("sample").alias("sample")
    )


def run_position_speed(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: str | None = None,
    slack: timedelta = NO_SLACK,
    feeds: tuple[Feed, Feed] = FEEDS,
) -> StreamingQuery:
    """Emit each position update to ``sink`` with the car's speed in that second, once both have arrived.

    ``messages`` carries the topics of both ``feeds``, positions and telemetry. A new message re-emits all
    rows for its car and second; the sink ignores duplicates.
    """
    matched_df = _aggregate_feeds_by_second(messages, feeds, slack).filter(
        F.isnotnull("sample")
    )
    enriched_df = matched_df.select(
        *CAR_KEY, F.inline("updates"), "sample.speed"
    ).select(*POSITION_SPEED.columns)
    return run_stream(enriched_df, sink, checkpoint, every, mode="update")


def run_unmatched_positions(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: str | None = None,
    slack: timedelta = NO_SLACK,
    feeds: tuple[Feed, Feed] = FEEDS,
) -> StreamingQuery:
    """Emit position updates with no telemetry sample in the same second, once the watermark has passed it."""
    unmatched_df = (
        _aggregate_feeds_by_second(messages, feeds, slack)
        .filter(F.isnull("sample"))
        .select(*CAR_KEY, F.inline("updates"))
    )
    return run_stream(
        unmatched_df.select(*UNMATCHED_POSITIONS.columns), sink, checkpoint, every
    )


def publish_end_of_feeds(topics: FolderTopics) -> None:
    """Publish an end-of-stream marker to ``END_TOPIC``, advancing its subscribers' watermarks to flush state."""
    max_timestamp = "timestamp'9999-12-31 23:59:59Z'"
    end_marker = topics.spark.sql(
        f"SELECT -1L AS message_id, '{END_TOPIC}' AS topic, {max_timestamp} AS received_at"
    )
    topics.publish(end_marker, F.lit(None).cast("string"), then_by=[])
