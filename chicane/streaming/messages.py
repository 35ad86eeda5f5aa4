"""Payload decoding, validation and watermarking for messages on the two live topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.json_text import decode_strict
from chicane.functions.times import (
    SECOND,
    floor_time,
    to_micros,
    parse_time,
    seconds_between,
)
from chicane.tables import CAR_KEY, CAR_DATA, POSITIONS, Table

ALLOWED_LATENESS = timedelta(minutes=1)
NO_SLACK = timedelta()


@dataclass(frozen=True)
class Feed:
    """A topic and the table whose rows it carries.

    Attributes:
        fields: The payload fields, in serialization order.
        resends_boundary: Whether a row on the boundary between two replay slices is sent in both.
    """

    topic: str
    table: Table
    fields: tuple[str, ...]
    resends_boundary: bool

    @property
    def values(self) -> list[str]:
        """The payload fields other than the car key and the timestamp."""
        return [name for name in self.fields if name not in (*CAR_KEY, "date")]


POSITION_FEED = Feed(
    "position_topic",
    POSITIONS,
    ("driver_number", "session_key", "meeting_key", "date", "position"),
    resends_boundary=False,
)
CAR_FEED = Feed(
    "car_data_topic",
    CAR_DATA,
    (
        "driver_number",
        "session_key",
        "rpm",
        "speed",
        "n_gear",
        "throttle",
        "brake",
        "drs",
        "date",
        "meeting_key",
    ),
    resends_boundary=True,
)
FEEDS = (POSITION_FEED, CAR_FEED)


def _decode(messages: DataFrame, feed_conditions: dict[Feed, Column]) -> DataFrame:
    """Decode each message using the feed whose condition it matches."""
    types = {
        name: feed.table.types[name] for feed in feed_conditions for name in feed.fields
    } | {"date": "string"}
    is_known_feed = F.greatest(F.lit(False), *feed_conditions.values())
    schema = f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in types.items())}>"
    # Wrap in explode() so that the payload is parsed once, however many downstream filters use its fields.
    parsed_payload = F.explode(
        F.array(decode_strict(F.when(is_known_feed, F.col("payload")), schema))
    )
    verdict = (
        F.when(~is_known_feed, "other_topic")
        .when(F.isnull("data"), "malformed")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in (*CAR_KEY, "event_time"))),
            "no_key",
        )
        .when(
            F.unix_micros("received_at") - F.unix_micros("event_time")
            > to_micros(ALLOWED_LATENESS),
            "late",
        )
        .otherwise("ok")
    )
    return (
        messages.withColumn("data", parsed_payload)
        .withColumn("event_time", F.explode(F.array(parse_time("data.date"))))
        .withColumns({name: F.col(f"data.{name}") for name in CAR_KEY})
        .select(
            *messages.columns,
            verdict.alias("verdict"),
            *CAR_KEY,
            "event_time",
            floor_time("event_time").alias("event_second"),
            *(
                F.when(cond, F.col(f"data.{name}")).alias(name)
                for feed, cond in feed_conditions.items()
                for name in feed.values
            ),
        )
    )


def decode_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode each message into typed columns based on its topic, and add its validation status as ``verdict``.

    The verdict is the first match among ``other_topic``, ``malformed``, ``no_key``, ``late`` and ``ok``.
    Lateness compares a message's arrival time with its event time, so it is deterministic across replays.
    A field that is not a JSON integer becomes null without affecting the other fields.
    """
    return _decode(messages, {feed: F.col("topic") == feed.topic for feed in feeds})


def feed_events(
    messages: DataFrame, feed: Feed, include_late: bool = False
) -> DataFrame:
    """Decode all messages as ``feed``, regardless of topic name, and return the valid events."""
    accepted_verdicts = ["ok", "late"] if include_late else ["ok"]
    return _decode(messages, {feed: F.lit(True)}).filter(
        F.col("verdict").isin(accepted_verdicts)
    )


def summarize_arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the arrival delays of recorded messages per topic and session, for tuning the allowed lateness."""
    events = decode_messages(messages).filter(F.col("verdict").isin("ok", "late"))
    delay = seconds_between("event_time", "received_at")
    return events.groupBy("topic", "session_key").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("verdict") == "late").alias("late"),
        F.count_if(delay < 0).alias("dated_ahead"),
        F.avg(delay).alias("mean_delay"),
        F.max(F.when(F.col("verdict") == "ok", delay)).alias("max_accepted_delay"),
        F.max(delay).alias("max_delay"),
    )


def with_state_watermark(
    events: DataFrame, time_col: str, messages: DataFrame, slack: timedelta = NO_SLACK
) -> DataFrame:
    """Add a watermark that evicts state keyed by ``time_col`` once no on-time message can still update it.

    Two watermarks are tracked: one on ``time_col``, and one on the arrival time of ``messages``, the source stream.
    Spark uses the minimum, so a car whose clock runs ahead cannot make other cars' messages look late.
    Both span all the stream's topics, so an idle topic stalls neither. ``slack`` adds delay for a source whose
    partitions are consumed at different rates.
    """
    watermark_delay = f"{(ALLOWED_LATENESS + SECOND + slack).total_seconds()} seconds"
    arrivals = messages.select(F.col("received_at").alias(time_col)).withWatermark(
        time_col, watermark_delay
    )
    # This filter is always false. It references the watermark column, so Spark cannot push it below the watermark.
    watermark_only_df = arrivals.filter(
        F.unix_micros(time_col) < F.unix_seconds(time_col) * 1_000_000
    )
    return events.withWatermark(time_col, watermark_delay).unionByName(
        watermark_only_df, allowMissingColumns=True
    )
