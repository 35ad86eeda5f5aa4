"""Lap enrichment from other feeds: reported gaps, positions, weather and incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.racing import gap_laps, gap_seconds, is_race
from chicane.operators.keyed import union_all
from chicane.operators.ordering import number_by_time
from chicane.operators.temporal import as_of_join, interval_join
from chicane.plans.laps import compute_lap_spans
from chicane.tables import DRIVER_SESSION, LAP_KEY, SAMPLE_KEY

WEATHER_COLUMNS = (
    "air_temperature",
    "track_temperature",
    "humidity",
    "wind_speed",
    "rainfall",
)
# Incidents are far rarer than laps, so wide time buckets are cheaper: most laps fit in a single bucket.
_INCIDENT_SLICE = timedelta(minutes=5)
_SESSION_SALT_BUCKETS = 8


def compare_leader_gaps(features: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compare computed and reported gaps to the leader as of each race lap's start. Skips laps with no date."""
    laps = features.filter(is_race() & F.isnotnull("date")).select(
        *LAP_KEY, "date", F.col("time_difference_with_leader").alias("computed_gap")
    )
    reported_gaps = intervals.select(
        F.col("session_key").cast("string"),
        "driver_number",
        F.col("date").alias("reported_at"),
        "gap_to_leader",
    )
    return as_of_join(
        laps, reported_gaps, DRIVER_SESSION, "date", "reported_at"
    ).select(
        *LAP_KEY,
        "computed_gap",
        "reported_at",
        gap_seconds("gap_to_leader").alias("reported_gap"),
        gap_laps("gap_to_leader").alias("laps_down"),
    )


def compare_lap_positions(laps: DataFrame, positions: DataFrame) -> DataFrame:
    """For each lap N, compare the driver's Nth position update with their position as of the lap's start."""
    numbered_updates = number_by_time(
        positions, DRIVER_SESSION, "date", "lap_number"
    ).select(
        *DRIVER_SESSION,
        F.col("lap_number").try_cast("int"),
        F.col("position").alias("ordinal_position"),
    )
    updates = positions.select(
        *DRIVER_SESSION,
        F.col("position").alias("position_at_start"),
        F.col("date").alias("update_time"),
    )
    return (
        as_of_join(
            laps.select(*LAP_KEY, "date_start"),
            updates,
            DRIVER_SESSION,
            "date_start",
            "update_time",
        )
        .join(numbered_updates, list(LAP_KEY), "left")
        .select(*LAP_KEY, "ordinal_position", "position_at_start", "update_time")
    )


def join_weather_at_start(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each lap that has a start time to its session's latest weather reading as of that time."""
    lap_starts = laps.select(
        *LAP_KEY, F.col("date_start").alias("lap_start_time")
    ).dropna()
    readings = weather.select(
        "session_key", F.col("date").alias("weather_time"), *WEATHER_COLUMNS
    )
    return as_of_join(
        lap_starts,
        readings,
        ["session_key"],
        "lap_start_time",
        "weather_time",
        salts=_SESSION_SALT_BUCKETS,
    )


def count_lap_incidents(
    laps: DataFrame, race_control: DataFrame, team_radio: DataFrame
) -> DataFrame:
    """Count race control messages and team radio clips per driver and lap, omitting laps with neither.

    A message with no driver applies to all drivers. Messages are deduplicated; clips must already be unique.
    """
    messages = (
        race_control.select(*SAMPLE_KEY, "category", "flag", "message")
        .distinct()
        .drop("message")
    )
    clips = team_radio.select(*SAMPLE_KEY, F.lit(True).alias("clip"))
    events = union_all([messages, clips])
    lap_spans = compute_lap_spans(laps)
    events_by_join_key = {
        DRIVER_SESSION: events.filter(F.isnotnull("driver_number")),
        ("session_key",): events.filter(F.isnull("driver_number")).drop(
            "driver_number"
        ),
    }
    lap_events = union_all(
        interval_join(
            df,
            lap_spans,
            join_key,
            "date",
            "date_start",
            "next_date_start",
            _INCIDENT_SLICE,
        )
        for join_key, df in events_by_join_key.items()
    )
    return lap_events.groupBy(*LAP_KEY).agg(
        F.count_if(F.isnull("clip")).alias("messages"),
        F.count_if(F.col("flag") == "YELLOW").alias("yellow_flags"),
        F.count_if(F.col("category") == "SafetyCar").alias("safety_car_messages"),
        F.count("clip").alias("radio_clips"),
    )
