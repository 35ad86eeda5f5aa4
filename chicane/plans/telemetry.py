"""Jobs over car telemetry, the largest table, which can be heavily skewed towards a single race."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition, all_of
from chicane.functions.times import EPOCH, lookback_dates, floor_time
from chicane.operators.keyed import semi_join, union_all
from chicane.operators.ordering import write_in_order
from chicane.operators.temporal import (
    SLOT_COLUMN,
    find_skewed_slots,
    interval_join,
    count_changes_per_slice,
    filter_trailing_window,
)
from chicane.plans.laps import compute_lap_spans
from chicane.sources.exports import Tables
from chicane.tables import (
    CAR_KEY,
    CAR_DATA,
    DRIVER_SESSION,
    LAP_KEY,
    POSITION_SPEED,
    POSITIONS,
    SAMPLE_KEY,
)

FEED_SLICE = timedelta(seconds=30)
FULLY_PRESSED = 100


def search_samples(car_data: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Return distinct samples matching all conditions. Filters apply at the scan, so only matches are shuffled."""
    return car_data.filter(all_of(conditions)).distinct()


def _union_feeds(positions: DataFrame, car_data: DataFrame) -> DataFrame:
    feeds = [("position", positions, "position"), ("car_data", car_data, "speed")]
    return union_all(
        df.select(*CAR_KEY, "date", value_col)
        .dropDuplicates(list(SAMPLE_KEY))
        .select(F.lit(feed).alias("feed"), "*")
        for feed, df, value_col in feeds
    )


def last_update_with_telemetry(
    positions: DataFrame, car_data: DataFrame
) -> datetime | None:
    """Return the timestamp of the latest position update from any car that has telemetry."""
    latest_updates = positions.groupBy(*DRIVER_SESSION).agg(
        F.max(F.unix_micros("date")).alias("micros")
    )
    telemetry_keys = car_data.select(*DRIVER_SESSION).distinct()
    micros = (
        semi_join(latest_updates, telemetry_keys, DRIVER_SESSION)
        .agg(F.max("micros"))
        .collect()[0][0]
    )
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def read_recent_events(
    source: Tables,
    end: datetime,
    lookback: timedelta = FEED_SLICE,
    positions_include_start: bool = False,
    car_data_includes_start: bool = True,
) -> DataFrame:
    """Read deduplicated position updates and samples in the ``lookback`` window up to and including ``end``."""
    days = lookback_dates(end, lookback)
    return _union_feeds(
        filter_trailing_window(
            source.scan(POSITIONS, days), "date", end, lookback, positions_include_start
        ),
        filter_trailing_window(
            source.scan(CAR_DATA, days), "date", end, lookback, car_data_includes_start
        ),
    )


def write_event_log(positions: DataFrame, car_data: DataFrame, path: str) -> DataFrame:
    """Write both feeds' deduplicated events to a new folder in time order, and return them with sequence numbers."""
    events = _union_feeds(positions, car_data).drop("meeting_key")
    return write_in_order(
        events, ["date", "feed", *DRIVER_SESSION], path, "event_number"
    )


def join_position_speed(positions: DataFrame, car_data: DataFrame) -> DataFrame:
    """Join each position update to its car's first speed sample in the same second. Tolerates duplicate samples."""
    speeds = car_data.groupBy(*CAR_KEY, floor_time("date").alias("second")).agg(
        F.min_by("speed", "date").alias("speed")
    )
    return (
        positions.withColumns(
            {"second": floor_time("date"), "position_time": F.col("date")}
        )
        .join(speeds, [*CAR_KEY, "second"])
        .select(*POSITION_SPEED.columns)
    )


def summarize_lap_telemetry(laps: DataFrame, car_data: DataFrame) -> DataFrame:
    """Aggregate speed, RPM, pedal use and gear changes over the samples in each lap.

    Samples may contain duplicates. They are shuffled once; the join, deduplication and aggregation
    reuse that partitioning.
    """
    spans = compute_lap_spans(laps)
    skewed_slots = find_skewed_slots(car_data, DRIVER_SESSION, "date")
    samples = interval_join(
        car_data,
        spans,
        DRIVER_SESSION,
        "date",
        "date_start",
        "next_date_start",
        crowded=skewed_slots,
        by_slot=True,
    )
    samples = samples.select(
        *LAP_KEY, SLOT_COLUMN, "date", "speed", "rpm", "throttle", "brake", "n_gear"
    ).distinct()
    partial_aggs = [
        F.count("*").alias("samples"),
        F.count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("max_speed"),
        F.max("rpm").alias("max_rpm"),
        F.count_if(F.col("throttle") == FULLY_PRESSED).alias("full_throttle_samples"),
        F.count_if(F.col("brake") == FULLY_PRESSED).alias("braking_samples"),
    ]
    return (
        count_changes_per_slice(samples, LAP_KEY, "date", "n_gear", partial_aggs)
        .groupBy(*LAP_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
            F.max("max_rpm").alias("max_rpm"),
            F.sum("full_throttle_samples").alias("full_throttle_samples"),
            F.sum("braking_samples").alias("braking_samples"),
            F.sum("changes").alias("gear_changes"),
        )
    )
