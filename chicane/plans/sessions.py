"""Session-level summaries: start and end times, and lap time and speed distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions import times
from chicane.operators.ordering import compute_order_statistics, percentile_rank

# The rank error of an approximate quantile is at most 1/2000 of the lap count.
_SKETCH_ACCURACY = 2000
_SPEED_BAND = 100


def parse_session_times(exported_sessions: DataFrame) -> DataFrame:
    """Parse session time strings into timestamps, and add the start time as written and in circuit local time."""
    local_start = times.to_utc_ntz("start_time") + times.parse_utc_offset("gmt_offset")
    return exported_sessions.withColumns(
        {
            "start_time": times.parse_time("date_start"),
            "end_time": times.parse_time("date_end"),
        }
    ).select(
        "session_key",
        "start_time",
        "end_time",
        times.extract_local_time("date_start").alias("written_start"),
        times.format_timestamp_ntz(local_start).alias("local_start"),
        times.utc_year("start_time").alias("season"),
        times.seconds_between("start_time", "end_time").alias("length_seconds"),
    )


def lap_time_quantiles(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the fastest lap and approximate 10th, 50th and 90th percentiles per circuit, year and session type.

    Each task builds quantile sketches of its own laps, and only the sketches are shuffled.
    """
    group_cols = ["circuit_key", "year", "session_type"]
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "lap_duration", list(probabilities.values()), _SKETCH_ACCURACY
    )
    return (
        laps.dropna(subset=["lap_duration"])
        .join(sessions.select("session_key", *group_cols), "session_key")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lap_count"),
            F.min("lap_duration").alias("fastest"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def speed_quantiles(car_data: DataFrame) -> DataFrame:
    """Return each session's top speed and percentiles. Speeds are integers, so value counts give exact results."""
    percentiles = {"top_speed": 100, "p05": 5, "p50": 50, "p95": 95}
    ranks = {
        name: percentile_rank(percentile) for name, percentile in percentiles.items()
    }
    quantiles = compute_order_statistics(
        car_data, ["session_key"], "speed", ranks, _SPEED_BAND
    )
    return quantiles.withColumnRenamed("count", "samples")
