"""Race and season reports: results, tyre strategy and degradation, pit stops, and teammate comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.racing import is_main_race, is_race
from chicane.operators.ordering import (
    compute_order_statistics,
    percentile_rank,
    upper_middle_rank,
)
from chicane.operators.temporal import count_changes_per_slice
from chicane.tables import DRIVER_SESSION

# Bucket width used to sort durations when computing medians.
_BAND_SECONDS = 0.1


def compute_race_classification(
    sessions: DataFrame, positions: DataFrame, laps: DataFrame, pit: DataFrame
) -> DataFrame:
    """Return start and finish positions, position changes, and lap and timed pit stop counts per driver and race."""
    position_stats = (
        count_changes_per_slice(
            positions.dropna(subset=["position"]), DRIVER_SESSION, "date", "position"
        )
        .groupBy(*DRIVER_SESSION)
        .agg(
            F.min_by("opening", "slice").alias("start_position"),
            F.max_by("closing", "slice").alias("finish_position"),
            F.sum("changes").alias("position_changes"),
        )
    )
    lap_counts = laps.groupBy(*DRIVER_SESSION).agg(F.count("*").alias("lap_count"))
    stop_counts = pit.groupBy(*DRIVER_SESSION).agg(
        F.count("pit_duration").alias("stops")
    )
    return (
        position_stats.join(lap_counts, list(DRIVER_SESSION), "left")
        .join(stop_counts, list(DRIVER_SESSION), "left")
        .fillna({"lap_count": 0, "stops": 0})
        .join(sessions.filter(is_race()).select("session_key"), "session_key")
        .select(
            *DRIVER_SESSION,
            "start_position",
            "finish_position",
            F.try_subtract("start_position", "finish_position").alias("places_gained"),
            "position_changes",
            "lap_count",
            "stops",
        )
    )


def tyre_strategies(
    sessions: DataFrame, stints: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the usage count, wins and mean finishing position of each compound sequence per circuit."""
    races = (
        sessions.filter(is_main_race()).select("session_key", "circuit_key").dropna()
    )
    stint = F.struct(
        "stint_number", F.coalesce("compound", F.lit("?")).alias("compound")
    )
    strategies = (
        stints.join(races, "session_key")
        .groupBy(*DRIVER_SESSION, "circuit_key")
        .agg(
            F.array_join(F.sort_array(F.collect_list(stint))["compound"], ">").alias(
                "strategy"
            )
        )
    )
    finish_positions = (
        positions.dropna(subset=["position"])
        .groupBy(*DRIVER_SESSION)
        .agg(F.max_by("position", "date").alias("finish"))
    )
    return (
        strategies.join(finish_positions, list(DRIVER_SESSION), "left")
        .groupBy("circuit_key", "strategy")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("finish") == 1).alias("wins"),
            F.avg("finish").alias("mean_finish"),
        )
    )


def compute_tyre_degradation(training_df: DataFrame) -> DataFrame:
    """Compute the time lost between consecutive clean race laps, by circuit, compound and tyre age."""
    group_cols = ["circuit_key", "current_tire", "laps_on_current_tire"]
    laps = training_df.filter(is_race()).withColumn(
        "loss", F.col("next_lap_time") - F.col("current_lap_time")
    )
    means = laps.groupBy(*group_cols).agg(
        F.count("*").alias("lap_count"),
        F.count_distinct("session_key").alias("session_count"),
        F.avg("current_lap_time").alias("mean_lap_time"),
        F.avg("loss").alias("mean_loss"),
    )
    median_ranks = {"lower": percentile_rank(50), "upper": upper_middle_rank}
    medians = compute_order_statistics(
        laps, group_cols, "loss", median_ranks, _BAND_SECONDS
    )
    return means.join(
        medians.select(
            *group_cols, ((F.col("lower") + F.col("upper")) / 2).alias("median_loss")
        ),
        group_cols,
    )


def team_pit_ranking(
    sessions: DataFrame, drivers: DataFrame, pit: DataFrame
) -> DataFrame:
    """Rank teams within each year by median pit stop duration in races. Ties share a rank."""
    stops = (
        pit.select(*DRIVER_SESSION, "pit_duration")
        .join(
            drivers.select(*DRIVER_SESSION, "team_name").dropna(), list(DRIVER_SESSION)
        )
        .join(
            sessions.filter(is_race()).select("session_key", "year").dropna(),
            "session_key",
        )
    )
    ranks = {"fastest_stop": percentile_rank(0), "median_stop": percentile_rank(50)}
    return (
        compute_order_statistics(
            stops, ["year", "team_name"], "pit_duration", ranks, _BAND_SECONDS
        )
        .withColumnRenamed("count", "stops")
        .withColumn(
            "place", F.rank().over(Window.partitionBy("year").orderBy("median_stop"))
        )
    )


def compare_teammate_qualifying(
    sessions: DataFrame, drivers: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return the yearly head-to-head qualifying record of each pair of teammates. ``laps`` may contain duplicates.

    Laps are first aggregated to each driver's best time, so the self-join only pairs teammates within a session.
    """
    qualifying_sessions = (
        sessions.filter(F.col("session_type") == "Qualifying")
        .select("session_key", "year")
        .dropna()
    )
    best_times = (
        laps.groupBy(*DRIVER_SESSION)
        .agg(F.min("lap_duration").alias("time"))
        .join(drivers.select(*DRIVER_SESSION, "team_name"), list(DRIVER_SESSION))
        .dropna()
        .join(qualifying_sessions, "session_key")
    )
    a, b = (
        best_times.withColumnsRenamed(
            {"driver_number": f"driver_{side}", "time": f"time_{side}"}
        )
        for side in "ab"
    )
    gap = F.col("time_a") - F.col("time_b")
    return (
        a.join(b, ["session_key", "year", "team_name"])
        .filter(F.col("driver_a") < F.col("driver_b"))
        .groupBy("year", "team_name", "driver_a", "driver_b")
        .agg(
            F.count("*").alias("duels"),
            F.count_if(gap < 0).alias("wins_a"),
            F.count_if(gap > 0).alias("wins_b"),
            F.avg(gap).alias("mean_gap"),
        )
    )
