"""Lap timing and stint transformations shared by the features, marts and lap reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.racing import compound_code, lap_start_time
from chicane.tables import DRIVER_SESSION, LAP_KEY, STINTS


def in_stint() -> Column:
    """Return a predicate that checks whether a lap is within a stint's bounds (inclusive)."""
    return F.col("lap_number").between(F.col("lap_start"), F.col("lap_end"))


def join_stints(
    laps: DataFrame, stints: DataFrame, condition: Column, how: str = "inner"
) -> DataFrame:
    """Join laps to stints on driver-session and ``condition``, adding the stint number and bounds."""
    bounds = stints.select(*STINTS.key, "lap_start", "lap_end")
    key_conditions = [laps[name] == bounds[name] for name in DRIVER_SESSION]
    return laps.join(bounds, [*key_conditions, condition], how).drop(
        *(bounds[name] for name in DRIVER_SESSION)
    )


def with_next_start(laps: DataFrame) -> DataFrame:
    """Add ``next_date_start``, the start of the driver's next lap, ordered by start time rather than lap number."""
    driver_window = Window.partitionBy(*DRIVER_SESSION).orderBy(
        F.asc_nulls_last("date_start"), "lap_number"
    )
    return laps.withColumn("next_date_start", F.lead("date_start").over(driver_window))


def compute_lap_spans(laps: DataFrame) -> DataFrame:
    """Compute each lap's time interval. A driver's intervals never overlap; one with a null bound is empty."""
    return with_next_start(laps).select(
        *LAP_KEY, "lap_duration", "date_start", "next_date_start"
    )


def ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute each driver-session's best sectors, their sum, and its gap to the best lap. Tolerates duplicates."""
    sector_cols = {f"best_sector_{n}": f"duration_sector_{n}" for n in (1, 2, 3)}
    ideal_time = sum(map(F.col, sector_cols))
    return (
        laps.groupBy(*DRIVER_SESSION)
        .agg(
            *(
                F.min(source).alias(name)
                for name, source in {
                    **sector_cols,
                    "best_lap_time": "lap_duration",
                }.items()
            )
        )
        .withColumns(
            {
                "ideal_lap_time": F.round(ideal_time, 3),
                "unused_time": F.round(F.col("best_lap_time") - ideal_time, 3),
            }
        )
    )


def stint_summary(stints: DataFrame, laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each stint's compound code, start time and pace. Laps in overlapping stints count for the later one."""
    is_first_lap = F.col("lap_number") == F.col("lap_start")
    assigned_stint = F.max(F.when(in_stint(), F.col("stint_number"))).over(
        Window.partitionBy(*LAP_KEY)
    )
    assigned_lap_time = F.when(F.col("owned"), F.col("lap_duration"))
    pace = (
        join_stints(laps, stints, in_stint() | is_first_lap)
        .withColumn("owned", F.col("stint_number") == assigned_stint)
        .groupBy(*STINTS.key)
        .agg(
            F.bool_or(is_first_lap).alias("has_first_lap"),
            F.max(F.when(is_first_lap, F.col("date_start"))).alias("first_lap_start"),
            F.count_if("owned").alias("lap_count"),
            F.min(assigned_lap_time).alias("best_lap_time"),
            F.avg(assigned_lap_time).alias("mean_lap_time"),
        )
    )
    stint_start = lap_start_time("lap_start", "first_lap_start", "session_start")
    return (
        stints.join(pace, list(STINTS.key), "left")
        .join(
            sessions.select("session_key", F.col("date_start").alias("session_start")),
            "session_key",
            "left",
        )
        .select(
            *STINTS.key,
            "compound",
            compound_code("compound").alias("compound_code"),
            F.when(F.col("has_first_lap"), stint_start).alias("start_time"),
            F.coalesce("lap_count", F.lit(0)).alias("lap_count"),
            "best_lap_time",
            "mean_lap_time",
        )
    )
