"""Lap features: 21 columns covering pace, tyres, pit stops and race order for every lap in a stint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.json_text import encode_object
from chicane.functions.racing import is_race, lap_start_time
from chicane.functions.times import seconds_between
from chicane.operators.constraints import null_columns
from chicane.operators.keyed import Lookup, first_per_key
from chicane.plans.laps import in_stint
from chicane.scratch import materialize
from chicane.session import run_concurrently
from chicane.sources.database import DatabaseTables
from chicane.sources.exports import Tables
from chicane.sources.layout import BatchStats
from chicane.sources.quarantine import quarantine, rejection_columns
from chicane.sources.store import Store
from chicane.tables import (
    DRIVER_SESSION,
    FEATURES,
    LAP_KEY,
    LAPS,
    PIT,
    POSITIONS,
    SESSIONS,
    STINTS,
)

FEATURE_COLUMNS = [name for name in FEATURES.columns if name != "created_at"]


def lap_features(
    sessions: DataFrame,
    laps: DataFrame,
    positions: DataFrame,
    pit: DataFrame,
    stints: DataFrame,
) -> DataFrame:
    """Compute lap features. ``sessions`` and ``stints`` must have unique keys; other inputs may have duplicates.

    Pit stops and positions are aggregated before joining to laps, so multiple stops cannot cause fan-out.
    Windows are partitioned by driver-session or by session and lap number, never by session alone.
    """
    grid = positions.groupBy(*DRIVER_SESSION).agg(
        F.min_by("position", "date").alias("first_position")
    )
    session_info = sessions.select(
        "session_key",
        "circuit_key",
        "session_type",
        F.col("date_start").alias("session_start"),
    )
    tyres = (
        stints.select(
            *STINTS.key, "lap_start", "lap_end", F.col("compound").alias("current_tire")
        )
        .join(session_info, "session_key", "left")
        .join(grid, list(DRIVER_SESSION), "left")
    )
    features = (
        _with_pit_stops(laps, pit)
        .transform(_join_tyre_stints, tyres)
        .transform(_with_pace)
        .transform(_with_race_order)
    )
    return features.selectExpr(
        *(
            f"TRY_CAST({name} AS {FEATURES.types[name]}) AS {name}"
            for name in FEATURE_COLUMNS
        )
    )


def _with_pit_stops(laps: DataFrame, pit: DataFrame) -> DataFrame:
    """Deduplicate laps and add each lap's number of timed pit stops and the duration of its first stop.

    Both tables are aggregated into one set per driver-session, which removes duplicates before the shuffle.
    That partitioning is reused by this join, the tyre join, and all windows before the race order step.
    """
    lap_struct = F.struct(
        "lap_number",
        "date_start",
        F.col("lap_duration").alias("current_lap_time"),
        *(F.col(f"duration_sector_{n}").alias(f"sector_{n}_time") for n in (1, 2, 3)),
    )
    stop_struct = F.struct("date", "lap_number", "pit_duration")
    driver_laps = laps.groupBy(*DRIVER_SESSION).agg(
        F.collect_set(lap_struct).alias("laps")
    )
    driver_stops = pit.groupBy(*DRIVER_SESSION).agg(
        F.sort_array(F.collect_set(stop_struct)).alias("stops")
    )
    durations = F.filter(
        "stops", lambda stop: stop["lap_number"] == F.col("lap_number")
    )["pit_duration"]
    timed_stop_count = F.coalesce(F.array_size(F.array_compact(durations)), F.lit(0))
    return (
        driver_laps.join(driver_stops, list(DRIVER_SESSION), "left")
        .select(*DRIVER_SESSION, "stops", F.inline("laps"))
        .withColumns(
            {"box_stops": timed_stop_count, "box_stop_time": F.get(durations, 0)}
        )
        .drop("stops")
    )


def _join_tyre_stints(laps: DataFrame, tyres: DataFrame) -> DataFrame:
    """Join each lap to the highest-numbered stint that contains it, dropping unmatched laps.

    Stint start times are computed before deduplication, which may assign a first lap to an overlapping stint.
    """
    first_lap_date = F.when(F.col("lap_number") == F.col("lap_start"), F.col("date"))
    stint_start = F.max(first_lap_date).over(Window.partitionBy(*STINTS.key))
    stint_laps = (
        laps.join(tyres, list(DRIVER_SESSION))
        .filter(in_stint())
        .withColumn("date", lap_start_time("lap_number", "date_start", "session_start"))
        .withColumns(
            {
                "laps_on_current_tire": F.col("lap_number").cast("bigint")
                - F.col("lap_start")
                + 1,
                "time_since_last_box_stop": seconds_between(stint_start, "date"),
            }
        )
    )
    return first_per_key(stint_laps, LAP_KEY, [F.desc("stint_number")])


def _with_pace(laps: DataFrame) -> DataFrame:
    driver_window = Window.partitionBy(*DRIVER_SESSION).orderBy("lap_number")
    running_window = driver_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = driver_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return laps.withColumns(
        {
            "previous_lap_time": F.lag("current_lap_time").over(driver_window),
            "accumulated_time": F.sum("current_lap_time").over(running_window),
            "race_percentage_completed": F.try_divide(
                "lap_number", F.max("lap_number").over(full_window)
            )
            * 100,
        }
    ).withColumn(
        "lap_time_delta", F.col("current_lap_time") - F.col("previous_lap_time")
    )


def _with_race_order(laps: DataFrame) -> DataFrame:
    """Rank drivers on each race lap by start time. Lap 1 uses grid position because all drivers start together."""
    lap_window = Window.partitionBy("session_key", "lap_number").orderBy(
        F.asc_nulls_last("date"), "driver_number"
    )
    leader_start = F.first("date").over(
        lap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = F.when(F.col("lap_number") == 1, F.col("first_position")).otherwise(
        F.row_number().over(lap_window)
    )
    return laps.withColumns(
        {
            "position_in_race": F.when(is_race(), position),
            "time_difference_with_leader": F.when(
                is_race(), seconds_between(leader_start, "date")
            ),
        }
    )


def _build_session_lookup(tables: Tables, only_sessions: Column | DataFrame) -> Lookup:
    sessions = (
        tables.read(SESSIONS).filter(only_sessions)
        if isinstance(only_sessions, Column)
        else only_sessions
    )
    return Lookup.counted(sessions.select("session_key"), ["session_key"])


def compute_features_from_tables(
    tables: Tables, only_sessions: Column | DataFrame | None = None
) -> DataFrame:
    """Compute features for stored laps, optionally filtered by a session predicate or a DataFrame of sessions."""
    facts = [
        tables.scan(LAPS),
        tables.scan(POSITIONS),
        tables.scan(PIT),
        tables.read(STINTS),
    ]
    if only_sessions is not None:
        session_lookup = _build_session_lookup(tables, only_sessions)
        facts = [
            session_lookup.join_to(df, "left_semi", spread_by=["driver_number"])
            for df in facts
        ]
    return lap_features(tables.read(SESSIONS), *facts)


def store_features(
    features: DataFrame, write: Callable[[DataFrame], None], store: Store
) -> None:
    """Pass valid rows to ``write`` with ``created_at`` added, and quarantine rows with a null date or circuit."""
    null_required = null_columns(FEATURES.required)
    valid_df = features.filter(null_required == "").withColumn(
        "created_at", F.current_timestamp()
    )
    rejection_cols = rejection_columns(
        features,
        FEATURES.name,
        "null_required",
        null_required,
        encode_object(FEATURE_COLUMNS),
    )
    rejected_df = features.filter(null_required != "").select(*rejection_cols)
    run_concurrently(
        store.spark, [lambda: write(valid_df), lambda: quarantine(store, rejected_df)]
    )


def build_features(
    source: Tables, output: Store, only_sessions: Column | None = None
) -> DataFrame:
    """Compute features, insert new rows into the output table, and return all computed rows.

    Rows missing a date or circuit are quarantined. A later run inserts them once both are available.
    """
    features = materialize(
        compute_features_from_tables(source, only_sessions), "features"
    )
    store_features(
        features,
        lambda df: output.insert_new(FEATURES, df, BatchStats.of(features, FEATURES)),
        output,
    )
    return features


def build_database_features(
    database: DatabaseTables, quarantine_store: Store
) -> DataFrame:
    """Compute features from a database, insert new rows into its features table, and return that table."""
    features = materialize(compute_features_from_tables(database), "features")
    store_features(
        features, lambda df: database.insert_new(FEATURES, df), quarantine_store
    )
    return database.read(FEATURES)
