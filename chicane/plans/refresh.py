"""Incremental, per-session refresh of the features table and dashboard marts, equivalent to a full rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.ingest.incremental import load_new_sessions
from chicane.operators.keyed import semi_join, union_all
from chicane.plans import marts
from chicane.plans.features import compute_features_from_tables, store_features
from chicane.scratch import materialize
from chicane.session import run_concurrently
from chicane.sources.api import Api
from chicane.sources.store import Store
from chicane.tables import (
    BEST_LAP_SPEED,
    BEST_LAPS,
    CAR_DATA,
    DRIVER_SESSION,
    DRIVERS,
    FEATURES,
    LAPS,
    PIT,
    POSITIONS,
    ROSTER,
    SESSIONS,
    STINTS,
)

_JOB_NAME = "derived_tables"
_INPUT_TABLES = (SESSIONS, DRIVERS, LAPS, PIT, POSITIONS, STINTS, CAR_DATA)


def _refresh_features(store: Store, sessions: DataFrame) -> None:
    stale_features = semi_join(
        store.read(FEATURES),
        sessions.selectExpr("string(session_key)"),
        ["session_key"],
    )
    features = materialize(compute_features_from_tables(store, sessions), "features")
    store_features(
        features, partial(store.upsert, FEATURES, instead_of=stale_features), store
    )


def _refresh_roster(store: Store, sessions: DataFrame) -> None:
    changed_sessions = semi_join(store.read(SESSIONS), sessions, ["session_key"])
    store.insert_new(
        ROSTER, marts.session_roster(changed_sessions, store.read(DRIVERS))
    )


def _refresh_best_laps(store: Store, sessions: DataFrame) -> None:
    marts.refresh_best_laps(
        store, semi_join(store.scan(LAPS), sessions, ["session_key"])
    )
    marts.build_speed_traces(
        store, semi_join(store.read(BEST_LAPS), sessions, ["session_key"])
    )


def refresh_derived_tables(store: Store) -> None:
    """Recompute the features, roster, best laps and speed traces for sessions with new rows.

    Changes are detected from the input revisions written by any job since the last successful refresh,
    so the next run recovers from an interrupted one. The first run processes every session.
    """
    checkpoint = store.progress(_JOB_NAME)
    latest_revisions = {
        table.name: max(store.revisions(table), default=0) for table in _INPUT_TABLES
    }
    if checkpoint == latest_revisions:
        return
    deltas = (
        (
            store.written_after(table, checkpoint[table.name])
            if checkpoint
            else store.scan(table)
        )
        for table in _INPUT_TABLES
    )
    sessions = materialize(
        union_all(df.select("session_key") for df in deltas).distinct(),
        "changed-sessions",
    )
    steps = (_refresh_features, _refresh_roster, _refresh_best_laps)
    run_concurrently(store.spark, (partial(step, store, sessions) for step in steps))
    store.note_progress(_JOB_NAME, latest_revisions)


def update_after_weekend(api: Api, store: Store) -> DataFrame:
    """Load new sessions, refresh the derived tables, and summarise their contents per driver and session."""
    refresh_derived_tables(store)
    features_before = store.read(FEATURES)
    load_new_sessions(api, store)
    refresh_derived_tables(store)

    report_inputs = {
        "roster": store.read(ROSTER).select(*DRIVER_SESSION),
        "before": features_before.select(*DRIVER_SESSION),
        "after": store.read(FEATURES).drop("lap_number"),
        "best": store.read(BEST_LAPS),
        "trace": store.read(BEST_LAP_SPEED).select(*DRIVER_SESSION),
    }
    combined_df = union_all(
        df.withColumns(
            {"session_key": F.col("session_key").cast("bigint"), "part": F.lit(name)}
        )
        for name, df in report_inputs.items()
    )
    report = combined_df.groupBy(*DRIVER_SESSION).agg(
        F.bool_or(F.col("part") == "roster").alias("in_roster"),
        F.count_if(F.col("part") == "before").alias("features_before"),
        F.count_if(F.col("part") == "after").alias("features_after"),
        F.sum("position_in_race").alias("position_sum"),
        F.sum("race_percentage_completed").alias("progress_sum"),
        F.sum("box_stops").alias("stop_sum"),
        F.max("lap_number").alias("best_lap_number"),
        F.max("lap_duration").alias("best_lap_time"),
        F.count_if(F.col("part") == "trace").alias("trace_samples"),
    )
    return report.fillna(0, ["position_sum", "progress_sum", "stop_sum"])
