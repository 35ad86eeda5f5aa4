"""The ingestion ledger, which tracks completed load units. A *load unit* is one table for one session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.operators.keyed import anti_join, union_all
from chicane.sources.api import ENDPOINTS, PARAMETERS, request_url
from chicane.sources.exports import Tables
from chicane.sources.store import Store
from chicane.tables import LOAD_UNIT_KEY, SESSION_LEDGER, SESSIONS

# Endpoints that are loaded with one request per session.
SESSION_ENDPOINTS = ("drivers", "laps", "pit", "position", "race_control", "stints")


def session_units(
    sessions_df: DataFrame, endpoints: Sequence[str] = SESSION_ENDPOINTS
) -> DataFrame:
    """Return one load unit per session row and endpoint."""
    return sessions_df.select(
        "meeting_key",
        "session_key",
        F.explode(F.lit(list(endpoints))).alias("table_name"),
    )


def logged_units(source: Tables) -> DataFrame:
    """Return one row per unit in the ledger, with its latest ``last_ingested`` and ``logged`` set to true."""
    return (
        source.scan(SESSION_LEDGER)
        .groupBy(*LOAD_UNIT_KEY)
        .agg(F.max("last_ingested").alias("last_ingested"), F.lit(True).alias("logged"))
    )


def pending_requests(
    source: Tables, endpoints: Sequence[str] = SESSION_ENDPOINTS
) -> DataFrame:
    """Return the stored sessions' load units that are missing from the ledger, each with its request ``url``."""
    pending_df = anti_join(
        session_units(source.read(SESSIONS), endpoints),
        logged_units(source),
        LOAD_UNIT_KEY,
    )
    return pending_df.withColumn("url", request_url("table_name", ["session_key"]))


def finished_units(responses_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Build ledger entries for successfully loaded full-session responses, timestamped with their fetch time."""
    loaded_df = responses_df.filter(F.col("outcome") == "loaded")
    for name in PARAMETERS:
        if name != "session_key":
            loaded_df = loaded_df.filter(F.isnull(name))
    return (
        loaded_df.select(
            "session_key",
            F.col("endpoint").alias("table_name"),
            F.col("fetched_at").alias("last_ingested"),
        )
        .join(sessions_df.select("session_key", "meeting_key"), "session_key")
        .select(*SESSION_LEDGER.columns)
    )


def upsert_units(store: Store, entries_df: DataFrame) -> DataFrame:
    """Upsert the entries and return the full ledger with the ``action`` taken on each unit.

    This is idempotent because the ledger is append-only and reads use each unit's latest timestamp.
    """
    existing_df = logged_units(store).drop("last_ingested")
    store.append(SESSION_LEDGER, entries_df)
    upserted_df = entries_df.select(
        *LOAD_UNIT_KEY, F.lit(True).alias("touched")
    ).distinct()
    action = (
        F.when(F.isnull("touched"), "kept")
        .when(F.col("logged"), "updated")
        .otherwise("inserted")
    )
    return (
        store.read(SESSION_LEDGER)
        .join(existing_df, list(LOAD_UNIT_KEY), "left")
        .join(upserted_df, list(LOAD_UNIT_KEY), "left")
        .select(*SESSION_LEDGER.columns, action.alias("action"))
    )


def ledger_coverage(source: Tables, endpoints: Sequence[str]) -> DataFrame:
    """Reconcile the ledger with stored row counts. Units in the ``logged_empty`` state need a backfill."""
    row_counts_df = (
        union_all(
            source.read(ENDPOINTS[name]).select(
                "session_key", F.lit(name).alias("table_name")
            )
            for name in endpoints
        )
        .groupBy("session_key", "table_name")
        .count()
    )
    is_logged = F.isnotnull("logged")
    has_rows = F.isnotnull("count")
    state = (
        F.when(is_logged & has_rows, "loaded")
        .when(is_logged, "logged_empty")
        .when(has_rows, "unlogged")
        .otherwise("pending")
    )
    return (
        session_units(source.read(SESSIONS), endpoints)
        .join(logged_units(source), list(LOAD_UNIT_KEY), "left")
        .join(row_counts_df, ["session_key", "table_name"], "left")
        .select(
            *LOAD_UNIT_KEY,
            F.coalesce("count", F.lit(0)).alias("stored_rows"),
            "last_ingested",
            state.alias("state"),
        )
    )
