"""Incremental load of meetings, their sessions, and any session tables not yet recorded in the ledger."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition, all_of
from chicane.ingest.ledger import SESSION_ENDPOINTS, logged_units, session_units
from chicane.ingest.loader import (
    LoadResult,
    load_endpoints,
    load_requests,
    store_responses,
)
from chicane.ingest.records import ResponseBatch
from chicane.operators.keyed import anti_join, semi_join, union_all
from chicane.scratch import materialize
from chicane.sources.api import Api, build_requests
from chicane.sources.store import Store
from chicane.tables import LOAD_UNIT_KEY, SESSION_LEDGER, SESSION_LISTINGS, SESSIONS

RECENT_MEETINGS = (Condition("year", ">", 2020),)


@dataclass(frozen=True)
class SessionListing:
    """The sessions found for a set of meetings.

    Attributes:
        stored: Sessions that were already in the store.
        fetched: The load result for meetings that had no stored sessions.
        keys: Distinct ``meeting_key`` and ``session_key`` pairs across all the sessions.
    """

    stored: DataFrame
    fetched: LoadResult
    keys: DataFrame


def load_meetings(
    api: Api, store: Store, conditions: Sequence[Condition] = RECENT_MEETINGS
) -> DataFrame:
    """Fetch the meetings matching the conditions, insert the new ones, and return all matches."""
    return (
        load_endpoints(api, store, ["meetings"], conditions)
        .batch.accepted("meetings")
        .filter(all_of(conditions))
    )


def list_sessions(api: Api, store: Store, meetings_df: DataFrame) -> SessionListing:
    """Look up the meetings' sessions in the store, loading them from the API only for meetings that have none.

    The API can list a session that belongs to another meeting. Listings are therefore persisted first,
    so that a restarted run, which does not repeat the request, can still find that session.
    """
    meetings_df = meetings_df.select("meeting_key").distinct()
    sessions_df = store.read(SESSIONS)
    unmatched_df = anti_join(
        meetings_df, sessions_df.select("meeting_key").distinct(), ["meeting_key"]
    )
    requests = build_requests(unmatched_df, F.lit("sessions"), ["meeting_key"])
    batch = ResponseBatch.land(api.fetch(requests, ["sessions"]), ["sessions"])
    requested_meetings_df = batch.answers.select(
        "response_id", F.col("meeting_key").alias("listed_for")
    )
    store.insert_new(
        SESSION_LISTINGS,
        batch.accepted("sessions").join(requested_meetings_df, "response_id"),
    )
    result = store_responses(store, requests, batch)

    stored_df = semi_join(sessions_df, meetings_df, ["meeting_key"])
    listed_df = semi_join(
        store.read(SESSION_LISTINGS), meetings_df.toDF("listed_for"), ["listed_for"]
    )
    return SessionListing(
        stored_df,
        result,
        union_all([stored_df, listed_df])
        .select("meeting_key", "session_key")
        .distinct(),
    )


def load_new_sessions(
    api: Api,
    store: Store,
    endpoints: Sequence[str] = SESSION_ENDPOINTS,
    conditions: Sequence[Condition] = RECENT_MEETINGS,
) -> DataFrame:
    """Run an incremental load and report on every load unit of the meetings matching the conditions.

    The ledger is written last, and only for units that returned records. Empty and failed units are therefore
    retried on the next run, and an interrupted run never marks a unit as loaded before its data is stored.
    """
    units_df = session_units(
        list_sessions(api, store, load_meetings(api, store, conditions)).keys, endpoints
    )
    units_df = materialize(
        units_df.join(
            logged_units(store).drop("last_ingested"), list(LOAD_UNIT_KEY), "left"
        ),
        "units",
    )

    pending_df = units_df.filter(F.isnull("logged"))
    result = load_requests(
        api, store, build_requests(pending_df, "table_name", ["session_key"]), endpoints
    )
    loaded_df = result.loaded_requests().withColumnRenamed("endpoint", "table_name")
    completed_df = semi_join(pending_df, loaded_df, ["session_key", "table_name"])
    store.append(
        SESSION_LEDGER, completed_df.withColumn("last_ingested", F.current_timestamp())
    )
    return _build_load_report(units_df, result)


def _build_load_report(units_df: DataFrame, result: LoadResult) -> DataFrame:
    inserted_dfs = (
        df.select("response_id", F.lit(True).alias("stored"))
        for df in result.inserted.values()
    )
    counts_df = (
        union_all(
            [
                result.rejected.select("response_id", F.lit(False).alias("stored")),
                *inserted_dfs,
            ]
        )
        .groupBy("response_id")
        .agg(
            F.count_if(~F.col("stored")).alias("rejected"),
            F.count_if("stored").alias("inserted"),
        )
    )
    responses_df = (
        result.batch.answers.withColumnsRenamed(
            {"endpoint": "table_name", "records": "fetched"}
        )
        .select("response_id", "session_key", "table_name", "outcome", "fetched")
        .join(counts_df, "response_id", "left")
    )
    was_requested = F.isnull("logged")
    return units_df.join(responses_df, ["session_key", "table_name"], "left").select(
        *LOAD_UNIT_KEY,
        F.when(was_requested, F.coalesce("outcome", F.lit("missing")))
        .otherwise("skipped")
        .alias("outcome"),
        *(
            F.coalesce(F.when(was_requested, F.col(name)), F.lit(0)).alias(name)
            for name in ("fetched", "rejected", "inserted")
        ),
    )


def backfill(
    api: Api, store: Store, endpoint: str, sessions: DataFrame | Iterable[int]
) -> LoadResult:
    """Refetch one endpoint for the given sessions and insert any rows missing from the store.

    ``sessions`` is an iterable of keys or a DataFrame with ``session_key``. The ledger is neither read nor written.
    """
    if not isinstance(sessions, DataFrame):
        sessions = store.spark.createDataFrame(
            [(key,) for key in sessions], "session_key bigint"
        )
    return load_requests(
        api,
        store,
        build_requests(sessions, F.lit(endpoint), ["session_key"]),
        [endpoint],
    )
