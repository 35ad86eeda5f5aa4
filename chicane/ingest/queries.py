"""Ingestion jobs that run against a folder of exports.

Recorded responses in the folder replace the live API. Jobs write to a new working store in the
cluster's shared folder and never modify the exports.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane import tables
from chicane.functions.conditions import all_of
from chicane.ingest import ledger, profile
from chicane.ingest.bootstrap import bootstrap, fill_table
from chicane.ingest.incremental import (
    RECENT_MEETINGS,
    backfill,
    list_sessions,
    load_new_sessions,
)
from chicane.ingest.loader import LoadResult, load_endpoints
from chicane.ingest.records import accepted_records, scan_endpoint
from chicane.ingest.recovery import LOADED_ENDPOINTS, simulate_load_restart
from chicane.ingest.telemetry import (
    load_race_series,
    plan_repairs,
    plan_requests,
    repair_gaps,
)
from chicane.operators.keyed import union_all
from chicane.scratch import materialize, scratch_path
from chicane.session import run_concurrently
from chicane.sources.api import ENDPOINTS, RecordedApi, summarize_request_outcomes
from chicane.sources.exports import Exports
from chicane.sources.store import Store


def _open_api_and_store(spark: SparkSession, folder: str) -> tuple[RecordedApi, Store]:
    return RecordedApi.from_exports(spark, folder), Store.working(spark, folder)


def _read_with_new_flag(store: Store, load: LoadResult, endpoint: str) -> DataFrame:
    """Read the endpoint's table, with ``is_new`` flagging the rows inserted by the load."""
    table = ENDPOINTS[endpoint]
    inserted_keys = load.inserted[endpoint].select(
        *table.key, F.lit(True).alias("is_new")
    )
    rows = store.read(table).join(inserted_keys, list(table.key), "left")
    return rows.select(*table.columns, F.isnotnull("is_new").alias("is_new"))


def store_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed store, populate it from the exports, and return each table's row count."""
    return bootstrap(
        Store.working(spark),
        Exports(spark, folder),
        catalog_prefix=f"chicane_{uuid.uuid4().hex[:8]}",
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental load and report the outcome for each session and table."""
    return load_new_sessions(*_open_api_and_store(spark, folder))


def incremental_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the incremental load before its ledger write, restart it, and count rows and ledger entries."""
    store = Store.working(spark)
    exports = Exports(spark, folder)
    seed_tables = [
        ENDPOINTS[name]
        for name in LOADED_ENDPOINTS
        if ENDPOINTS[name] in tables.EXPORTED_TABLES
    ]
    run_concurrently(
        spark,
        (
            partial(fill_table, store, exports, table)
            for table in [*seed_tables, tables.SESSION_LEDGER]
        ),
    )
    return simulate_load_restart(RecordedApi.from_exports(spark, folder), store)


def race_intervals_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load intervals for race drivers with none stored, and return the new rows."""
    return load_race_series(
        *_open_api_and_store(spark, folder), "intervals", chunk=None
    ).new_rows("intervals")


def car_data_chunked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load telemetry in ten-minute chunks for race drivers with none stored, and return the new rows."""
    return load_race_series(*_open_api_and_store(spark, folder), "car_data").new_rows(
        "car_data"
    )


def location_chunked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every race driver's track coordinates in ten-minute chunks, and return the table."""
    api, store = _open_api_and_store(spark, folder)
    load_race_series(api, store, "location")
    return store.read(tables.LOCATION)


def pit_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Refetch the pit stops of every session and return the backfilled table."""
    api, store = _open_api_and_store(spark, folder)
    return _read_with_new_flag(
        store, backfill(api, store, "pit", store.read(tables.SESSIONS)), "pit"
    )


def fetch_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the retry policy to every request and store the final responses, including failures."""
    api, store = _open_api_and_store(spark, folder)
    store.insert_new(tables.ANSWERS, api.answers())
    return store.read(tables.ANSWERS).drop("fetched_at", "body")


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store every endpoint's accepted records, quarantine those missing a key, and return each record's verdict."""
    api = RecordedApi.from_exports(spark, folder)
    return load_endpoints(api, Store.working(spark), list(ENDPOINTS)).batch.verdicts()


def merge_fetched_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Insert fetched laps that are not yet stored, and return the table without its mini-sector arrays."""
    api, store = _open_api_and_store(spark, folder)
    laps = _read_with_new_flag(store, load_endpoints(api, store, ["laps"]), "laps")
    return laps.drop("segments_sector_1", "segments_sector_2", "segments_sector_3")


def sessions_read_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions of all stored and recent meetings, each with its ``origin``: the store or the API."""
    api, store = _open_api_and_store(spark, folder)
    recent_meetings = accepted_records(
        scan_endpoint(api, "meetings"), "meetings"
    ).filter(all_of(RECENT_MEETINGS))
    meetings = materialize(
        union_all([store.read(tables.MEETINGS), recent_meetings]).select("meeting_key"),
        "meetings",
    )
    listing = list_sessions(api, store, meetings)
    sessions_by_origin = {
        "store": listing.stored,
        "api": listing.fetched.new_rows("sessions"),
    }
    columns = [
        "session_key",
        "meeting_key",
        "session_name",
        "session_type",
        "circuit_key",
        "date_start",
        "date_end",
    ]
    return union_all(
        rows.select(*columns, F.lit(origin).alias("origin"))
        for origin, rows in sessions_by_origin.items()
    )


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every unit with a loaded response into the ledger, and return it with the action taken per unit."""
    api, store = _open_api_and_store(spark, folder)
    entries = ledger.finished_units(
        api.fetch_all(ledger.SESSION_ENDPOINTS), store.read(tables.SESSIONS)
    )
    return ledger.upsert_units(store, materialize(entries, "entries"))


def pending_session_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending requests for the stored sessions, as a dry run of the incremental load."""
    return ledger.pending_requests(Exports(spark, folder))


def telemetry_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending ten-minute telemetry and location requests for every race driver."""
    store = Store.working(spark, folder)
    return union_all(
        plan_requests(store, endpoint) for endpoint in ("car_data", "location")
    )


def telemetry_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests for the missing ten-minute chunks of race drivers with partially loaded telemetry."""
    return plan_repairs(Store.working(spark, folder), "car_data")


def telemetry_repair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refetch the chunks that overlap gaps in a race driver's stored telemetry, and return the new rows."""
    api = RecordedApi.from_exports(spark, folder, tables.REPAIR_RESPONSES)
    return repair_gaps(api, Store.working(spark, folder), "car_data").new_rows(
        "car_data"
    )


def api_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize request outcomes, retries and wait time per endpoint."""
    return summarize_request_outcomes(RecordedApi.from_exports(spark, folder).answers())


def load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each session and exported table has a ledger entry, stored rows, both or neither."""
    return ledger.ledger_coverage(
        Exports(spark, folder), ["drivers", "laps", "pit", "position", "stints"]
    )


def filtered_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Query the API directly for the black-and-white warning flags shown from January to August 2023."""
    conditions = profile.DISCOVERY_CONDITIONS["race_control"]
    return scan_endpoint(
        RecordedApi.from_exports(spark, folder), "race_control", conditions
    ).drop("sector")


def endpoint_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type and per-type vote counts for every field of every endpoint."""
    return profile.infer_types(RecordedApi.from_exports(spark, folder).answers())


def conditional_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each field's type from the records matching its endpoint's discovery conditions."""
    responses = RecordedApi.from_exports(spark, folder).answers()
    return profile.profile_matching(
        responses, profile.DISCOVERY_CONDITIONS, scratch_path(spark, "ddl")
    )


def endpoint_schema_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a CREATE TABLE statement for every endpoint."""
    responses = RecordedApi.from_exports(spark, folder).answers()
    return profile.write_create_statements(responses, scratch_path(spark, "ddl"))


def sampled_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields are typed correctly, mistyped or missed when sampling an endpoint's first 50 records."""
    return profile.sample_drift(RecordedApi.from_exports(spark, folder).answers())


def field_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count for every field of every endpoint."""
    return profile.distinct_counts(RecordedApi.from_exports(spark, folder).answers())
