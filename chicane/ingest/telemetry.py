"""Ingestion of the high-volume tables, which the API serves per race and driver, often in time chunks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.racing import is_main_race
from chicane.functions.times import shift_time, time_bucket, time_grid
from chicane.ingest.loader import LoadResult, load_requests
from chicane.operators.keyed import anti_join, semi_join, union_all
from chicane.operators.temporal import find_gaps, interval_join
from chicane.scratch import materialize
from chicane.sources.api import (
    CHUNK_DURATION,
    ENDPOINTS,
    Api,
    request_url,
    build_requests,
)
from chicane.sources.store import Store
from chicane.tables import CAR_KEY, CHUNK_LEDGER, DRIVER_SESSION, DRIVERS, SESSIONS

GAP_THRESHOLD = timedelta(seconds=30)
_CHUNK_PARAMETERS = (*DRIVER_SESSION, "date_from", "date_to")


def _race_drivers(store: Store) -> DataFrame:
    races = (
        store.read(SESSIONS)
        .filter(is_main_race())
        .select("session_key", "meeting_key", "date_start", "date_end")
    )
    return store.read(DRIVERS).select(*DRIVER_SESSION).join(races, "session_key")


def _build_chunks(
    race_drivers: DataFrame, endpoint: str, chunk: timedelta | None
) -> DataFrame:
    start = (
        F.explode(time_grid("date_start", "date_end", chunk))
        if chunk
        else F.lit(None).cast("timestamp")
    )
    return (
        race_drivers.select(
            F.lit(endpoint).alias("endpoint"), *CAR_KEY, start.alias("date_from")
        )
        .withColumn("date_to", shift_time("date_from", chunk or timedelta()))
        .withColumn("url", request_url("endpoint", _CHUNK_PARAMETERS))
    )


def plan_requests(
    store: Store, endpoint: str, chunk: timedelta | None = CHUNK_DURATION
) -> DataFrame:
    """Plan requests for the race drivers with no rows in the endpoint's table.

    Chunks cover the session from start to end, inclusive. If ``chunk`` is None, each driver gets a
    single request with no time bounds.
    """
    loaded_keys = store.scan(ENDPOINTS[endpoint]).select(*CAR_KEY).distinct()
    return _build_chunks(
        anti_join(_race_drivers(store), loaded_keys, CAR_KEY), endpoint, chunk
    )


def plan_repairs(
    store: Store, endpoint: str, chunk: timedelta = CHUNK_DURATION
) -> DataFrame:
    """Plan requests for chunks with no rows and no ledger entry, for the race drivers that ``plan_requests`` skips.

    With fixed time buckets of the same length, a chunk spans the end of one bucket and the start of the next.
    A non-empty chunk must therefore contain a bucket's first or last row, so only those rows are joined.
    """
    buckets = store.scan(ENDPOINTS[endpoint]).groupBy(
        *CAR_KEY, time_bucket("date", chunk)
    )
    bucket_bounds = buckets.agg(F.array(F.min("date"), F.max("date")).alias("dates"))
    bucket_bounds = materialize(
        bucket_bounds.select(*CAR_KEY, F.explode("dates").alias("date")), "edges"
    )
    chunks = _build_chunks(
        semi_join(_race_drivers(store), bucket_bounds, CAR_KEY), endpoint, chunk
    )
    non_empty_chunks = interval_join(
        bucket_bounds, chunks, CAR_KEY, "date", "date_from", "date_to", chunk
    )
    logged_chunks = store.scan(CHUNK_LEDGER).filter(F.col("table_name") == endpoint)
    return anti_join(
        chunks, union_all([non_empty_chunks, logged_chunks]), [*CAR_KEY, "date_from"]
    )


def plan_gap_repairs(
    store: Store,
    endpoint: str,
    chunk: timedelta = CHUNK_DURATION,
    gap_threshold: timedelta = GAP_THRESHOLD,
) -> DataFrame:
    """Plan requests for the chunks that overlap a gap in the time series of a race driver with stored rows.

    A gap is an interval longer than ``gap_threshold`` between consecutive timestamps, including the session's start and end.
    """
    series = store.scan(ENDPOINTS[endpoint])
    loaded_drivers = materialize(
        semi_join(_race_drivers(store), series.select(*CAR_KEY).distinct(), CAR_KEY),
        "units",
    )
    session_bounds = loaded_drivers.select(
        *DRIVER_SESSION, F.explode(F.array("date_start", "date_end")).alias("date")
    ).dropna()
    gaps = find_gaps(
        series.select(*session_bounds.columns).union(session_bounds),
        DRIVER_SESSION,
        "date",
        gap_threshold,
    ).alias("hole")
    key_conditions = [
        F.col(f"chunk.{name}") == F.col(f"hole.{name}") for name in DRIVER_SESSION
    ]
    overlaps_gap = F.expr("date_from < gap_end AND gap_start < date_to")
    return (
        _build_chunks(loaded_drivers, endpoint, chunk)
        .alias("chunk")
        .join(gaps, [*key_conditions, overlaps_gap], "left_semi")
    )


def repair_gaps(
    api: Api,
    store: Store,
    endpoint: str,
    chunk: timedelta = CHUNK_DURATION,
    gap_threshold: timedelta = GAP_THRESHOLD,
) -> LoadResult:
    """Refetch the chunks from ``plan_gap_repairs``, even if already in the ledger, and store their new rows."""
    return _execute_plan(
        api, store, endpoint, plan_gap_repairs(store, endpoint, chunk, gap_threshold)
    )


def load_race_series(
    api: Api,
    store: Store,
    endpoint: str,
    chunk: timedelta | None = CHUNK_DURATION,
    repair: bool = False,
) -> LoadResult:
    """Execute the planned requests, store their records, then add a ledger entry per loaded driver and chunk.

    With ``repair``, fetch the chunks left missing by failed requests instead of the drivers with no data.
    """
    if repair and not chunk:
        raise ValueError("a repair needs a chunk length")
    plan = (
        plan_repairs(store, endpoint, chunk)
        if repair
        else plan_requests(store, endpoint, chunk)
    )
    return _execute_plan(api, store, endpoint, plan)


def _execute_plan(api: Api, store: Store, endpoint: str, plan: DataFrame) -> LoadResult:
    plan = materialize(plan.drop("url"), "plan")
    result = load_requests(
        api, store, build_requests(plan, "endpoint", _CHUNK_PARAMETERS), [endpoint]
    )
    loaded_chunks = semi_join(
        plan,
        result.loaded_requests(),
        [*DRIVER_SESSION, "date_from"],
        nullable=["date_from"],
    )
    entries = loaded_chunks.withColumnRenamed("endpoint", "table_name").withColumn(
        "last_ingested", F.current_timestamp()
    )
    store.append(CHUNK_LEDGER, entries)
    return result
