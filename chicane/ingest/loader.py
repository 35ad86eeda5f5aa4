"""Shared ingestion steps: fetch responses, log failed requests, insert new rows and quarantine invalid records.

Every step is safe to retry, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition, all_of
from chicane.functions.json_text import encode_object
from chicane.ingest.records import RECORD_ID, ResponseBatch
from chicane.operators.constraints import find_orphan_keys
from chicane.operators.keyed import Lookup, anti_join, union_all
from chicane.scratch import materialize
from chicane.session import run_concurrently
from chicane.sources.api import ENDPOINTS, PARAMETERS, REQUEST, Api, request_url
from chicane.sources.quarantine import quarantine, rejection_columns
from chicane.sources.store import Store
from chicane.tables import DRIVER_SESSION, DRIVERS, FAILED_REQUESTS


@dataclass(frozen=True)
class LoadResult:
    """The records fetched, inserted and rejected by a load.

    Attributes:
        batch: The API responses and their parsed records.
        inserted: The newly inserted records, keyed by endpoint.
        rejected: The quarantined records, each with its ``response_id``.
    """

    batch: ResponseBatch
    inserted: dict[str, DataFrame]
    rejected: DataFrame

    def new_rows(self, endpoint: str) -> DataFrame:
        """Return the endpoint's inserted records, projected to its table's columns."""
        return self.inserted[endpoint].select(*ENDPOINTS[endpoint].columns)

    def loaded_requests(self) -> DataFrame:
        """Return the requests that yielded records and can therefore be logged as complete."""
        return self.batch.answers.filter(F.col("outcome") == "loaded").select(*REQUEST)


def load_requests(
    api: Api, store: Store, requests: DataFrame, endpoints: Sequence[str]
) -> LoadResult:
    """Execute the requests and store the returned records."""
    return store_responses(
        store, requests, ResponseBatch.land(api.fetch(requests, endpoints), endpoints)
    )


def store_responses(
    store: Store, requests: DataFrame, batch: ResponseBatch
) -> LoadResult:
    """Store the records returned for the requests, rejecting those whose driver is not in the store."""
    unanswered = anti_join(
        requests.select(*REQUEST), batch.answers, REQUEST, PARAMETERS
    )
    outcomes = union_all(
        [batch.answers, unanswered.withColumn("outcome", F.lit("missing"))]
    )
    return _store_batch(store, batch, outcomes, check_drivers=True)


def load_endpoints(
    api: Api,
    store: Store,
    endpoints: Sequence[str],
    conditions: Sequence[Condition] = (),
) -> LoadResult:
    """Store the endpoints' accepted records that match the conditions, without checking for unknown drivers."""
    batch = ResponseBatch.land(api.fetch_all(endpoints, conditions), endpoints)
    return _store_batch(
        store, batch, batch.answers, check_drivers=False, conditions=conditions
    )


def _store_batch(
    store: Store,
    batch: ResponseBatch,
    outcomes: DataFrame,
    check_drivers: bool,
    conditions: Sequence[Condition] = (),
) -> LoadResult:
    to_insert = {
        name: batch.accepted(name).filter(all_of(conditions)) for name in batch.records
    }
    rejections = [
        _build_rejections(
            batch.outline().dropna(subset=["keyless_text"]),
            "no_key",
            F.col("keyless_text"),
        )
    ]
    inserted = {}
    endpoints_to_check = [
        name
        for name in to_insert
        if name != "drivers" and "driver_number" in ENDPOINTS[name].key
    ]
    if check_drivers and endpoints_to_check:
        if "drivers" in to_insert:
            inserted["drivers"] = _insert_new_rows(
                store, batch, "drivers", to_insert.pop("drivers")
            )
        unknown_drivers = _unknown_drivers(store, batch)
        for name in endpoints_to_check:
            table = ENDPOINTS[name]
            orphan_records = unknown_drivers.join_to(
                to_insert[name], "left_semi", spread_by=table.key
            )
            rejections.append(
                _build_rejections(
                    orphan_records, "unknown_driver", encode_object(table.columns)
                )
            )
            to_insert[name] = unknown_drivers.join_to(
                to_insert[name], "left_anti", spread_by=table.key
            )

    rejected = union_all(rejections)
    insert_tasks = [
        partial(_insert_new_rows, store, batch, name, rows)
        for name, rows in to_insert.items()
    ]
    audit_tasks = [
        partial(_quarantine, store, batch, rejected),
        partial(_log_failed_requests, store, outcomes),
    ]
    inserted.update(
        zip(to_insert, run_concurrently(store.spark, insert_tasks + audit_tasks))
    )
    return LoadResult(batch, inserted, rejected)


def _unknown_drivers(store: Store, batch: ResponseBatch) -> Lookup:
    """Return the batch's driver-sessions missing from the store, usually few enough to join without a shuffle."""
    orphan_keys = find_orphan_keys(batch.outline(), store.scan(DRIVERS), DRIVER_SESSION)
    return Lookup.counted(materialize(orphan_keys, "unknown-drivers"), DRIVER_SESSION)


def _insert_new_rows(
    store: Store, batch: ResponseBatch, endpoint: str, rows: DataFrame
) -> DataFrame:
    table = ENDPOINTS[endpoint]
    stats = batch.extents[endpoint]
    return store.append_traced(
        table, store.new_rows(table, rows, stats, among=batch.records[endpoint]), stats
    )


def _build_rejections(records: DataFrame, reason: str, text: Column) -> DataFrame:
    return records.select(
        *RECORD_ID, *DRIVER_SESSION, F.lit(reason).alias("reason"), text.alias("text")
    )


def _quarantine(store: Store, batch: ResponseBatch, rejected: DataFrame) -> None:
    """Quarantine rejected records, identified by request URL and record index, which are stable across retries."""
    requests = batch.answers.select(
        "response_id", "endpoint", request_url("endpoint", PARAMETERS).alias("url")
    )
    rows = rejected.join(requests, "response_id")
    origin = F.format_string("%s#%d", "url", "record_index")
    quarantine(
        store,
        rows.select(
            *rejection_columns(
                rows, F.col("endpoint"), F.col("reason"), origin, F.col("text")
            )
        ),
    )


def _log_failed_requests(store: Store, outcomes: DataFrame) -> None:
    failures = outcomes.filter(~F.col("outcome").isin("loaded", "empty"))
    store.append(
        FAILED_REQUESTS, failures.withColumn("failed_at", F.current_timestamp())
    )
