"""Crash recovery simulation: fail the incremental load between its data and ledger writes, then restart it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.ingest.incremental import load_new_sessions
from chicane.ingest.ledger import SESSION_ENDPOINTS, logged_units
from chicane.operators.keyed import union_all
from chicane.sources.api import ENDPOINTS, Api
from chicane.sources.layout import BatchStats
from chicane.sources.store import Store
from chicane.tables import SESSION_LEDGER, Table

LOADED_ENDPOINTS = ("meetings", "sessions", *SESSION_ENDPOINTS)


class SimulatedLedgerError(RuntimeError):
    """Raised to simulate a failed ledger write."""


class FailingLedgerStore(Store):
    """A store that writes data normally but fails on appends to the session ledger."""

    def append(
        self, table: Table, rows: DataFrame, stats: BatchStats | None = None
    ) -> None:
        if table == SESSION_LEDGER:
            raise SimulatedLedgerError("stopped between the data and its ledger entry")
        super().append(table, rows, stats)


def _row_counts(store: Store, count_column: str) -> DataFrame:
    return union_all(
        store.scan(ENDPOINTS[endpoint]).agg(
            F.lit(endpoint).alias("table_name"), F.count("*").alias(count_column)
        )
        for endpoint in LOADED_ENDPOINTS
    )


def simulate_load_restart(api: Api, store: Store) -> DataFrame:
    """Fail a load after its data is written, rerun it from persisted state only, and return row and ledger counts.

    Rows are counted without deduplication, so a key written twice would show up in the counts.
    """
    counts_before = _row_counts(store, "rows_before")
    with suppress(SimulatedLedgerError):
        load_new_sessions(api, FailingLedgerStore(store.spark, store.root))
    reopened_store = Store(store.spark, store.root)
    load_new_sessions(api, reopened_store)
    ledger_counts = (
        logged_units(reopened_store)
        .groupBy("table_name")
        .agg(F.count("*").alias("units_logged"))
    )
    return (
        counts_before.join(_row_counts(reopened_store, "rows_after"), "table_name")
        .join(ledger_counts, "table_name", "left")
        .fillna({"units_logged": 0})
    )
