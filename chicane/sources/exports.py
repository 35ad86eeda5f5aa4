"""Parquet exports of the timing tables: one ``<table>.parquet`` per table, which may contain duplicates."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.values import parse_as
from chicane.operators.keyed import repartition_by_size, latest_per_key
from chicane.session import shuffle_width
from chicane.sources.folders import Folder
from chicane.tables import MEETINGS, SESSIONS, Table

# Columns exported as strings, regardless of their type in the store.
TEXT_COLUMNS = ("date_start", "date_end", "is_pit_out_lap")
# A deduplication task holds all its rows in memory, and this much Parquet is about half a million samples.
FILE_BYTES_PER_TASK = 4 * 2**20
_UNIQUE_KEY_TABLES = (MEETINGS, SESSIONS)


class Tables(Protocol):
    """A source of typed tables, such as a folder of exports, a store or a database.

    ``days`` is a pruning hint listing the UTC days needed from a time series. Rows from other days may be omitted.
    """

    spark: SparkSession

    def scan(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Return all rows, possibly with duplicates. Avoids a shuffle when duplicates are acceptable."""

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Return one row per key."""


def export_schema(table: Table) -> str:
    """Return the schema of the table's export as a DDL string."""
    return ", ".join(
        f"{name} {'string' if name in TEXT_COLUMNS else sql_type}"
        for name, sql_type in table.types.items()
    )


def may_have_duplicates(table: Table) -> bool:
    """Return whether the table's export may contain interchangeable rows with the same key."""
    return not table.newest and table not in _UNIQUE_KEY_TABLES


def with_store_types(df: DataFrame, table: Table) -> DataFrame:
    """Parse columns exported as strings into their store types. Unparseable values become null."""
    text_cols = [name for name in TEXT_COLUMNS if name in df.columns]
    return df.withColumns(
        {name: parse_as(name, table.types[name]) for name in text_cols}
    )


@dataclass(frozen=True)
class Exports:
    """A folder of exports, read with declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def size(self, table: Table) -> int:
        """Return the total size of the export's files in bytes."""
        paths = Folder(self.spark, self.folder).find(f"{table.name}.parquet")
        return sum(Folder(self.spark, path).size() for path in paths)

    def check_columns(self, table: Table) -> None:
        """Raise if the export is missing a declared column, which would otherwise be read as nulls."""
        table.check_columns(
            self.spark.read.parquet(self.path(table)).columns, self.path(table)
        )

    def raw(self, table: Table) -> DataFrame:
        """Read the rows exactly as exported, without parsing timestamp strings."""
        return self.spark.read.schema(export_schema(table)).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Stream the typed rows in no particular order, with one file per task in each micro-batch."""
        reader = self.spark.readStream.schema(export_schema(table))
        reader = reader.option("maxFilesPerTrigger", shuffle_width(self.spark))
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return with_store_types(
            reader.parquet(f"{self.folder}/{{{table.name}}}.parquet"), table
        )

    def scan(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        return with_store_types(self.raw(table), table)

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        df = self.scan(table)
        if table.newest:
            return latest_per_key(df, table.key, table.newest)
        if not may_have_duplicates(table):
            return df
        return repartition_by_size(
            df, table.key, self.size(table), FILE_BYTES_PER_TASK
        ).dropDuplicates(list(table.key))
