"""A store of keyed Parquet tables that lets every job be rerun safely.

Writes are atomic and only ever add files. Each table supports one writer at a time and any
number of readers.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chicane.operators.keyed import (
    BROADCAST_ROWS,
    anti_join,
    latest_per_key,
    semi_join,
    union_all,
)
from chicane.scratch import scratch_path
from chicane.session import cached
from chicane.sources.exports import Exports
from chicane.sources.folders import Folder
from chicane.sources.layout import DAY_COLUMN, BatchStats, measured, write_revision
from chicane.sources.revisions import REVISION_COLUMN, Revisions
from chicane.tables import EXPORTED_TABLES, PROGRESS, SESSION_LEDGER, Table

# An upsert table is compacted into one snapshot when a read would have to rank more revisions than this.
MAX_REVISIONS = 16


class Store:
    """Reads and writes the tables under ``root``, laid out as ``v<edition>/<namespace>/<table>``.

    With ``exports``, the store is seeded with the exported rows. They are read in place and
    never copied or modified; only rows added later are written under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, exports: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._exports = Exports(spark, exports) if exports else None
        edition_matches = (
            re.fullmatch(r"v(\d+)", name) for name in Folder(spark, root).names()
        )
        self._edition = max(
            (int(match[1]) for match in edition_matches if match), default=1
        )

    @classmethod
    def working(cls, spark: SparkSession, exports: str | None = None) -> Store:
        """Create a store in the cluster's shared scratch folder."""
        return cls(spark, scratch_path(spark, "store"), exports)

    def without_exports(self) -> Store:
        """Return a view of this store with only the rows written under its root."""
        return Store(self.spark, self.root)

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/v{self._edition}/{namespace}"

    def path(self, table: Table) -> str:
        return f"{self.namespace_path(table.namespace)}/{table.name}"

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        Folder(self.spark, self.path(table)).create()

    def drop_tables(self) -> None:
        """Drop all tables by starting an empty edition. As with external tables, their files stay on disk."""
        self._edition += 1
        self._exports = None
        Folder(self.spark, f"{self.root}/v{self._edition}").create()

    def scan(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Return all rows, including duplicates and superseded versions. ``days`` limits the partitions read."""
        written_df = self._written(table, self.revisions(table), days).select(
            *table.columns
        )
        return (
            self._exports.scan(table).unionByName(written_df)
            if self._exported(table)
            else written_df
        )

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Return one row per key as of this call. Later writes are not visible in the result."""
        if table.newest:
            return latest_per_key(self.scan(table), table.key, table.newest)
        revisions = self.revisions(table)
        written_df = self._written(table, revisions, days)
        if table.replaced_by and len(revisions) > 1:
            revision_rank = F.rank().over(
                Window.partitionBy(*table.replaced_by).orderBy(F.desc(REVISION_COLUMN))
            )
            written_df = written_df.withColumn("_age", revision_rank).filter("_age = 1")
        if table.removal_mark:
            written_df = written_df.filter(F.isnotnull(table.removal_mark))
        written_df = written_df.select(*table.columns)
        return (
            self._exports.read(table).unionByName(written_df)
            if self._exported(table)
            else written_df
        )

    def lookup(
        self, table: Table, lookup_df: DataFrame, stats: BatchStats | None = None
    ) -> DataFrame:
        """Return the stored rows whose key appears in ``lookup_df``.

        Only the day partitions and key range of ``lookup_df`` are read. If it is small, its keys are
        broadcast to avoid shuffling the table.
        """
        stats = stats or BatchStats.of(lookup_df, table)
        keys = lookup_df.select(*table.key)
        keys = F.broadcast(keys) if stats.rows <= BROADCAST_ROWS else keys
        return semi_join(
            self.read(table, stats.days).filter(stats.bounds),
            keys,
            table.key,
            table.nullable_key,
        )

    def new_rows(
        self,
        table: Table,
        rows: DataFrame,
        stats: BatchStats | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not yet stored.

        ``among`` is an optional, cheaper DataFrame within the bounds of ``stats`` that has every key in ``rows``.
        """
        if self.is_empty(table):
            return rows
        stats = stats or BatchStats.of(rows, table)
        # Duplicates do not affect the anti join, so rank revisions only if a later one may have deleted a key.
        existing_df = (self.read if table.removal_mark else self.scan)(
            table, stats.days
        ).filter(stats.bounds)
        if stats.rows <= BROADCAST_ROWS:
            existing_df = semi_join(
                existing_df,
                F.broadcast((among or rows).select(*table.key)),
                table.key,
                table.nullable_key,
            )
        return anti_join(rows, existing_df, table.key, table.nullable_key)

    def is_empty(self, table: Table) -> bool:
        return not (self._exported(table) or self.revisions(table))

    def append(
        self, table: Table, rows: DataFrame, stats: BatchStats | None = None
    ) -> None:
        """Append rows without checking for existing keys, creating the table if needed.

        In an upsert table, they supersede the matching stored rows. Passing ``stats`` that cover the rows
        avoids caching them and computing their statistics.
        """
        self._write(table, rows.select(*table.columns), stats)
        if table.replaced_by and len(self.revisions(table)) > MAX_REVISIONS:
            self._write(
                table,
                self.read(table),
                BatchStats.of(self.scan(table), table),
                snapshot=True,
            )

    def append_distinct(self, table: Table, rows: DataFrame, stats: BatchStats) -> None:
        """Append one arbitrary row per key without checking for existing keys, using a single shuffle."""
        self._write(table, rows.select(*table.columns), stats, distinct=True)

    def append_traced(
        self, table: Table, rows: DataFrame, stats: BatchStats
    ) -> DataFrame:
        """Append rows with extra lineage columns, and read them back with those columns included.

        Readers of the table do not see the lineage columns.
        """
        return self._written(
            table, self._write(table, rows, stats), stats.days, rows.schema.toDDL()
        )

    def insert_new(
        self, table: Table, rows: DataFrame, stats: BatchStats | None = None
    ) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. Keys in ``rows`` must be unique."""
        if self.is_empty(table):
            self.append(table, rows, stats)
            return
        with measured(rows, table, stats) as (batch_df, stats):
            if stats.rows:
                self.append(table, self.new_rows(table, batch_df, stats), stats)

    def upsert(
        self, table: Table, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert rows, replacing the stored rows with the same ``table.replaced_by`` values.

        Stored rows that match ``instead_of`` are deleted in the same write, even if nothing replaces them.
        """
        if not table.replaced_by:
            raise ValueError(f"{table.name} does not take upserts")
        if instead_of is None:
            self.append(table, rows)
            return
        if not table.removal_mark:
            raise ValueError(f"{table.name} does not take removals")
        with cached(rows.select(*table.columns)) as batch_df:
            tombstones = anti_join(
                instead_of.select(*table.replaced_by).distinct(),
                batch_df,
                table.replaced_by,
            )
            self.append(table, union_all([batch_df, tombstones]))

    def revisions(self, table: Table) -> list[int]:
        """Return the table's active revision numbers, oldest first."""
        return Revisions(self.spark, self.path(table)).live()

    def written_after(self, table: Table, revision: int) -> DataFrame:
        """Return the rows written after ``revision``."""
        later_revisions = [rev for rev in self.revisions(table) if rev > revision]
        return self._written(table, later_revisions).select(*table.columns)

    def progress(self, job: str) -> dict[str, int]:
        """Return the last revision that the job recorded as processed, by table name."""
        if self.is_empty(PROGRESS):
            return {}
        return dict(
            self.read(PROGRESS)
            .filter(F.col("job") == job)
            .select("table_name", "last_revision")
            .collect()
        )

    def note_progress(self, job: str, revisions: Mapping[str, int]) -> None:
        entries = (
            F.struct(F.lit(job), F.lit(name), F.lit(revision))
            for name, revision in revisions.items()
        )
        self.append(
            PROGRESS,
            self.spark.range(0, 1, 1, 1)
            .select(F.inline(F.array(*entries)))
            .toDF(*PROGRESS.columns),
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        stats: BatchStats | None,
        snapshot: bool = False,
        distinct: bool = False,
    ) -> list[int]:
        """Write a new revision and return ``[revision]``, or ``[]`` if the batch is known to be empty."""
        self.create(table)
        with (
            measured(rows, table, stats)
            if table.clustered
            else nullcontext((rows, None))
        ) as (batch_df, stats):
            if stats and not stats.rows:
                return []
            with Revisions(self.spark, self.path(table)).writing(snapshot) as revision:
                write_revision(
                    batch_df, table, self.path(table), revision, stats, distinct
                )
        return [revision]

    def _exported(self, table: Table) -> bool:
        return self._exports is not None and table in (*EXPORTED_TABLES, SESSION_LEDGER)

    def _written(
        self,
        table: Table,
        revisions: Sequence[int],
        days: Collection[str] | None = None,
        ddl: str | None = None,
    ) -> DataFrame:
        folder = self.path(table)
        paths = [f"{folder}/{REVISION_COLUMN}={revision}" for revision in revisions]
        if table.by_day and revisions:
            names = Folder(self.spark, folder).names()
            paths = [
                f"{folder}/{name}"
                for name in names
                if days is None or name.removeprefix(f"{DAY_COLUMN}=") in days
            ]
        schema = f"{ddl or table.ddl}, {REVISION_COLUMN} int"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        # Spark treats two reads of the same folder as identical and would reuse the earlier read's shuffle or
        # cache. A unique option value prevents that.
        options = {"basePath": folder, "readId": secrets.token_hex(8)}
        uncommitted = sorted(set(range(revisions[0], revisions[-1])) - set(revisions))
        revision_filter = F.col(REVISION_COLUMN).between(
            revisions[0], revisions[-1]
        ) & ~F.col(REVISION_COLUMN).isin(uncommitted)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .filter(revision_filter)
        )
