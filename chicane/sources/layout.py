"""File partitioning and sort order, which let lookups by time or key skip most of the data."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.times import utc_day
from chicane.session import cached
from chicane.sources.folders import Folder
from chicane.sources.revisions import REVISION_COLUMN, Revisions, revision_of
from chicane.tables import Table

DAY_COLUMN = "event_day"
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class BatchStats:
    """The row count, day partitions and key range of a batch.

    Attributes:
        rows: The number of rows in the batch.
        days: The UTC days in the batch, if the table is partitioned by day.
        bounds: A range predicate satisfied by every stored row whose key is in the batch.
    """

    rows: int
    days: frozenset[str]
    bounds: Column

    @classmethod
    def of(cls, batch: DataFrame, table: Table) -> BatchStats:
        return cls.from_measures(batch.agg(cls.measures(table)).collect()[0][0], table)

    @staticmethod
    def measures(table: Table, predicate: Column | bool = True) -> Column:
        """Build the stats aggregate over rows matching ``predicate``, which lets several tables share one pass."""
        leading_key = F.when(F.lit(predicate), F.col(table.key[0]))
        aggregates = [
            F.count_if(F.lit(predicate)),
            F.min(leading_key),
            F.max(leading_key),
        ]
        if table.by_day:
            event_time = F.when(F.lit(predicate), F.col(table.time))
            days = F.collect_set(utc_day(event_time)).cast("array<string>")
            aggregates += [
                F.min(F.unix_micros(event_time)),
                F.max(F.unix_micros(event_time)),
                days,
            ]
        return F.struct(*aggregates)

    @classmethod
    def from_measures(cls, aggregates: Sequence, table: Table) -> BatchStats:
        row_count, min_key, max_key, *time_stats = aggregates
        bounds = F.col(table.key[0]).between(F.lit(min_key), F.lit(max_key))
        if not (row_count and time_stats):
            return cls(row_count, frozenset(), bounds)
        min_time, max_time = (
            F.timestamp_micros(F.lit(micros)) for micros in time_stats[:2]
        )
        return cls(
            row_count,
            frozenset(time_stats[2]),
            bounds & F.col(table.time).between(min_time, max_time),
        )

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of write tasks needed to cap the rows per task and use the available cores."""
        target_tasks = max(len(self.days), self.rows // MIN_ROWS_PER_TASK, 1)
        return max(
            ceil(self.rows / MAX_ROWS_PER_TASK),
            min(target_tasks, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def measured(
    df: DataFrame, table: Table, stats: BatchStats | None = None
) -> Iterator[tuple[DataFrame, BatchStats]]:
    """Yield the batch and its stats. Unless ``stats`` is given, the batch is cached to avoid computing it twice."""
    if stats:
        yield df, stats
        return
    with cached(df.select(*table.columns)) as batch:
        yield batch, BatchStats.of(batch, table)


def _deduplicate_by_range(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    # Pack the key into a struct, or Spark would drop constant columns from the grouping and shuffle again.
    value_cols = [name for name in df.columns if name not in key_cols]
    partitioned_df = df.select(
        F.struct(*key_cols).alias("_key"), *value_cols
    ).repartitionByRange(num_partitions, "_key")
    return (
        partitioned_df.dropDuplicates(["_key"])
        .select("_key.*", *value_cols)
        .select(*df.columns)
    )


def write_revision(
    df: DataFrame,
    table: Table,
    path: str,
    revision: int,
    stats: BatchStats | None,
    distinct: bool = False,
) -> None:
    """Write ``df`` to ``[event_day=<day>/]revision=<n>`` under ``path``, sorted by key if ``stats`` is given.

    Range partitioning on the full key splits a very large day or session across many tasks. Setting
    ``distinct`` requires ``stats`` and deduplicates by key without an extra shuffle.
    """
    sort_cols = [DAY_COLUMN, *table.key] if table.by_day else table.key
    if table.by_day:
        df = df.withColumn(DAY_COLUMN, utc_day(table.time))
    if distinct:
        df = _deduplicate_by_range(df, sort_cols, stats.tasks(df.sparkSession))
    elif stats:
        df = df.repartitionByRange(stats.tasks(df.sparkSession), *sort_cols)
    if not table.by_day:
        (df.sortWithinPartitions(*sort_cols) if stats else df).write.parquet(
            f"{path}/{REVISION_COLUMN}={revision}"
        )
        return
    writer = (
        df.withColumn(REVISION_COLUMN, F.lit(revision))
        .sortWithinPartitions(DAY_COLUMN, REVISION_COLUMN, *table.key)
        .write
    )
    # A write stages its files under its attempt id. With the default id, orphaned files from a killed write
    # would be committed along with this one's.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.parquet(path, "append", partitionBy=[DAY_COLUMN, REVISION_COLUMN])


def list_active_revision_folders(
    spark: SparkSession, table: Table, path: str
) -> list[str]:
    """Return the folders of the table's active revisions, oldest first."""
    active_revisions = set(Revisions(spark, path).live())
    folders = Folder(spark, path).find(
        f"{DAY_COLUMN}=*/{REVISION_COLUMN}=*"
        if table.by_day
        else f"{REVISION_COLUMN}=*"
    )
    return sorted(
        (folder for folder in folders if revision_of(folder) in active_revisions),
        key=revision_of,
    )


@dataclass(frozen=True)
class DailyTable:
    """A time series stored in ``<path>/event_day=<day>/revision=<n>`` and overwritten by day partition.

    Reads use each day's latest committed revision. Older ones stay on disk, so a rewrite never breaks a reader.
    """

    spark: SparkSession
    table: Table
    path: str

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite each day partition present in ``df`` with its deduplicated rows. Other days are unchanged."""
        if not self.table.by_day:
            raise ValueError(f"{self.table.name} is not a time series")
        df, stats = df.select(*self.table.columns), BatchStats.of(df, self.table)
        with Revisions(self.spark, self.path).writing() as revision:
            write_revision(df, self.table, self.path, revision, stats, distinct=True)

    def read(self) -> DataFrame:
        """Read the current rows, including the ``event_day`` column for partition pruning."""
        latest_by_day = {
            folder.rpartition("/")[0]: folder
            for folder in list_active_revision_folders(
                self.spark, self.table, self.path
            )
        }
        reader = self.spark.read.schema(f"{self.table.ddl}, {DAY_COLUMN} date").option(
            "basePath", self.path
        )
        return reader.parquet(*latest_by_day.values()).drop(REVISION_COLUMN)
