"""An incremental, LSM-style corpus index made of a logarithmic number of sparse suffix arrays.

Each batch gets its own suffix array, which is merge-scanned against the existing levels. Levels with the same
number of batches are then merged, like carries in a binary counter. After ``n`` batches there are at
most ``log2(n) + 1`` levels, and each suffix has been rewritten at most that many times.

A level is a Parquet table, bucketed and sorted by the prefix of each suffix, so neither the scan nor
the merge shuffles it. Suffixes with the same prefix share one row, so common passages do not cause bucket skew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm.suffixes import LOCATION_FIELDS, sample_suffixes
from chicane.llm.workspace import (
    COMPRESSION,
    LOW_FOOTPRINT_SETTINGS,
    Workspace,
    session_settings,
)
from chicane.operators.keyed import union_all
from chicane.sources.folders import Folder

# Lets Spark use the tables' existing sort order in a sort-merge join instead of re-sorting each bucket.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
# Matches need fewer files: they are a small fraction of the suffixes and have no prefix column.
_BUCKETS_PER_MATCH_FILE = 16
_LOCATION_COLUMN = f"place struct<{LOCATION_FIELDS}>"
_LEVEL_SCHEMA = f"prefix binary, {_LOCATION_COLUMN}"


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Aggregate to one row per prefix. Only unique suffixes keep their ``place``; the rest are reported as matches."""
    # Aggregating field by field allows hash aggregation. A whole struct would need a sort on each side of the shuffle.
    key = F.struct(
        *(F.min(f"place.key.{name}").alias(name) for name in ("id", "hash"))
    ).alias("key")
    position_cols = (
        F.min(f"place.{name}").alias(name) for name in ("start", "windows", "lead")
    )
    periods = F.sum("place.periods")
    location = F.struct(key, *position_cols, periods.alias("periods"))
    return suffixes.groupBy("prefix").agg(F.when(periods == 1, location).alias("place"))


def _join_on_prefix(newer: DataFrame, older: DataFrame, how: str) -> DataFrame:
    return (
        newer.hint("merge")
        .alias("newer")
        .join(older.alias("older"), F.expr("newer.prefix = older.prefix"), how)
    )


def merge_scan(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Return the ``place`` of each suffix that is unique within its own array and has a match in the other."""
    locations = F.array_compact(F.array("newer.place", "older.place"))
    return _join_on_prefix(newer, older, "inner").select(
        F.explode(locations).alias("place")
    )


def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two suffix arrays into one that covers the documents of both."""
    is_unmatched = F.isnull("newer.prefix") | F.isnull("older.prefix")
    return _join_on_prefix(newer, older, "full").select(
        F.coalesce("newer.prefix", "older.prefix").alias("prefix"),
        F.when(is_unmatched, F.coalesce("newer.place", "older.place")).alias("place"),
    )


class SuffixIndex:
    """A persistent suffix index that later sessions can reopen and extend. Concurrent writers are not supported.

    It finds matches of ``length`` bytes. ``buckets`` is the number of tasks that scan or merge a level.
    Both are part of the directory name, so opening it with other values creates a separate index. Levels that
    have been merged into a larger one stay on disk, but are not read again.
    """

    def __init__(self, spark: SparkSession, path: str, length: int, buckets: int):
        self.length = length
        self._spark = spark
        self._buckets = buckets
        self._path = f"{path}/length-{length}-buckets-{buckets}"
        # Matches are written last and act as the commit marker, so interrupted batches are ignored.
        success_markers = Folder(spark, self._path).find("batch-*/matches/_SUCCESS")
        self._batches = sorted(
            marker.removesuffix("/matches/_SUCCESS") for marker in success_markers
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest and largest first."""
        num_batches = len(self._batches)
        return [
            1 << bit
            for bit in reversed(range(num_batches.bit_length()))
            if num_batches >> bit & 1
        ]

    def levels(self) -> list[DataFrame]:
        """Return the suffix arrays in ``level_sizes`` order. Each is stored in the directory of its last batch."""
        sizes = self.level_sizes
        last_batch_ids = (sum(sizes[: i + 1]) - 1 for i in range(len(sizes)))
        return [
            self._read_level(f"{self._batches[batch_id]}/level-{size}")
            for batch_id, size in zip(last_batch_ids, sizes)
        ]

    def matches(self) -> DataFrame:
        """Return the locations of all suffixes that share a prefix with another. The result may contain duplicates."""
        paths = [f"{batch_dir}/matches" for batch_dir in self._batches]
        return (
            self._spark.read.schema(_LOCATION_COLUMN).parquet(*paths).select("place.*")
        )

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents, and record matches within the batch and against all earlier batches."""
        with Workspace(self._spark) as workspace:
            self.add_suffixes(workspace.table(sample_suffixes(documents, self.length)))

    def add_suffixes(self, suffixes: DataFrame) -> None:
        """Index a batch like ``add``, given the materialized output of ``sample_suffixes``."""
        batch_dir = (
            f"{self._path}/batch-{len(self._batches):09d}-{uuid.uuid4().hex[:8]}"
        )
        levels, sizes = self.levels(), self.level_sizes
        with session_settings(
            self._spark, LOW_FOOTPRINT_SETTINGS | SORTED_BUCKET_SCAN_CONF
        ):
            new_level = self._write_level(
                suffix_array(suffixes).repartition(self._buckets, "prefix"),
                f"{batch_dir}/level-1",
            )

            merged_level, size = new_level, 1
            while sizes and sizes[-1] == size:
                size += sizes.pop()
                merged_level = self._write_level(
                    merge(merged_level, levels[len(sizes)]), f"{batch_dir}/level-{size}"
                )

            # Read the level without bucketing so that it is shuffled too, which lets Spark split a skewed prefix.
            duplicate_prefixes = (
                self._spark.read.schema(_LEVEL_SCHEMA)
                .parquet(f"{batch_dir}/level-1")
                .filter("place IS NULL")
            )
            intra_batch_matches = suffixes.join(
                duplicate_prefixes, "prefix", "left_semi"
            ).select("place")
            matches = union_all(
                [
                    intra_batch_matches,
                    *(merge_scan(new_level, level) for level in levels),
                ]
            )
            num_files = self._buckets // _BUCKETS_PER_MATCH_FILE + 1
            matches.repartition(num_files).write.parquet(
                f"{batch_dir}/matches", compression=COMPRESSION
            )
        self._batches.append(batch_dir)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the files.
        """
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write_level(self, df: DataFrame, path: str) -> DataFrame:
        with self._table_name() as name:
            writer = df.write.bucketBy(self._buckets, "prefix").sortBy("prefix")
            writer.saveAsTable(name, "parquet", path=path, compression=COMPRESSION)
            return self._spark.table(name)

    def _read_level(self, path: str) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = (
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._buckets} BUCKETS"
        )
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
            )
            return self._spark.table(name)
