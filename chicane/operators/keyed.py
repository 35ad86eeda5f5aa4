"""Union, repartitioning, deduplication and join helpers for keyed data."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName

# Maximum row count for broadcasting a table with a few narrow columns.
BROADCAST_ROWS = 500_000
SALT_BUCKETS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_size(
    df: DataFrame, key_cols: Sequence[str], total_size: int, target_size: int
) -> DataFrame:
    """Repartition by key into partitions of at most about ``target_size``, unless ``total_size`` fits in one.

    Spark sizes partitions by compressed bytes, which can represent far more rows than a task can hash or sort
    in memory. After repartitioning, grouping by the key or a superset of it needs no further shuffle.
    """
    if total_size <= target_size:
        return df
    return df.repartition(
        max(
            ceil(total_size / target_size),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *key_cols,
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, ordered by ``order_by``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_num).filter(F.col("_place") <= limit).drop("_place")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``. Null versions count as oldest."""
    return first_per_key(df, key_cols, [F.desc_nulls_last(version_col)])


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    nullable: Collection[str],
    how: str,
) -> DataFrame:
    right_df = right_df.select(*join_keys).toDF(
        *(f"_other_{name}" for name in join_keys)
    )
    conditions = (
        f"`{name}` {'<=>' if name in nullable else '='} `_other_{name}`"
        for name in join_keys
    )
    return left_df.join(right_df, F.expr(" AND ".join(conditions)), how)


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Return the rows with a match in ``right_df``. Only ``nullable`` columns use null-safe equality."""
    return _join_on_keys(left_df, right_df, join_keys, nullable, "left_semi")


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Return the rows with no match in ``right_df``. Only ``nullable`` columns use null-safe equality."""
    return _join_on_keys(left_df, right_df, join_keys, nullable, "left_anti")


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with one row per key, for joining to data that may be skewed.

    It is broadcast if its row count is small enough. Otherwise the join is salted: each key's rows are
    split into ``SALT_BUCKETS`` buckets, and the lookup row is replicated for every bucket.
    """

    rows: DataFrame
    key: Sequence[str]
    size: int

    @classmethod
    def counted(cls, df: DataFrame, key_cols: Sequence[str]) -> Lookup:
        return cls(df, key_cols, df.count())

    def join_to(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join with ``df`` on the left. The ``spread_by`` columns determine the salt and should vary within a key."""
        if self.size <= BROADCAST_ROWS:
            return df.join(F.broadcast(self.rows), list(self.key), how)
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS))
        )
        return salted_df.join(replicated_df, [*self.key, "_salt"], how).drop("_salt")
