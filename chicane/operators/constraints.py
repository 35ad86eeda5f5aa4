"""Integrity checks for the database constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.operators.keyed import anti_join


def null_columns(required_cols: Sequence[str]) -> Column:
    """Return the comma-separated names of required columns that are null in a row, or an empty string."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in required_cols))


def count_key_violations(
    df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str], per: str
) -> DataFrame:
    """Count primary key and not-null violations, grouped by the key column ``per``.

    Rows sharing a key are compared by a 64-bit hash, so only the key and four numbers are shuffled.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    content_hash = F.xxhash64(
        F.lit(0), *value_cols, *(F.isnull(name) for name in value_cols)
    )
    key_stats = (
        df.select(
            *key_cols,
            content_hash.alias("content"),
            (null_columns(required_cols) != "").alias("incomplete"),
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
            F.count_if("incomplete").alias("incomplete"),
        )
    )
    return key_stats.groupBy(per).agg(
        F.sum("copies").alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
        F.sum("incomplete").alias("incomplete_rows"),
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct foreign keys missing from ``parent_df``. Keys containing a null are ignored."""
    return anti_join(
        child_df.select(*key_cols).dropna().distinct(),
        parent_df.select(*key_cols).distinct(),
        key_cols,
    )
