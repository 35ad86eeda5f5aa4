"""Exact row numbering and quantiles without sorting an entire table or key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.times import time_bucket
from chicane.operators.temporal import SLICE_WIDTH

Rank = Callable[[Column], Column]


def write_in_order(
    df: DataFrame, order_by: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Write ``df`` as sorted files whose names preserve the order, and read it back with 1-based row numbers.

    A row's number is its position in its file plus the row counts of all preceding files. Only those counts,
    one per shuffle partition, are collected to the driver.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("file_number", F.spark_partition_id())
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)
    written_df = df.sparkSession.read.schema(sorted_df.schema).parquet(path)
    row_counts = dict(written_df.groupBy("file_number").count().collect())
    offsets = accumulate(
        (
            row_counts.get(file_number, 0)
            for file_number in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    file_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[file_number]"
    )
    return written_df.select(
        (file_offset + F.col("_metadata.row_index")).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: str,
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` per key, and ``total``, the key's overall sum.

    ``bucket`` must be non-decreasing in ``order_by``. Rows are sorted only within their bucket, then offset
    by the subtotals of the key's preceding buckets. Key and order columns must not be null.
    """
    df = df.withColumns({"_band": bucket, "_weight": weight})
    key_window = Window.partitionBy(*key_cols).orderBy("_band")
    subtotals = (
        df.groupBy(*key_cols, "_band")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            *key_cols,
            "_band",
            (F.sum("_subtotal").over(key_window) - F.col("_subtotal")).alias("_before"),
            F.sum("_subtotal").over(Window.partitionBy(*key_cols)).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(*key_cols, "_band").orderBy(order_by)
    bucket_cumsum = F.sum("_weight").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(subtotals, [*key_cols, "_band"])
        .withColumn("running", F.col("_before") + bucket_cumsum)
        .drop("_band", "_weight", "_before")
    )


def number_by_time(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    output_col: str,
    bucket_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by time."""
    numbered_df = with_running_total(
        df, key_cols, time_col, time_bucket(time_col, bucket_width), F.lit(1)
    )
    return numbered_df.withColumnRenamed("running", output_col).drop("total")


def percentile_rank(percent: int) -> Rank:
    """Return a function mapping a count ``n`` to the percentile's nearest rank, ``ceil(n * percent / 100)``."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def upper_middle_rank(n: Column) -> Column:
    """Return the 1-based rank of the median of ``n`` values, using the upper median when ``n`` is even."""
    return F.call_function("div", n, F.lit(2)) + 1


def compute_order_statistics(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    bucket_width: float,
) -> DataFrame:
    """Compute the exact values at the given ranks per key, plus ``count``, the number of non-null values.

    Each rank function maps the count to a 1-based position. Equal values are pre-aggregated before the shuffle,
    and distinct values are sorted in buckets of ``bucket_width``, which affects partitioning but not the result.
    """
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*key_cols, value_col)
        .agg(F.count("*").alias("_times"))
    )
    ranked_df = with_running_total(
        histogram,
        key_cols,
        value_col,
        F.floor(F.col(value_col) / bucket_width),
        F.col("_times"),
    )
    return ranked_df.groupBy(*key_cols).agg(
        F.max("total").alias("count"),
        *(
            F.min(
                F.when(F.col("running") >= rank_fn(F.col("total")), F.col(value_col))
            ).alias(name)
            for name, rank_fn in ranks.items()
        ),
    )
