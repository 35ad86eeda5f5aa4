"""Temporal joins and time series operators.

A single car can log any number of samples, so these operators avoid processing a whole series in one task.
They partition it into time buckets, process each independently, and then combine one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.times import (
    in_utc,
    timestamp_lit,
    to_micros,
    seconds_between,
    time_bucket,
)
from chicane.operators.keyed import Lookup
from chicane.scratch import materialize

SLICE_WIDTH = timedelta(minutes=1)
SLOT_COLUMN = "time_slot"
NUM_SLOTS = 256
ROWS_PER_SLOT = 1_000_000


def _slot(time_col: str, width: timedelta) -> Column:
    return F.pmod(time_bucket(time_col, width), F.lit(NUM_SLOTS))


def find_skewed_slots(
    points: DataFrame, on: Sequence[str], time_col: str, width: timedelta = SLICE_WIDTH
) -> Lookup:
    """Find the ``interval_join`` (key, slot) pairs with over ``ROWS_PER_SLOT`` points, and their split counts."""
    counts = (
        points.groupBy(*on, _slot(time_col, width).alias(SLOT_COLUMN))
        .count()
        .filter(F.col("count") > ROWS_PER_SLOT)
    )
    split_counts = counts.select(
        *on, SLOT_COLUMN, F.ceil(F.col("count") / ROWS_PER_SLOT).alias("_parts")
    )
    return Lookup.counted(
        materialize(split_counts, "crowded-slots"), [*on, SLOT_COLUMN]
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    width: timedelta = SLICE_WIDTH,
    crowded: Lookup | None = None,
    by_slot: bool = False,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start_col <= time_col < end_col``.

    The join key includes a slot: the time bucket modulo ``NUM_SLOTS``. Each point has one slot, and each
    interval is replicated to the slots it overlaps. This distributes large keys and limits the candidate
    intervals per point. The modulo caps replication at ``NUM_SLOTS`` copies, regardless of interval length.

    For keys with many points per bucket, pass the result of ``find_skewed_slots`` as ``crowded``. Each
    skewed slot is split into equal time ranges, which get their own slot numbers in ascending time order.

    The result includes the slot as ``SLOT_COLUMN``. With ``by_slot``, it is partitioned by key and slot
    regardless of the join strategy, so downstream steps that group by both avoid another shuffle.
    """
    first_bucket = time_bucket(start_col, width)
    last_bucket = F.least(time_bucket(end_col, width), first_bucket + (NUM_SLOTS - 1))
    intervals = (
        intervals.filter(F.col(start_col) < F.col(end_col))
        .withColumn(SLOT_COLUMN, F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumn(SLOT_COLUMN, F.pmod(SLOT_COLUMN, F.lit(NUM_SLOTS)))
    )
    points = points.withColumn(SLOT_COLUMN, _slot(time_col, width))
    if crowded and crowded.size:
        num_splits = F.coalesce("_parts", F.lit(1))
        slot = F.col(SLOT_COLUMN)
        split_index = F.floor(
            F.pmod(F.unix_micros(time_col), F.lit(to_micros(width)))
            * num_splits
            / to_micros(width)
        )
        split_slots = F.explode(
            F.sequence(slot, slot + (num_splits - 1) * NUM_SLOTS, F.lit(NUM_SLOTS))
        )
        points = (
            crowded.join_to(points, "left", [time_col])
            .withColumn(SLOT_COLUMN, slot + split_index * NUM_SLOTS)
            .drop("_parts")
        )
        intervals = (
            crowded.join_to(intervals, "left", [start_col])
            .withColumn(SLOT_COLUMN, split_slots)
            .drop("_parts")
        )
    if by_slot:
        points = points.repartition(*on, SLOT_COLUMN)
    return points.join(intervals, [*on, SLOT_COLUMN]).filter(
        (F.col(start_col) <= F.col(time_col)) & (F.col(time_col) < F.col(end_col))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    width: timedelta = SLICE_WIDTH,
    salts: int = 1,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    All added values come from that one row. They are null if there is no match or the left timestamp is null.
    ``right`` must be unique by key and timestamp, and share only the join key columns with ``left``.

    The first window matches within each time bucket and keeps only the bucket's last right row. The second
    forward-fills those rows. If ``left`` is also skewed, ``salts`` splits each key into that many partitions
    for the second window.
    """
    left_cols = [name for name in left.columns if name not in on]
    right_cols = [name for name in right.columns if name not in on]
    right_entries = right.filter(F.col(right_time_col).isNotNull()).select(
        *on, F.col(right_time_col).alias("_time"), F.struct(*right_cols).alias("_entry")
    )
    timeline = (
        left.select(
            *on, F.col(left_time_col).alias("_time"), F.struct(*left_cols).alias("_row")
        )
        .unionByName(right_entries, allowMissingColumns=True)
        .withColumns(
            {
                "_is_row": F.col("_row").isNotNull(),
                "_slice": time_bucket("_time", width),
            }
        )
    )
    bucket_window = Window.partitionBy(*on, "_slice").orderBy("_time", "_is_row")
    salted_window = Window.partitionBy(*on, "_salt").orderBy("_time", "_is_row")
    latest_entry = F.last("_entry", ignorenulls=True)
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    pruned = timeline.withColumns(
        {
            "_entry": latest_entry.over(bucket_window.rowsBetween(*running_frame)),
            "_ends_slice": F.lead("_is_row").over(bucket_window).isNull(),
        }
    ).filter("_is_row OR _ends_slice")
    row_salt = F.pmod(F.hash("_row"), F.lit(salts))
    should_replicate = F.col("_ends_slice") & F.isnotnull("_entry")
    return (
        pruned.withColumn(
            "_salt",
            F.explode(
                F.when(should_replicate, F.lit([*range(salts)])).otherwise(
                    F.array(row_salt)
                )
            ),
        )
        .withColumn(
            "_entry", latest_entry.over(salted_window.rowsBetween(*running_frame))
        )
        .filter(F.col("_is_row") & (F.col("_salt") == row_salt))
        .select(*on, "_row.*", "_entry.*")
    )


def count_changes_per_slice(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    aggregates: Sequence[Column] = (),
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Count changes in ``value_col`` between consecutive rows, per key and time bucket.

    A change requires two non-null values and is counted in the bucket of the second, so ``changes`` sums
    to the key's total. The result also includes ``slice``, ``opening``, ``closing`` and the given aggregates.
    """
    order_cols = ["slice", SLOT_COLUMN] if SLOT_COLUMN in df.columns else ["slice"]
    partition_cols = [*key_cols, *order_cols]
    changed = F.lag(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(time_col)
    ) != F.col(value_col)
    buckets = (
        df.withColumn("slice", time_bucket(time_col, width))
        .withColumn("_changed", changed)
        .groupBy(*partition_cols)
        .agg(
            F.min_by(value_col, time_col).alias("opening"),
            F.max_by(value_col, time_col).alias("closing"),
            F.count_if("_changed").alias("changes"),
            *aggregates,
        )
    )
    changed_at_boundary = F.lag("closing").over(
        Window.partitionBy(*key_cols).orderBy(*order_cols)
    ) != F.col("opening")
    return buckets.withColumn(
        "changes", F.col("changes") + F.when(changed_at_boundary, 1).otherwise(0)
    )


def find_gaps(
    df: DataFrame, key_cols: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive rows of each key.

    Such a gap cannot fit inside a bucket of that width, so only each bucket's min and max timestamps are needed.
    """
    buckets = df.groupBy(*key_cols, time_bucket(time_col, threshold)).agg(
        F.min(time_col).alias("gap_end"), F.max(time_col).alias("_last")
    )
    previous_time = F.lag("_last").over(
        Window.partitionBy(*key_cols).orderBy("gap_end")
    )
    return (
        buckets.select(*key_cols, previous_time.alias("gap_start"), "gap_end")
        .filter(
            F.unix_micros("gap_end") - F.unix_micros("gap_start") > to_micros(threshold)
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def filter_trailing_window(
    df: DataFrame, time_col: str, end: datetime, width: timedelta, include_start: bool
) -> DataFrame:
    """Filter to the window of length ``width`` ending at ``end`` (inclusive). Supports predicate pushdown."""
    start = timestamp_lit(in_utc(end) - width)
    after_start = F.col(time_col) >= start if include_start else F.col(time_col) > start
    return df.filter(after_start & (F.col(time_col) <= timestamp_lit(end)))
