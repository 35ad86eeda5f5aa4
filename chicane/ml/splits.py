"""Train, validation and test splits. A lap's assignment is independent of row order and partitioning."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.racing import is_race
from chicane.functions.values import deterministic_rand
from chicane.operators.ordering import write_in_order
from chicane.scratch import materialize, scratch_path
from chicane.tables import LAP_KEY

log = logging.getLogger(__name__)

SEED = 99
TRAIN_FRACTION = 0.8
SESSION_GROUP = ("circuit_key", "session_key")


@dataclass(frozen=True)
class Split:
    """Laps with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    counts: Counter[str]

    def __post_init__(self) -> None:
        log.info("rows per split: %s", dict(self.counts))

    @classmethod
    def of(cls, df: DataFrame) -> Split:
        return cls(df, Counter(dict(df.groupBy("split").count().collect())))

    def side(self, *split_names: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*split_names))


def _assign_split(key_cols: Sequence[str], seed: int, train_fraction: float) -> Column:
    return F.when(
        deterministic_rand(seed, *key_cols) <= train_fraction, "train"
    ).otherwise("test")


def by_row(
    laps: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> Split:
    """Split by row, assigning about ``train_fraction`` of the laps to train."""
    return Split.of(
        laps.withColumn("split", _assign_split(LAP_KEY, seed, train_fraction))
    )


def by_session(
    laps: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> Split:
    """Assign about ``train_fraction`` of the sessions to train, so no session spans both splits.

    The result is written to shared storage, partitioned by ``split``.
    """
    split_df = laps.withColumn(
        "split", _assign_split(SESSION_GROUP, seed, train_fraction)
    )
    return Split.of(materialize(split_df, "sides", partition_by=["split"]))


def session_fold(num_folds: int, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold of a lap's session."""
    return F.floor(deterministic_rand(seed, *SESSION_GROUP) * num_folds).cast("int")


def summarize_session_split(split: Split, seed: int = SEED) -> DataFrame:
    """Return each session's random draw, assignment, lap count and split total for a ``by_session`` split."""
    split_total = F.when(F.col("split") == "train", split.counts["train"]).otherwise(
        split.counts["test"]
    )
    return (
        split.rows.groupBy(*SESSION_GROUP, "split")
        .agg(F.count("*").alias("lap_count"))
        .select(
            *SESSION_GROUP,
            deterministic_rand(seed, *SESSION_GROUP).alias("draw"),
            "split",
            "lap_count",
            split_total.cast("bigint").alias("split_lap_count"),
        )
    )


def find_latest_race(laps: DataFrame) -> str | None:
    """Return the session key of the most recent race lap, or None if there are no race laps."""
    latest = (
        laps.filter(is_race())
        .orderBy(F.desc("date"), F.desc("session_key"))
        .select("session_key")
        .head()
    )
    return latest and latest.session_key


def _is_holdout(laps: DataFrame, session: str | None) -> Column:
    return F.col("session_key").eqNullSafe(
        F.lit(find_latest_race(laps) if session is None else str(session))
    )


def split_by_holdout(laps: DataFrame, session: str | None = None) -> Split:
    """Assign one session, by default the latest race, to test and all others to train."""
    laps = materialize(laps, "laps")
    return Split.of(
        laps.withColumn(
            "split", F.when(_is_holdout(laps, session), "test").otherwise("train")
        )
    )


def by_holdout_and_tail(
    laps: DataFrame,
    session: str | None = None,
    train_fraction: Fraction = Fraction(4, 5),
) -> Split:
    """Split like ``split_by_holdout``, but train on only the first ``train_fraction`` of other laps in key order.

    The remainder is the validation set. The boundary is exact and may fall within a session.
    """
    numbered_df = write_in_order(
        laps, LAP_KEY, scratch_path(laps.sparkSession, "ordered"), "place"
    )
    is_test = _is_holdout(numbered_df, session)
    row_num = F.col("place")
    total, test_count, test_end = numbered_df.agg(
        F.count("*"), F.count_if(is_test), F.max(F.when(is_test, row_num))
    ).first()
    train_count = int((total - test_count) * train_fraction)
    # Holdout laps are contiguous, so later laps can be renumbered by subtracting the holdout count.
    adjusted_row_num = F.when(
        row_num > F.lit(test_end), row_num - test_count
    ).otherwise(row_num)
    split_name = (
        F.when(is_test, "test")
        .when(adjusted_row_num <= train_count, "train")
        .otherwise("validation")
    )
    counts = Counter(
        train=train_count, validation=total - test_count - train_count, test=test_count
    )
    return Split(numbered_df.select(*laps.columns, split_name.alias("split")), counts)
