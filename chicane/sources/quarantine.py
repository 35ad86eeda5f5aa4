"""Quarantine invalid rows with a rejection reason instead of failing the batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.sources.store import Store
from chicane.tables import CAR_KEY, QUARANTINE


def rejection_columns(
    df: DataFrame,
    table_name: Column | str,
    reason: Column | str,
    detail: Column | str,
    record: Column,
) -> list[Column]:
    """Build the quarantine columns for the rows of ``df``. Plain strings are treated as literals.

    ``record`` is the serialized row. Its session, driver and meeting keys are included where present.
    """
    keys = (F.col(name) if name in df.columns else F.lit(None) for name in CAR_KEY)
    return [
        F.lit(table_name).alias("table_name"),
        F.lit(reason).alias("reason"),
        F.lit(detail).alias("detail"),
        *(key.try_cast("bigint").alias(name) for key, name in zip(keys, CAR_KEY)),
        record.alias("record"),
    ]


def quarantine(store: Store, rejected_df: DataFrame) -> None:
    """Store rows built with ``rejection_columns``, deduplicated within and across runs."""
    fingerprint = F.md5(F.concat_ws("\n", "reason", "detail", "record"))
    store.insert_new(
        QUARANTINE, rejected_df.distinct().withColumn("fingerprint", fingerprint)
    )
