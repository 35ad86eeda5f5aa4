"""Data quality checks: duplicate keys, referential integrity, and laps dropped by the feature job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.json_text import encode_object
from chicane.operators.constraints import count_key_violations, find_orphan_keys
from chicane.operators.keyed import Lookup, repartition_by_size, union_all
from chicane.plans.laps import in_stint, join_stints
from chicane.scratch import materialize
from chicane.sources.exports import Exports, Tables
from chicane.sources.quarantine import quarantine, rejection_columns
from chicane.sources.store import Store
from chicane.tables import DRIVER_SESSION, FOREIGN_KEYS, LAP_KEY, ForeignKey, Table

ORPHANS_PER_TASK = 100_000
_RELATIONSHIP_COLUMNS = ("child_table", "parent_table")
_KEY_COLUMNS = ("meeting_key", "session_key", "driver_number")


def key_violations(
    exports: Exports, checks: Sequence[tuple[Table, Sequence[str]]]
) -> DataFrame:
    """Count exported rows that violate the table's key or lack a required value, per table and session.

    Each check is a ``(table, required_columns)`` pair. The key comes from the table definition.
    """
    return union_all(
        count_key_violations(
            exports.raw(table), table.key, required_cols, per="session_key"
        ).select(F.lit(table.name).alias("checked_table"), "*")
        for table, required_cols in checks
    )


def _foreign_key_columns(fk: ForeignKey) -> list[Column]:
    """Return columns for the foreign key's table names and key values, with nulls for unused key columns."""
    key_values = (
        (F.col(name) if name in fk.parent.key else F.lit(None)).cast("bigint")
        for name in _KEY_COLUMNS
    )
    values = (F.lit(fk.child.name), F.lit(fk.parent.name), *key_values)
    return [
        value.alias(name)
        for value, name in zip(values, (*_RELATIONSHIP_COLUMNS, *_KEY_COLUMNS))
    ]


def quarantine_orphans(
    source: Tables, output: Store, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Quarantine distinct orphan rows and count them per missing parent key.

    Missing keys are found by scanning only the key columns. Full rows are then read only from tables with
    orphans, and only the orphans are shuffled unless the set of missing keys is very large. Orphans are
    repartitioned by record content to avoid skew when an entire session is missing.
    """
    missing_keys = union_all(
        find_orphan_keys(
            source.scan(fk.child), source.scan(fk.parent), fk.parent.key
        ).select(*_foreign_key_columns(fk))
        for fk in foreign_keys
    )
    missing_keys = materialize(
        missing_keys, "missing-parents", partition_by=_RELATIONSHIP_COLUMNS
    )
    missing_counts = {
        (child, parent): count
        for child, parent, count in missing_keys.groupBy(*_RELATIONSHIP_COLUMNS)
        .count()
        .collect()
    }
    if not missing_counts:
        return missing_keys.select(
            *_RELATIONSHIP_COLUMNS,
            *_KEY_COLUMNS,
            F.lit(0).cast("bigint").alias("orphans"),
        )

    def find_orphan_rows(fk: ForeignKey) -> DataFrame:
        child, parent = fk.child, fk.parent
        keys = missing_keys.filter(
            (F.col("child_table") == child.name)
            & (F.col("parent_table") == parent.name)
        )
        lookup = Lookup(
            keys.select(*parent.key),
            parent.key,
            missing_counts[child.name, parent.name],
        )
        child_df = lookup.join_to(source.scan(child), "left_semi", spread_by=child.key)
        rejection_cols = rejection_columns(
            child_df,
            child.name,
            "missing_parent",
            parent.name,
            encode_object(child.columns),
        )
        return child_df.select(
            F.struct(*_foreign_key_columns(fk)).alias("missing"), *rejection_cols
        )

    orphans = union_all(
        find_orphan_rows(fk)
        for fk in foreign_keys
        if (fk.child.name, fk.parent.name) in missing_counts
    )
    orphans = materialize(orphans, "orphans")
    orphans = repartition_by_size(
        orphans, ["record"], orphans.count(), ORPHANS_PER_TASK
    )
    quarantine(output, orphans.drop("missing"))
    return (
        orphans.distinct()
        .select("missing.*")
        .groupBy(*_RELATIONSHIP_COLUMNS, *_KEY_COLUMNS)
        .agg(F.count("*").alias("orphans"))
    )


def lap_join_audit(laps: DataFrame, stints: DataFrame, pit: DataFrame) -> DataFrame:
    """Count laps per session that match zero or multiple stints, have multiple stops, or are untimed or missing."""
    stint_counts = (
        join_stints(laps.select(*LAP_KEY, "lap_duration"), stints, in_stint(), "left")
        .groupBy(*LAP_KEY)
        .agg(
            F.count("stint_number").alias("stints"),
            F.first("lap_duration").alias("lap_duration"),
        )
    )
    stop_counts = pit.groupBy(*LAP_KEY).agg(F.count("*").alias("stops"))
    metrics = {
        "lap_count": F.count("*"),
        "uncovered": F.count_if(F.col("stints") == 0),
        "overlapped": F.count_if(F.col("stints") > 1),
        "multi_stop": F.count_if(F.col("stops") > 1),
        "untimed": F.count_if(F.isnull("lap_duration")),
        "missing_laps": F.max("lap_number").cast("bigint")
        - F.min("lap_number")
        + 1
        - F.count("*"),
    }
    return (
        stint_counts.join(stop_counts, list(LAP_KEY), "left")
        .groupBy(*DRIVER_SESSION)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("session_key")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
