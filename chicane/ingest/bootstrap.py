"""Create the store and populate it from exports."""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.operators.keyed import union_all
from chicane.session import run_concurrently
from chicane.sources.exports import Exports, may_have_duplicates
from chicane.sources.layout import DAY_COLUMN, BatchStats, list_active_revision_folders
from chicane.sources.revisions import REVISION_COLUMN
from chicane.sources.store import Store
from chicane.tables import EXPORTED_TABLES, STORE_TABLES, Table

_PARTITION_BATCH_SIZE = 500


def fill_table(store: Store, exports: Exports, table: Table) -> int:
    """Deduplicate the exported rows and insert those missing from the table. Return the number of rows read."""
    export_df = exports.scan(table)
    stats = BatchStats.of(export_df, table)
    if may_have_duplicates(table) and store.is_empty(table):
        store.append_distinct(table, export_df, stats)
    else:
        store.insert_new(table, exports.read(table), stats)
    return stats.rows


def register_tables(store: Store, prefix: str) -> None:
    """Register the store's tables in the Spark catalog as ``<prefix>_<namespace>.<table>`` for SQL access.

    Tables are external, with the primary key as a table property. Call again to pick up newly committed writes.
    Tables in which newer rows supersede older ones also get a ``<table>_current`` view.
    """
    if not prefix.isidentifier():
        raise ValueError(f"{prefix!r} cannot start the name of a namespace")
    spark = store.spark
    for namespace in dict.fromkeys(table.namespace for table in STORE_TABLES):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}_{namespace} {_location_clause(store.namespace_path(namespace))}"
        )
    run_concurrently(
        spark,
        (partial(_register_table, store, table, prefix) for table in STORE_TABLES),
    )


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _register_table(store: Store, table: Table, prefix: str) -> None:
    name = f"{prefix}_{table.namespace}.{table.name}"
    partition_cols = (
        [f"{DAY_COLUMN} date", f"{REVISION_COLUMN} int"]
        if table.by_day
        else [f"{REVISION_COLUMN} int"]
    )
    store.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet PARTITIONED BY ({", ".join(partition_cols)})
        {_location_clause(store.path(table))} TBLPROPERTIES ('primary_key' = '{",".join(table.key)}')"""
    )
    for folders in batched(
        list_active_revision_folders(store.spark, table, store.path(table)),
        _PARTITION_BATCH_SIZE,
    ):
        partition_specs = " ".join(
            _partition_clause(folder.split("/")[-len(partition_cols) :])
            for folder in folders
        )
        store.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    if table.newest or table.replaced_by:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY {table.newest} DESC)"
        if table.replaced_by:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(table.replaced_by)} ORDER BY {REVISION_COLUMN} DESC)"
        store.spark.sql(
            f"""CREATE OR REPLACE VIEW {name}_current AS SELECT {", ".join(table.columns)}
            FROM (SELECT *, {rank_expr} AS place FROM {name} WHERE {REVISION_COLUMN} >= {min(store.revisions(table), default=0)})
            WHERE place = 1 AND {table.removal_mark or REVISION_COLUMN} IS NOT NULL"""
        )


def _partition_clause(folder_names: list[str]) -> str:
    values = (
        f"{column} = '{value}'"
        for column, value in (name.split("=") for name in folder_names)
    )
    return f"PARTITION ({', '.join(values)})"


def _unregister_tables(store: Store, prefix: str) -> None:
    """Drop the store's catalog entries. Raise on a same-named managed table, as dropping it would delete its files."""
    catalog = store.spark.catalog
    for table in STORE_TABLES:
        name = f"{prefix}_{table.namespace}.{table.name}"
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is not one of this store's tables")
            store.spark.sql(f"DROP TABLE {name}")


def bootstrap(
    store: Store,
    exports: Exports,
    catalog_prefix: str | None = None,
    drop_first: bool = False,
) -> DataFrame:
    """Create all store tables, load those that have exports, and return a summary of the loaded tables.

    Every export is checked for its declared columns before anything is dropped or written.
    """
    spark = store.spark
    run_concurrently(
        spark, (partial(exports.check_columns, table) for table in EXPORTED_TABLES)
    )
    if drop_first:
        if catalog_prefix:
            _unregister_tables(store, catalog_prefix)
        store.drop_tables()
    for table in STORE_TABLES:
        store.create(table)
    rows_read = run_concurrently(
        spark, (partial(fill_table, store, exports, table) for table in EXPORTED_TABLES)
    )
    if catalog_prefix:
        register_tables(store, catalog_prefix)
    return union_all(
        _summarise_table(store, table, count)
        for table, count in zip(EXPORTED_TABLES, rows_read)
    )


def _summarise_table(store: Store, table: Table, rows_read: int) -> DataFrame:
    agg_exprs = [F.count("*").alias("rows_stored")]
    if table.time:
        agg_exprs += [
            F.min(table.time).alias("first_time"),
            F.max(table.time).alias("last_time"),
            F.count_if(F.isnull(table.time)).alias("untimed"),
        ]
    literal_cols = [
        F.lit(table.name).alias("table_name"),
        F.lit(rows_read).cast("bigint").alias("rows_read"),
    ]
    return store.read(table).agg(*literal_cols, *agg_exprs)
