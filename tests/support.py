"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chicane.sources.exports import export_schema
from chicane.tables import (
    API_RESPONSES,
    EXPORTED_TABLES,
    REPAIR_RESPONSES,
    SESSION_LEDGER,
    TOPIC_MESSAGES,
)

INPUT_TABLES = (
    *EXPORTED_TABLES,
    SESSION_LEDGER,
    API_RESPONSES,
    REPAIR_RESPONSES,
    TOPIC_MESSAGES,
)
START = datetime(2024, 5, 1, 13, 0, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def text_at(seconds: float) -> str:
    return at(seconds).isoformat()


def create_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, ddl.split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def write_exports(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write one Parquet export per input table. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(export_schema(table), rows.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows
    return str(folder)


def recorded(*attempts: Mapping) -> list[dict]:
    """Build recorded API response rows with sequential IDs. The status defaults to 200."""
    rows = [
        {"response_id": n, "fetched_at": at(n), "status": 200, **attempt}
        for n, attempt in enumerate(attempts, 1)
    ]
    return [
        (
            row | {"body": json.dumps(row["body"])}
            if isinstance(row.get("body"), list)
            else row
        )
        for row in rows
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB, with the folder's exports as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error in sums."""
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


@contextmanager
def written_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the block."""
    df_class, written_dfs = type(spark.range(0)), []
    original_getter = df_class.write.fget

    def capture_write(rows: DataFrame) -> DataFrameWriter:
        written_dfs.append(rows)
        return original_getter(rows)

    with patch.object(df_class, "write", property(capture_write)):
        yield written_dfs


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override the Spark session config. A value of None unsets the key."""

    def apply_conf(conf: Mapping[str, str | None]) -> None:
        for name, value in conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    apply_conf(overrides)
    try:
        yield
    finally:
        apply_conf(original_conf)


@contextmanager
def killed_while_committing(*table_paths: str) -> Iterator[None]:
    """Simulate a crash mid-commit by deleting one data file and all commit markers the block wrote to each table."""
    existing_files = {file for path in table_paths for file in Path(path).rglob("*")}
    yield
    for path in map(Path, table_paths):
        for file in [
            max(set(path.rglob("part-*")) - existing_files),
            *set(path.rglob("*.finished")) - existing_files,
        ]:
            file.unlink()
