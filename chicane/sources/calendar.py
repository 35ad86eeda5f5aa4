"""Read and write the race calendar as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.sources.exports import TEXT_COLUMNS, with_store_types
from chicane.tables import SESSIONS

# The header of a calendar file.
CALENDAR_COLUMNS = (
    "session_key",
    "session_name",
    "date_start",
    "date_end",
    "gmt_offset",
    "session_type",
    "meeting_key",
    "location",
    "country_key",
    "country_code",
    "country_name",
    "circuit_key",
    "circuit_short_name",
    "year",
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_calendar(sessions: DataFrame, path: str) -> None:
    """Write exported sessions, whose timestamps are still strings, as calendar files in a new folder."""
    sessions.select(*CALENDAR_COLUMNS).write.options(**_CSV_OPTIONS, quoteAll=True).csv(
        path
    )


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read calendar files into typed session rows. Empty strings and unparseable timestamps become null.

    Fails on a header mismatch or on a record that does not match the schema.
    """
    types = {
        name: "string" if name in TEXT_COLUMNS else SESSIONS.types[name]
        for name in CALENDAR_COLUMNS
    }
    df = (
        spark.read.schema(
            ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
        )
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, sql_type in types.items()
        if sql_type == "string"
    }
    return with_store_types(df.withColumns(empty_to_null), SESSIONS)
