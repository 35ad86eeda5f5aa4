"""Parsing API responses into typed records.

A record is *accepted* if its table's required columns are non-null and it is the first with its key, ordered
by response ID and then record index. Later records with that key are *duplicates*, regardless of their values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition, all_of
from chicane.functions.json_text import decode_objects, quote_raw_values
from chicane.functions.values import parse_as
from chicane.operators.constraints import null_columns
from chicane.operators.keyed import first_per_key, union_all
from chicane.scratch import materialize
from chicane.sources.api import API_FIELDS, ENDPOINTS, OK, Api, classify_responses
from chicane.sources.layout import BatchStats
from chicane.tables import DRIVER_SESSION

RECORD_ID = ("response_id", "record_index")
_RESPONSES = "answers"


def _column_types(endpoints: Sequence[str]) -> dict[str, str]:
    """Map the endpoints' columns to their SQL types. A column name has the same type across the API."""
    return {
        name: sql_type
        for endpoint in endpoints
        for name, sql_type in ENDPOINTS[endpoint].types.items()
    }


def _quoted_api_field(name: str) -> str:
    return f"`{API_FIELDS.get(name, name)}`"


def _parse_raw_records(endpoints: Sequence[str]) -> Column:
    """Parse a successful response's records. Fields are read as strings so a malformed one cannot affect the rest."""
    types = _column_types(endpoints)
    body = F.when(F.col("status") == OK, F.col("body"))
    fields = ", ".join(f"{_quoted_api_field(name)}: string" for name in types)
    return decode_objects(
        quote_raw_values(body) if "string" in types.values() else body,
        f"struct<{fields}>",
    )


def _typed_columns(endpoints: Sequence[str]) -> list[Column]:
    return [
        parse_as(f"sent.{_quoted_api_field(name)}", sql_type).alias(name)
        for name, sql_type in _column_types(endpoints).items()
    ]


def _raw_text_if_missing_key(endpoint: str) -> Column:
    """Return the raw record as JSON if it belongs to this endpoint and lacks a required column, otherwise null."""
    table = ENDPOINTS[endpoint]
    raw_json = F.expr(
        f"to_json(struct({', '.join(f'sent.{_quoted_api_field(name)}' for name in table.columns)}))"
    )
    return F.when(
        (F.col("part") == endpoint) & (null_columns(table.required) != ""), raw_json
    )


def accepted_records(records: DataFrame, endpoint: str) -> DataFrame:
    """Drop typed records with a null required column, then deduplicate by key, keeping the first."""
    table = ENDPOINTS[endpoint]
    valid_records = records.select(*RECORD_ID, *table.columns).dropna(
        subset=list(table.required)
    )
    return first_per_key(valid_records, table.key, RECORD_ID)


def scan_endpoint(
    api: Api, endpoint: str, conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Read an endpoint as a table, returning each record with its ``RECORD_ID`` and the declared columns.

    The conditions are pushed down to the API and reapplied to the returned records.
    """
    raw_records = F.posexplode(_parse_raw_records([endpoint])).alias(
        "record_index", "sent"
    )
    records = api.fetch_all([endpoint], conditions).select("response_id", raw_records)
    return records.select(*RECORD_ID, *_typed_columns([endpoint])).filter(
        all_of(conditions)
    )


@dataclass(frozen=True)
class ResponseBatch:
    """Response metadata (without bodies) and per-endpoint records, backed by one table in the shared folder."""

    answers: DataFrame
    records: dict[str, DataFrame]
    extents: dict[str, BatchStats]

    @classmethod
    def land(cls, responses: DataFrame, endpoints: Sequence[str]) -> ResponseBatch:
        """Parse each body once, classify the response from the result, and write a metadata row before its records."""
        metadata_columns = responses.drop("body").columns
        parsed = responses.withColumn(
            "objects", F.explode(F.array(_parse_raw_records(endpoints)))
        )
        entries = F.array_prepend(F.coalesce("objects", F.array()), None)
        is_metadata_row = F.isnull("sent")
        rows = (
            classify_responses(parsed, F.array_size("objects"))
            .select(
                F.struct(*metadata_columns).alias("answer"),
                F.posexplode(entries).alias("place", "sent"),
            )
            .select(
                F.when(is_metadata_row, _RESPONSES)
                .otherwise(F.col("answer.endpoint"))
                .alias("part"),
                "answer.response_id",
                (F.col("place") - 1).alias("record_index"),
                F.when(is_metadata_row, F.col("answer")).alias("answer"),
                "sent",
                *_typed_columns(endpoints),
            )
            .withColumn(
                "keyless_text", F.coalesce(*map(_raw_text_if_missing_key, endpoints))
            )
        )
        landed = materialize(rows.drop("sent"), "batch", partition_by=["part"])
        records = {
            name: landed.filter(F.col("part") == name).selectExpr(
                *RECORD_ID, *ENDPOINTS[name].columns, "keyless_text"
            )
            for name in endpoints
        }
        stats_row = landed.agg(
            *(
                BatchStats.measures(ENDPOINTS[name], F.col("part") == name)
                for name in endpoints
            )
        ).first()
        stats = {
            name: BatchStats.from_measures(measures, ENDPOINTS[name])
            for name, measures in zip(endpoints, stats_row)
        }
        return cls(
            landed.filter(F.col("part") == _RESPONSES).select("answer.*"),
            records,
            stats,
        )

    def accepted(self, endpoint: str) -> DataFrame:
        return accepted_records(self.records[endpoint], endpoint)

    def outline(self) -> DataFrame:
        """Union all endpoints' records, keeping only the ID, endpoint, driver-session key and ``keyless_text``."""

        def select_common_columns(endpoint: str) -> DataFrame:
            declared_types = ENDPOINTS[endpoint].types
            keys = (
                name if name in declared_types else f"CAST(NULL AS bigint) AS {name}"
                for name in DRIVER_SESSION
            )
            return self.records[endpoint].selectExpr(
                *RECORD_ID, f"'{endpoint}' AS endpoint", *keys, "keyless_text"
            )

        return union_all(map(select_common_columns, self.records))

    def verdicts(self) -> DataFrame:
        """Return each record's validation ``verdict``: ``accepted``, ``duplicate`` or ``no_key``."""
        accepted_ids = union_all(
            self.accepted(endpoint).select(*RECORD_ID) for endpoint in self.records
        )
        verdict = (
            F.when(F.isnotnull("keyless_text"), "no_key")
            .when(F.col("first"), "accepted")
            .otherwise("duplicate")
        )
        return (
            self.outline()
            .join(
                accepted_ids.withColumn("first", F.lit(True)), list(RECORD_ID), "left"
            )
            .select(*RECORD_ID, "endpoint", *DRIVER_SESSION, verdict.alias("verdict"))
        )
