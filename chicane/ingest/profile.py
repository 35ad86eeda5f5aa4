"""Schema inference and profiling of endpoint records, without relying on a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition
from chicane.functions.json_text import decode_objects, quote_raw_values
from chicane.functions.values import classify_value, parse_as, resolve_field_type
from chicane.ingest.records import RECORD_ID
from chicane.operators.keyed import first_per_key, union_all
from chicane.scratch import materialize
from chicane.sources.api import API_FIELDS, ENDPOINTS, OK, Api

FIELD = ("endpoint", "field_name")
SAMPLE_SIZE = 50
# Maps each inferred type to the SQL type used in the DDL.
SQL_TYPES = {"INT": "INTEGER", "FLOAT": "REAL", "DATE": "DATE", "TEXT": "TEXT"}
_VOTE_COLUMNS = {kind: f"{kind.lower()}_votes" for kind in SQL_TYPES}
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# Filters that restrict the larger endpoints to representative records during schema discovery.
DISCOVERY_CONDITIONS = {
    "car_data": (Condition("speed", ">=", 315), Condition("drs", "=", 12)),
    "intervals": (Condition("interval", "<", 0.005),),
    "laps": (Condition("lap_number", "=", 8),),
    "meetings": (Condition("year", "=", 2023),),
    "pit": (Condition("pit_duration", "<", 26),),
    "position": (Condition("position", "=", 3),),
    "race_control": (
        Condition("flag", "=", "BLACK AND WHITE"),
        Condition("date", ">=", datetime(2023, 1, 1, tzinfo=UTC)),
        Condition("date", "<", datetime(2023, 9, 1, tzinfo=UTC)),
    ),
    "sessions": (
        Condition("session_name", "=", "Sprint"),
        Condition("year", "=", 2023),
    ),
    "stints": (Condition("tyre_age_at_start", ">=", 3), Condition("lap_end", "=", 20)),
    "weather": (
        Condition("wind_direction", ">=", 130),
        Condition("track_temperature", ">=", 52),
    ),
}


def untyped_records(responses: DataFrame) -> DataFrame:
    """Explode successful responses into records, with ``fields`` mapping each field name to its string value."""
    body = quote_raw_values(F.when(F.col("status") == OK, F.col("body")))
    records = F.posexplode(decode_objects(body, "map<string, string>"))
    return responses.select(
        "endpoint", "response_id", records.alias("record_index", "fields")
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    return records.select(
        "endpoint",
        *RECORD_ID,
        F.posexplode("fields").alias("field_index", "field_name", "value"),
    )


def _count_votes(
    records: DataFrame, group_by: Sequence[str] = FIELD, also: Sequence[Column] = ()
) -> DataFrame:
    return (
        _explode_fields(records)
        .withColumn("kind", classify_value("value"))
        .groupBy(*group_by)
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in _VOTE_COLUMNS.items()
            ),
            *also,
        )
    )


def _inferred_type() -> Column:
    return resolve_field_type(*map(F.col, _VOTE_COLUMNS.values()))


def infer_types(responses: DataFrame) -> DataFrame:
    """Return each field's vote counts per type and its inferred type, both including and ignoring nulls.

    Nulls count as TEXT, so a single null in the dataset would otherwise widen an integer field to text.
    """
    votes = _count_votes(
        untyped_records(responses),
        also=[F.count_if(F.isnull("value")).alias("null_votes")],
    )
    int_votes, float_votes, date_votes, text_votes = map(F.col, _VOTE_COLUMNS.values())
    return votes.withColumns(
        {
            "inferred_type": _inferred_type(),
            "type_ignoring_nulls": resolve_field_type(
                int_votes, float_votes, date_votes, text_votes - F.col("null_votes")
            ),
        }
    )


def create_statements(records: DataFrame) -> DataFrame:
    """Build one CREATE TABLE statement per endpoint, with its fields in order of first appearance."""
    # Pack a field's position within its response into one integer to keep the large aggregation hash-based.
    position = F.shiftleft(F.col("record_index").cast("bigint"), 32) + F.col(
        "field_index"
    )
    fields = (
        _count_votes(records, [*FIELD, "response_id"], [F.min(position).alias("place")])
        .groupBy(*FIELD)
        .agg(
            *(F.sum(name).alias(name) for name in _VOTE_COLUMNS.values()),
            F.min(F.struct("response_id", "place")).alias("first_seen"),
        )
        .withColumn("sql_type", _inferred_type())
        .replace(SQL_TYPES, subset=["sql_type"])
        .withColumn("line", F.format_string("  `%s` %s", "field_name", "sql_type"))
    )
    column_defs = F.array_join(
        F.sort_array(F.collect_list(F.struct("first_seen", "line")))["line"], ",\n"
    )
    return fields.groupBy("endpoint").agg(
        F.count("*").cast("int").alias("field_count"),
        F.format_string("CREATE TABLE %s (\n%s\n);", "endpoint", column_defs).alias(
            "ddl"
        ),
    )


def write_create_statements(responses: DataFrame, folder: str) -> DataFrame:
    """Write the CREATE TABLE statements as text to a new folder and return them."""
    return _write_statements(untyped_records(responses), folder)


def _write_statements(records: DataFrame, folder: str) -> DataFrame:
    statements = materialize(create_statements(records), "statements")
    statements.sortWithinPartitions("endpoint").select("ddl").write.text(folder)
    return statements


def _matches_condition(endpoint: str, condition: Condition) -> Column:
    """Compare a field using its declared type. String and undeclared fields are parsed as the literal's type."""
    sql_type = (
        ENDPOINTS[endpoint].types.get(condition.name, "string")
        if endpoint in ENDPOINTS
        else "string"
    )
    if sql_type == "string" and not isinstance(condition.value, str):
        sql_type = "timestamp" if isinstance(condition.value, datetime) else "double"
    return condition.as_column(
        parse_as(
            F.col("fields")[API_FIELDS.get(condition.name, condition.name)], sql_type
        )
    )


def fetch_matching(
    api: Api, endpoints: Sequence[str], conditions: Mapping[str, Sequence[Condition]]
) -> DataFrame:
    """Fetch each endpoint with its own filter conditions."""
    return union_all(
        api.fetch_all([endpoint], conditions.get(endpoint, ()))
        for endpoint in endpoints
    )


def profile_matching(
    responses: DataFrame, conditions: Mapping[str, Sequence[Condition]], folder: str
) -> DataFrame:
    """Infer each endpoint's schema from the records matching its conditions, and write the DDL to a new folder.

    Endpoints without conditions use all their records. Endpoints that failed or have no matches are omitted.
    """
    predicate = F.lit(True)
    for endpoint, endpoint_conditions in conditions.items():
        for condition in endpoint_conditions:
            predicate &= (F.col("endpoint") != endpoint) | _matches_condition(
                endpoint, condition
            )
    records = materialize(untyped_records(responses).filter(predicate), "matching")
    _write_statements(records, folder)
    match_counts = records.groupBy("endpoint").agg(
        F.count("*").alias("matched_records")
    )
    votes = _count_votes(records).join(match_counts, "endpoint")
    return votes.select(
        *FIELD,
        "matched_records",
        *_VOTE_COLUMNS.values(),
        _inferred_type().alias("inferred_type"),
    )


def sample_drift(responses: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Compare the types inferred from each endpoint's first ``sample_size`` records with those from all records."""
    records = untyped_records(responses)
    sample = first_per_key(
        records.filter(F.col("record_index") < sample_size),
        ["endpoint"],
        RECORD_ID,
        sample_size,
    )
    sample_votes = _count_votes(sample, also=[F.count("*").alias("sample_votes")])
    drift = (
        F.when(F.isnull("sample_type"), "unseen")
        .when(F.col("sample_type") == F.col("full_type"), "same")
        .otherwise("changed")
    )
    return (
        _count_votes(records)
        .select(*FIELD, _inferred_type().alias("full_type"))
        .join(
            sample_votes.select(
                *FIELD, "sample_votes", _inferred_type().alias("sample_type")
            ),
            list(FIELD),
            "left",
        )
        .select(
            *FIELD, "sample_votes", "sample_type", "full_type", drift.alias("drift")
        )
        .fillna({"sample_votes": 0})
    )


def distinct_counts(responses: DataFrame) -> DataFrame:
    """Return each field's non-null count and a HyperLogLog estimate of its distinct string values."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = F.when(F.isnotnull("value"), F.xxhash64("value"))
    return (
        _explode_fields(untyped_records(responses))
        .groupBy(*FIELD)
        .agg(
            F.count("value").alias("filled"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
        .withColumn("distinct_values", F.least("distinct_values", "filled"))
    )
