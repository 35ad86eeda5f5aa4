"""Strict value parsing and type inference for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName, to_column
from chicane.functions.times import CLOCK_PATTERN, DAY_PATTERN, parse_time

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = f"{DAY_PATTERN}(?:[T ]{CLOCK_PATTERN})?"
_PADDING = r"\p{IsWhite_Space}*+"


def parse_as(text: ColumnOrName, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; return null if it is invalid.

    This is stricter than a cast, which would accept ``1d`` and ``NaN`` as doubles and ``y`` as true.
    """
    text = to_column(text)
    match sql_type:
        case "string":
            return text
        case "timestamp":
            return parse_time(text)
        case "boolean":
            return F.when(text.isin("true", "false"), text == "true")
        case "int" | "bigint":
            return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(sql_type))
        case "double":
            number = text.try_cast("double")
            return F.when(
                text.rlike(rf"\A{_DECIMAL}\z") & (F.abs(number) < float("inf")), number
            )
    raise ValueError(f"cannot read text as {sql_type}")


def classify_value(text: ColumnOrName) -> Column:
    """Infer the narrowest type (INT, FLOAT, DATE or TEXT) of the trimmed string. Nulls are classified as TEXT."""
    text = to_column(text)

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")

    is_valid_date = F.regexp_extract(text, DAY_PATTERN, 0).try_cast("date").isNotNull()
    return (
        F.when(matches(_INTEGER), "INT")
        .when(matches(_DECIMAL), "FLOAT")
        .when(matches(_DATE) & is_valid_date, "DATE")
        .otherwise("TEXT")
    )


def resolve_field_type(
    int_count: Column, float_count: Column, date_count: Column, text_count: Column
) -> Column:
    """Infer a field's type from the number of values of each type.

    Any FLOAT value makes the field FLOAT. INT and DATE require all values to have that type. The fallback is TEXT.
    """
    return (
        F.when(float_count > 0, "FLOAT")
        .when((int_count > 0) & (date_count + text_count == 0), "INT")
        .when((date_count > 0) & (int_count + text_count == 0), "DATE")
        .otherwise("TEXT")
    )


def deterministic_rand(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom number in [0, 1)."""
    digest = F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), *(to_column(key).cast("string") for key in keys)
        )
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
