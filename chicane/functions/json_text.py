"""Strict JSON decoding and lossless encoding on top of ``from_json`` and ``to_json``."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName, to_column

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_ITEM = f"(?:{_NUMBER}|null|true|false) *+"
_FLAT_LIST = rf"\[ *+(?:{_ITEM}(?:, *+{_ITEM})*+)?\]"
_REFORMATTED_VALUE = rf"(?:(?=-0|-?[0-9]++[.eE]){_NUMBER}|{_FLAT_LIST})"
_MAX_NESTING_DEPTH = 32
_CONTAINER = (
    rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|' * _MAX_NESTING_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _MAX_NESTING_DEPTH
)
# This character never appears unescaped in valid JSON.
_DELIMITER = "\x01"
# The last key in the envelope. It is random so that an input document cannot forge the end of the envelope.
_SENTINEL = secrets.token_hex(8)


def _next_member_pattern(value_pattern: str) -> str:
    """Build a regex capturing the text since the previous match (group 1) and the next matching value (group 2)."""
    return (
        rf'\G((?:[^":]++|{_STRING}|:(?!\s*+{value_pattern}))*+:\s*+)({value_pattern})'
    )


def _quote_containers(document: Column) -> Column:
    """Convert array and object members to strings. Invalid ones are left as is, so the document fails to parse."""

    def quote_part(part: Column, index: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(part)), F.lit("[]"))
        return F.when(
            (index % 2 == 1) & F.try_parse_json(part).isNotNull(), quoted
        ).otherwise(part)

    delimited = F.regexp_replace(
        document, _next_member_pattern(_CONTAINER), f"$1{_DELIMITER}$2{_DELIMITER}"
    )
    return F.array_join(F.transform(F.split(delimited, _DELIMITER), quote_part), "")


def quote_raw_values(document: ColumnOrName) -> Column:
    """Quote the decimals, arrays and objects in a document's records so that decoding preserves their raw text.

    For string fields, ``from_json`` would reformat ``0.0005`` as ``5.0E-4`` and ``[1.50, 2]`` as ``[1.5,2]``.
    Numbers and flat arrays only need surrounding quotes. The rare values that need escaping take a second pass.
    """
    document = to_column(document)
    needs_escaping = document.rlike(
        rf":\s*+(?=[\[{{])(?!{_FLAT_LIST})"
    ) & ~document.contains(_DELIMITER)
    document = F.when(needs_escaping, _quote_containers(document)).otherwise(document)
    return F.regexp_replace(
        document, _next_member_pattern(_REFORMATTED_VALUE), '$1"$2"'
    )


def decode_strict(document: ColumnOrName, sql_type: str) -> Column:
    """Decode a document containing exactly one standard JSON value of ``sql_type``; return null otherwise.

    ``from_json`` ignores trailing text and accepts a single object as an array. To prevent this, the document
    is wrapped in an envelope that must parse to exactly two members: the document and the sentinel.
    Spark also treats some syntax errors as type mismatches and keeps parsing, so corrupt records are revalidated.
    """
    envelope = F.concat(
        F.lit('{"members":{"value":'), document, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    options = _STANDARD_JSON | {"columnNameOfCorruptRecord": "doubtful"}
    decoded = F.from_json(
        envelope, f"members map<string, {sql_type}>, doubtful string", options
    )

    def is_valid(parsed: Column) -> Column:
        is_well_formed = (
            parsed["doubtful"].isNull()
            | F.json_object_keys(parsed["doubtful"]).isNotNull()
        )
        return (
            F.map_keys(parsed["members"]) == F.lit(["value", _SENTINEL])
        ) & is_well_formed

    return F.get(F.filter(F.array(decoded), is_valid), 0)["members"]["value"]


def decode_objects(document: ColumnOrName, object_type: str) -> Column:
    """Decode a JSON array of ``object_type`` objects; return null for any other document."""
    objects = F.array(decode_strict(document, f"array<{object_type}>"))
    return F.get(
        F.filter(objects, lambda items: F.forall(items, lambda item: item.isNotNull())),
        0,
    )


def encode_object(fields: Sequence[str]) -> Column:
    """Serialise the columns as a JSON object, with explicit nulls and microsecond-precision UTC timestamps."""
    return F.to_json(F.struct(*fields), _LOSSLESS_JSON_OPTIONS)
