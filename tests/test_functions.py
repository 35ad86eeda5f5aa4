"""Tests for column expressions. The invalid strings and malformed JSON are synthetic test data."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chicane.functions import racing, times
from chicane.functions.conditions import Condition, all_of
from chicane.functions.json_text import (
    decode_objects,
    decode_strict,
    encode_object,
    quote_raw_values,
)
from chicane.functions.values import classify_value, parse_as, deterministic_rand
from tests.support import START, at, create_df, collect_sorted_rows


def evaluate_expression(spark, expression, values, sql_type="string"):
    result_df = create_df(
        spark, f"v {sql_type}", [(value,) for value in values]
    ).select("v", expression.alias("result"))
    table = result_df.toArrow()
    return dict(zip(table["v"].to_pylist(), table["result"].to_pylist()))


def assert_evaluates_to(spark, expression, expected, sql_type="string"):
    assert evaluate_expression(spark, expression, expected, sql_type) == expected


def test_parse_time_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-05-01T13:00:00": START,
        "2024-05-01 13:00:00Z": START,
        "2024-05-01T18:30:00.000001+05:30": at(0.000001),
        "2024-05-01T09:00:00.5-04:00": at(0.5),
    }
    invalid = [
        *(
            None,
            "",
            "n/a",
            "2024-05-01",
            "2024-05-01T13:00",
            "2024-5-1T13:00:00",
            " 2024-05-01T13:00:00",
        ),
        *(
            "2024-05-01T13:00:00\n",
            "2023-02-29T13:00:00",
            "2024-05-01T24:00:00",
            "2024-05-01T13:00:60",
        ),
        *(
            "2024-05-01T13:00:00.1234567",
            "2024-05-01T13:00:00+0200",
            "2024-05-01T13:00:00 UTC",
        ),
    ]
    assert_evaluates_to(spark, times.parse_time("v"), valid | dict.fromkeys(invalid))


def test_utc_offset_sign_applies_to_all_components(spark):
    local_time = times.format_timestamp_ntz(
        times.to_utc_ntz(times.timestamp_lit(START)) + times.parse_utc_offset("v")
    )
    expected = {
        "05:30:00": "2024-05-01 18:30:00",
        "-00:30:00": "2024-05-01 12:30:00",
        "+11:00:01": "2024-05-02 00:00:01",
    }
    assert_evaluates_to(
        spark,
        local_time,
        expected | dict.fromkeys(["24:00:00", "5:30:00", "05:30", None]),
    )


def test_days_and_time_buckets_round_down_before_and_after_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    assert_evaluates_to(
        spark,
        times.utc_day("v"),
        {pre_epoch: date(1969, 12, 31), at(39_599): date(2024, 5, 1)},
        "timestamp",
    )
    assert_evaluates_to(
        spark,
        times.floor_time("v"),
        {pre_epoch: pre_epoch.replace(microsecond=0), at(1.9): at(1)},
        "timestamp",
    )


def test_time_grid_end_is_inclusive(spark):
    grid = times.time_grid(times.timestamp_lit(START), "v", timedelta(minutes=10))
    assert_evaluates_to(
        spark,
        F.array_size(grid),
        {at(7200): 13, at(7199): 12, START: 1, at(-1): None, None: None},
        "timestamp",
    )


@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "int",
            {"312": 312, "-7": -7},
            ["3.5", "3.0", "1e2", " 1", "", "2147483648", "٣"],
        ),
        ("bigint", {"5000000000": 5_000_000_000}, ["9" * 20]),
        (
            "double",
            {"91.743": 91.743, "7": 7.0, "-1e-2": -0.01},
            ["NaN", "Infinity", "1d", "0x1p3", "1e999", "."],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "y", "1"]),
    ],
)
def test_parse_as_accepts_only_valid_literals_for_type(spark, sql_type, valid, invalid):
    assert_evaluates_to(
        spark, parse_as("v", sql_type), valid | dict.fromkeys([*invalid, None])
    )


def test_classify_value_infers_type_from_trimmed_text(spark):
    texts_by_type = {
        "INT": ["1", " -12\t", "+007", "9" * 30],
        "FLOAT": ["1.0", "41E207", ".5", "5."],
        "DATE": ["2024-02-29", " 2024-01-01T10:00:00", "2024-01-01 10:00:00"],
        "TEXT": [
            None,
            "",
            "true",
            "[1]",
            "NaN",
            "1d",
            "2023-02-29",
            "2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00.5",
        ],
    }
    assert_evaluates_to(
        spark,
        classify_value("v"),
        {
            text: value_type
            for value_type, texts in texts_by_type.items()
            for text in texts
        },
    )


def test_deterministic_rand_uses_md5_prefix(spark):
    expected = {
        key: int(hashlib.md5(f"99|{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in (1, 5_000_000_000)
    }
    assert_evaluates_to(spark, deterministic_rand(99, "v"), expected, "bigint")


def test_decode_objects_requires_well_formed_array_of_objects(spark):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{}] x",
        "[{}][{}]",
        "[{}",
        "[{'a': 1}]",
    ]
    invalid += [
        '[{"a": NaN}]',
        '[{"a": 01.5}]',
        '[{"a": 1.5.5}]',
        '[{"a": [1,]}]',
        '[{"a": -01}]',
        '[{"a": 1.5e}]',
    ]
    expected_sizes = {
        "[]": 0,
        " [{}] ": 1,
        '[{"a": 1}, {"b": {"c": []}}]': 2,
    } | dict.fromkeys(invalid)
    for object_type in ("struct<>", "struct<a: string>", "map<string, string>"):
        assert_evaluates_to(
            spark,
            F.array_size(decode_objects(quote_raw_values("v"), object_type)),
            expected_sizes,
        )


def test_json_decoding_rejects_trailing_content(spark):
    suffixes = [
        "",
        ',"x":1',
        ',"value":[]',
        ',"value":null',
        ',"closed":true}',
        "}}",
        '},"members":{"value":[]',
    ]
    expected_sizes = {
        f'[{{"a":1}}]{suffix}': None if suffix else 1 for suffix in suffixes
    }
    assert_evaluates_to(
        spark,
        F.array_size(decode_objects(quote_raw_values("v"), "struct<>")),
        expected_sizes,
    )
    assert_evaluates_to(
        spark,
        decode_strict("v", "struct<rpm: int>"),
        {'{"rpm":1}': {"rpm": 1}, '{"rpm":1},"rpm":9': None},
    )


def test_json_decoding_preserves_raw_text_of_nested_values(spark):
    nested_values = [
        '[2048, "x", 1.50]',
        "[[1.50], 2]",
        "[1,\n\t2]",
        '["]\\"", "a: [1.0]", "\\u00e9"]',
        '[{"k": 1.50}]',
        "{}",
    ]
    valid = {
        f'[{{"a": {text}, "b": 1.50}}]': {"a": text, "b": "1.50"}
        for text in nested_values
    }
    invalid = dict.fromkeys(
        f'[{{"a": {text}}}]'
        for text in ('["x" 1]', "[[1,]]", "['x']", '["x"}', '[\x01["x"]\x01]')
    )
    assert_evaluates_to(
        spark,
        decode_objects(quote_raw_values("v"), "struct<a: string, b: string>")[0],
        valid | invalid,
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    values = ['"1"', "1.0", '[1, {"b": 5}]', "99999999999", "true", '{"b": 7}']
    expected = {f'{{"a": {value}, "b": 2}}': {"a": None, "b": 2} for value in values}
    assert_evaluates_to(spark, decode_strict("v", "struct<a: int, b: int>"), expected)


JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,8})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
JSON_ARRAYS = st.lists(JSON_NUMBERS | st.just("null"), max_size=3).map(
    lambda items: f"[{', '.join(items)}]"
)
SPECIAL_CHAR_TEXT = st.text(alphabet='":\\,[]{} 01.e-é\n', max_size=12)
JSON_LITERALS = st.one_of(
    JSON_NUMBERS, JSON_ARRAYS, st.just("true"), SPECIAL_CHAR_TEXT.map(json.dumps)
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(SPECIAL_CHAR_TEXT, JSON_LITERALS, max_size=4),
        min_size=20,
        max_size=30,
    )
)
def test_json_decoding_preserves_raw_text_of_values(spark, records):
    objects = (
        ", ".join(f"{json.dumps(name)} : {text}" for name, text in record.items())
        for record in records
    )
    document = "[{" + "},{".join(objects) + "}]"
    expected = [
        [
            (name, json.loads(text) if text.startswith('"') else text)
            for name, text in record.items()
        ]
        for record in records
    ]
    assert_evaluates_to(
        spark,
        decode_objects(quote_raw_values("v"), "map<string, string>"),
        {document: expected},
    )


def test_json_decoding_preserves_raw_text_of_very_long_values(spark):
    long_list = "[" + ", ".join(["2048"] * 200_000) + "]"
    long_text = json.dumps('\\"' * 200_000)
    document = f'[{{"text": {long_text}, "list": {long_list}}}{",{}" * 200_000}]'
    assert_evaluates_to(
        spark,
        decode_objects(quote_raw_values("v"), "struct<list: string>")[0]["list"],
        {document: long_list},
    )


def test_json_encoding_preserves_nulls_and_microseconds(spark):
    encoded_df = create_df(
        spark, "date timestamp, n int", [(at(0.000001), None)]
    ).select(encode_object(["n", "date"]))
    assert collect_sorted_rows(encoded_df) == [
        ('{"n":null,"date":"2024-05-01T13:00:00.000001+00:00"}',)
    ]


def test_conditions_filter_rows_and_serialize_to_query_params(spark):
    conditions = [
        Condition("flag", "=", "A&B c"),
        Condition("date", ">=", START),
        Condition("n", "<", 2),
    ]
    rows = [
        ("A&B c", START, 1),
        ("A&B c", at(-1), 1),
        ("A&B c", START, None),
        ("a&b c", START, 1),
    ]
    assert (
        collect_sorted_rows(
            create_df(spark, "flag string, date timestamp, n int", rows).filter(
                all_of(conditions)
            )
        )
        == rows[:1]
    )
    query_params = [condition.as_query() for condition in conditions]
    assert query_params == [
        "flag=A%26B%20c",
        "date>=2024-05-01T13%3A00%3A00%2B00%3A00",
        "n<2",
    ]
    with pytest.raises(ValueError, match="unknown comparison"):
        Condition("n", "!=", 1)


def test_compounds_and_gaps_are_parsed_strictly(spark):
    assert_evaluates_to(
        spark,
        racing.compound_code("v"),
        {"SOFT": 1, "UNKNOWN": 7, "soft": -1, "HARD ": -1, None: -1},
    )
    assert_evaluates_to(
        spark,
        racing.gap_seconds("v"),
        {"+1.25": 1.25, "0": 0.0, "1.": None, "1e2": None, "+1 LAP": None},
    )
    assert_evaluates_to(
        spark,
        racing.gap_laps("v"),
        {"+1 LAP": 1, "+12 LAPS": 12, "+12345 LAPS": None, "+1 lap": None, "1": None},
    )
