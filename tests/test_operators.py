"""Compare the generic operators with brute-force results on skewed random data (one key has half the rows)."""

import random
from datetime import timedelta
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from chicane.operators.constraints import count_key_violations, find_orphan_keys
from chicane.operators.keyed import (
    BROADCAST_ROWS,
    Lookup,
    anti_join,
    first_per_key,
    semi_join,
)
from chicane.operators.ordering import (
    number_by_time,
    compute_order_statistics,
    percentile_rank,
    upper_middle_rank,
    write_in_order,
)
from chicane.operators.temporal import (
    as_of_join,
    find_gaps,
    interval_join,
    count_changes_per_slice,
    filter_trailing_window,
)
from tests.support import at, create_df, physical_plan, collect_sorted_rows, settings

SERIES_SCHEMA = "k int, t timestamp, v int"
BUCKET_WIDTHS = [timedelta(seconds=1), timedelta(minutes=1)]
KEYS = (0, 0, 0, 1, 2, 3)


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(5)
    key_times = sorted(
        {(rng.choice(KEYS), at(rng.randrange(2400) / 4)) for _ in range(500)}
    )
    return [(key, time, rng.choice([1, 2, 2, 3, None])) for key, time in key_times]


def filter_by_key(entries, key):
    return [entry for entry in entries if entry[0] == key]


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_interval_join_matches_nested_loop_join(spark, entries, width):
    rng = random.Random(6)
    bounds = [(rng.choice(entries)[1], rng.choice(entries)[1]) for _ in range(60)]
    bounds += [(at(-3e9), at(3e9)), (None, at(500)), (at(5), None), (at(5), at(5))]
    intervals = [
        (rng.choice(KEYS), interval_id, *pair)
        for interval_id, pair in enumerate(bounds)
    ]
    expected = [
        (key, time, interval_id)
        for key, time, _ in entries
        for interval_key, interval_id, start, end in intervals
        if key == interval_key and start and end and start <= time < end
    ]
    intervals_df = create_df(
        spark, "k int, number int, since timestamp, until timestamp", intervals
    )
    joined_df = interval_join(
        create_df(spark, SERIES_SCHEMA, entries),
        intervals_df,
        ["k"],
        "t",
        "since",
        "until",
        width,
    )
    assert collect_sorted_rows(joined_df, "k", "t", "number") == expected


@pytest.mark.parametrize("salts", [1, 5])
@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_as_of_join_takes_all_values_from_latest_record(spark, entries, width, salts):
    rng = random.Random(7)
    key_times = [
        (rng.choice([*KEYS, 9]), at(rng.randrange(-20, 700))) for _ in range(150)
    ]
    key_times += [entry[:2] for entry in entries[::20]] + [
        (0, None),
        (0, at(1e9)),
        (0, at(1e9)),
    ]
    left_rows = [(row_id, *key_time) for row_id, key_time in enumerate(key_times)]
    expected = [
        (
            row_id,
            *max(
                (e[1:] for e in filter_by_key(entries, key) if time and e[1] <= time),
                default=(None, None),
            ),
        )
        for row_id, key, time in left_rows
    ]
    left_df = create_df(spark, "number int, k int, asked timestamp", left_rows)
    joined_df = as_of_join(
        left_df,
        create_df(spark, SERIES_SCHEMA, [*entries, (0, None, 5)]),
        ["k"],
        "asked",
        "t",
        width,
        salts,
    )
    assert collect_sorted_rows(joined_df, "number", "t", "v") == expected


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_changes_are_counted_across_slice_boundaries(spark, entries, width):
    expected = [
        (
            key,
            sum(
                None not in (a[2], b[2]) and a[2] != b[2]
                for a, b in pairwise(filter_by_key(entries, key))
            ),
        )
        for key in range(4)
    ]
    slices_df = count_changes_per_slice(
        create_df(spark, SERIES_SCHEMA, entries), ["k"], "t", "v", width=width
    )
    assert collect_sorted_rows(slices_df.groupBy("k").sum("changes")) == expected


def test_find_gaps_returns_only_gaps_above_threshold(spark, entries):
    threshold = timedelta(seconds=5)
    expected = [
        (a[0], a[1], b[1], (b[1] - a[1]).total_seconds())
        for a, b in pairwise(entries)
        if a[0] == b[0] and b[1] - a[1] > threshold
    ]
    assert any(b[1] - a[1] == threshold for a, b in pairwise(entries))
    assert (
        collect_sorted_rows(
            find_gaps(
                create_df(spark, SERIES_SCHEMA, entries * 2), ["k"], "t", threshold
            )
        )
        == expected
    )


def test_trailing_window_supports_inclusive_and_exclusive_start(spark):
    series_df = create_df(
        spark,
        "t timestamp",
        [(at(second),) for second in (-0.000001, 0, 30, 30.000001)],
    )
    assert collect_sorted_rows(
        filter_trailing_window(series_df, "t", at(30), timedelta(seconds=30), True)
    ) == [(at(0),), (at(30),)]
    assert collect_sorted_rows(
        filter_trailing_window(series_df, "t", at(30), timedelta(seconds=30), False)
    ) == [(at(30),)]


def test_row_numbers_are_assigned_per_key(spark, entries):
    expected = [
        (*entry, row_number)
        for key in range(4)
        for row_number, entry in enumerate(filter_by_key(entries, key), 1)
    ]
    assert (
        collect_sorted_rows(
            number_by_time(create_df(spark, SERIES_SCHEMA, entries), ["k"], "t", "n"),
            "k",
            "t",
            "v",
            "n",
        )
        == expected
    )


def test_write_in_order_assigns_global_row_numbers_across_files(
    spark, entries, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = write_in_order(
            create_df(spark, SERIES_SCHEMA, entries[::-1]),
            ["k", "t"],
            str(tmp_path / "log"),
            "n",
        )
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *entry) for row_number, entry in enumerate(entries, 1)
    ]
    files = sorted((tmp_path / "log").glob("part-*"))
    assert len(files) > 4
    assert [
        row.k for file in files for row in spark.read.parquet(str(file)).collect()
    ] == [e[0] for e in entries]


@pytest.mark.parametrize("band_width", [0.1, 1000])
def test_order_statistics_are_exact(spark, band_width):
    rng = random.Random(8)
    rows = [(rng.choice(KEYS), round(rng.gauss(0, 2), 1)) for _ in range(300)] + [
        (7, 1e300),
        (0, None),
        (8, None),
    ]
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (0, 5, 50)} | {
        "high": upper_middle_rank
    }
    expected = []
    for key in (0, 1, 2, 3, 7):
        values = sorted(value for k, value in rows if k == key and value is not None)
        n = len(values)
        expected.append(
            (
                key,
                n,
                values[0],
                values[ceil(n / 20) - 1],
                values[(n - 1) // 2],
                values[n // 2],
            )
        )
    assert (
        collect_sorted_rows(
            compute_order_statistics(
                create_df(spark, "k int, v double", rows), ["k"], "v", ranks, band_width
            )
        )
        == expected
    )


def test_nulls_match_only_in_nullable_key_columns(spark):
    df = create_df(spark, "a int, b int", [(1, None), (1, 2), (None, 2)])
    assert collect_sorted_rows(semi_join(df, df, ["a", "b"], nullable=["b"])) == [
        (1, None),
        (1, 2),
    ]
    assert collect_sorted_rows(anti_join(df, df, ["a", "b"])) == [(None, 2), (1, None)]


def test_first_per_key_limits_rows_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("k", F.col("id") % 2)
    deduplicated_df = first_per_key(df, ["k"], [F.desc("id")])
    assert collect_sorted_rows(deduplicated_df) == [(998, 0), (999, 1)]
    assert "Partial" in physical_plan(deduplicated_df).partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, entries, how):
    series_df = create_df(spark, SERIES_SCHEMA, entries)
    lookup_df = create_df(spark, "k int, name string", [(0, "a"), (1, None), (9, "z")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for lookup_size, expect_broadcast in ((3, True), (BROADCAST_ROWS + 1, False)):
            joined_df = Lookup(lookup_df, ["k"], lookup_size).join_to(
                series_df, how, spread_by=["t"]
            )
            assert ("Broadcast" in physical_plan(joined_df)) == expect_broadcast
            assert collect_sorted_rows(joined_df) == collect_sorted_rows(
                series_df.join(lookup_df, "k", how)
            )


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    rows = [
        (1, 1, 5, None),
        (1, 1, 5, None),
        (1, 2, 5, None),
        (1, 2, None, 5),
        (1, 3, 5, 5),
        (2, 1, 5, 5),
    ]
    report_df = count_key_violations(
        create_df(spark, "s int, d int, a int, b int", rows), ["s", "d"], ["b"], per="s"
    )
    assert collect_sorted_rows(report_df) == [(1, 5, 3, 2, 1, 3), (2, 1, 1, 0, 0, 0)]


def test_foreign_key_containing_null_is_not_an_orphan(spark):
    child_df = create_df(spark, "s int, d int", [(1, 1), (1, 2), (1, 2), (9, None)])
    assert collect_sorted_rows(
        find_orphan_keys(
            child_df, create_df(spark, "s int, d int", [(1, 1)]), ["s", "d"]
        )
    ) == [(1, 2)]
