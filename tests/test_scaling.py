"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from chicane.cli import named_queries
from chicane.duckdb_sql import load_statement
from chicane.operators.temporal import find_skewed_slots, interval_join
from chicane.plans.features import compute_features_from_tables
from chicane.sources.exports import Exports
from chicane.sources.layout import DailyTable
from chicane.tables import DRIVER_SESSION, POSITIONS
from tests.support import (
    START,
    assert_same_table,
    get_data_folder,
    physical_plan,
    run_sql,
    settings,
)

READ_ONLY_QUERIES = [
    "endpoint_schema_profile",
    "sampled_schema_drift",
    "filtered_api_scan",
    "pending_session_requests",
    "telemetry_request_plan",
    "load_coverage",
    "key_violations",
    "lap_join_audit",
    "stint_summary",
    "session_timesheet",
    "lap_reported_gaps",
    "lap_position_updates",
    "lap_incidents",
    "lap_telemetry_summary",
    "position_speed_history",
    "telemetry_gaps",
    "speed_quantiles",
    "race_classification",
    "team_pit_ranking",
    "teammate_qualifying_gaps",
]
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def one_busy_car(spark):
    """Return two hours of position updates for a single driver-session key."""
    date = F.timestamp_millis(F.col("id") * 36 + int(START.timestamp() * 1000)).alias(
        "date"
    )
    key_cols = (
        F.lit(1).cast("bigint").alias(name) for name in (*DRIVER_SESSION, "meeting_key")
    )
    return spark.range(200_000).select(*key_cols, date, F.lit(1).alias("position"))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_single_partition_broadcast_cross_join_and_python_udfs(spark, name):
    with settings(spark, LARGE_DATA_CONF):
        plan = physical_plan(named_queries()[name](spark, get_data_folder("sf0.001")))
    assert not re.findall("SinglePartition|Broadcast|CartesianProduct|EvalPython", plan)


def test_features_shuffle_laps_only_by_driver_session_and_for_race_order(spark):
    with settings(spark, LARGE_DATA_CONF):
        plan = physical_plan(
            compute_features_from_tables(Exports(spark, get_data_folder("sf0.001")))
        )
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert len(shuffles) <= 8 and sum("lap_number" in keys for keys in shuffles) == 1


def test_features_prune_unused_columns(spark):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = physical_plan(
            compute_features_from_tables(Exports(spark, get_data_folder("sf0.001")))
        )
    assert "duration_sector_3" in plan
    assert not re.findall(
        "segments_sector|SinglePartition|Broadcast|CartesianProduct|EvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("high_speed_samples", "GreaterThanOrEqual(speed,315)"),
        ("trailing_time_slice", "LessThanOrEqual(date,"),
        ("filtered_api_scan", "EqualTo(endpoint,race_control)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, name, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert pushed in physical_plan(
            named_queries()[name](spark, get_data_folder("sf0.001"))
        )


@pytest.mark.parametrize(
    "name", ["filtered_api_scan", "endpoint_schema_profile", "feed_lateness"]
)
def test_json_is_parsed_once(spark, name):
    assert (
        physical_plan(named_queries()[name](spark, get_data_folder("sf0.001"))).count(
            "from_json"
        )
        == 1
    )


def test_interval_join_spreads_skewed_key_across_partitions(spark, one_busy_car):
    interval_df = one_busy_car.groupBy(*DRIVER_SESSION).agg(
        F.min("date").alias("since"), F.max("date").alias("until")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = interval_join(
            one_busy_car, interval_df, DRIVER_SESSION, "date", "since", "until"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 199_999 and max(partition_sizes) < 50_000


def test_interval_join_spreads_skewed_slot_across_partitions(
    spark, one_busy_car, monkeypatch
):
    monkeypatch.setattr("chicane.operators.temporal.ROWS_PER_SLOT", 2000)
    skewed_df = one_busy_car.withColumn(
        "date", F.expr("timestamp_micros(unix_micros(date) % 7200000000 div 120)")
    )
    interval_df = skewed_df.groupBy(*DRIVER_SESSION).agg(
        F.min("date").alias("since"), F.max("date").alias("until")
    )
    with settings(spark, LARGE_DATA_CONF):
        skewed_slots = find_skewed_slots(skewed_df, DRIVER_SESSION, "date")
        joined_df = interval_join(
            skewed_df,
            interval_df,
            DRIVER_SESSION,
            "date",
            "since",
            "until",
            crowded=skewed_slots,
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        skewed_slots.size == 1
        and sum(partition_sizes) == 199_999
        and max(partition_sizes) < 50_000
    )


@pytest.mark.parametrize("large", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_lap_summary_with_split_slots_matches_sql_and_shuffles_samples_once(
    spark, odd_folder, monkeypatch, large
):
    monkeypatch.setattr("chicane.operators.temporal.ROWS_PER_SLOT", 2)
    with settings(spark, large):
        summary_df = named_queries()["lap_telemetry_summary"](spark, odd_folder)
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*)\)", physical_plan(summary_df)
        )
        assert_same_table(
            summary_df.toArrow(),
            run_sql(odd_folder, load_statement("lap_telemetry_summary")),
        )
    # When the laps are not broadcast, they are shuffled by slot too.
    assert sum("time_slot" in keys for keys in shuffles) == 1 + bool(large)
    assert not any("date#" in keys or "slice#" in keys for keys in shuffles)


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, one_busy_car, tmp_path, monkeypatch
):
    monkeypatch.setattr("chicane.sources.layout.MAX_ROWS_PER_TASK", 25_000)
    daily_table = DailyTable(spark, POSITIONS, str(tmp_path / "days"))
    daily_table.rewrite(one_busy_car)
    assert len(daily_table.read().inputFiles()) == 8
