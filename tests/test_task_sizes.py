"""Tests that per-task data volume stays bounded as tables grow. All test data is synthetic."""

import re

from pyspark.sql import functions as F

from chicane.ingest.bootstrap import fill_table
from chicane.ingest.records import ResponseBatch
from chicane.plans.quality import quarantine_orphans
from chicane.sources.api import RecordedApi
from chicane.sources.exports import Exports
from chicane.sources.layout import DailyTable
from chicane.sources.topics import FolderTopics
from chicane.streaming.publishing import republish
from chicane.streaming.queries import replay_position_speed
from chicane.streaming.runner import run_stream
from chicane.tables import CAR_DATA, LAPS, QUARANTINE
from tests.support import (
    at,
    physical_plan,
    recorded,
    collect_sorted_rows,
    settings,
    text_at,
    write_exports,
    written_frames,
)

ONE_CAR = {"session_key": 1, "driver_number": 2, "meeting_key": 3}
SAMPLES = [ONE_CAR | {"date": at(second), "speed": second} for second in range(2000)]


def max_partition_size(df, partition_expr):
    return max(
        row["count"]
        for row in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )


def test_skewed_orphans_are_distributed_across_tasks_and_deduplicated(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("chicane.plans.quality.ORPHANS_PER_TASK", 500)
    exports = Exports(spark, write_exports(tmp_path / "exports", car_data=SAMPLES * 2))
    orphan_counts = collect_sorted_rows(
        quarantine_orphans(exports, store), "parent_table", "orphans"
    )
    assert orphan_counts == [("drivers", 2000), ("meetings", 2000)]
    assert store.read(QUARANTINE).count() == 4000
    assert max_partition_size(store.read(QUARANTINE), F.input_file_name()) <= 500


def test_deduplication_parallelism_scales_with_export_size(
    spark, tmp_path, monkeypatch
):
    exports = Exports(spark, write_exports(tmp_path, car_data=SAMPLES * 2))
    monkeypatch.setattr(
        "chicane.sources.exports.FILE_BYTES_PER_TASK", exports.size(CAR_DATA) // 20
    )
    samples_df = exports.read(CAR_DATA)
    assert "Aggregate" not in physical_plan(samples_df).partition("Exchange")[2]
    assert collect_sorted_rows(samples_df, "speed") == list(zip(range(2000)))
    assert max_partition_size(samples_df, F.spark_partition_id()) <= 150


def test_replay_repartitions_before_aggregating(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chicane.sources.exports.FILE_BYTES_PER_TASK", 1000)
    updates = [
        ONE_CAR | {"date": at(second), "position": 1} for second in (30, 31.5, 500)
    ]
    folder = write_exports(tmp_path, car_data=SAMPLES[:100] * 2, positions=updates * 2)
    with written_frames(spark) as written_dfs:
        enriched_df = replay_position_speed(spark, folder)
    assert collect_sorted_rows(enriched_df, "position_time", "speed") == [
        (at(30), 30),
        (at(31.5), 31),
    ]
    plan_operators = " ".join(
        re.findall("Aggregate|Exchange|FileScan", physical_plan(written_dfs[0]))
    )
    assert (
        plan_operators.count("Exchange FileScan")
        == plan_operators.count("FileScan")
        == 2
    )


def test_partition_rewrite_deduplicates_in_one_shuffle(spark, tmp_path):
    exports = Exports(spark, write_exports(tmp_path / "exports", car_data=SAMPLES * 2))
    daily_table = DailyTable(spark, CAR_DATA, str(tmp_path / "days"))
    with written_frames(spark) as written_dfs:
        daily_table.rewrite(exports.scan(CAR_DATA))
    assert not re.findall(
        "Aggregate|Exchange", physical_plan(*written_dfs).partition("Exchange")[2]
    )
    assert collect_sorted_rows(daily_table.read(), "speed") == list(zip(range(2000)))


def test_landing_parallelism_scales_with_response_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chicane.sources.api.BODY_BYTES_PER_TASK", 20_000)
    records = [ONE_CAR | {"date": text_at(second)} for second in range(2000)]
    responses = (
        {"endpoint": "car_data", "date_from": at(n), "body": records[n : n + 5]}
        for n in range(0, 2000, 5)
    )
    api = RecordedApi.from_exports(
        spark, write_exports(tmp_path, api_responses=recorded(*responses))
    )
    batch = ResponseBatch.land(api.fetch_all(["car_data"]), ["car_data"])
    assert collect_sorted_rows(batch.verdicts(), "verdict") == [("accepted",)] * 2000
    assert max_partition_size(batch.records["car_data"], F.input_file_name()) <= 400


def test_initial_load_uses_one_shuffle_and_is_idempotent(spark, store, tmp_path):
    laps = [
        ONE_CAR | {"lap_number": number, "segments_sector_1": f"[{number}]"}
        for number in range(50)
    ]
    exports = Exports(spark, write_exports(tmp_path / "exports", laps=laps * 2))
    with written_frames(spark) as written_dfs:
        assert fill_table(store, exports, LAPS) == 100
    assert physical_plan(*written_dfs).count("Exchange") == 1
    fill_table(store, exports, LAPS)
    assert collect_sorted_rows(store.scan(LAPS), "lap_number", "segments_sector_1") == [
        (n, f"[{n}]") for n in range(50)
    ]


def make_simultaneous_messages(spark, start_id, end_id):
    columns = {"topic": F.lit("a"), "received_at": F.lit(at(0)), "payload": F.lit("{}")}
    return spark.range(start_id, end_id).toDF("message_id").withColumns(columns)


def test_sort_parallelism_scales_with_message_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chicane.sources.topics.MESSAGES_PER_TASK", 100)
    topics = FolderTopics(spark, str(tmp_path))
    republish(make_simultaneous_messages(spark, 0, 4000), topics)
    assert collect_sorted_rows(topics.messages(), "message_id") == list(
        zip(range(4000))
    )
    assert max_partition_size(topics.messages(), F.input_file_name()) <= 150


def test_backlog_is_consumed_in_order_with_bounded_batch_size(
    spark, tmp_path, monkeypatch
):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    batches = []
    monkeypatch.setattr("chicane.sources.topics.MESSAGES_PER_TASK", 100)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for start_id in range(0, 1000, 200):
            republish(
                make_simultaneous_messages(spark, start_id, start_id + 200), topics
            )
        stream_df = topics.subscribe().select("message_id")
        run_stream(
            stream_df,
            lambda df, _: batches.append(collect_sorted_rows(df)),
            str(tmp_path / "checkpoint"),
        )
    assert [message_id for batch in batches for (message_id,) in batch] == list(
        range(1000)
    )
    assert max(map(len, batches)) <= 250


def test_replay_joins_events_when_slice_spans_multiple_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chicane.sources.topics.MESSAGES_PER_TASK", 3)
    updates = [
        ONE_CAR | {"date": at(second + 0.5), "position": 1} for second in range(1, 5)
    ]
    folder = write_exports(tmp_path, car_data=SAMPLES[1:5], positions=updates)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        enriched_df = replay_position_speed(spark, folder)
    assert collect_sorted_rows(enriched_df, "position_time", "speed") == [
        (at(second + 0.5), second) for second in range(1, 5)
    ]
