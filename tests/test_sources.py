"""Tests for CSV, JDBC (via an embedded database) and topic sources. All test data is synthetic."""

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F
from chicane.sources.calendar import CALENDAR_COLUMNS, read_calendar, write_calendar
from chicane.sources.exports import export_schema
from chicane.sources.folders import Folder
from chicane.sources.topics import FolderTopics, KafkaTopics, from_kafka, to_kafka
from chicane.streaming.publishing import republish
from chicane.streaming.runner import run_stream
from chicane.tables import (
    INTERVALS,
    LAPS,
    PIT,
    POSITION_SPEED,
    POSITIONS,
    SESSIONS,
    STINTS,
    TOPIC_MESSAGES,
)
from tests.support import at, create_df, collect_sorted_rows


def test_calendar_round_trips_special_characters(spark, tmp_path):
    locations = [
        'São "P", SP',
        " padded ",
        "two\nlines",
        "a\r\nb\rc",
        "back\\",
        '"',
        "#1",
        "null",
        "",
        None,
    ]
    sessions = [
        {
            "session_key": key,
            "location": location,
            "gmt_offset": "-04:00:00",
            "date_start": "2024-05-01T09:00:00-04:00",
        }
        for key, location in enumerate(locations)
    ]
    write_calendar(
        create_df(spark, export_schema(SESSIONS), sessions).repartition(3),
        str(tmp_path / "calendar"),
    )
    calendar_df = read_calendar(spark, str(tmp_path / "calendar"))
    assert collect_sorted_rows(
        calendar_df, "session_key", "location", "gmt_offset", "date_start"
    ) == [
        (key, location or None, "-04:00:00", at(0))
        for key, location in enumerate(locations)
    ]


def test_read_calendar_parses_handwritten_csv_and_rejects_invalid_header(
    spark, tmp_path
):
    record = "1,Race,2024-05-01T13:00:00+00:00,soon,-04:00:00,Race,10,Valéria,4,NOR,Norland,5,Valeria,2024"
    header = ",".join(CALENDAR_COLUMNS)
    (tmp_path / "good.csv").write_bytes(f"{header}\r\n{record}\r\n".encode())
    (tmp_path / "bad.csv").write_bytes(
        f"{header.replace('location', 'place')}\n{record}\n".encode()
    )
    valid_df = read_calendar(spark, str(tmp_path / "good.csv"))
    assert collect_sorted_rows(
        valid_df, "location", "date_start", "date_end", "year"
    ) == [("Valéria", at(0), None, 2024)]
    with pytest.raises(Exception, match="header does not conform"):
        read_calendar(spark, str(tmp_path / "bad.csv")).collect()


@pytest.mark.parametrize("whole_seconds", [False, True], ids=["disk", "object store"])
def test_folder_topics_deliver_messages_in_arrival_order(
    spark, tmp_path, monkeypatch, whole_seconds
):
    def fake_object_store_move(_, name, new_name):
        target_path = (tmp_path / "topics" / name).rename(
            tmp_path / "topics" / new_name
        )
        os.utime(target_path, (int(time.time()),) * 2)

    if whole_seconds:
        monkeypatch.setattr(Folder, "touch", lambda *_: None)
        monkeypatch.setattr(Folder, "move", fake_object_store_move)
        monkeypatch.setattr("chicane.sources.topics.shuffle_width", lambda _: 2)
    topics = FolderTopics(spark, str(tmp_path / "topics"), batches=5)
    messages_df = create_df(
        spark,
        TOPIC_MESSAGES.ddl,
        [(n, "ab"[n % 2], at(n // 3), "{}") for n in reversed(range(200))],
    )
    republish(messages_df.filter("message_id < 100"), topics)
    republish(messages_df.filter("message_id >= 100"), topics)
    batches, published_at = [], time.time()
    run_stream(
        topics.subscribe("a"),
        lambda df, _: batches.append(collect_sorted_rows(df, "message_id")),
        str(tmp_path / "ck"),
    )
    assert len(batches) > 3
    assert all(
        file.stat().st_mtime <= published_at
        for file in tmp_path.glob("topics/*.parquet")
    )
    assert [message_id for batch in batches for (message_id,) in batch] == list(
        range(0, 200, 2)
    )


def test_publish_assigns_message_ids_after_existing_ids(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for start in (0, 20):
        messages_df = create_df(
            spark,
            "topic string, received_at timestamp",
            [("a", at(start + n)) for n in range(20)],
        )
        topics.publish(messages_df, F.lit("{}"), then_by=[])
    received_at_by_id = dict(
        collect_sorted_rows(topics.messages(), "message_id", "received_at")
    )
    assert list(received_at_by_id.values()) == [at(n) for n in range(40)]


def test_publish_sends_paced_replay_incrementally_and_backfill_in_one_batch(
    spark, monkeypatch
):
    sent_batches = []
    monkeypatch.setattr(
        KafkaTopics,
        "send",
        lambda _, df: sent_batches.append(collect_sorted_rows(df, "value")),
    )
    messages = [("a", at(n), str(n)) for n in (900, 31, 0, 30)]
    messages_df = create_df(
        spark, "topic string, received_at timestamp, n string", messages
    )
    for pause_seconds in (0.001, 0):
        KafkaTopics(spark, "broker.invalid:9092", pause_seconds=pause_seconds).publish(
            messages_df, F.col("n"), then_by=["n"]
        )
    replay_batches = [[(b"0",)], [(b"30",), (b"31",)], [(b"900",)]]
    assert sent_batches == [*replay_batches, sum(replay_batches, [])]


def test_kafka_records_are_unkeyed_and_preserve_replayed_arrival_time(spark):
    produced_df = to_kafka(
        create_df(spark, "topic string, received_at timestamp", [("a", at(30))]),
        F.lit('{"é": 1}'),
    )
    assert produced_df.columns == ["topic", "value", "headers"]
    consumed_df = produced_df.selectExpr(
        "*",
        "3L AS offset",
        "2 AS partition",
        "timestamp'2030-01-01 00:00:00Z' AS timestamp",
    )
    assert collect_sorted_rows(from_kafka(consumed_df)) == [
        (3 * 2**16 + 2, "a", at(30), '{"é": 1}')
    ]
    no_headers_df = consumed_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert (
        collect_sorted_rows(from_kafka(no_headers_df), "received_at")[0][0].year == 2030
    )
