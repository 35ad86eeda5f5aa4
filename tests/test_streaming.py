"""Tests for streaming job output, state and recovery. All test messages are synthetic."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from chicane import tables
from chicane.duckdb_sql import load_statement
from chicane.sources.exports import Exports
from chicane.sources.store import Store
from chicane.sources.topics import FolderTopics
from chicane.streaming import boards, enrichment, landing, queries
from chicane.streaming.messages import CAR_FEED, FEEDS, POSITION_FEED
from chicane.streaming.publishing import publish_history, relay, republish
from chicane.streaming.recovery import simulate_live_restart
from chicane.streaming.runner import insert_into
from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    text_at,
    write_exports,
)

CAR = {"session_key": 1, "driver_number": 7, "meeting_key": 10}
CAR_SECOND_KEY = ("driver_number", "session_key", "meeting_key", "event_second")


def update(time, position, received=None):
    return POSITION_FEED.topic, time, {"position": position}, received


def sample(time, speed, received=None):
    return CAR_FEED.topic, time, {"speed": speed}, received


class StreamHarness:
    """Publish test events to the position and car topics and provide a shared checkpoint location."""

    def __init__(self, spark, folder):
        self.topics = FolderTopics(spark, str(folder / "topics"), batches=1)
        self.checkpoint = str(folder / "checkpoint")
        self.sent = 0

    def send(self, *events):
        rows = [
            (
                message_id,
                topic,
                at(received or time),
                json.dumps(CAR | {"date": text_at(time)} | fields),
            )
            for message_id, (topic, time, fields, received) in enumerate(
                events, self.sent
            )
        ]
        self.sent += len(rows)
        republish(
            create_df(self.topics.spark, tables.TOPIC_MESSAGES.ddl, rows), self.topics
        )

    def streams(self):
        return [self.topics.subscribe(feed.topic) for feed in FEEDS]


@pytest.fixture
def wire(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def read_valid_events(folder, topic, *columns):
    events = collect_sorted_rows(
        run_sql(folder, load_statement("decoded_events")), "topic", "verdict", *columns
    )
    return {event[2:] for event in events if event[:2] == (topic, "ok")}


def assert_enriched(actual, updates, samples):
    """Assert that exactly the updates with a same-second sample appear, sharing one sampled speed per car and second."""
    speeds_by_key = defaultdict(set)
    for *join_key, speed in samples:
        speeds_by_key[tuple(join_key)].add(speed)
    expected = {(*row[:3], *row[4:]) for row in updates if row[:4] in speeds_by_key}
    assert (
        expected
        and {row[:5] for row in actual} == expected
        and len(actual) == len(expected)
    )
    selected_speeds = {}
    for *car_key, time, _, speed in actual:
        join_key = (*car_key, time.replace(microsecond=0))
        assert (
            speed in speeds_by_key[join_key]
            and selected_speeds.setdefault(join_key, speed) == speed
        )


def assert_recording_enriched(result_df, folder):
    updates = read_valid_events(
        folder, POSITION_FEED.topic, *CAR_SECOND_KEY, "event_time", "position"
    )
    assert_enriched(
        collect_sorted_rows(result_df),
        updates,
        read_valid_events(folder, CAR_FEED.topic, *CAR_SECOND_KEY, "speed"),
    )


@pytest.mark.parametrize(
    "query", [queries.live_position_speed, queries.live_position_speed_restart]
)
def test_live_enrichment_matches_brute_force_join(spark, folder, query):
    assert_recording_enriched(query(spark, folder), folder)


def test_restart_replays_only_uncommitted_batch(spark, odd_folder, wire, store):
    batch_ids = []

    def sink(batch_df, batch_id):
        batch_ids.append(batch_id)
        store.insert_new(tables.POSITION_SPEED, batch_df)

    simulate_live_restart(
        Exports(spark, odd_folder).raw(tables.TOPIC_MESSAGES),
        wire.topics,
        sink,
        wire.checkpoint,
        0.8,
    )
    assert (
        batch_ids == sorted(batch_ids)
        and len(batch_ids) == len(set(batch_ids)) + 1
        and batch_ids.count(0) == 1
    )
    assert_recording_enriched(store.scan(tables.POSITION_SPEED), odd_folder)


def test_history_replay_matches_brute_force_join(spark, folder):
    updates, samples = [], []
    columns = ("feed", *CAR_SECOND_KEY[:3], "date", "position", "speed")
    for feed, *car_key, time, position, speed in collect_sorted_rows(
        run_sql(folder, load_statement("feed_events")), *columns
    ):
        join_key = (*car_key, time.replace(microsecond=0))
        if feed == "position":
            updates.append((*join_key, time, position))
        elif None not in car_key:
            samples.append((*join_key, speed))
    assert_enriched(
        collect_sorted_rows(queries.replay_position_speed(spark, folder)),
        updates,
        samples,
    )


def test_downsampling_keeps_one_intact_sample_per_car_and_second(spark, folder):
    samples = read_valid_events(folder, CAR_FEED.topic, *tables.CAR_SECONDS.columns)
    actual = collect_sorted_rows(queries.stream_car_seconds(spark, folder))
    assert set(actual) <= samples
    assert [row[:4] for row in actual] == sorted({row[:4] for row in samples})


def test_events_join_across_runs_within_lateness_limit_despite_clock_skew(wire, store):
    def run_enrichment():
        sink = insert_into(store, tables.POSITION_SPEED)
        enrichment.run_position_speed(wire.topics.subscribe(), sink, wire.checkpoint)

    wire.send(
        update(1.1, 3),
        update(2, 4),
        update(1e8, 5, received=61.9),
        sample(2e8, 1, received=61.9),
    )
    run_enrichment()
    wire.send(
        sample(1.9, 300, received=61.9),
        sample(2, 301, received=62.000001),
        sample(1e8, 302, received=500),
    )
    run_enrichment()
    run_enrichment()
    assert collect_sorted_rows(
        store.scan(tables.POSITION_SPEED), "position", "speed"
    ) == [(3, 300), (5, 302)]


def test_running_query_processes_newly_published_messages(wire, store):
    sink = insert_into(store, tables.POSITION_SPEED)
    query = enrichment.run_position_speed(
        wire.topics.subscribe(), sink, wire.checkpoint, every="100 milliseconds"
    )
    try:
        for start in (0, 2000):
            wire.send(
                *(
                    make_event(start + 100 * n, n)
                    for n in range(20)
                    for make_event in (update, sample)
                )
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.scan(tables.POSITION_SPEED).count() == 40


def test_state_is_evicted_after_lateness_limit(wire, store):
    state_row_counts = []
    sink = insert_into(store, tables.POSITION_SPEED)
    for start in (0, 300, 600):
        wire.send(
            *(
                make_event(start + i / 10, 1)
                for i in range(100)
                for make_event in (update, sample)
            )
        )
        query = enrichment.run_position_speed(
            wire.topics.subscribe(), sink, wire.checkpoint
        )
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )
    assert state_row_counts == [10, 10, 10]
    assert store.scan(tables.POSITION_SPEED).count() == 300


@pytest.mark.parametrize(("quiet", "busy"), [(update, sample), (sample, update)])
def test_state_stays_bounded_while_one_topic_is_idle(wire, store, quiet, busy):
    state_row_counts = []
    sink = insert_into(store, tables.POSITION_SPEED)
    wire.send(quiet(0, 1))
    for start in (0, 600, 1200):
        wire.send(*(busy(start + second, 1) for second in range(10)))
        query = enrichment.run_position_speed(
            wire.topics.subscribe(), sink, wire.checkpoint
        )
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts == [10, 10, 10]


def test_unmatched_updates_are_reported_during_telemetry_outage(wire, store):
    wire.send(sample(0, 100), *(update(60 * minute, minute) for minute in range(21)))
    sink = insert_into(store, tables.UNMATCHED_POSITIONS)
    enrichment.run_unmatched_positions(wire.topics.subscribe(), sink, wire.checkpoint)
    assert collect_sorted_rows(store.scan(tables.UNMATCHED_POSITIONS), "position") == [
        (minute,) for minute in range(1, 19)
    ]


def test_relay_prevents_data_loss_when_one_topic_lags(spark, wire, store, tmp_path):
    for make_event in (update, sample):
        wire.send(*(make_event(100 * n, n) for n in range(20)))
    relay_topics = FolderTopics(spark, str(tmp_path / "log"), batches=4)
    relay(
        spark.readStream.schema(tables.TOPIC_MESSAGES.ddl).parquet(wire.topics.path),
        relay_topics,
        str(tmp_path / "relay"),
    )
    enrichment.run_position_speed(
        relay_topics.subscribe(),
        insert_into(store, tables.POSITION_SPEED),
        wire.checkpoint,
    )
    assert store.scan(tables.POSITION_SPEED).count() == 20


def test_update_is_reported_unmatched_only_after_lateness_limit(spark, wire, store):
    sink = insert_into(store, tables.UNMATCHED_POSITIONS)

    def send_and_collect_unmatched(*events):
        wire.send(*events)
        enrichment.run_unmatched_positions(
            wire.topics.subscribe(), sink, wire.checkpoint
        )
        return collect_sorted_rows(store.scan(tables.UNMATCHED_POSITIONS), "position")

    assert send_and_collect_unmatched(update(1, 1), update(2, 2), sample(50, 0)) == []
    assert send_and_collect_unmatched(
        sample(2.5, None, received=60), update(200, 3), update(201, 4), sample(201, 0)
    ) == [(1,)]
    enrichment.publish_end_of_feeds(wire.topics)
    for _ in range(2):
        enrichment.run_unmatched_positions(
            wire.topics.subscribe(), sink, wire.checkpoint
        )
    assert collect_sorted_rows(store.scan(tables.UNMATCHED_POSITIONS), "position") == [
        (1,),
        (3,),
    ]


def test_out_of_order_update_does_not_overwrite_latest_position(wire, store):
    for events in ([update(10, 5)], [update(9, 2, received=11), update(12, None)]):
        wire.send(*events)
        boards.run_leaderboard(wire.streams()[0], store, wire.checkpoint)
    assert collect_sorted_rows(store.read(tables.LEADERBOARD)) == [
        (1, 7, 5, at(10), 2, None, None)
    ]


def test_speed_windows_deduplicate_samples_and_evict_state(wire, store):
    for events in (
        [sample(1, 100)],
        [sample(1, 100, received=40), sample(29.9, 200, received=80)],
        [sample(900, 50)],
    ):
        wire.send(*events)
        query = boards.run_speed_windows(wire.streams()[1], store, wire.checkpoint)
    windows = collect_sorted_rows(
        store.read(tables.SPEED_WINDOWS), "window_start", "samples", "mean_speed"
    )
    assert windows == [(at(0), 2, 150), (at(900), 1, 50)]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_reprocessing_topic_with_new_checkpoint_adds_no_duplicates(
    wire, store, tmp_path
):
    wire.send(sample(1, 100, received=500), sample(1, 200, received=500))
    for checkpoint in ("first", "second"):
        landing.run_car_data_append(
            wire.streams()[1], store, str(tmp_path / checkpoint)
        )
        wire.send(sample(1, 300, received=600))
    assert collect_sorted_rows(store.scan(tables.CAR_DATA), "speed") == [(100,)]


class FailAfterWriteStore(Store):
    def append(self, table, df, extent=None):
        super().append(table, df, extent)
        raise ConnectionError("lost after the write")


@pytest.mark.parametrize(
    ("run", "feed", "table", "rows"),
    [
        (landing.run_decoding, CAR_FEED, tables.CAR_EVENTS, 2),
        (landing.run_car_data_append, CAR_FEED, tables.CAR_DATA, 2),
        (boards.run_speed_windows, CAR_FEED, tables.SPEED_WINDOWS, 2),
        (boards.run_leaderboard, POSITION_FEED, tables.LEADERBOARD, 1),
    ],
)
def test_replayed_batch_adds_no_duplicates(spark, wire, store, run, feed, table, rows):
    wire.send(update(1, 1), sample(1, 100), sample(31, 200))
    with pytest.raises(StreamingQueryException, match="lost after the write"):
        run(
            wire.topics.subscribe(feed.topic),
            FailAfterWriteStore(spark, store.root),
            wire.checkpoint,
        )
    rows_before_replay = collect_sorted_rows(store.read(table))
    run(wire.topics.subscribe(feed.topic), store, wire.checkpoint)
    assert (
        collect_sorted_rows(store.read(table)) == rows_before_replay
        and len(rows_before_replay) == rows
    )


def test_rejected_messages_keep_their_payload(spark, wire, store):
    republish(
        create_df(
            spark, tables.TOPIC_MESSAGES.ddl, [(1, CAR_FEED.topic, at(0), "ping")]
        ),
        wire.topics,
    )
    landing.run_decoding(wire.topics.subscribe(), store, wire.checkpoint)
    assert collect_sorted_rows(
        store.read(tables.REJECTED_MESSAGES), "verdict", "payload"
    ) == [("malformed", "ping")]


def test_best_laps_ignore_duplicate_lap_in_later_batch(spark, store, tmp_path):
    ddl = (
        "session_key bigint, driver_number bigint, lap_number int, lap_duration double"
    )
    for laps in (
        [(1, 7, 3, 90.0), (1, 7, 1, None)],
        [(1, 7, 3, 90.0), (1, 7, 2, 90.0)],
    ):
        create_df(spark, ddl, laps).write.parquet(str(tmp_path / "laps"), mode="append")
        boards.run_best_laps(
            spark.readStream.schema(ddl).parquet(str(tmp_path / "laps")),
            store,
            str(tmp_path / "ck"),
        )
    assert collect_sorted_rows(store.read(tables.RUNNING_BEST_LAPS)) == [
        (1, 7, 2, 90.0, 3, 3)
    ]


def test_publishing_adjacent_periods_includes_boundary_sample_in_both_slices(
    spark, wire, tmp_path
):
    rows = [CAR | {"date": at(time)} for time in (10, 30, 45, 61)]
    exports = Exports(
        spark, write_exports(tmp_path / "exports", positions=rows, car_data=rows)
    )
    for start in (0, 30):
        publish_history(
            exports, wire.topics, period=(at(start), at(start) + timedelta(seconds=30))
        )
    counts_df = wire.topics.messages().groupBy("topic", "received_at").count()
    assert collect_sorted_rows(counts_df) == [
        (CAR_FEED.topic, at(30), 2),
        (CAR_FEED.topic, at(60), 2),
        (POSITION_FEED.topic, at(30), 2),
        (POSITION_FEED.topic, at(60), 1),
    ]


def test_local_session_uses_one_state_store_per_core_and_preserves_shuffle_conf(
    spark, wire, store
):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        wire.send(sample(1, 100))
        query = boards.run_speed_windows(wire.streams()[1], store, wire.checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
