"""Entry points for running the streaming jobs on a folder of exports.

Each job reads its input as a stream and returns the output table once all input is processed. When arrival
order matters, the input is first replayed to topics. Topics, checkpoints and tables are written to the
cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane import tables
from chicane.ml import serving, splits
from chicane.ml.training import build_model_features, build_training_set
from chicane.scratch import scratch_path
from chicane.sources.exports import Exports
from chicane.sources.store import Store
from chicane.sources.topics import FolderTopics, read_file_stream, write_stream_files
from chicane.streaming import boards, enrichment, landing
from chicane.streaming.messages import (
    CAR_FEED,
    FEEDS,
    POSITION_FEED,
    Feed,
    summarize_arrival_delays,
)
from chicane.streaming.publishing import publish_history, republish
from chicane.streaming.recovery import simulate_live_restart
from chicane.streaming.runner import insert_into, run_stream

_ARRIVAL_BATCHES = 3


def _new_checkpoint_path(spark: SparkSession) -> str:
    return scratch_path(spark, "checkpoint")


def _publish_recorded_messages(
    spark: SparkSession, folder: str, feed: Feed | None = None
) -> FolderTopics:
    """Publish the recorded messages to new scratch topics, optionally filtered to one feed."""
    messages_df = Exports(spark, folder).raw(tables.TOPIC_MESSAGES)
    topics = FolderTopics(spark, scratch_path(spark, "topics"))
    republish(
        messages_df.filter(F.col("topic") == feed.topic) if feed else messages_df,
        topics,
    )
    return topics


def _publish_exported_feeds(
    spark: SparkSession, folder: str, feeds: Sequence[Feed]
) -> FolderTopics:
    topics = FolderTopics(spark, scratch_path(spark, "topics"))
    publish_history(Exports(spark, folder), topics, feeds)
    return topics


def _read_published_messages(topics: FolderTopics) -> DataFrame:
    return topics.messages().select(
        "topic", F.col("received_at").alias("slice_end"), *tables.SAMPLE_KEY, "payload"
    )


def _stream_lap_table(
    laps: DataFrame, table: tables.Table, order_by: Sequence[str]
) -> DataFrame:
    """Write lap rows to files and read them back as a stream."""
    spark = laps.sparkSession
    path = scratch_path(spark, "arrivals")
    write_stream_files(laps, path, order_by, laps.columns)
    return read_file_stream(spark, path, table.ddl, _ARRIVAL_BATCHES)


def _run_enrichment(topics: FolderTopics) -> DataFrame:
    store = Store.working(topics.spark)
    messages_df = topics.subscribe(*(feed.topic for feed in FEEDS))
    enrichment.run_position_speed(
        messages_df,
        insert_into(store, tables.POSITION_SPEED),
        _new_checkpoint_path(topics.spark),
    )
    return store.read(tables.POSITION_SPEED)


def publish_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored position updates in 30-second slices, and read the messages back."""
    return _read_published_messages(
        _publish_exported_feeds(spark, folder, [POSITION_FEED])
    )


def publish_car_data(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored telemetry in 30-second slices (both bounds inclusive), and read the messages back."""
    return _read_published_messages(_publish_exported_feeds(spark, folder, [CAR_FEED]))


def live_position_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each recorded position message with the car's speed in the same second."""
    return _run_enrichment(_publish_recorded_messages(spark, folder))


def replay_position_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay historical data to both topics and process it with the live enrichment job."""
    return _run_enrichment(_publish_exported_feeds(spark, folder, FEEDS))


def live_position_speed_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Inject a failure midway through the live job, restart it, and return a raw scan of its output table."""
    store = Store.working(spark)
    topics = FolderTopics(spark, scratch_path(spark, "topics"), batches=1)
    messages_df = Exports(spark, folder).raw(tables.TOPIC_MESSAGES)
    simulate_live_restart(
        messages_df,
        topics,
        insert_into(store, tables.POSITION_SPEED),
        _new_checkpoint_path(spark),
    )
    return store.scan(tables.POSITION_SPEED)


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each recorded message into a typed event with a validation status."""
    store = Store.working(spark)
    landing.run_decoding(
        Exports(spark, folder).stream(tables.TOPIC_MESSAGES),
        store,
        _new_checkpoint_path(spark),
    )
    return landing.read_decoded_messages(store)


def stream_car_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample live telemetry to one sample per car per second."""
    store = Store.working(spark)
    samples_df = enrichment.downsample_telemetry(
        _publish_recorded_messages(spark, folder, CAR_FEED).subscribe()
    )
    run_stream(
        samples_df, insert_into(store, tables.CAR_SECONDS), _new_checkpoint_path(spark)
    )
    return store.read(tables.CAR_SECONDS)


def stream_unmatched_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return position updates that the live job drops because they have no telemetry in the same second."""
    store = Store.working(spark)
    topics = _publish_recorded_messages(spark, folder)
    enrichment.publish_end_of_feeds(topics)
    sink = insert_into(store, tables.UNMATCHED_POSITIONS)
    enrichment.run_unmatched_positions(
        topics.subscribe(), sink, _new_checkpoint_path(spark)
    )
    return store.read(tables.UNMATCHED_POSITIONS)


def stream_car_data_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append live telemetry to the stored table and return the newly inserted rows."""
    store = Store.working(spark, folder)
    landing.run_car_data_append(
        _publish_recorded_messages(spark, folder, CAR_FEED).subscribe(),
        store,
        _new_checkpoint_path(spark),
    )
    return store.without_exports().read(tables.CAR_DATA)


def stream_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's current and best position, enriched with name and team."""
    store = Store.working(spark, folder)
    messages_df = (
        Exports(spark, folder)
        .stream(tables.TOPIC_MESSAGES)
        .filter(F.col("topic") == POSITION_FEED.topic)
    )
    boards.run_leaderboard(messages_df, store, _new_checkpoint_path(spark))
    return store.read(tables.LEADERBOARD)


def stream_speed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each car's live speed over 30-second windows."""
    store = Store.working(spark)
    boards.run_speed_windows(
        _publish_recorded_messages(spark, folder, CAR_FEED).subscribe(),
        store,
        _new_checkpoint_path(spark),
    )
    return store.read(tables.SPEED_WINDOWS)


def stream_best_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each driver's best lap as laps arrive."""
    store = Store.working(spark)
    laps = (
        Exports(spark, folder).scan(tables.LAPS).select(*tables.LAP_KEY, "lap_duration")
    )
    lap_stream = _stream_lap_table(
        laps, tables.LAPS, ["lap_number", *tables.DRIVER_SESSION]
    )
    boards.run_best_laps(lap_stream, store, _new_checkpoint_path(spark))
    return store.read(tables.RUNNING_BEST_LAPS)


def stream_next_lap_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a next-lap model, then score each race lap as it arrives."""
    features_df = build_model_features(Exports(spark, folder))
    model_path = scratch_path(spark, "model")
    store = Store.working(spark)
    if serving.save_next_lap_model(
        splits.by_session(build_training_set(features_df)).side("train"), model_path
    ):
        feature_stream = _stream_lap_table(features_df, tables.FEATURES, tables.LAP_KEY)
        boards.run_next_lap_forecast(
            feature_stream, model_path, store, _new_checkpoint_path(spark)
        )
    return store.read(tables.FORECASTS)


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival delays and late-message counts for the recorded messages, by topic and session."""
    return summarize_arrival_delays(Exports(spark, folder).raw(tables.TOPIC_MESSAGES))
