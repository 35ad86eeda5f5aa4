"""Live tables for the dashboard. Each micro-batch upserts only the affected rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chicane.functions.racing import is_race
from chicane.ml.serving import forecast
from chicane.session import cached
from chicane.sources.store import Store
from chicane.streaming.messages import (
    CAR_FEED,
    NO_SLACK,
    POSITION_FEED,
    with_state_watermark,
    feed_events,
)
from chicane.streaming.runner import insert_into, run_stream, upsert_into
from chicane.tables import (
    DRIVER_SESSION,
    DRIVERS,
    FORECASTS,
    LEADERBOARD,
    RUNNING_BEST_LAPS,
    SPEED_WINDOWS,
)

SPEED_WINDOW = timedelta(seconds=30)


def run_leaderboard(
    position_messages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each driver's current and best position. The current one is by event time, not arrival order.

    Names and teams are looked up per micro-batch, only for the drivers whose row changed.
    """
    standings = (
        feed_events(position_messages, POSITION_FEED)
        .dropna(subset=["position"])
        .groupBy(*DRIVER_SESSION)
        .agg(
            F.max(F.struct("event_time", "message_id", "position")).alias("latest"),
            F.min("position").alias("best_position"),
        )
        .select(
            *DRIVER_SESSION,
            "latest.position",
            F.col("latest.event_time").alias("position_time"),
            "best_position",
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as changed_df:
            store.upsert(
                LEADERBOARD,
                changed_df.join(
                    store.lookup(DRIVERS, changed_df), list(DRIVER_SESSION), "left"
                ),
            )

    return run_stream(standings, upsert_batch, checkpoint, every, mode="update")


def run_speed_windows(
    car_messages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    slack: timedelta = NO_SLACK,
    width: timedelta = SPEED_WINDOW,
) -> StreamingQuery:
    """Aggregate each car's speed over tumbling event-time windows, updating open windows as data arrives."""
    speeds = (
        feed_events(car_messages, CAR_FEED)
        .select(*DRIVER_SESSION, "event_time", "speed")
        .dropna(subset=["speed"])
    )
    windows = (
        with_state_watermark(speeds, "event_time", car_messages, slack)
        .distinct()
        .groupBy(
            *DRIVER_SESSION, F.window("event_time", f"{width.total_seconds()} seconds")
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("speed").alias("min_speed"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return run_stream(
        windows, upsert_into(store, SPEED_WINDOWS), checkpoint, every, mode="update"
    )


def run_best_laps(
    laps: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each driver's best lap, tolerating out-of-order and duplicate laps."""
    lap_sort_key = F.struct(
        F.isnull("lap_duration").alias("untimed"), "lap_duration", "lap_number"
    )
    best_laps = (
        laps.groupBy(*DRIVER_SESSION)
        .agg(
            F.min(lap_sort_key).alias("best"),
            F.size(F.collect_set("lap_number")).cast("bigint").alias("laps_seen"),
            F.max("lap_number").alias("last_lap_number"),
        )
        .select(
            *DRIVER_SESSION,
            "best.lap_number",
            "best.lap_duration",
            "laps_seen",
            "last_lap_number",
        )
    )
    return run_stream(
        best_laps,
        upsert_into(store, RUNNING_BEST_LAPS),
        checkpoint,
        every,
        mode="update",
    )


def run_next_lap_forecast(
    features: DataFrame,
    model_folder: str,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Forecast each driver's next lap time from every incoming race lap, using a saved model."""
    forecasts = forecast(features.filter(is_race()), model_folder)
    forecasts = forecasts.withColumnRenamed(
        "prediction", "predicted_next_lap_time"
    ).select(*FORECASTS.columns)
    return run_stream(forecasts, insert_into(store, FORECASTS), checkpoint, every)
