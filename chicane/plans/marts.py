"""Dashboard data marts: rosters, best laps, best-lap speed traces and track maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.times import seconds_between
from chicane.operators.keyed import first_per_key, semi_join
from chicane.operators.ordering import number_by_time
from chicane.operators.temporal import find_skewed_slots, interval_join
from chicane.plans.laps import compute_lap_spans, with_next_start
from chicane.scratch import materialize
from chicane.sources.store import Store
from chicane.tables import (
    BEST_LAP_SPEED,
    BEST_LAPS,
    CAR_DATA,
    CIRCUIT_POINTS,
    DRIVER_SESSION,
    DRIVERS,
    LAP_KEY,
    LAPS,
    ROSTER,
    SAMPLE_KEY,
    SESSIONS,
)


def session_roster(sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the drivers in each session, with the session details."""
    return (
        drivers.select(*DRIVER_SESSION, "broadcast_name")
        .join(sessions, "session_key")
        .select(*ROSTER.columns)
    )


def best_laps(laps: DataFrame) -> DataFrame:
    """Return each driver-session's fastest lap and its interval. Uses the earliest lap if tied or none is timed."""
    fastest_first = [F.asc_nulls_last("lap_duration"), "lap_number"]
    return first_per_key(
        with_next_start(laps).select(*BEST_LAPS.columns), DRIVER_SESSION, fastest_first
    )


def best_lap_speed(best: DataFrame, car_data: DataFrame) -> DataFrame:
    """Return the speed samples within each best lap, with ``car_date`` as seconds since the lap started.

    Samples may have duplicates. They are deduplicated after the join, when only one lap per driver remains.
    """
    samples = car_data.select(*SAMPLE_KEY, "speed")
    skewed_slots = find_skewed_slots(samples, DRIVER_SESSION, "date")
    return (
        interval_join(
            samples,
            best,
            DRIVER_SESSION,
            "date",
            "date_start",
            "next_date_start",
            crowded=skewed_slots,
        )
        .withColumns(
            {
                "lap_date_start": F.col("date_start"),
                "car_date": seconds_between("date_start", "date"),
            }
        )
        .select(*BEST_LAP_SPEED.columns)
        .distinct()
    )


def speed_delta(traces: DataFrame) -> DataFrame:
    """Compare the mean speed in each second of a driver's best lap with that of the session's fastest driver."""
    mean_speeds = (
        traces.dropna(subset=["speed"])
        .groupBy(
            *DRIVER_SESSION, "lap_duration", F.floor("car_date").alias("lap_second")
        )
        .agg(F.avg("speed").alias("mean_speed"))
    )
    reference_drivers = first_per_key(
        traces.dropna(subset=["speed"]).select(*DRIVER_SESSION, "lap_duration"),
        ["session_key"],
        [F.asc_nulls_last("lap_duration"), "driver_number"],
    ).select("session_key", F.col("driver_number").alias("reference_driver"))
    reference_speed = F.when(
        F.col("driver_number") == F.col("reference_driver"), F.col("mean_speed")
    )
    return (
        mean_speeds.join(reference_drivers, "session_key")
        .select(*DRIVER_SESSION, "lap_second", "mean_speed", "reference_driver")
        .withColumn(
            "reference_speed",
            F.max(reference_speed).over(
                Window.partitionBy("session_key", "lap_second")
            ),
        )
        .withColumn("speed_delta", F.col("mean_speed") - F.col("reference_speed"))
    )


def session_timesheet(roster: DataFrame, laps: DataFrame) -> DataFrame:
    """Rank each session's drivers by best lap time, with the gap to the fastest. Ties share a rank."""
    lap_stats = laps.groupBy(*DRIVER_SESSION).agg(
        F.count("*").alias("lap_count"), F.min("lap_duration").alias("best_lap_time")
    )
    best_time = F.col("best_lap_time")
    session_window = Window.partitionBy("session_key").orderBy(
        best_time.asc_nulls_last()
    )
    return roster.join(lap_stats, list(DRIVER_SESSION), "left").select(
        *DRIVER_SESSION,
        "year",
        "location",
        "session_name",
        "broadcast_name",
        F.coalesce("lap_count", F.lit(0)).alias("lap_count"),
        best_time,
        F.when(best_time.isNotNull(), F.rank().over(session_window)).alias("place"),
        (best_time - F.min(best_time).over(session_window)).alias("gap_to_fastest"),
    )


def compute_circuit_outlines(
    sessions: DataFrame, laps: DataFrame, location: DataFrame
) -> DataFrame:
    """Compute each circuit's outline as the ordered coordinates of its fastest lap with location data."""
    points = location.dropna(subset=["x", "y"]).select(*SAMPLE_KEY, "x", "y", "z")
    circuits = sessions.select("session_key", "circuit_key").dropna()
    lap_spans = (
        compute_lap_spans(laps)
        .dropna(subset=["lap_duration"])
        .join(circuits, "session_key")
    )

    def join_points(spans: DataFrame) -> DataFrame:
        return interval_join(
            points, spans, DRIVER_SESSION, "date", "date_start", "next_date_start"
        )

    laps_with_points = join_points(lap_spans).select(*lap_spans.columns).distinct()
    fastest_laps = materialize(
        first_per_key(laps_with_points, ["circuit_key"], ["lap_duration", *LAP_KEY]),
        "outline-laps",
    )
    outline = number_by_time(
        join_points(fastest_laps), ["circuit_key"], "date", "point_order"
    )
    return outline.select(
        *(F.col(name).cast(sql_type) for name, sql_type in CIRCUIT_POINTS.types.items())
    )


def build_roster(store: Store) -> DataFrame:
    """Insert new driver-sessions into the roster mart and return the mart."""
    store.insert_new(ROSTER, session_roster(store.read(SESSIONS), store.read(DRIVERS)))
    return store.read(ROSTER)


def build_best_laps(store: Store) -> DataFrame:
    """Insert new driver-sessions into the best-laps mart and return the mart."""
    store.insert_new(BEST_LAPS, best_laps(store.read(LAPS)))
    return store.read(BEST_LAPS)


def build_speed_traces(store: Store, best: DataFrame | None = None) -> DataFrame:
    """Upsert speed traces for the given best-laps rows (all by default) and return the speed-trace mart.

    Each driver-session's trace is fully replaced, so stale samples are removed even if the new best lap has none.
    """
    best = store.read(BEST_LAPS) if best is None else best
    traces = best_lap_speed(best, store.scan(CAR_DATA))
    store.upsert(
        BEST_LAP_SPEED,
        traces,
        instead_of=None if store.is_empty(BEST_LAP_SPEED) else best,
    )
    return store.read(BEST_LAP_SPEED)


def build_circuit_points(store: Store, location: DataFrame) -> DataFrame:
    """Upsert the outline of every circuit covered by ``location`` and return the mart."""
    store.upsert(
        CIRCUIT_POINTS,
        compute_circuit_outlines(store.read(SESSIONS), store.read(LAPS), location),
    )
    return store.read(CIRCUIT_POINTS)


def refresh_best_laps(store: Store, new_laps: DataFrame) -> DataFrame:
    """Incrementally refresh best laps for the driver-sessions in ``new_laps``, which must already be stored.

    Returns the changed rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    affected_keys = new_laps.select(*DRIVER_SESSION).distinct()
    row_struct = F.struct(*BEST_LAPS.columns)
    existing = store.lookup(BEST_LAPS, affected_keys).select(
        *DRIVER_SESSION, row_struct.alias("before")
    )
    changes = (
        best_laps(semi_join(store.read(LAPS), affected_keys, DRIVER_SESSION))
        .join(existing, list(DRIVER_SESSION), "left")
        .filter(~row_struct.eqNullSafe(F.col("before")))
        .select(
            *BEST_LAPS.columns,
            F.when(F.isnull("before"), "inserted").otherwise("updated").alias("action"),
        )
    )
    changes = materialize(changes, "best-lap-changes")
    store.upsert(BEST_LAPS, changes)
    return changes
