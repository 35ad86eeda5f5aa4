"""Entry points for running the feature, mart, report and quality jobs on a folder of exports.

Jobs write their output to a new working store in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions import times
from chicane.functions.conditions import Condition
from chicane.ingest.loader import load_endpoints
from chicane.ingest.records import accepted_records, scan_endpoint
from chicane.operators.keyed import union_all
from chicane.operators.temporal import find_gaps
from chicane.plans import (
    lap_context,
    laps,
    marts,
    quality,
    races,
    refresh,
    sessions,
    telemetry,
)
from chicane.plans.features import build_features, compute_features_from_tables
from chicane.scratch import materialize, scratch_path
from chicane.sources.api import RecordedApi
from chicane.sources.exports import Exports
from chicane.sources.layout import DAY_COLUMN, DailyTable
from chicane.sources.store import Store
from chicane.tables import (
    BEST_LAPS,
    CAR_DATA,
    DRIVER_FACTS,
    DRIVER_SESSION,
    DRIVERS,
    FEATURES,
    INTERVALS,
    LAPS,
    PIT,
    POSITIONS,
    QUARANTINE,
    SESSION_LEDGER,
    SESSIONS,
    STINTS,
    WEATHER,
    Table,
)


def _read_exports(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [Exports(spark, folder).read(table) for table in tables]


def _scan(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [Exports(spark, folder).scan(table) for table in tables]


def _read_accepted_records(
    spark: SparkSession, folder: str, endpoint: str
) -> DataFrame:
    return accepted_records(
        scan_endpoint(RecordedApi.from_exports(spark, folder), endpoint), endpoint
    )


def lap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the features table and return the 21 features for every lap."""
    return build_features(Exports(spark, folder), Store.working(spark))


def lap_features_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load features before and after race day, and count inserted, stored and quarantined rows per session."""
    exports = Exports(spark, folder)
    store = Store.working(spark)
    build_features(
        exports,
        store,
        only_sessions=F.col("session_type").isin("Practice", "Qualifying"),
    )
    first_snapshot = store.read(FEATURES)
    build_features(exports, store)
    sources = {
        "added_first": first_snapshot,
        "stored": store.read(FEATURES),
        "quarantined": store.read(QUARANTINE),
    }
    first_run_count, stored_count, quarantined_count = (
        F.count_if(F.col("source") == name) for name in sources
    )
    return (
        union_all(
            df.select(F.col("session_key").cast("string"), F.lit(name).alias("source"))
            for name, df in sources.items()
        )
        .groupBy("session_key")
        .agg(
            first_run_count.alias("added_first"),
            (stored_count - first_run_count).alias("added_second"),
            stored_count.alias("stored"),
            quarantined_count.alias("quarantined"),
        )
    )


def session_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Build the roster mart, which lists the drivers in each session."""
    return marts.build_roster(Store.working(spark, folder))


def best_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of each driver's fastest lap per session."""
    return marts.build_best_laps(Store.working(spark, folder))


def best_lap_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the best-laps mart, then derive the speed-trace mart from it."""
    store = Store.working(spark, folder)
    marts.build_best_laps(store)
    return marts.build_speed_traces(store)


def best_laps_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the best-laps mart, ingest new laps, refresh the mart, and report the action taken on each row."""
    store = Store.working(spark, folder)
    marts.build_best_laps(store)
    new_laps = load_endpoints(
        RecordedApi.from_exports(spark, folder), store, ["laps"]
    ).new_rows("laps")
    actions = marts.refresh_best_laps(store, new_laps).select(*DRIVER_SESSION, "action")
    mart = store.read(BEST_LAPS).join(actions, list(DRIVER_SESSION), "left")
    return mart.select(*BEST_LAPS.columns, "action").fillna({"action": "kept"})


def race_weekend_update(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new data, refresh the features and marts, and report on every driver-session in them."""
    return refresh.update_after_weekend(
        RecordedApi.from_exports(spark, folder), Store.working(spark, folder)
    )


def best_lap_speed_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-second speed delta between each driver's best lap and the session's fastest lap."""
    fastest_laps = marts.best_laps(*_read_exports(spark, folder, LAPS))
    return marts.speed_delta(
        materialize(
            marts.best_lap_speed(fastest_laps, *_scan(spark, folder, CAR_DATA)),
            "traces",
        )
    )


def session_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each session's drivers by best lap time."""
    roster = marts.session_roster(*_read_exports(spark, folder, SESSIONS, DRIVERS))
    return marts.session_timesheet(roster, *_read_exports(spark, folder, LAPS))


def circuit_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build the track maps from the fetched coordinates."""
    location = materialize(
        _read_accepted_records(spark, folder, "location"), "location"
    )
    return marts.build_circuit_points(Store.working(spark, folder), location)


def session_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's season, duration and start time (as an instant, as written and in circuit time)."""
    return sessions.parse_session_times(Exports(spark, folder).raw(SESSIONS))


def lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lap time quantiles per circuit, year and session type."""
    return sessions.lap_time_quantiles(*_read_exports(spark, folder, SESSIONS, LAPS))


def ideal_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver-session's best sectors and the gap between its best and ideal lap times."""
    return laps.ideal_laps(*_scan(spark, folder, LAPS))


def stint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each tyre stint with its compound code, start time and pace."""
    return laps.stint_summary(*_read_exports(spark, folder, STINTS, LAPS, SESSIONS))


def lap_reported_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the officially reported and computed gaps to the leader for each race lap."""
    return lap_context.compare_leader_gaps(
        compute_features_from_tables(Exports(spark, folder)),
        *_read_exports(spark, folder, INTERVALS),
    )


def lap_position_updates(spark: SparkSession, folder: str) -> DataFrame:
    """For each lap N, compare the driver's Nth position update with their position as of the lap's start."""
    return lap_context.compare_lap_positions(
        *_read_exports(spark, folder, LAPS, POSITIONS)
    )


def lap_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fetched weather readings and join each lap to the latest reading as of its start."""
    store = Store.working(spark, folder)
    store.insert_new(WEATHER, _read_accepted_records(spark, folder, "weather"))
    return lap_context.join_weather_at_start(store.read(LAPS), store.read(WEATHER))


def lap_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Count race control messages and team radio clips for each lap that has any."""
    messages = scan_endpoint(RecordedApi.from_exports(spark, folder), "race_control")
    return lap_context.count_lap_incidents(
        *_read_exports(spark, folder, LAPS),
        messages,
        _read_accepted_records(spark, folder, "team_radio"),
    )


def telemetry_day_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write telemetry partitioned by day and sorted by car and time, then summarize it per day and session."""
    daily_table = DailyTable(spark, CAR_DATA, scratch_path(spark, "telemetry"))
    daily_table.rewrite(Exports(spark, folder).scan(CAR_DATA))
    samples = daily_table.read()
    return samples.groupBy(DAY_COLUMN, "session_key").agg(
        F.count("*").alias("samples"),
        F.count_distinct("driver_number").alias("drivers"),
        F.min("date").alias("first_time"),
        F.max("date").alias("last_time"),
        F.coalesce(F.sum("speed"), F.lit(0)).alias("speed_sum"),
    )


def trailing_time_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return 30 seconds of positions and telemetry, ending at the last position update of a car with telemetry."""
    end = telemetry.last_update_with_telemetry(
        *_scan(spark, folder, POSITIONS, CAR_DATA)
    )
    return telemetry.read_recent_events(
        Exports(spark, folder), end or times.EPOCH
    ).filter(F.lit(end is not None))


def ordered_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write position updates and telemetry as one time-ordered log, with sequence numbers for replay."""
    return telemetry.write_event_log(
        *_scan(spark, folder, POSITIONS, CAR_DATA), scratch_path(spark, "event-log")
    )


def high_speed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return samples at 315 km/h or more with DRS open."""
    conditions = [Condition("speed", ">=", 315), Condition("drs", "=", 12)]
    return telemetry.search_samples(*_scan(spark, folder, CAR_DATA), conditions)


def telemetry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than 30 seconds in each car's telemetry."""
    return find_gaps(
        *_scan(spark, folder, CAR_DATA), DRIVER_SESSION, "date", telemetry.FEED_SLICE
    )


def speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's top speed and its 5th, 50th and 95th speed percentiles."""
    return sessions.speed_quantiles(*_read_exports(spark, folder, CAR_DATA))


def position_speed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored position update to the car's speed in the same second."""
    return telemetry.join_position_speed(
        *_read_exports(spark, folder, POSITIONS), *_scan(spark, folder, CAR_DATA)
    )


def lap_telemetry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize telemetry for each lap that has samples."""
    return telemetry.summarize_lap_telemetry(
        *_read_exports(spark, folder, LAPS), *_scan(spark, folder, CAR_DATA)
    )


def race_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Compute start and finish positions, places gained, and lap and pit stop counts per driver and race."""
    return races.compute_race_classification(
        *_read_exports(spark, folder, SESSIONS, POSITIONS, LAPS, PIT)
    )


def tyre_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the compound sequences raced at each circuit and their finishing positions."""
    return races.tyre_strategies(
        *_read_exports(spark, folder, SESSIONS, STINTS),
        *_scan(spark, folder, POSITIONS),
    )


def team_pit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each year's teams by typical pit stop duration."""
    return races.team_pit_ranking(*_read_exports(spark, folder, SESSIONS, DRIVERS, PIT))


def teammate_qualifying_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the head-to-head qualifying record for each pair of teammates."""
    return races.compare_teammate_qualifying(
        *_read_exports(spark, folder, SESSIONS, DRIVERS), *_scan(spark, folder, LAPS)
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count exported rows with a duplicate key or a null ``meeting_key``, per table and session."""
    checks = [
        (table, ["meeting_key"]) for table in (DRIVERS, *DRIVER_FACTS, SESSION_LEDGER)
    ]
    report = quality.key_violations(Exports(spark, folder), checks)
    return report.withColumnRenamed("incomplete_rows", "rows_without_meeting")


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows whose meeting, session or driver is missing, and count them per missing key."""
    return quality.quarantine_orphans(Exports(spark, folder), Store.working(spark))


def lap_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count laps per session that the feature job drops or that match multiple stints or pit stops."""
    return quality.lap_join_audit(*_read_exports(spark, folder, LAPS, STINTS, PIT))
