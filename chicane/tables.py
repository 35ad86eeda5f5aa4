"""Schema, key and storage layout definitions for every table in the store.

A *meeting* is a race weekend, a *session* is one practice, qualifying or race, and a *stint* is a run of laps
on one set of tyres. Most tables are keyed by *driver-session*: one driver's participation in one session.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

DRIVER_SESSION = ("session_key", "driver_number")
LAP_KEY = (*DRIVER_SESSION, "lap_number")
SAMPLE_KEY = (*DRIVER_SESSION, "date")
CAR_KEY = (*DRIVER_SESSION, "meeting_key")
LOAD_UNIT_KEY = ("meeting_key", "session_key", "table_name")


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        ddl: The schema, as comma-separated ``name type`` pairs.
        key: The columns that uniquely identify a row.
        not_null: The non-nullable columns. Defaults to the key columns.
        time: The event-time column. If it is part of the key, the table is partitioned by day.
        newest: For log tables with duplicate keys, the ordering column. The row with the highest value is kept.
        replaced_by: The upsert key, which identifies the rows that a new revision replaces.
        clustered: Whether writes are range-partitioned by key. Disabled for logs, which are read with full scans.
    """

    namespace: str
    name: str
    ddl: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] | None = None
    time: str | None = None
    newest: str | None = None
    replaced_by: tuple[str, ...] = ()
    clustered: bool = True

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> tuple[str, ...]:
        return self.key if self.not_null is None else self.not_null

    @property
    def nullable_key(self) -> tuple[str, ...]:
        return tuple(name for name in self.key if name not in self.required)

    @property
    def removal_mark(self) -> str | None:
        """The required column, if any, that an upsert sets to null to mark a deletion (tombstone)."""
        return next(
            (
                name
                for name in self.required
                if self.replaced_by and name not in self.replaced_by
            ),
            None,
        )

    @property
    def by_day(self) -> bool:
        return self.time in self.key

    def check_columns(self, actual_columns: Collection[str], source: str) -> None:
        if missing := [name for name in self.columns if name not in actual_columns]:
            raise ValueError(f"{source} lacks the columns {missing}")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to the key columns of ``parent``."""

    child: Table
    parent: Table


_CAR_KEY_DDL = "session_key bigint, driver_number bigint, meeting_key bigint"
_VENUE_DDL = """location string, country_key bigint, country_code string, country_name string,
    circuit_key bigint, circuit_short_name string, gmt_offset string"""
_CHANNELS_DDL = "rpm int, speed int, n_gear int, throttle int, brake int, drs int"

MEETINGS = Table(
    "raw",
    "meetings",
    f"""meeting_key bigint, meeting_name string, meeting_official_name string, {_VENUE_DDL},
    date_start timestamp, year int""",
    key=("meeting_key",),
    time="date_start",
)
SESSIONS = Table(
    "raw",
    "sessions",
    f"""session_key bigint, meeting_key bigint, session_name string, session_type string,
    date_start timestamp, date_end timestamp, {_VENUE_DDL}, year int""",
    key=("session_key",),
    not_null=("session_key", "meeting_key"),
    time="date_start",
)
DRIVERS = Table(
    "raw",
    "drivers",
    f"""{_CAR_KEY_DDL}, broadcast_name string, full_name string, name_acronym string, team_name string,
    team_colour string, first_name string, last_name string, headshot_url string, country_code string""",
    key=DRIVER_SESSION,
)
LAPS = Table(
    "raw",
    "laps",
    f"""{_CAR_KEY_DDL}, lap_number int, date_start timestamp, lap_duration double, is_pit_out_lap boolean,
    i1_speed int, i2_speed int, st_speed int,
    duration_sector_1 double, duration_sector_2 double, duration_sector_3 double,
    segments_sector_1 string, segments_sector_2 string, segments_sector_3 string""",
    key=LAP_KEY,
    time="date_start",
)
STINTS = Table(
    "raw",
    "stints",
    f"{_CAR_KEY_DDL}, stint_number int, lap_start int, lap_end int, compound string, tyre_age_at_start int",
    key=(*DRIVER_SESSION, "stint_number"),
)


def _time_series_table(name: str, columns_ddl: str) -> Table:
    """Define a raw time series table with one row per driver-session and timestamp."""
    return Table(
        "raw",
        name,
        f"{_CAR_KEY_DDL}, date timestamp, {columns_ddl}",
        key=SAMPLE_KEY,
        time="date",
    )


PIT = _time_series_table("pit", "pit_duration double, lap_number int")
POSITIONS = _time_series_table("positions", "position int")
INTERVALS = _time_series_table("intervals", "gap_to_leader string, gap_ahead string")
CAR_DATA = _time_series_table("car_data", _CHANNELS_DDL)
LOCATION = _time_series_table("location", "x int, y int, z int")
TEAM_RADIO = _time_series_table("team_radio", "recording_url string")
RACE_CONTROL = _time_series_table(
    "race_control",
    "lap_number int, category string, flag string, scope string, message string, sector string",
)
WEATHER = Table(
    "raw",
    "weather",
    """session_key bigint, meeting_key bigint, date timestamp, rainfall int, wind_direction int,
    air_temperature double, track_temperature double, humidity double, pressure double,
    wind_speed double""",
    key=("session_key", "date"),
    time="date",
)

_REQUEST_DDL = """endpoint string, page_number bigint, meeting_key bigint, session_key bigint,
    driver_number bigint, date_from timestamp"""

API_RESPONSES = Table(
    "feeds",
    "api_responses",
    f"response_id bigint, {_REQUEST_DDL}, fetched_at timestamp, status int, retry_after int, body string",
    key=("response_id",),
)
REPAIR_RESPONSES = Table(
    "feeds", "repair_responses", API_RESPONSES.ddl, key=API_RESPONSES.key
)
TOPIC_MESSAGES = Table(
    "feeds",
    "topic_messages",
    "message_id bigint, topic string, received_at timestamp, payload string",
    key=("message_id",),
)

SESSION_LEDGER = Table(
    "ledgers",
    "ingestion_logs",
    "meeting_key bigint, session_key bigint, table_name string, last_ingested timestamp",
    key=LOAD_UNIT_KEY,
    newest="last_ingested",
    clustered=False,
)
SESSION_LISTINGS = Table(
    "ledgers",
    "session_listings",
    "listed_for bigint, meeting_key bigint, session_key bigint",
    key=("listed_for", "meeting_key", "session_key"),
    clustered=False,
)
CHUNK_LEDGER = Table(
    "ledgers",
    "chunk_logs",
    f"{_CAR_KEY_DDL}, table_name string, date_from timestamp, last_ingested timestamp",
    key=(*CAR_KEY, "table_name", "date_from"),
    not_null=(*CAR_KEY, "table_name"),
    newest="last_ingested",
    clustered=False,
)
PROGRESS = Table(
    "ledgers",
    "progress",
    "job string, table_name string, last_revision int",
    key=("job", "table_name"),
    newest="last_revision",
    clustered=False,
)
ATTEMPTS = Table(
    "ledgers",
    "attempts",
    f"{API_RESPONSES.ddl}, url string",
    key=("response_id",),
    clustered=False,
)
ANSWERS = Table(
    "ledgers",
    "answers",
    f"""response_id bigint, {_REQUEST_DDL}, attempts int, status int, outcome string, records bigint,
    wait_seconds bigint, fetched_at timestamp, body string""",
    key=("response_id",),
    clustered=False,
)
FAILED_REQUESTS = Table(
    "ledgers",
    "failed_requests",
    f"{_REQUEST_DDL}, attempts int, status int, outcome string, failed_at timestamp",
    key=(
        "endpoint",
        "page_number",
        "meeting_key",
        "session_key",
        "driver_number",
        "date_from",
    ),
    not_null=("endpoint",),
    newest="failed_at",
    clustered=False,
)
QUARANTINE = Table(
    "ledgers",
    "quarantine",
    f"table_name string, fingerprint string, reason string, detail string, {_CAR_KEY_DDL}, record string",
    key=("table_name", "fingerprint"),
    clustered=False,
)

FEATURES = Table(
    "features",
    "lap_features",
    """date timestamp, circuit_key string, session_key string, driver_number bigint, lap_number int,
    current_lap_time double, race_percentage_completed double, current_tire string,
    laps_on_current_tire int, box_stops double, previous_lap_time double, lap_time_delta double,
    accumulated_time double, position_in_race int, time_difference_with_leader double,
    sector_1_time double, sector_2_time double, sector_3_time double, box_stop_time double,
    time_since_last_box_stop double, session_type string, created_at timestamp""",
    key=LAP_KEY,
    not_null=(*LAP_KEY, "date", "circuit_key"),
    replaced_by=LAP_KEY,
)
PREDICTIONS = Table(
    "features",
    "lap_predictions",
    """session_key string, driver_number bigint, lap_number int, current_lap_time double,
    current_tire string, known_tire boolean, prediction double""",
    key=LAP_KEY,
    replaced_by=LAP_KEY,
)

ROSTER = Table(
    "marts",
    "session_roster",
    """year int, meeting_key bigint, session_key bigint, location string, session_name string,
    driver_number bigint, broadcast_name string""",
    key=DRIVER_SESSION,
)
BEST_LAPS = Table(
    "marts",
    "best_laps",
    """driver_number bigint, session_key bigint, meeting_key bigint, lap_number int,
    date_start timestamp, next_date_start timestamp, lap_duration double""",
    key=DRIVER_SESSION,
    replaced_by=DRIVER_SESSION,
)
BEST_LAP_SPEED = Table(
    "marts",
    "best_lap_speed",
    """driver_number bigint, session_key bigint, meeting_key bigint, lap_number int,
    lap_date_start timestamp, next_date_start timestamp, lap_duration double, car_date double,
    speed int""",
    key=(*LAP_KEY, "car_date"),
    replaced_by=DRIVER_SESSION,
)
CIRCUIT_POINTS = Table(
    "marts",
    "circuit_points",
    """circuit_key bigint, point_order int, x double, y double, z double,
    session_key bigint, driver_number bigint, lap_number int""",
    key=("circuit_key", "point_order"),
    replaced_by=("circuit_key",),
)

_EVENT_DDL = (
    f"message_id bigint, {_CAR_KEY_DDL}, event_time timestamp, event_second timestamp"
)

POSITION_EVENTS = Table(
    "live",
    "position_events",
    f"{_EVENT_DDL}, position int",
    key=("message_id",),
    clustered=False,
)
CAR_EVENTS = Table(
    "live",
    "car_data_events",
    f"{_EVENT_DDL}, {_CHANNELS_DDL}",
    key=("message_id",),
    clustered=False,
)
REJECTED_MESSAGES = Table(
    "live",
    "rejected_messages",
    f"{_EVENT_DDL}, position int, {_CHANNELS_DDL}, topic string, verdict string, payload string",
    key=("message_id", "topic"),
    clustered=False,
)
POSITION_SPEED = Table(
    "live",
    "position_speed",
    """driver_number bigint, session_key bigint, meeting_key bigint, position_time timestamp,
    position int, speed int""",
    key=(*CAR_KEY, "position_time", "position"),
    not_null=(*CAR_KEY, "position_time"),
    time="position_time",
)
UNMATCHED_POSITIONS = Table(
    "live",
    "unmatched_positions",
    f"{_CAR_KEY_DDL}, position_time timestamp, position int",
    key=(*CAR_KEY, "position_time", "position"),
    not_null=(*CAR_KEY, "position_time"),
    time="position_time",
)
CAR_SECONDS = Table(
    "live",
    "car_seconds",
    f"{_CAR_KEY_DDL}, event_second timestamp, event_time timestamp, {_CHANNELS_DDL}",
    key=(*CAR_KEY, "event_second"),
    time="event_second",
)
SPEED_WINDOWS = Table(
    "live",
    "speed_windows",
    """session_key bigint, driver_number bigint, window_start timestamp, samples bigint,
    min_speed int, mean_speed double, max_speed int""",
    key=(*DRIVER_SESSION, "window_start"),
    replaced_by=(*DRIVER_SESSION, "window_start"),
)
LEADERBOARD = Table(
    "live",
    "leaderboard",
    """session_key bigint, driver_number bigint, position int, position_time timestamp,
    best_position int, broadcast_name string, team_name string""",
    key=DRIVER_SESSION,
    replaced_by=DRIVER_SESSION,
)
RUNNING_BEST_LAPS = Table(
    "live",
    "best_laps",
    """session_key bigint, driver_number bigint, lap_number int, lap_duration double,
    laps_seen bigint, last_lap_number int""",
    key=DRIVER_SESSION,
    replaced_by=DRIVER_SESSION,
)
FORECASTS = Table(
    "live",
    "next_lap_forecasts",
    """session_key string, driver_number bigint, lap_number int, date timestamp,
    current_lap_time double, predicted_next_lap_time double""",
    key=LAP_KEY,
)

DRIVER_FACTS = (LAPS, STINTS, PIT, POSITIONS, INTERVALS, CAR_DATA)
EXPORTED_TABLES = (MEETINGS, SESSIONS, DRIVERS, *DRIVER_FACTS)
STORE_TABLES = (
    *EXPORTED_TABLES,
    *(LOCATION, RACE_CONTROL, TEAM_RADIO, WEATHER),
    *(
        SESSION_LEDGER,
        SESSION_LISTINGS,
        CHUNK_LEDGER,
        PROGRESS,
        ATTEMPTS,
        ANSWERS,
        FAILED_REQUESTS,
        QUARANTINE,
    ),
    *(FEATURES, PREDICTIONS),
    *(ROSTER, BEST_LAPS, BEST_LAP_SPEED, CIRCUIT_POINTS),
    *(
        POSITION_EVENTS,
        CAR_EVENTS,
        REJECTED_MESSAGES,
        POSITION_SPEED,
        UNMATCHED_POSITIONS,
    ),
    *(CAR_SECONDS, SPEED_WINDOWS, LEADERBOARD, RUNNING_BEST_LAPS, FORECASTS),
)
FOREIGN_KEYS = (
    *(ForeignKey(child, MEETINGS) for child in (SESSIONS, DRIVERS, *DRIVER_FACTS)),
    ForeignKey(DRIVERS, SESSIONS),
    *(ForeignKey(child, DRIVERS) for child in DRIVER_FACTS),
)
