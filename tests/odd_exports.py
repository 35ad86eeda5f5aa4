"""Generate a small synthetic championship dataset covering edge cases and data quality problems.

Values come from narrow ranges so that ties, shared boundaries and duplicate keys are common. The invalid
strings and truncated JSON are intentional.
"""

from __future__ import annotations

import json
import random
from contextlib import suppress
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import recorded, write_exports

BIGINT_OFFSET = 5_000_000_000
DRIVERS = (1, 7, 44, BIGINT_OFFSET + 3)
TEAMS = ("Arrow", "Arrow", "Arrow", "Arrow", "Arrow ", None)
COMPOUNDS = (
    "SOFT",
    "SOFT",
    "HARD",
    "HARD",
    "MEDIUM",
    "TEST_UNKNOWN",
    "soft ",
    "",
    "ÜBER",
    None,
)
INVALID_TIMESTAMPS = (
    "",
    "n/a",
    "2024-02-30T10:00:00",
    "2024-05-01",
    "2024-05-01T10:00:00+0200",
    "2024-05-01T24:00:00Z",
)
SESSION_NAMES_AND_TYPES = (
    ("Practice 1", "Practice"),
    ("Qualifying", "Qualifying"),
    ("Sprint", "Race"),
    ("Race", "Race"),
)
BAD_BODIES = (
    None,
    "",
    "[]",
    "[null]",
    "[1]",
    '{"detail": "no"}',
    '[{"session_key": 1',
    '[{"a": 1}] x',
    "<html>",
)
BAD_PAYLOADS = (
    None,
    "",
    "ping",
    "[]",
    "null",
    "{}",
    '{"session_key": 1',
    '{"session_key": 1}{}',
    "{'a': 1}",
)
INVALID_VALUES = (None, "n/a", 3.5, True, [1], "", "1e3", 2**70, "2024-01-02")


class ChampionshipGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = {}
        self.served: dict[str, list[dict]] = {}
        for meeting_index in range(10):
            self.meeting(meeting_index)
        for name, id_column in (
            ("api_responses", "response_id"),
            ("topic_messages", "message_id"),
        ):
            for index, row in enumerate(self.tables[name]):
                row[id_column] = BIGINT_OFFSET + 3 * index
        for rows in self.tables.values():
            self.random.shuffle(rows)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def often(self, value: object) -> object:
        return None if self.chance(0.06) else value

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def spelled(self, timestamp: datetime) -> str | None:
        if self.chance(0.05):
            return self.pick(None, *INVALID_TIMESTAMPS)
        naive = timestamp.replace(tzinfo=None)
        localized = timestamp.astimezone(
            timezone(timedelta(minutes=self.pick(330, -240)))
        )
        return self.pick(
            timestamp.isoformat(),
            localized.isoformat(" "),
            naive.isoformat(),
            f"{naive.isoformat()}Z",
        )

    def export(
        self, table: str, rows: list[dict], sample_fraction: float = 0.9
    ) -> None:
        copy_counts = (1,) if table in ("meetings", "sessions") else (1, 1, 1, 2, 3)
        sampled_rows = [row for row in rows if self.chance(sample_fraction)]
        self.tables.setdefault(table, []).extend(
            row for row in sampled_rows for _ in range(self.pick(*copy_counts))
        )

    def as_json(self, row: dict) -> dict:
        record = {}
        for name, value in row.items():
            value = self.spelled(value) if isinstance(value, datetime) else value
            if self.chance(0.02):
                value = self.pick(*INVALID_VALUES)
            elif self.chance(0.02) and value is not None:
                value = str(value)
            if not self.chance(0.01):
                record["interval" if name == "gap_ahead" else name] = value
        return record | (
            {"Session_Key": 1, "note": 'a "b":1.50,'} if self.chance(0.05) else {}
        )

    def serve(self, endpoint: str, rows: list[dict], **request_params: object) -> None:
        """Record the attempts for one API request. A response may include a row from another request."""
        served_rows = self.served.setdefault(endpoint, [])
        served_rows.extend(rows)
        rows = rows + self.random.sample(served_rows, self.pick(0, 1))
        failures = [
            self.pick(None, 429, 429, 500, 599)
            for _ in range(self.pick(0, 0, 0, 0, 0, 0, 1, 1, 2, 4, 6))
        ]
        statuses = [
            *failures,
            404 if self.chance(0.05) else 200,
            *([200] if self.chance(0.2) else []),
        ]
        for status in statuses if self.chance(0.93) else failures:
            body = json.dumps(
                [
                    self.as_json(row)
                    for row in rows
                    for _ in range(self.pick(1, 1, 1, 2))
                ]
            )
            self.tables.setdefault("api_responses", []).append(
                {
                    "endpoint": endpoint,
                    "status": status,
                    "retry_after": self.pick(None, 0, 7),
                    "fetched_at": datetime(2025, 1, self.pick(1, 2, 3), tzinfo=UTC),
                    "body": self.pick(*BAD_BODIES) if self.chance(0.08) else body,
                    "page_number": 9 if self.chance(0.02) else None,
                    **request_params,
                }
            )

    def send(self, topic: str, rows: list[dict]) -> None:
        for row in rows:
            for _ in range(self.pick(1, 1, 1, 2)):
                delay = timedelta(
                    seconds=self.pick(
                        0, 0.5, 0.5, 2, 30, 60, 60.000001, 400, -86_400 * 30
                    )
                )
                self.tables.setdefault("topic_messages", []).append(
                    {
                        "topic": (
                            self.pick("", "radio/1") if self.chance(0.02) else topic
                        ),
                        "received_at": row["date"] + delay,
                        "payload": (
                            self.pick(*BAD_PAYLOADS)
                            if self.chance(0.04)
                            else json.dumps(self.as_json(row))
                        ),
                    }
                )

    def meeting(self, meeting_index: int) -> None:
        meeting_key = meeting_index + self.pick(10, BIGINT_OFFSET)
        meeting_date = datetime(2023, 12, 31, 23, 55, tzinfo=UTC) + timedelta(
            days=60 * (meeting_index - 5)
        )
        meeting_fields = {
            "meeting_key": meeting_key,
            "location": self.pick('São "P", SP', " two\nlines ", "a\r\nb\\", "", None),
            "circuit_key": self.pick(2, 2, BIGINT_OFFSET),
            "gmt_offset": self.pick(
                "05:30:00",
                "-04:30:00",
                "+01:00:00",
                "-00:30:00",
                "24:00:00",
                "2:00",
                None,
            ),
            "year": 2019 if meeting_index == 0 else meeting_date.year,
        }
        row = meeting_fields | {"date_start": self.spelled(meeting_date)}
        self.export("meetings", [row], 0.7)
        self.serve("meetings", [row, row], page_number=meeting_index)
        first_session_key = self.pick(90, BIGINT_OFFSET) + 4 * meeting_index
        sessions = [
            self.session(
                first_session_key + n,
                meeting_fields,
                meeting_date + timedelta(days=n - 3),
                n,
            )
            for n in range(4)
        ]
        self.export("sessions", sessions, 0 if meeting_index in (4, 7) else 0.95)
        self.serve("sessions", sessions, meeting_key=meeting_key)

    def session(
        self,
        session_key: int,
        meeting_fields: dict,
        start: datetime,
        session_index: int,
    ) -> dict:
        rows_by_endpoint: dict[str, list[dict]] = {}
        for driver in DRIVERS:
            driver_keys = {
                "session_key": session_key,
                "driver_number": driver,
                "meeting_key": meeting_fields["meeting_key"],
            }
            for endpoint, rows in self.drive(driver_keys, start, session_index).items():
                rows_by_endpoint.setdefault(endpoint, []).extend(rows)
        session_fields = {
            "session_key": session_key,
            "meeting_key": meeting_fields["meeting_key"],
        }
        rows_by_endpoint["weather"] = [
            session_fields
            | {
                "date": timestamp,
                "humidity": self.often(self.pick(40, 51.5)),
                "rainfall": self.pick(0, 1, None),
            }
            for timestamp in self.instants(start, 3)
        ]
        rows_by_endpoint["race_control"] = [
            session_fields
            | {
                "date": timestamp,
                "driver_number": self.pick(None, None, 7, 99),
                "message": 'CAR "7"\té',
                "sector": 4,
            }
            | {
                "flag": self.pick("YELLOW", "BLACK AND WHITE", None),
                "category": self.pick("Flag", "SafetyCar"),
            }
            for timestamp in self.instants(start, 4)
        ]
        for endpoint, rows in rows_by_endpoint.items():
            self.serve(endpoint, rows, session_key=session_key)
            if endpoint not in (
                "weather",
                "race_control",
                "team_radio",
            ) and self.chance(0.9):
                self.export(
                    "positions" if endpoint == "position" else endpoint, rows, 0.95
                )
            for _ in range(self.pick(0, 0, 1, 2)):
                log_entry = {
                    "table_name": endpoint,
                    "last_ingested": self.pick(
                        None, start, start + timedelta(days=900)
                    ),
                }
                self.export(
                    "ingestion_logs",
                    [
                        session_fields
                        | log_entry
                        | ({"meeting_key": 1} if self.chance(0.1) else {})
                    ],
                )
        session_name, session_type = SESSION_NAMES_AND_TYPES[session_index]
        return meeting_fields | {
            "session_key": session_key,
            "session_name": session_name,
            "session_type": self.often(session_type),
            "circuit_key": self.often(meeting_fields["circuit_key"]),
            "year": self.often(meeting_fields["year"]),
            "date_start": self.spelled(start),
            "date_end": self.spelled(
                start + timedelta(minutes=self.pick(10, 10, 19.5, 0, -5))
            ),
        }

    def instants(self, start: datetime, count: int) -> list[datetime]:
        offsets = {
            30 * self.random.randint(-1, 20) + self.pick(0, 0, 0.25, 0.999999, 1)
            for _ in range(count)
        }
        return [start + timedelta(seconds=offset) for offset in sorted(offsets)]

    def drive(
        self, driver_keys: dict, start: datetime, session_index: int
    ) -> dict[str, list[dict]]:
        def generate_time_series(count: int, **choices: tuple) -> list[dict]:
            return [
                driver_keys
                | {
                    "meeting_key": self.often(driver_keys["meeting_key"]),
                    "date": timestamp,
                }
                | {
                    name: self.often(self.pick(*values))
                    for name, values in choices.items()
                }
                for timestamp in self.instants(start, count)
            ]

        laps = [
            driver_keys
            | {
                "lap_number": lap,
                "is_pit_out_lap": self.pick("true", "false", "TRUE", None),
            }
            | {
                "date_start": self.spelled(
                    start
                    + timedelta(seconds=60 * lap + self.pick(-60, -60, -59.75, 0, 9e7))
                )
            }
            | {
                "lap_duration": self.often(
                    self.pick(60.0, 60.0, 61.5, 62.125, 63.001, 69.0, 72.0, 72.001)
                )
            }
            | {
                f"duration_sector_{n}": self.often(self.pick(19.5, 20.125, 21.003))
                for n in (1, 2, 3)
            }
            for lap in range(self.pick(0, 1, 1, 1), self.pick(1, 2, 9, 11, 11, 11))
        ]
        stint_bounds = [
            (self.pick(0, 1, 1), self.pick(4, 5, 7)),
            (5, self.pick(3, 9, 2**31 - 1)),
            (self.pick(2, 9), 3),
        ]
        stints = [
            driver_keys
            | {
                "stint_number": n,
                "lap_start": self.often(lap_start),
                "lap_end": self.often(lap_end),
            }
            | {"compound": self.pick(*COMPOUNDS)}
            for n, (lap_start, lap_end) in enumerate(
                self.random.sample(stint_bounds, 3)
            )
        ]
        positions = generate_time_series(6, position=(1, 1, 2, 3))
        if session_index >= 2:
            request_params = {
                name: driver_keys[name] for name in ("session_key", "driver_number")
            }
            gaps = generate_time_series(
                4,
                gap_to_leader=("1.25", "0", "+1 LAP", "+12 LAPS", "1.", "+1 lap"),
                gap_ahead=("-0.5",),
            )
            samples = generate_time_series(
                30,
                speed=(90, 315, 330),
                n_gear=(3, 4),
                throttle=(100, 104),
                brake=(0, 100),
                drs=(0, 12),
            )
            self.export("intervals", gaps, self.pick(0, 0.9))
            self.export("car_data", samples, self.pick(0, 0.5, 0.9))
            self.serve("intervals", gaps, **request_params)
            for chunk_start in (start, start + timedelta(minutes=10)):
                self.serve(
                    "car_data", samples[::3], **request_params, date_from=chunk_start
                )
                self.serve(
                    "location",
                    generate_time_series(12, x=(-5, 8), y=(0, 3), z=(1,)),
                    **request_params,
                    date_from=chunk_start,
                )
            self.send("position_topic", positions)
            self.send("car_data_topic", samples)
        return {
            "drivers": [
                driver_keys
                | {
                    "broadcast_name": self.often("Š ONE"),
                    "team_name": self.pick(*TEAMS),
                }
            ],
            "laps": laps,
            "stints": stints,
            "pit": generate_time_series(
                3, pit_duration=(21.5, 22.0, 22.05, 900.0), lap_number=(2, 2, 5)
            ),
            "position": positions,
            "team_radio": generate_time_series(2, recording_url=("clip.mp3",)),
        }


def _build_repair_responses(tables: dict[str, list[dict]]) -> list[dict]:
    """Build refetch responses for each driver's first chunk: an existing sample with a changed speed and a duplicated new one."""
    session_starts = {}
    for session in tables["sessions"]:
        with suppress(TypeError, ValueError):
            session_starts[session["session_key"]] = datetime.fromisoformat(
                session.get("date_start")
            )
    attempts = []
    samples = {
        (row["session_key"], row["driver_number"]): row for row in tables["car_data"]
    }
    for (session, driver), sample in samples.items():
        timestamps = [sample["date"], *[sample["date"] + timedelta(microseconds=7)] * 2]
        body = [
            sample | {"date": timestamp.isoformat(), "speed": speed}
            for speed, timestamp in enumerate(timestamps)
        ]
        request = dict(
            endpoint="car_data",
            session_key=session,
            driver_number=driver,
            date_from=session_starts.get(session),
        )
        attempts += [request | {"status": 503}, request | {"body": [*body, {}]}]
    return recorded(*attempts)


def write_edge_case_exports(folder: Path, seed: int = 1) -> str:
    tables = ChampionshipGenerator(seed).tables
    return write_exports(
        folder, **tables, repair_responses=_build_repair_responses(tables)
    )
