"""Compare reports for a small synthetic race weekend with manually calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from chicane.cli import named_queries
from chicane.ingest.profile import sample_drift
from chicane.plans.races import compute_tyre_degradation
from chicane.sources.api import RecordedApi
from chicane.tables import API_RESPONSES
from tests.support import (
    at,
    create_df,
    recorded,
    collect_sorted_rows,
    text_at,
    write_exports,
)

RACE, QUALIFYING = 1, 2


def rows(columns, *values, **defaults):
    return [
        {"session_key": RACE, "meeting_key": 10}
        | defaults
        | dict(zip(columns.split(), row))
        for row in values
    ]


def format_timestamps(records, column="date", write=at):
    return [
        row | {column: None if row[column] is None else write(row[column])}
        for row in records
    ]


def make_response(endpoint, columns, *values):
    return {
        "endpoint": endpoint,
        "session_key": RACE,
        "body": format_timestamps(rows(columns, *values), write=text_at),
    }


def make_message(message_id, sent_seconds, received_seconds):
    payload = json.dumps(
        {
            "session_key": RACE,
            "driver_number": 7,
            "meeting_key": 10,
            "date": text_at(sent_seconds),
        }
    )
    return {
        "message_id": message_id,
        "topic": "position_topic",
        "received_at": at(received_seconds),
        "payload": payload,
    }


SECTOR_COLUMNS = "duration_sector_1 duration_sector_2 duration_sector_3"
WEEKEND = {
    "sessions": rows(
        "session_key session_name session_type",
        (RACE, "Race", "Race"),
        (QUALIFYING, "Qualifying", "Qualifying"),
        circuit_key=5,
        year=2024,
        location="Valeria",
        date_start=text_at(0),
    ),
    "drivers": rows(
        "session_key driver_number team_name",
        *[(RACE, 7, "Arrow")] * 2,
        (RACE, 8, "Arrow "),
        (RACE, 9, None),
        *((QUALIFYING, driver, "Arrow") for driver in (7, 8, 9)),
    ),
    "laps": format_timestamps(
        rows(
            f"session_key driver_number lap_number date_start lap_duration {SECTOR_COLUMNS}",
            (RACE, 7, 1, None, None, 29.0, None, None),
            *[(RACE, 7, 2, 100, 90.0, 30.0, 30.5, 29.5)] * 2,
            (RACE, 7, 3, 190, 92.0, 31.0, 30.25, 30.75),
            (RACE, 8, 2, 101, 90.0, None, None, None),
            (RACE, 8, 4, 191, None, None, None, None),
            *(
                (QUALIFYING, driver, 1, None, time)
                for driver, time in ((7, 80.0), (8, 80.0), (9, 81.5))
            ),
        ),
        "date_start",
        text_at,
    ),
    "stints": rows(
        "driver_number stint_number lap_start lap_end compound",
        (7, 1, 1, 2, "SOFT"),
        (7, 2, 2, 3, None),
        (8, 1, 2, 2, "soft"),
        (8, 2, 4, None, "HARD"),
    ),
    "pit": format_timestamps(
        rows(
            "driver_number date lap_number pit_duration",
            (7, 150, 2, 22.0),
            (7, 160, 2, 30.0),
            (7, 170, 3, None),
            (8, 150, 2, 22.0),
        )
    ),
    "positions": format_timestamps(
        rows(
            "driver_number date position",
            (7, -5, 2),
            (7, 100, None),
            (7, 180, 1),
            (8, 150, 1),
        )
    ),
    "intervals": format_timestamps(
        rows(
            "driver_number date gap_to_leader",
            (7, 100, "+1.25"),
            (7, 150, "+2 LAPS"),
            (8, 102, "1"),
        )
    ),
    "car_data": format_timestamps(
        rows(
            "driver_number date speed rpm throttle brake n_gear",
            (7, 99.9, 1, 1, 100, 100, 1),
            *[(7, 100, 200, 9000, 100, 0, 3)] * 2,
            (7, 100.5, 210, 9500, 104, 100, 4),
            (7, 130, None, None, 0, 0, None),
            (7, 189, 100, 8000, 0, 0, 2),
            (7, 190, 2, 2, 100, 100, 8),
            (8, 101, 195, None, 0, 0, 3),
            (8, 102, 300, None, 0, 0, 3),
        )
    ),
    "ingestion_logs": rows(
        "table_name last_ingested session_key",
        ("laps", at(1), RACE),
        ("laps", at(2), RACE),
        ("pit", at(3), QUALIFYING),
    ),
    "api_responses": recorded(
        make_response(
            "location",
            "driver_number date x y z",
            (7, 101, 3, 4, None),
            (7, 100, 1, 2, 9),
            (7, 102, None, 1, 1),
            (7, 190, 5, 5, 5),
            (8, 101, 6, 6, 6),
        ),
        {"endpoint": "weather", "session_key": RACE, "status": 429, "retry_after": 7},
        make_response(
            "weather",
            "date air_temperature rainfall",
            (101, 20.5, 1),
            (101, 99.0, 0),
            (190, None, 0),
        ),
        make_response(
            "race_control",
            "driver_number date category flag",
            *[(None, 100, "Flag", "YELLOW")] * 2,
            (None, 190, "SafetyCar", None),
            (8, 150, "Flag", "yellow"),
        ),
        make_response("team_radio", "driver_number date", (7, 120), (7, 120), (9, 120)),
        {"endpoint": "team_radio", "session_key": QUALIFYING, "status": 404},
    ),
    "topic_messages": [
        make_message(1, 0, 60),
        make_message(2, 0, 62),
        make_message(3, 10, 8),
    ],
}
NO_SECTORS, NO_WEATHER = [None] * 3, [None] * 3
EXPECTED = {
    "stint_summary": [
        (RACE, 7, 1, "SOFT", 1, at(0), 1, None, None),
        (RACE, 7, 2, None, -1, at(100), 2, 90, 91),
        (RACE, 8, 1, "soft", -1, at(101), 1, 90, 90),
        (RACE, 8, 2, "HARD", 3, at(191), 0, None, None),
    ],
    "ideal_laps": [
        (RACE, 7, 29, 30.25, 29.5, 90, 88.75, 1.25),
        (RACE, 8, *NO_SECTORS, 90, None, None),
        *(
            (QUALIFYING, driver, *NO_SECTORS, time, None, None)
            for driver, time in ((7, 80), (8, 80), (9, 81.5))
        ),
    ],
    "session_timesheet": [
        (RACE, 7, 2024, "Valeria", "Race", None, 3, 90, 1, 0),
        (RACE, 8, 2024, "Valeria", "Race", None, 2, 90, 1, 0),
        (RACE, 9, 2024, "Valeria", "Race", None, 0, None, None, None),
        (QUALIFYING, 7, 2024, "Valeria", "Qualifying", None, 1, 80, 1, 0),
        (QUALIFYING, 8, 2024, "Valeria", "Qualifying", None, 1, 80, 1, 0),
        (QUALIFYING, 9, 2024, "Valeria", "Qualifying", None, 1, 81.5, 3, 1.5),
    ],
    "best_lap_speed_delta": [
        (RACE, 7, 0, 205, 7, 205, 0),
        (RACE, 7, 89, 100, 7, 100, 0),
        (RACE, 8, 0, 195, 7, 205, -10),
        (RACE, 8, 1, 300, 7, None, None),
    ],
    "circuit_points": [(5, 1, 1, 2, 9, RACE, 7, 2), (5, 2, 3, 4, None, RACE, 7, 2)],
    "lap_reported_gaps": [
        ("1", 7, 1, 0, None, None, None),
        ("1", 7, 2, 0, at(100), 1.25, None),
        ("1", 7, 3, 0, at(150), None, 2),
        ("1", 8, 2, 1, None, None, None),
    ],
    "lap_position_updates": [
        (RACE, 7, 1, 2, None, None),
        (RACE, 7, 2, None, None, at(100)),
        (RACE, 7, 3, 1, 1, at(180)),
        (RACE, 8, 2, None, None, None),
        (RACE, 8, 4, None, 1, at(150)),
        *((QUALIFYING, driver, 1, None, None, None) for driver in (7, 8, 9)),
    ],
    "lap_weather": [
        (RACE, 7, 2, at(100), None, None, *NO_WEATHER, None),
        (RACE, 7, 3, at(190), at(190), None, *NO_WEATHER, 0),
        (RACE, 8, 2, at(101), at(101), 20.5, *NO_WEATHER, 1),
        (RACE, 8, 4, at(191), at(190), None, *NO_WEATHER, 0),
    ],
    "lap_incidents": [(RACE, 7, 2, 1, 1, 0, 1), (RACE, 8, 2, 2, 0, 1, 0)],
    "lap_telemetry_summary": [
        (RACE, 7, 2, 4, 170, 210, 9500, 1, 1, 1),
        (RACE, 8, 2, 2, 247.5, 300, None, 0, 0, 0),
    ],
    "race_classification": [(RACE, 7, 2, 1, 1, 1, 3, 2), (RACE, 8, 1, 1, 0, 0, 2, 1)],
    "tyre_strategies": [(5, "SOFT>?", 1, 1, 1), (5, "soft>HARD", 1, 1, 1)],
    "team_pit_ranking": [(2024, "Arrow", 2, 22, 22, 1), (2024, "Arrow ", 1, 22, 22, 1)],
    "teammate_qualifying_gaps": [
        (2024, "Arrow", 7, 8, 1, 0, 0, 0),
        (2024, "Arrow", 7, 9, 1, 1, 0, -1.5),
        (2024, "Arrow", 8, 9, 1, 1, 0, -1.5),
    ],
    "lap_join_audit": [(RACE, 5, 1, 1, 1, 2, 1), (QUALIFYING, 3, 3, 0, 0, 0, 0)],
    "load_coverage": [
        (10, RACE, "drivers", 3, None, "unlogged"),
        (10, RACE, "laps", 5, at(2), "loaded"),
        *(
            (10, RACE, table, 4, None, "unlogged")
            for table in ("pit", "position", "stints")
        ),
        *(
            (10, QUALIFYING, table, 3, None, "unlogged")
            for table in ("drivers", "laps")
        ),
        (10, QUALIFYING, "pit", 0, at(3), "logged_empty"),
        *(
            (10, QUALIFYING, table, 0, None, "pending")
            for table in ("position", "stints")
        ),
    ],
    "api_request_health": [
        ("location", 1, 1, 0, 0, 0, 0, 0, 0, 5),
        ("race_control", 1, 1, 0, 0, 0, 0, 0, 0, 4),
        ("team_radio", 2, 1, 0, 0, 1, 0, 0, 0, 3),
        ("weather", 1, 1, 0, 0, 0, 0, 1, 7, 3),
    ],
    "feed_lateness": [("position_topic", RACE, 3, 1, 1, 40, 60, 62)],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    exports_dir = write_exports(tmp_path_factory.mktemp("weekend"), **WEEKEND)
    queries = named_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query=queries[name]: collect_sorted_rows(
                    query(spark, exports_dir)
                )
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert reports[name].result() == EXPECTED[name]


def test_tyre_degradation_uses_exact_median_of_race_laps(spark):
    ddl = "session_key string, session_type string, current_tire string, current_lap_time double, next_lap_time double"
    laps = [
        ("1", "Race", "SOFT", 90, 89),
        ("1", "Race", "SOFT", 90, 91),
        ("2", "Race", "SOFT", 92, 94),
    ]
    laps += [
        ("2", "Race", "SOFT", 92, 102),
        ("2", "Race", "soft", 95, 95),
        ("3", "Practice", "SOFT", 70, 99),
    ]
    degradation_df = compute_tyre_degradation(
        create_df(spark, ddl, laps).selectExpr(
            "*", "'5' AS circuit_key", "3 AS laps_on_current_tire"
        )
    )
    assert collect_sorted_rows(degradation_df) == [
        ("5", "SOFT", 3, 4, 2, 91, 3, 1.5),
        ("5", "soft", 3, 1, 1, 95, 0, 0),
    ]


def test_detects_schema_drift_after_first_fifty_records(spark):
    bodies = [
        [{"a": 1, "b": 1}] * 49,
        [{"a": 1, "c": None}, {"a": 1, "b": 1.5, "d": "x"}],
    ]
    attempts = recorded(
        *(
            {"endpoint": "e", "session_key": key, "body": body}
            for key, body in enumerate(bodies)
        )
    )
    assert collect_sorted_rows(
        sample_drift(
            RecordedApi(create_df(spark, API_RESPONSES.ddl, attempts)).answers()
        )
    ) == [
        ("e", "a", 50, "INT", "INT", "same"),
        ("e", "b", 49, "INT", "FLOAT", "changed"),
        ("e", "c", 1, "TEXT", "TEXT", "same"),
        ("e", "d", 0, None, "TEXT", "unseen"),
    ]
