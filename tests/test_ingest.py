"""Ingestion tests using synthetic API responses, some of them intentionally invalid."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import dataclass, field, replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition
from chicane.ingest import ledger, profile
from chicane.ingest.incremental import backfill, list_sessions, load_new_sessions
from chicane.ingest.loader import load_endpoints
from chicane.ingest.records import scan_endpoint
from chicane.ingest.recovery import SimulatedLedgerError, FailingLedgerStore
from chicane.ingest.telemetry import load_race_series
from chicane.scratch import materialize
from chicane.sources.api import ENDPOINTS, RecordedApi, build_requests
from chicane.sources.live_api import LiveApi, HttpResponse, http_get, parse_retry_after
from chicane.sources.store import Store
from chicane.tables import (
    API_RESPONSES,
    CHUNK_LEDGER,
    FAILED_REQUESTS,
    INTERVALS,
    LAPS,
    LOCATION,
    PIT,
    QUARANTINE,
    SESSION_LEDGER,
    SESSIONS,
)
from tests.support import (
    at,
    create_df,
    killed_while_committing,
    physical_plan,
    recorded,
    collect_sorted_rows,
    text_at,
    write_exports,
)

CAR = {"session_key": 1, "driver_number": 7, "meeting_key": 10}
RACE = {"session_key": 1, "meeting_key": 10, "session_name": "Race", "circuit_key": 5}


@dataclass(frozen=True)
class SpyApi(RecordedApi):
    asked: list = field(default_factory=list)

    def fetch(self, requests, endpoints):
        self.asked.extend(url for (url,) in collect_sorted_rows(requests, "url"))
        return super().fetch(requests, endpoints)


def make_spy_api(spark, *attempts):
    return SpyApi(create_df(spark, API_RESPONSES.ddl, recorded(*attempts)))


@pytest.fixture
def season(spark):
    laps = [CAR | {"lap_number": 1}, CAR | {"lap_number": 1, "st_speed": 1}, CAR, CAR]
    laps += [
        CAR | {"lap_number": "2", "st_speed": 312},
        CAR | {"driver_number": 99, "lap_number": 1},
    ]
    return make_spy_api(
        spark,
        {
            "endpoint": "meetings",
            "body": [
                {"meeting_key": 10, "year": 2024},
                {"meeting_key": 9, "year": 2020},
            ],
        },
        {"endpoint": "sessions", "meeting_key": 10, "body": [RACE]},
        {"endpoint": "drivers", "session_key": 1, "status": 429},
        {"endpoint": "drivers", "session_key": 1, "body": [CAR]},
        {"endpoint": "laps", "session_key": 1, "body": laps},
        {"endpoint": "pit", "session_key": 1, "body": []},
        {"endpoint": "position", "session_key": 1, "status": 404},
        {"endpoint": "stints", "session_key": 1, "body": '[{"session_key": 1'},
    )


@pytest.fixture
def race_store(spark, tmp_path):
    race = RACE | {"date_start": text_at(0), "date_end": text_at(600)}
    return Store(
        spark,
        str(tmp_path / "store"),
        write_exports(tmp_path / "exports", sessions=[race], drivers=[CAR]),
    )


def test_retry_policy_determines_request_outcome(spark):
    def make_attempts(session_key, *statuses):
        request = {
            "endpoint": "pit",
            "session_key": session_key,
            "retry_after": 9,
            "body": [{}],
        }
        return [request | {"status": status} for status in statuses]

    api = make_spy_api(
        spark,
        *make_attempts(1, 429, 503, 200, 500),
        *make_attempts(2, *[None] * 5, 200),
        *make_attempts(3, 404, 200),
        *make_attempts(4, 500),
    )
    assert collect_sorted_rows(
        api.answers(), "session_key", "attempts", "outcome", "records", "wait_seconds"
    ) == [
        (1, 3, "loaded", 1, 9 + 4),
        (2, 5, "exhausted", 0, 2 + 4 + 6 + 8),
        (3, 1, "refused", 0, 0),
        (4, 1, "exhausted", 0, 0),
    ]


def test_incremental_load_skips_loaded_endpoints_and_retries_the_rest(season, store):
    columns = ("table_name", "outcome", "fetched", "rejected", "inserted")
    unloaded = [
        ("pit", "empty"),
        ("position", "refused"),
        ("race_control", "missing"),
        ("stints", "malformed"),
    ]
    first_run = collect_sorted_rows(load_new_sessions(season, store), *columns)
    assert first_run == [
        ("drivers", "loaded", 1, 0, 1),
        ("laps", "loaded", 6, 3, 2),
        *((*u, 0, 0, 0) for u in unloaded),
    ]
    assert collect_sorted_rows(store.read(SESSIONS), "session_name", "circuit_key") == [
        ("Race", 5)
    ]
    assert (
        collect_sorted_rows(store.read(FAILED_REQUESTS), "endpoint", "outcome")
        == unloaded[1:]
    )

    season.asked.clear()
    second_run = collect_sorted_rows(load_new_sessions(season, store), *columns)
    assert second_run == [
        ("drivers", "skipped", 0, 0, 0),
        ("laps", "skipped", 0, 0, 0),
        *first_run[2:],
    ]
    assert season.asked == [f"{endpoint}?session_key=1" for endpoint, _ in unloaded]
    assert collect_sorted_rows(store.scan(LAPS), "lap_number", "st_speed") == [
        (1, None),
        (2, 312),
    ]


def test_load_parses_and_materializes_responses_once(season, store, monkeypatch):
    plans = []

    def spy_materialize(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return materialize(df, *args, **kwargs)

    for module in ("records", "loader"):
        monkeypatch.setattr(f"chicane.ingest.{module}.materialize", spy_materialize)
    assert (
        load_endpoints(season, store, ["drivers", "laps"]).new_rows("laps").count() == 3
    )
    assert [plan.count("from_json") for plan in plans] == [1]
    column_types = {
        column for table in ENDPOINTS.values() for column in table.types.items()
    }
    assert len(column_types) == len(dict(column_types))


def test_restart_completes_load_after_ledger_write_failure(spark, season, store):
    with pytest.raises(SimulatedLedgerError):
        load_new_sessions(season, FailingLedgerStore(spark, store.root))
    assert (store.scan(LAPS).count(), store.scan(SESSION_LEDGER).count()) == (2, 0)

    load_new_sessions(season, Store(spark, store.root))
    assert store.scan(LAPS).count() == 2
    assert collect_sorted_rows(store.scan(SESSION_LEDGER), "table_name") == [
        ("drivers",),
        ("laps",),
    ]
    assert collect_sorted_rows(store.scan(QUARANTINE), "reason", "detail") == [
        ("no_key", "laps?session_key=1#2"),
        ("no_key", "laps?session_key=1#3"),
        ("unknown_driver", "laps?session_key=1#5"),
    ]


def test_session_with_mismatched_meeting_key_is_listed_without_refetching(spark, store):
    mismatched_session = {"session_key": 2, "meeting_key": 9}
    api = make_spy_api(
        spark,
        {"endpoint": "sessions", "meeting_key": 10, "body": [RACE, mismatched_session]},
    )
    for _ in range(2):
        assert collect_sorted_rows(
            list_sessions(
                api, store, create_df(spark, "meeting_key bigint", [(10,)])
            ).keys
        ) == [(9, 2), (10, 1)]
    assert api.asked == ["sessions?meeting_key=10"]


def test_failed_chunk_does_not_block_others_and_can_be_repaired(spark, race_store):
    request = {"endpoint": "location", "session_key": 1, "driver_number": 7}
    api = make_spy_api(
        spark,
        request | {"date_from": at(0), "status": 422},
        request
        | {
            "date_from": at(300),
            "body": [CAR | {"date": text_at(301), "x": 4, "y": "n/a"}],
        },
    )
    for expected in (1, 0):
        load = load_race_series(api, race_store, "location", timedelta(minutes=5))
        assert load.new_rows("location").count() == expected
    assert len(api.asked) == 3
    assert api.asked[0].endswith(
        "&date>=2024-05-01T13%3A00%3A00%2B00%3A00&date<2024-05-01T13%3A05%3A00%2B00%3A00"
    )
    assert collect_sorted_rows(race_store.scan(LOCATION), "x", "y") == [(4, None)]
    assert (Path(race_store.path(LOCATION)) / "event_day=2024-05-01").is_dir()
    assert collect_sorted_rows(
        race_store.read(CHUNK_LEDGER), "driver_number", "date_from"
    ) == [(7, at(300))]
    failures = collect_sorted_rows(
        race_store.read(FAILED_REQUESTS), "date_from", "outcome"
    )
    assert failures == [(at(0), "refused"), (at(600), "missing")]

    recovered_api = make_spy_api(
        spark,
        request | {"date_from": at(0), "body": [CAR | {"date": text_at(1), "x": 3}]},
    )
    load_race_series(
        recovered_api, race_store, "location", timedelta(minutes=5), repair=True
    )
    assert recovered_api.asked == [api.asked[0], api.asked[2]]
    assert collect_sorted_rows(race_store.scan(LOCATION), "x") == [(3,), (4,)]


def test_backfill_ignores_ledger(spark, race_store):
    race_store.append(
        SESSION_LEDGER, create_df(spark, SESSION_LEDGER.ddl, [(10, 1, "pit", at(0))])
    )
    api = make_spy_api(
        spark,
        {"endpoint": "pit", "session_key": 1, "body": [CAR | {"date": text_at(5)}]},
    )
    for _ in range(2):
        backfill(api, race_store, "pit", [1, 1])
    assert api.asked == ["pit?session_key=1"] * 2
    assert (race_store.scan(PIT).count(), race_store.scan(SESSION_LEDGER).count()) == (
        1,
        1,
    )


def test_string_fields_preserve_raw_json(spark, store):
    key_fields = (
        f'"session_key": 1, "driver_number": 7, "lap_number": 1, "date": "{text_at(0)}"'
    )
    api = make_spy_api(
        spark,
        {
            "endpoint": "intervals",
            "body": f'[{{{key_fields}, "gap_to_leader": 1.250, "interval": 0.0005}}]',
        },
        {
            "endpoint": "laps",
            "body": f'[{{{key_fields}, "segments_sector_1": [2048, null], "is_pit_out_lap": true}}]',
        },
    )
    load_endpoints(api, store, ["intervals", "laps"])
    assert collect_sorted_rows(store.read(INTERVALS), "gap_to_leader", "gap_ahead") == [
        ("1.250", "0.0005")
    ]
    assert collect_sorted_rows(
        store.read(LAPS), "segments_sector_1", "is_pit_out_lap"
    ) == [("[2048, null]", True)]


def test_ledger_upsert_is_idempotent(spark, store):
    store.append(
        SESSION_LEDGER,
        create_df(
            spark, SESSION_LEDGER.ddl, [(10, 1, "pit", at(9)), (10, 2, "pit", None)]
        ),
    )
    entries_df = create_df(
        spark, SESSION_LEDGER.ddl, [(10, 1, "pit", at(5)), (10, 3, "pit", at(5))]
    )
    report = collect_sorted_rows(
        ledger.upsert_units(store, entries_df), "session_key", "last_ingested", "action"
    )
    assert report == [(1, at(9), "updated"), (2, None, "kept"), (3, at(5), "inserted")]
    ledger.upsert_units(store, entries_df)
    assert collect_sorted_rows(
        store.read(SESSION_LEDGER), "session_key", "last_ingested"
    ) == [row[:2] for row in report]


def test_inferred_schemas_are_written_as_ddl(spark, tmp_path):
    records = [
        {"z": 1, "b": 1, "c": 1, "d": 2.5},
        {"a": "2024-01-01", "z": "2", "b": 2.5, "c": None, "d": "x"},
    ]
    responses_df = make_spy_api(spark, {"endpoint": "tyres", "body": records}).answers()
    profile.write_create_statements(responses_df, str(tmp_path / "ddl"))
    ddl = "".join(file.read_text() for file in (tmp_path / "ddl").glob("part-*"))
    assert (
        ddl
        == "CREATE TABLE tyres (\n  `z` INTEGER,\n  `b` REAL,\n  `c` TEXT,\n  `d` REAL,\n  `a` DATE\n);\n"
    )
    assert ("c", "INT") in collect_sorted_rows(
        profile.infer_types(responses_df), "field_name", "type_ignoring_nulls"
    )


def make_scripted_api(spark, log_path, responses_by_url):
    """Build a LiveApi with stubbed HTTP responses that logs every GET and sleep to ``log_path``."""
    request_counts = Counter()

    def log_call(line):
        with open(log_path, "a") as file:
            file.write(f"{line}\n")

    def fake_get(url):
        log_call(url)
        request_counts[url] += 1
        return responses_by_url.get(
            url.removeprefix("https://timing.invalid/v1/"), [HttpResponse(404)]
        )[request_counts[url] - 1]

    return LiveApi(
        spark, "https://timing.invalid/v1/", connections=2, get=fake_get, sleep=log_call
    )


@pytest.mark.parametrize(("requests_per_task", "waves"), [(1000, 1), (1, 2)])
def test_live_api_backs_off_and_persists_each_response_once(
    spark, tmp_path, requests_per_task, waves
):
    responses_by_url = {
        "pit?session_key=1": [
            HttpResponse(429, 7),
            HttpResponse(503),
            HttpResponse(200, body="[{}]"),
        ],
        "pit?session_key=2": [HttpResponse(404)],
        "pit?session_key=3": [HttpResponse(None)] * 5,
    }
    api = replace(
        make_scripted_api(spark, tmp_path / "journal", responses_by_url),
        requests_per_task=requests_per_task,
    )
    sessions_df = create_df(spark, "session_key bigint", [(1,), (2,), (3,), (1,)])
    responses_df = api.fetch(
        build_requests(sessions_df, F.lit("pit"), ["session_key"]), ["pit"]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            responses_df, "session_key", "outcome", "wait_seconds"
        ) == [
            (1, "loaded", 11),
            (2, "refused", 0),
            (3, "exhausted", 20),
        ]
    call_log = (tmp_path / "journal").read_text().split()
    assert sorted(int(line) for line in call_log if line.isdigit()) == [
        2,
        4,
        4,
        6,
        7,
        8,
    ]
    assert len(call_log) == 9 + 6
    assert (
        0
        < sum("/attempts/" in file for file in responses_df.inputFiles())
        <= api.connections * waves
    )


def test_restart_reuses_persisted_responses_and_new_run_refetches_with_new_ids(
    spark, store, tmp_path
):
    def make_api():
        return replace(
            make_scripted_api(spark, tmp_path / "journal", {}),
            store=Store(spark, store.root),
        )

    def fetch_response_ids(*session_keys):
        requests_df = build_requests(
            create_df(spark, "session_key bigint", zip(session_keys)),
            F.lit("pit"),
            ["session_key"],
        )
        return set(
            collect_sorted_rows(make_api().fetch(requests_df, ["pit"]), "response_id")
        )

    interrupted_ids = fetch_response_ids(1, 2)
    resumed_ids = fetch_response_ids(1, 2, 3)
    assert (
        interrupted_ids < resumed_ids
        and len((tmp_path / "journal").read_text().split()) == 3
    )
    make_api().finish()
    assert (
        len(fetch_response_ids(1, 2, 3) - resumed_ids) == 3
        and len((tmp_path / "journal").read_text().split()) == 6
    )


def test_scan_paginates_and_pushes_down_filters_to_every_chunk(spark, tmp_path):
    chunk_filter = (
        "date>=2024-05-01T13%3A{}%3A00%2B00%3A00&date<2024-05-01T13%3A{}%3A00%2B00%3A00"
    )
    url_template = f"car_data?session_key=1&driver_number=7&{chunk_filter}&session_key=1&speed>=315"
    bodies_by_url = {
        "meetings?page_number=1": [{"meeting_key": 9}],
        "meetings?page_number=3": [{"meeting_key": 10}],
        "sessions?meeting_key=10&session_key=1": [
            RACE | {"date_start": text_at(0), "date_end": text_at(600)}
        ],
        "drivers?session_key=1&session_key=1": [CAR],
        url_template.format("00", "10"): [CAR | {"speed": 320}, CAR | {"speed": 100}],
        url_template.format("10", "20"): [CAR | {"speed": 330}],
    }
    responses_by_url = {
        url: [HttpResponse(200, body=json.dumps(body))]
        for url, body in bodies_by_url.items()
    }
    api = make_scripted_api(spark, tmp_path / "journal", responses_by_url)
    car_data_df = scan_endpoint(
        api,
        "car_data",
        [Condition("session_key", "=", 1), Condition("speed", ">=", 315)],
    )
    assert collect_sorted_rows(car_data_df, "speed") == [(320,), (330,)]
    assert set(Counter((tmp_path / "journal").read_text().split()).values()) == {1}


def test_rerun_completes_loads_killed_during_commit(spark, race_store):
    points = [CAR | {"date": text_at(seconds)} for seconds in (1, 86_400)]
    api = make_spy_api(
        spark,
        {
            "endpoint": "location",
            "session_key": 1,
            "driver_number": 7,
            "date_from": at(0),
            "body": points,
        },
        {
            "endpoint": "sessions",
            "meeting_key": 11,
            "body": [{"session_key": n, "meeting_key": 11} for n in (2, 3)],
        },
    )

    def run_loads():
        load_race_series(api, race_store, "location")
        list_sessions(api, race_store, create_df(spark, "meeting_key bigint", [(11,)]))

    with killed_while_committing(race_store.path(LOCATION), race_store.path(SESSIONS)):
        run_loads()
    assert (race_store.scan(LOCATION).count(), race_store.scan(SESSIONS).count()) == (
        0,
        1,
    )
    run_loads()
    assert (race_store.scan(LOCATION).count(), race_store.scan(SESSIONS).count()) == (
        2,
        3,
    )


def test_http_get_converts_errors_to_responses(monkeypatch):
    success = io.BytesIO("[é]".encode())
    success.status = 200
    outcomes = [
        success,
        urllib.error.HTTPError("", 429, "", {"Retry-After": "7"}, None),
        TimeoutError(),
    ]

    def fake_urlopen(url, timeout):
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [http_get("https://timing.invalid") for _ in range(3)]
    assert responses == [
        HttpResponse(200, body="[é]"),
        HttpResponse(429, 7),
        HttpResponse(None),
    ]
    assert [
        parse_retry_after(header)
        for header in (None, "soon", "Wed, 21 Oct 2015 07:28:00 GMT")
    ] == [None, None, 0]
