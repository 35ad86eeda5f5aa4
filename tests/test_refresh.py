"""Compare incrementally refreshed tables with a full rebuild, using synthetic data."""

import pytest

from chicane import tables
from chicane.plans import marts
from chicane.plans.features import compute_features_from_tables
from chicane.plans.refresh import refresh_derived_tables, update_after_weekend
from chicane.sources.store import Store
from tests.support import (
    assert_same_table,
    at,
    create_df,
    collect_sorted_rows,
    text_at,
    write_exports,
)


def assert_matches_full_rebuild(store):
    best_laps_df = marts.best_laps(store.read(tables.LAPS))
    rebuilt_tables = {
        tables.FEATURES: compute_features_from_tables(store).dropna(
            subset=["date", "circuit_key"]
        ),
        tables.ROSTER: marts.session_roster(
            store.read(tables.SESSIONS), store.read(tables.DRIVERS)
        ),
        tables.BEST_LAPS: best_laps_df,
        tables.BEST_LAP_SPEED: marts.best_lap_speed(
            best_laps_df, store.scan(tables.CAR_DATA)
        ),
    }
    for table, expected_df in rebuilt_tables.items():
        assert_same_table(
            store.read(table).drop("created_at").toArrow(), expected_df.toArrow()
        )


def test_restarted_refresh_removes_superseded_best_laps(spark, tmp_path, monkeypatch):
    cars = [
        {"session_key": session, "driver_number": driver}
        for session, driver in ((1, 7), (1, 8), (2, 7))
    ]
    slow_laps = [
        {
            "lap_number": lap_number,
            "date_start": text_at(90 * lap_number),
            "lap_duration": 90.0,
        }
        for lap_number in (2, 3)
    ]
    fast_laps = [
        {
            "lap_number": lap_number,
            "date_start": at(90 * lap_number),
            "lap_duration": 80.0,
        }
        for lap_number in (4, 5)
    ]
    exports_dir = write_exports(
        tmp_path,
        sessions=[
            {"session_key": key, "meeting_key": 10, "circuit_key": 5} for key in (1, 2)
        ],
        stints=[
            car | {"stint_number": 1, "lap_start": 2, "lap_end": 9} for car in cars
        ],
        laps=[car | lap for car in cars for lap in slow_laps],
        car_data=[car | {"date": at(200), "speed": 1} for car in cars]
        + [cars[0] | {"date": at(400), "speed": 2}],
    )
    store = Store.working(spark, exports_dir)
    refresh_derived_tables(store)
    unaffected_features = collect_sorted_rows(
        store.read(tables.FEATURES).filter("session_key = '2'")
    )

    new_laps = [car | lap for car in cars[:2] for lap in fast_laps]
    store.insert_new(tables.LAPS, create_df(spark, tables.LAPS.ddl, new_laps))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "build_speed_traces", lambda *_: 1 / 0)
        refresh_derived_tables(store)
    refresh_derived_tables(store)

    speed_traces = collect_sorted_rows(
        store.read(tables.BEST_LAP_SPEED), *tables.LAP_KEY, "speed"
    )
    assert speed_traces == [(1, 7, 4, 2), (2, 7, 2, 1)]
    assert (
        collect_sorted_rows(store.read(tables.FEATURES).filter("session_key = '2'"))
        == unaffected_features
        != []
    )
    assert_matches_full_rebuild(store)
    revisions = store.revisions(tables.FEATURES)
    refresh_derived_tables(store)
    assert store.revisions(tables.FEATURES) == revisions
