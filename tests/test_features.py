"""Feature tests using a hand-calculated example race and edge cases that could drop or duplicate laps."""

import pytest

from chicane.ml.training import build_training_set
from chicane.plans import marts
from chicane.plans.features import build_features, compute_features_from_tables
from chicane.sources.exports import Exports
from chicane.sources.store import Store
from chicane.tables import BEST_LAPS, FEATURES, LAPS, QUARANTINE
from tests.support import at, create_df, collect_sorted_rows, text_at, write_exports

RACE = {
    "session_key": 1,
    "meeting_key": 10,
    "session_type": "Race",
    "circuit_key": 5,
    "date_start": text_at(0),
}


def make_car_row(driver, **values):
    return {"session_key": 1, "driver_number": driver, **values}


def make_lap(driver, lap_number, start, duration):
    return make_car_row(
        driver,
        lap_number=lap_number,
        date_start=None if start is None else text_at(start),
        lap_duration=duration,
    )


def make_stint(driver, stint_number, lap_start, lap_end, compound="SOFT"):
    return make_car_row(
        driver,
        stint_number=stint_number,
        lap_start=lap_start,
        lap_end=lap_end,
        compound=compound,
    )


EXAMPLE_RACE = {
    "sessions": [RACE],
    "laps": [
        *(
            make_lap(1, 1, None, 95),
            make_lap(1, 2, 95, 90),
            make_lap(1, 3, 185, 112),
            make_lap(1, 4, 297, 91),
            make_lap(1, 5, 388, 92),
        ),
        *(make_lap(2, 1, None, 94), make_lap(2, 2, 94, 92), make_lap(2, 3, 186, None)),
    ],
    "stints": [
        make_stint(1, 1, 1, 3),
        make_stint(1, 2, 4, 5, "HARD"),
        make_stint(2, 1, 1, 3, "MEDIUM"),
    ],
    "pit": [make_car_row(1, date=at(270), lap_number=3, pit_duration=22)],
    "positions": [
        make_car_row(1, date=at(-60), position=2),
        make_car_row(1, date=at(5), position=1),
        make_car_row(2, date=at(-60), position=1),
    ],
}


@pytest.fixture
def exports(spark, tmp_path):
    def make_exports(name="exports", **overrides):
        return Exports(
            spark, write_exports(tmp_path / name, **(EXAMPLE_RACE | overrides))
        )

    return make_exports


def test_example_race_features_match_expected_values(exports):
    features = compute_features_from_tables(exports()).toArrow()
    key_columns = ("driver_number", "lap_number")
    pace_columns = ("previous_lap_time", "lap_time_delta", "accumulated_time")
    tyre_columns = (
        "laps_on_current_tire",
        "box_stops",
        "box_stop_time",
        "time_since_last_box_stop",
    )
    assert collect_sorted_rows(
        features,
        *key_columns,
        "date",
        *pace_columns,
        *tyre_columns,
        "position_in_race",
        "time_difference_with_leader"
    ) == [
        (1, 1, at(0), None, None, 95, 1, 0, None, 0, 2, 0),
        (1, 2, at(95), 95, -5, 185, 2, 0, None, 95, 2, 1),
        (1, 3, at(185), 90, 22, 297, 3, 1, 22, 185, 1, 0),
        (1, 4, at(297), 112, -21, 388, 1, 0, None, 0, 1, 0),
        (1, 5, at(388), 91, 1, 480, 2, 0, None, 91, 1, 0),
        (2, 1, at(0), None, None, 94, 1, 0, None, 0, 1, 0),
        (2, 2, at(94), 94, -2, 186, 2, 0, None, 94, 1, 0),
        (2, 3, at(186), 92, None, 186, 3, 0, None, 186, 2, 1),
    ]
    progress = [
        row[2]
        for row in collect_sorted_rows(
            features, *key_columns, "race_percentage_completed"
        )
    ]
    assert progress == pytest.approx([20, 40, 60, 80, 100, 100 / 3, 200 / 3, 100])


def test_training_set_keeps_only_eligible_laps(exports):
    assert collect_sorted_rows(
        build_training_set(compute_features_from_tables(exports())),
        "driver_number",
        "lap_number",
        "next_lap_time",
    ) == [(1, 4, 92)]
    assert (
        build_training_set(compute_features_from_tables(exports()), factor=1.25).count()
        == 2
    )


def test_multiple_pit_stops_do_not_duplicate_lap(exports):
    pit_stops = [
        make_car_row(1, date=at(seconds), lap_number=3, pit_duration=duration)
        for seconds, duration in [(9, None), (10, 2), (11, 3)]
    ]
    features_df = compute_features_from_tables(exports(pit=pit_stops * 2)).filter(
        "driver_number = 1 AND lap_number = 3"
    )
    assert collect_sorted_rows(
        features_df, "box_stops", "box_stop_time", "accumulated_time"
    ) == [(2, None, 297)]


def test_stint_join_prefers_later_stint_and_drops_unmatched_laps(exports):
    features_df = compute_features_from_tables(
        exports(
            stints=[
                make_stint(1, 1, 2, 4),
                make_stint(1, 2, 1, 2, "HARD"),
                make_stint(1, 3, 5, None),
            ]
        )
    )
    assert collect_sorted_rows(
        features_df, "lap_number", "current_tire", "time_since_last_box_stop"
    ) == [
        (1, "HARD", 0),
        (2, "HARD", 95),
        (3, "SOFT", 90),
        (4, "SOFT", 202),
    ]


def test_stint_start_is_null_without_first_lap_and_null_date_ranks_last(exports):
    features_df = compute_features_from_tables(
        exports(laps=[make_lap(1, 2, None, 90), make_lap(2, 2, 94, 92)])
    )
    columns = (
        "driver_number",
        "position_in_race",
        "time_difference_with_leader",
        "time_since_last_box_stop",
    )
    assert collect_sorted_rows(features_df, *columns) == [
        (1, 2, None, None),
        (2, 1, 0, None),
    ]


def test_practice_has_null_position_and_gap_to_leader(exports):
    features_df = compute_features_from_tables(
        exports(sessions=[RACE | {"session_type": "Practice"}])
    )
    assert set(
        collect_sorted_rows(
            features_df, "position_in_race", "time_difference_with_leader"
        )
    ) == {(None, None)}


def test_null_date_laps_are_quarantined_and_existing_rows_keep_creation_time(
    exports, store
):
    invalid_date_exports = exports("undated", sessions=[RACE | {"date_start": "n/a"}])
    for _ in range(2):
        assert build_features(invalid_date_exports, store).count() == 8
    initial_rows = collect_sorted_rows(store.scan(FEATURES))
    assert len(initial_rows) == 6
    assert (
        collect_sorted_rows(store.scan(QUARANTINE), "reason", "detail")
        == [("null_required", "date")] * 2
    )

    build_features(exports(), store)
    final_rows = collect_sorted_rows(store.scan(FEATURES))
    assert len(final_rows) == 8 and set(initial_rows) < set(final_rows)


def test_build_features_propagates_write_failure(spark, exports, tmp_path):
    (tmp_path / "a-file").write_text("")
    with pytest.raises(Exception, match="a-file"):
        build_features(exports(), Store(spark, str(tmp_path / "a-file" / "store")))


def test_speed_trace_includes_lap_start_and_excludes_next_lap_start(
    spark, exports, tmp_path
):
    samples = [
        make_car_row(1, date=at(seconds), speed=300)
        for seconds in (94.999999, 95, 95, 184.999999, 185)
    ]
    store = Store(spark, str(tmp_path / "store"), exports(car_data=samples).folder)
    for _ in range(2):
        best_laps_df = marts.build_best_laps(store)
        traces_df = marts.build_speed_traces(store)
    lap_intervals = collect_sorted_rows(
        best_laps_df, "driver_number", "lap_number", "date_start", "next_date_start"
    )
    assert lap_intervals == [(1, 2, at(95), at(185)), (2, 2, at(94), at(186))]
    assert collect_sorted_rows(traces_df, "car_date") == [(0,), (89.999999,)]


def test_incremental_refresh_upserts_only_changed_rows_and_matches_full_rebuild(
    spark, exports, tmp_path
):
    store = Store(spark, str(tmp_path / "store"), exports().folder)
    marts.build_best_laps(store)
    new_rows = [
        make_car_row(1, lap_number=9, date_start=at(100)),
        make_car_row(2, lap_number=9, lap_duration=99),
        make_car_row(3, lap_number=1),
    ]
    new_laps_df = create_df(spark, LAPS.ddl, new_rows)
    store.insert_new(LAPS, new_laps_df)
    changes_df = marts.refresh_best_laps(store, new_laps_df)
    assert collect_sorted_rows(changes_df, "driver_number", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert collect_sorted_rows(store.read(BEST_LAPS)) == collect_sorted_rows(
        marts.best_laps(store.read(LAPS))
    )
    assert marts.refresh_best_laps(store, new_laps_df).count() == 0
