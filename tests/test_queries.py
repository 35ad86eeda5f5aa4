"""Compare each named query with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from chicane.cli import named_queries
from chicane.duckdb_sql import load_statement
from tests.support import collect_sorted_rows, run_sql, write_exports

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in files("chicane").glob("*/sql/*.sql")}
)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Return a future per selected query. Queries run concurrently because each leaves most cores idle."""
    tests = (test for test in request.session.items if "results" in test.fixturenames)
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query=QUERIES[name]: query(spark, folder).toArrow()
            )
            for name in query_names
        }


@pytest.mark.parametrize(
    "name",
    [
        "lap_features",
        "best_lap_speed",
        "ordered_event_log",
        "trailing_time_slice",
        "telemetry_day_layout",
        "orphan_rows",
        "pit_backfill",
        "feature_vectors",
        "current_lap_baseline",
        "holdout_metrics",
        "session_cross_validation",
        "boosting_learning_curve",
        "saved_model_scoring",
        "predicted_vs_actual",
        "network_training_history",
        "stream_unmatched_positions",
    ],
)
def test_empty_exports_return_empty_result(spark, tmp_path, name):
    assert QUERIES[name](spark, write_exports(tmp_path)).collect() == []


def test_approximate_lap_quantiles_have_rank_error_within_one_percent(spark, folder):
    lap_times_by_group = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            run_sql(folder, load_statement("grouped_lap_times"))
        )
    }
    actual = collect_sorted_rows(QUERIES["lap_time_quantiles"](spark, folder))
    assert [row[:5] for row in actual] == [
        (*key, len(times), min(times)) for key, times in lap_times_by_group.items()
    ]
    for row in actual:
        times = lap_times_by_group[row[:3]]
        for quantile, value in zip((0.1, 0.5, 0.9), row[5:]):
            assert value in times
            assert sum(time < value for time in times) <= (quantile + 0.01) * len(times)
            assert sum(time <= value for time in times) >= (quantile - 0.01) * len(
                times
            )


def test_approximate_distinct_counts_are_close_to_exact_counts(spark, folder):
    exact = collect_sorted_rows(
        run_sql(folder, load_statement("exact_distinct_counts"))
    )
    approximate = collect_sorted_rows(QUERIES["field_distinct_counts"](spark, folder))
    assert [row[:3] for row in approximate] == [row[:3] for row in exact]
    for (*_, estimate), (*_, count) in zip(approximate, exact):
        assert abs(estimate - count) <= max(0.05 * count, 2)
        assert (estimate == 0) == (count == 0)
