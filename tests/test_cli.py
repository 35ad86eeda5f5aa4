"""End-to-end CLI tests, from bootstrapping an empty store to writing predictions."""

import json

import pytest

from chicane import tables
from chicane.cli import main
from chicane.duckdb_sql import load_statement
from tests.support import get_data_folder, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("chicane.cli.build_session", lambda: spark)


def test_pipeline_runs_from_bootstrap_to_scoring(store, tmp_path, capsys):
    exports = get_data_folder("sf0.001")
    for command in (
        f"bootstrap --exports {exports}",
        f"load --recorded {exports} --tables drivers laps stints",
        f"load-series location --recorded {exports}",
        f"backfill pit 501000 --recorded {exports}",
        "features --sessions 501000",
        "features",
        "marts",
        "evaluate folds",
        f"train --model {tmp_path / 'model'}",
        f"score --model {tmp_path / 'model'}",
    ):
        main([*command.split(), "--store", store.root])
    assert "model_rmse" in capsys.readouterr().out
    for table in (
        tables.LOCATION,
        tables.FEATURES,
        tables.ROSTER,
        tables.BEST_LAP_SPEED,
        tables.PREDICTIONS,
    ):
        assert store.read(table).count() > 0


def test_named_query_writes_result(spark, odd_folder, tmp_path):
    main(
        [
            "query",
            "ideal_laps",
            "--exports",
            odd_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == run_sql(odd_folder, load_statement("ideal_laps")).num_rows
    )


def test_train_on_empty_store_exits_with_clear_error(store, tmp_path):
    with pytest.raises(SystemExit, match="no laps to train on"):
        main(["train", "--store", store.root, "--model", str(tmp_path / "model")])
