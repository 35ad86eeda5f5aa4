"""Model tests that validate against NumPy least squares and held-out laps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chicane.duckdb_sql import load_statement
from chicane.ml import experiments, queries, serving, splits
from chicane.ml.network import Network, Settings, _run_adam_steps, fit_network
from chicane.ml.neural import build_input_matrix
from chicane.ml.regression import encode_features, fit_models, score
from chicane.ml.training import (
    INPUT_COLUMNS,
    LABEL,
    build_model_features,
    build_training_set,
)
from chicane.sources.exports import Exports
from chicane.streaming.queries import stream_next_lap_forecast
from chicane.tables import LAP_KEY
from tests.planted_exports import write_synthetic_exports
from tests.support import create_df, collect_sorted_rows, run_sql, settings

KEY = list(LAP_KEY)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return write_synthetic_exports(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="module")
def features(spark, season):
    return build_model_features(Exports(spark, season))


@pytest.fixture(scope="module")
def laps(season):
    """Return the SQL reference training set with each session's random draw and split assignment."""
    return run_sql(season, load_statement("sided_training_set")).to_pandas()


def predict_least_squares(train, test):
    tires = sorted(set(train.current_tire))

    def build_design_matrix(pdf):
        return np.column_stack(
            [pdf[list(INPUT_COLUMNS)], *(pdf.current_tire == tire for tire in tires)]
        ).astype(float)

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train[LABEL], rcond=1e-10)[0]
    )


def rmse(predicted, actual):
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def make_small_laps_df(spark, tires):
    rng = np.random.default_rng(1)
    ddl = ", ".join(
        ["current_tire string", *(f"{name} double" for name in (*INPUT_COLUMNS, LABEL))]
    )
    lap_times = rng.uniform(80, 90, (len(tires), 3)).tolist()
    return create_df(
        spark,
        ddl,
        [
            (tire, a, b, b - a, c, 3, 0, b + 1)
            for tire, (a, b, c) in zip(tires, lap_times)
        ],
    )


def test_tyres_are_indexed_by_frequency_then_name_with_unseen_last(spark):
    train_df = make_small_laps_df(spark, ["SOFT", "SOFT", "a", "B", ""])
    encoded_df = encode_features(
        make_small_laps_df(spark, ["SOFT", "", "B", "a", "WET", None]), train_df
    )
    one_hot_df = encoded_df.select(
        "current_tire", "tire_index", F.slice("features", 7, 9)
    )
    assert collect_sorted_rows(one_hot_df) == [
        (None, 4, [0, 0, 0, 0]),
        ("", 1, [0, 1, 0, 0]),
        ("B", 2, [0, 0, 1, 0]),
        ("SOFT", 0, [1, 0, 0, 0]),
        ("WET", 4, [0, 0, 0, 0]),
        ("a", 3, [0, 0, 0, 1]),
    ]


def test_linear_model_handles_collinear_and_constant_features_and_unseen_tyres(spark):
    model = fit_models(make_small_laps_df(spark, ["SOFT", "HARD"] * 20), ["lr"])
    scored_df = score(model, make_small_laps_df(spark, ["SOFT", "WET", None]), ["lr"])
    for label, predicted in collect_sorted_rows(scored_df, LABEL, "prediction_lr"):
        assert predicted == pytest.approx(label, abs=1e-3)


def test_all_models_fit_on_single_lap(spark):
    model_types = experiments.ENSEMBLE_MODELS
    scored_df = score(
        fit_models(make_small_laps_df(spark, ["SOFT"]), model_types),
        make_small_laps_df(spark, ["WET", None]),
        model_types,
    )
    assert np.isfinite(scored_df.drop("current_tire").toPandas().to_numpy()).all()


def test_splits_do_not_depend_on_partitioning(features):
    labelled_df = build_training_set(features)
    for split_fn in (splits.by_row, splits.by_session, splits.by_holdout_and_tail):
        original, repartitioned = (
            collect_sorted_rows(split_fn(df).rows, *KEY, "split")
            for df in (labelled_df, labelled_df.repartition(5))
        )
        assert original == repartitioned


def split_by_latest_race(laps):
    latest_race_key = (
        laps[laps.session_type == "Race"].sort_values("date").session_key.iloc[-1]
    )
    return (
        laps[laps.session_key != latest_race_key],
        laps[laps.session_key == latest_race_key],
    )


def test_boosting_never_increases_training_error(spark, season):
    curve = (
        queries.boosting_learning_curve(spark, season)
        .toPandas()
        .sort_values("boosting_round")
    )
    assert list(curve.boosting_round) == list(range(1, 21))
    assert (np.diff(curve.train_rmse) <= 1e-9).all() and np.isfinite(
        curve.test_rmse
    ).all()


def test_loaded_model_predictions_match_fitted_model(features, tmp_path):
    labelled_df = build_training_set(features)
    model = serving.save_next_lap_model(labelled_df, str(tmp_path / "model"))
    forecast_df = serving.forecast(labelled_df, str(tmp_path / "model"))
    assert collect_sorted_rows(forecast_df, *KEY, "prediction") == collect_sorted_rows(
        score(model, labelled_df, ["lr"]), *KEY, "prediction_lr"
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    num_weights = 4 * 5 + 6 * 4 + 5
    weights = rng.normal(size=num_weights)
    batch = rng.normal(size=(16, 4))

    def build_network(flat_weights):
        return Network((3, 5, 4, 1), flat_weights, np.zeros(4), np.ones(4))

    def loss(flat_weights):
        return np.mean(
            (build_network(flat_weights).predict(batch[:, :-1]) - batch[:, -1]) ** 2
        )

    state = _run_adam_steps(
        build_network(weights),
        np.concatenate([weights, np.zeros(2 * num_weights + 1)]),
        batch,
        Settings(),
    )
    numerical_gradient = np.array(
        [
            (loss(weights + step) - loss(weights - step)) / 2e-6
            for step in np.eye(num_weights) * 1e-6
        ]
    )
    assert state[num_weights : 2 * num_weights] * 10 == pytest.approx(
        numerical_gradient, abs=1e-5
    )
    assert state[:num_weights] == pytest.approx(
        weights - 0.001 * np.sign(numerical_gradient), abs=1e-5
    )


def make_nonlinear_df(spark, validation_shift):
    x, y = F.sin("id"), F.cos(F.col("id") * 7)
    is_validation = F.col("id") % 5 == 0
    return spark.range(25_000).select(
        "id",
        F.when(is_validation, "validation").otherwise("train").alias("split"),
        F.array(x * 10, y * 10, F.lit(3.0)).cast("array<float>").alias("inputs"),
        (90 + 20 * F.abs(x) + 10 * x * y + is_validation.cast("int") * validation_shift)
        .cast("float")
        .alias("label"),
    )


def test_parameter_averaging_fits_nonlinear_target_without_validation_leakage(spark):
    network, history = fit_network(make_nonlinear_df(spark, 0), ("id",))
    assert [
        (epoch.epoch, epoch.train_rows, epoch.validation_rows) for epoch in history
    ] == [(epoch_number, 20_000, 5_000) for epoch_number in range(6)]
    assert history[-1].validation_mse < history[0].validation_mse / 50
    shifted_network, _ = fit_network(
        make_nonlinear_df(spark, 1000).repartition(3), ("id",)
    )
    assert shifted_network.weights == pytest.approx(network.weights, abs=1e-6)


def test_sequential_optimizer_steps_scale_with_row_count(spark):
    config = Settings(epochs=1, replicas=2, shard_rows=2500)
    subset_network, full_network = (
        fit_network(make_nonlinear_df(spark, 0).limit(num_rows), ("id",), config)[0]
        for num_rows in (5000, 25_000)
    )
    assert (
        4000 <= subset_network.steps * 2 * 64 < 4200
        and 20_000 <= full_network.steps * 2 * 64 < 21_000
    )


def test_weights_do_not_depend_on_parallelism(spark, monkeypatch):
    weights = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            network, _ = fit_network(
                make_nonlinear_df(spark, 0).repartition(cores),
                ("id",),
                Settings(epochs=1),
            )
        weights.append(network.weights)
    assert weights[0] == pytest.approx(weights[1], abs=1e-9)


def test_one_hot_encoding_supports_high_cardinality_tyres(spark):
    columns = [
        *(f"id AS {name}" for name in {*KEY, *INPUT_COLUMNS, LABEL}),
        "format_string('%05d', id) AS current_tire",
    ]
    matrix_df = build_input_matrix(
        splits.Split.of(spark.range(12_000).selectExpr(*columns, "'train' AS split"))
    )
    (inputs,) = matrix_df.where("lap_number = 11000").select("inputs").first()
    assert inputs[len(INPUT_COLUMNS) :] == [
        float(index == 11_000) for index in range(12_000)
    ]


@pytest.fixture(scope="module")
def labels(season):
    """Return the SQL reference labels for the neural network, keyed by split."""
    pdf = run_sql(season, load_statement("neural_training_set")).to_pandas()
    return {split_name: group[LABEL] for split_name, group in pdf.groupby("split")}
