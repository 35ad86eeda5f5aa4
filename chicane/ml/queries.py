"""Entry points for running the modelling jobs on a folder of exports.

Each job first computes the lap features. Intermediate tables and models are written to shared cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.ml import experiments, neural, serving, splits, training
from chicane.ml.network import fit_network
from chicane.ml.regression import encode_features, prediction_column
from chicane.ml.training import LABEL
from chicane.plans import races
from chicane.plans.features import build_features, compute_features_from_tables
from chicane.scratch import materialize, scratch_path
from chicane.sources.exports import Exports
from chicane.sources.store import Store
from chicane.tables import LAP_KEY, PREDICTIONS


def _load_features(spark: SparkSession, folder: str) -> DataFrame:
    return training.build_model_features(Exports(spark, folder))


def _select_forecasts(result: experiments.ExperimentResult) -> DataFrame:
    return result.predictions.select(
        *LAP_KEY, "current_lap_time", LABEL, *map(prediction_column, result.rmse)
    )


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned laps with all features, labelled with the next lap time."""
    return training.build_training_set(
        materialize(compute_features_from_tables(Exports(spark, folder)), "features")
    )


def training_set_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the laps dropped by each cleaning rule, per session."""
    return training.count_dropped_laps(_load_features(spark, folder))


def slow_lap_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's fastest lap per circuit and season, with lap counts within 120% and 115% of it."""
    return training.compute_slow_lap_limits(_load_features(spark, folder))


def tyre_degradation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tyre degradation curves from the cleaned race laps."""
    return races.compute_tyre_degradation(
        materialize(
            training.build_training_set(_load_features(spark, folder)), "training"
        )
    )


def split_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each complete lap to train or test in a deterministic 80/20 split."""
    return splits.by_row(
        training.filter_complete_laps(_load_features(spark, folder))
    ).rows.select(*LAP_KEY, "split")


def split_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Write train and test sets split by session, and return each session's assignment."""
    return splits.summarize_session_split(
        splits.by_session(training.build_training_set(_load_features(spark, folder)))
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled lap's tyre index and feature vector, with the encoding fitted on the train sessions."""
    split = splits.by_session(
        training.build_training_set(_load_features(spark, folder))
    )
    encoded_df = encode_features(split.rows, split.side("train"))
    return encoded_df.select(
        *LAP_KEY, "split", "current_tire", "tire_index", "features", LABEL
    )


def current_lap_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a linear model of the current lap time, and return its test predictions."""
    result = experiments.current_lap_baseline(
        _load_features(spark, folder), scratch_path(spark, "model")
    )
    prediction = F.col(prediction_column("lr")).alias("prediction")
    test_rmse = F.lit(result.rmse["lr"]).cast("double").alias("rmse")
    return result.predictions.select(
        *LAP_KEY, "current_lap_time", prediction, test_rmse
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return linear regression, random forest and GBT predictions for the laps of the test races."""
    return _select_forecasts(experiments.compare_models(_load_features(spark, folder)))


def forecast_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return linear regression, random forest and GBT errors on all test sessions, by circuit and tyre."""
    return experiments.compute_error_breakdown(
        experiments.compare_models(_load_features(spark, folder), races_only=False)
    )


def holdout_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four ensemble models' predictions and their mean for the latest race."""
    return _select_forecasts(
        experiments.train_holdout_ensemble(_load_features(spark, folder))
    )


def train_from_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, then fit and save four models from that table alone and score every labelled lap."""
    store = Store.working(spark)
    build_features(Exports(spark, folder), store)
    scored_df = experiments.train_stored_ensemble(
        Store(spark, store.root), scratch_path(spark, "model")
    )
    prediction_cols = map(prediction_column, (*experiments.ENSEMBLE_MODELS, "mean"))
    return scored_df.select(
        *LAP_KEY, "split", "current_lap_time", LABEL, *prediction_cols
    )


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the four ensemble models, their mean and two naive baselines on the latest race."""
    return experiments.compare_to_naive_baselines(
        experiments.train_holdout_ensemble(_load_features(spark, folder))
    )


def session_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's per-fold error from five-fold cross-validation grouped by session."""
    return experiments.cross_validate(_load_features(spark, folder))


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the GBT model's train and test error after each boosting iteration."""
    return experiments.compute_boosting_curve(_load_features(spark, folder))


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a next-lap model, then store and return its prediction for every scorable lap."""
    features = _load_features(spark, folder)
    model_path = scratch_path(spark, "model")
    store = Store.working(spark)
    if serving.save_next_lap_model(training.build_training_set(features), model_path):
        serving.score_history(features, model_path, store)
    return store.read(PREDICTIONS)


def neural_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the laps used by the network, each assigned to train, validation or test."""
    laps = neural.build_neural_split(_load_features(spark, folder)).rows
    return laps.select(*LAP_KEY, "current_tire", "current_lap_time", LABEL, "split")


def neural_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's single-precision inputs and labels."""
    input_df = neural.build_input_matrix(
        neural.build_neural_split(_load_features(spark, folder))
    )
    return input_df.select(*LAP_KEY, "split", "dummy_name", "inputs", "label")


def neural_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's predictions for the latest race, with their RMSE."""
    result = neural.train_and_forecast(_load_features(spark, folder))
    return result.predictions.withColumn("rmse", F.lit(result.rmse).cast("double"))


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's predicted and actual lap times for plotting, with the identity line's endpoints."""
    return neural.predicted_vs_actual(
        neural.train_and_forecast(_load_features(spark, folder)).predictions
    )


def network_training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's train and validation errors before training and after each epoch."""
    _, history = fit_network(
        neural.build_input_matrix(
            neural.build_neural_split(_load_features(spark, folder))
        ),
        LAP_KEY,
    )
    return neural.build_history_table(spark, history)
