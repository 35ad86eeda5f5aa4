"""Persistence and batch or streaming inference for the linear next-lap model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.ml.regression import fit_models, prediction_column, tire_count
from chicane.ml.training import filter_scorable_laps
from chicane.sources.store import Store
from chicane.tables import PREDICTIONS


def save_next_lap_model(train_df: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit the model and save it with its tyre encoding to a new folder. Return None if ``train_df`` is empty."""
    model = fit_models(train_df, ["lr"])
    if model:
        model.save(model_path)
    return model


def forecast(features: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and return the scorable laps with ``known_tire`` and ``prediction`` added."""
    model = PipelineModel.load(model_path)
    return model.transform(filter_scorable_laps(features)).select(
        *features.columns,
        (F.col("tire_index") < tire_count(model)).alias("known_tire"),
        F.col(prediction_column("lr")).alias("prediction"),
    )


def score_history(features: DataFrame, model_path: str, store: Store) -> None:
    """Score the laps with the saved model and upsert the results into the predictions table."""
    store.upsert(PREDICTIONS, forecast(features, model_path))
