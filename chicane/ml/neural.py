"""Neural network forecasts of next-lap times for a holdout race."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.ml import splits
from chicane.ml.metrics import rmse
from chicane.ml.network import EpochMetrics, Network, Settings, fit_network
from chicane.ml.splits import SEED, Split
from chicane.ml.training import (
    INPUT_COLUMNS,
    LABEL,
    STRICT_SLOW_LAP_FACTOR,
    build_training_set,
)
from chicane.operators.keyed import Lookup
from chicane.operators.ordering import write_in_order
from chicane.scratch import materialize, scratch_path
from chicane.tables import LAP_KEY

log = logging.getLogger(__name__)

PREDICTION = "predicted_next_lap_time"


@dataclass(frozen=True)
class NeuralExperimentResult:
    """A trained network with its per-epoch metrics, holdout predictions and holdout RMSE."""

    network: Network | None
    history: list[EpochMetrics]
    predictions: DataFrame
    rmse: float | None


def build_neural_split(
    features: DataFrame, holdout_session: str | None = None
) -> Split:
    """Build the train/validation/test split, using the strict slow-lap limit and keeping null tyres."""
    laps = build_training_set(features, STRICT_SLOW_LAP_FACTOR, keep_null_tire=True)
    return splits.by_holdout_and_tail(laps, holdout_session)


def build_input_matrix(split: Split) -> DataFrame:
    """Add single-precision ``inputs`` and ``label``, one-hot encoding the tyres seen in train or validation.

    ``dummy_name`` names the active dummy variable. It is null for a null or unseen tyre, encoded as all zeros.
    """
    known_tires = (
        split.side("train", "validation").select("current_tire").dropna().distinct()
    )
    indexed_tires = write_in_order(
        known_tires,
        ["current_tire"],
        scratch_path(known_tires.sparkSession, "tires"),
        "tire_number",
    )
    lookup = Lookup.counted(indexed_tires, ["current_tire"])
    tire_number = F.col("tire_number")
    dummies = F.transform(
        F.array_repeat(F.lit(0), lookup.size),
        lambda _, i: tire_number.eqNullSafe(i + 1).cast("float"),
    )
    return lookup.join_to(split.rows, "left", spread_by=LAP_KEY).select(
        *split.rows.columns,
        F.when(tire_number.isNotNull(), F.concat(F.lit("tire_"), "current_tire")).alias(
            "dummy_name"
        ),
        F.concat(
            F.array(*(F.col(name).cast("float") for name in INPUT_COLUMNS)), dummies
        ).alias("inputs"),
        F.col(LABEL).cast("float").alias("label"),
    )


def train_and_forecast(
    features: DataFrame,
    holdout_session: str | None = None,
    seed: int = SEED,
    replicas: int = Settings.replicas,
) -> NeuralExperimentResult:
    """Train the network and forecast one holdout session, by default the latest race."""
    input_df = build_input_matrix(build_neural_split(features, holdout_session))
    network, history = fit_network(
        input_df, LAP_KEY, Settings(seed=seed, replicas=replicas)
    )
    test_df = input_df.filter((F.col("split") == "test") & F.lit(network is not None))
    prediction = network.prediction() if network else F.lit(None).cast("double")
    predictions = materialize(
        test_df.select(*LAP_KEY, LABEL, prediction.alias(PREDICTION)), "forecasts"
    )
    test_rmse = predictions.agg(rmse(PREDICTION, LABEL)).collect()[0][0]
    log.info("test RMSE: %s", test_rmse)
    return NeuralExperimentResult(network, history, predictions, test_rmse)


def build_history_table(spark: SparkSession, history: list[EpochMetrics]) -> DataFrame:
    """Convert the training history to a DataFrame with one row per epoch."""
    types = [pa.int32(), pa.int64(), pa.int64(), *[pa.float64()] * 4]
    schema = pa.schema(zip(EpochMetrics._fields, types, strict=True))
    return spark.createDataFrame(
        pa.Table.from_pylist([metrics._asdict() for metrics in history], schema)
    )


def predicted_vs_actual(
    predictions: DataFrame, prediction_col: str = PREDICTION, label_col: str = LABEL
) -> DataFrame:
    """Return scatter plot data for any model's predictions, with the endpoints of the identity line."""
    min_label, max_label = predictions.agg(
        F.min(label_col), F.max(label_col)
    ).collect()[0]
    return predictions.select(
        *LAP_KEY,
        F.col(label_col).alias("actual"),
        F.col(prediction_col).alias("predicted"),
        (F.col(prediction_col) - F.col(label_col)).alias("residual"),
        F.lit(min_label).cast("double").alias("line_min"),
        F.lit(max_label).cast("double").alias("line_max"),
    )
