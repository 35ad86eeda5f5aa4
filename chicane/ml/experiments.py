"""Train and evaluate the MLlib models. Each job starts from a stored table of lap features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.racing import is_race
from chicane.ml import splits
from chicane.ml.metrics import compute_error_metrics, rmse
from chicane.ml.regression import INPUT_COLUMNS, fit_models, prediction_column, score
from chicane.ml.splits import SEED, Split
from chicane.ml.training import LABEL, filter_complete_laps, build_training_set
from chicane.operators.keyed import union_all
from chicane.scratch import materialize
from chicane.session import run_concurrently
from chicane.sources.exports import Tables
from chicane.tables import FEATURES

log = logging.getLogger(__name__)

COMPARISON_MODELS = ("lr", "rf", "gbt")
ENSEMBLE_MODELS = (*COMPARISON_MODELS, "dt")


@dataclass(frozen=True)
class ExperimentResult:
    """Fitted models, their train/test split, and their test-set predictions.

    ``rmse`` maps each model to its RMSE over ``predictions``, or to None if there are no predictions.
    """

    split: Split
    model: PipelineModel | None
    predictions: DataFrame
    rmse: dict[str, float | None]

    @classmethod
    def of(
        cls,
        split: Split,
        model: PipelineModel | None,
        predictions: DataFrame,
        model_types: Sequence[str],
        label: str = LABEL,
    ) -> ExperimentResult:
        metrics = predictions.agg(
            *(
                rmse(prediction_column(model_type), label).alias(model_type)
                for model_type in model_types
            )
        ).collect()[0]
        log.info("test RMSE: %s", metrics.asDict())
        return cls(split, model, predictions, metrics.asDict())


def _split_row_count(split: Split, subset: str) -> Column:
    return F.lit(split.counts[subset]).cast("bigint").alias(f"{subset}_rows")


def current_lap_baseline(
    features: DataFrame, model_dir: str, seed: int = SEED
) -> ExperimentResult:
    """Fit a linear model of the *current* lap time on a row-level split, and save it to a new directory.

    The features leak the label (previous time plus delta), so a tiny error only validates the fit, not predictive power.
    """
    label = "current_lap_time"
    split = splits.by_row(filter_complete_laps(features), seed)
    model = fit_models(
        split.side("train"),
        ["lr"],
        label,
        [name for name in INPUT_COLUMNS if name != label],
    )
    if model:
        model.save(model_dir)
    return ExperimentResult.of(
        split, model, score(model, split.side("test"), ["lr"]), ["lr"], label
    )


def compare_models(
    features: DataFrame, seed: int = SEED, races_only: bool = True
) -> ExperimentResult:
    """Fit linear, random forest and GBT next-lap models on a session-level split, and score the held-out sessions."""
    split = splits.by_session(build_training_set(features), seed)
    model = fit_models(split.side("train"), COMPARISON_MODELS, seed=seed)
    test_df = split.side("test").filter(is_race()) if races_only else split.side("test")
    return ExperimentResult.of(
        split, model, score(model, test_df, COMPARISON_MODELS), COMPARISON_MODELS
    )


def train_holdout_ensemble(
    features: DataFrame, holdout: str | None = None, seed: int = SEED
) -> ExperimentResult:
    """Fit four models and score one held-out session, by default the latest race, with each model and their mean."""
    split = splits.split_by_holdout(build_training_set(features), holdout)
    model = (
        fit_models(split.side("train"), ENSEMBLE_MODELS, seed=seed)
        if split.counts["test"]
        else None
    )
    return ExperimentResult.of(
        split,
        model,
        _score_ensemble(model, split.side("test")),
        [*ENSEMBLE_MODELS, "mean"],
    )


def _score_ensemble(model: PipelineModel | None, laps: DataFrame) -> DataFrame:
    mean = sum(
        F.col(prediction_column(model_type)) for model_type in ENSEMBLE_MODELS
    ) / len(ENSEMBLE_MODELS)
    return score(model, laps, ENSEMBLE_MODELS).withColumn(
        prediction_column("mean"), mean
    )


def train_stored_ensemble(
    source: Tables, model_dir: str, holdout: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit the ensemble from the stored features table alone, save it to a new directory, and score train and test sets."""
    result = train_holdout_ensemble(
        source.read(FEATURES).drop("created_at"), holdout, seed
    )
    if result.model:
        result.model.save(model_dir)
    return _score_ensemble(result.model, result.split.rows)


def compare_to_naive_baselines(result: ExperimentResult) -> DataFrame:
    """Compare each model's error metrics with the last-lap and training-mean baselines."""
    train_mean = result.split.side("train").agg(F.avg(LABEL)).collect()[0][0]
    prediction_cols = {
        model_type: prediction_column(model_type) for model_type in result.rmse
    }
    prediction_cols |= {
        "last_lap": "current_lap_time",
        "train_mean": F.lit(train_mean).cast("double"),
    }
    metrics = compute_error_metrics(result.predictions, LABEL, prediction_cols)
    return metrics.select(
        "model",
        _split_row_count(result.split, "train"),
        "test_rows",
        "rmse",
        "mse",
        "mae",
    )


def compute_error_breakdown(
    result: ExperimentResult,
    group_cols: Sequence[str] = ("circuit_key", "current_tire"),
) -> DataFrame:
    """Compute test RMSE per group for each model and for the last-lap baseline."""
    return result.predictions.groupBy(*group_cols).agg(
        F.count("*").alias("test_rows"),
        F.avg(LABEL).alias("mean_next_lap_time"),
        rmse("current_lap_time", LABEL).alias("last_lap_rmse"),
        *(
            rmse(prediction_column(model_type), LABEL).alias(f"rmse_{model_type}")
            for model_type in result.rmse
        ),
    )


def cross_validate(
    features: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Cross-validate the linear model with folds grouped by session, refitting the feature encoding for each fold."""
    laps = materialize(
        build_training_set(features).withColumn(
            "fold", splits.session_fold(num_folds, seed)
        ),
        "folds",
    )
    totals = laps.groupBy("fold").agg(
        F.count("*").alias("laps"), F.sum(LABEL).alias("time")
    )
    fold_stats = {row.fold: row for row in totals.collect()}

    def fit_and_score_fold(fold: int) -> DataFrame:
        train_stats = [
            stats for fold_id, stats in fold_stats.items() if fold_id != fold
        ]
        train_rows = sum(stats.laps for stats in train_stats)
        model = (
            fit_models(laps.filter(F.col("fold") != fold), ["lr"])
            if fold in fold_stats
            else None
        )
        return score(model, laps.filter(F.col("fold") == fold), ["lr"]).withColumns(
            {
                "train_rows": F.lit(train_rows).cast("bigint"),
                "train_mean": F.lit(
                    sum(stats.time for stats in train_stats) / max(train_rows, 1)
                ),
            }
        )

    return (
        union_all(
            run_concurrently(
                features.sparkSession,
                (partial(fit_and_score_fold, fold) for fold in range(num_folds)),
            )
        )
        .groupBy("fold", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            rmse(prediction_column("lr"), LABEL).alias("model_rmse"),
            rmse("current_lap_time", LABEL).alias("last_lap_rmse"),
            rmse("train_mean", LABEL).alias("train_mean_rmse"),
        )
    )


def compute_boosting_curve(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute the GBT model's train and test RMSE after each boosting round, in one pass over each set."""
    split = splits.by_session(build_training_set(features), seed)
    model = fit_models(split.side("train"), ["gbt"], seed=seed)

    def compute_rmse_per_round(subset: str) -> Column:
        if not (model and split.counts[subset]):
            return F.array().cast("array<double>").alias(f"{subset}_rmse")
        *encoding_stages, gbt_model = model.stages
        mse_per_round = gbt_model.evaluateEachIteration(
            PipelineModel(encoding_stages).transform(split.side(subset)), "squared"
        )
        return F.lit([value**0.5 for value in mse_per_round]).alias(f"{subset}_rmse")

    curve = F.posexplode(
        F.arrays_zip(compute_rmse_per_round("train"), compute_rmse_per_round("test"))
    ).alias("trees_before", "errors")
    row_counts = (_split_row_count(split, subset) for subset in ("train", "test"))
    return (
        features.sparkSession.range(1)
        .select(curve)
        .select(
            (F.col("trees_before") + 1).alias("boosting_round"), *row_counts, "errors.*"
        )
    )
