"""MLlib regressors, fitted and saved in a single pipeline with their tyre encoding."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from itertools import compress

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.ml.splits import SEED
from chicane.ml.training import INPUT_COLUMNS, LABEL
from chicane.session import cached, run_concurrently

# Tree model hyperparameters.
TREE_DEPTH = 5
FOREST_TREES = 20
BOOSTING_ROUNDS = 20
BOOSTING_LEARNING_RATE = 0.1


def prediction_column(kind: str) -> str:
    return f"prediction_{kind}"


def fit_encoding(
    train_df: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
) -> PipelineModel:
    """Fit a pipeline that adds ``tire_index`` and ``features`` (the inputs, then the one-hot encoded tyre).

    Tyres are indexed by frequency. Null and unseen tyres get the last index and are encoded as all zeros.
    """
    stages = [
        # Add a prefix because the encoder names its outputs after the categories and rejects empty names.
        SQLTransformer(
            statement="SELECT *, concat('tire_', current_tire) AS tire_name FROM __THIS__"
        ),
        StringIndexer(
            inputCol="tire_name", outputCol="tire_index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="tire_index", outputCol="tire_indicators"),
        VectorAssembler(
            inputCols=[*input_cols, "tire_indicators"], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def encode_features(laps: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add an integer ``tire_index`` and a ``features`` array, using an encoding fitted on ``train_df``."""
    if train_df.isEmpty():
        return laps.withColumns(
            {"tire_index": F.lit(0), "features": F.array(*INPUT_COLUMNS)}
        )
    encoded_df = fit_encoding(train_df).transform(laps)
    return encoded_df.select(
        *laps.columns,
        F.col("tire_index").cast("int"),
        vector_to_array("features").alias("features"),
    )


def tire_count(model: PipelineModel) -> int:
    """Return the number of tyre compounds seen in training. A lower ``tire_index`` denotes a known tyre."""
    return next(
        len(stage.labels)
        for stage in model.stages
        if isinstance(stage, StringIndexerModel)
    )


def _build_feature_selector(
    input_cols: Sequence[str], varying_cols: Collection[str], num_tires: int
) -> VectorSlicer:
    """Build a slicer that drops collinear features, avoiding a singular system without changing the fit.

    It drops constant inputs, the lap time delta if both lap times are inputs, and the first tyre's indicator.
    An unseen tyre is then scored like the most frequent one.
    """
    if {"previous_lap_time", "current_lap_time"} <= set(input_cols):
        varying_cols = set(varying_cols) - {"lap_time_delta"}
    numeric_indices = [
        index for index, name in enumerate(input_cols) if name in varying_cols
    ]
    tire_indices = range(len(input_cols) + 1, len(input_cols) + num_tires)
    return VectorSlicer(
        inputCol="features",
        outputCol="independent_features",
        indices=[*numeric_indices, *tire_indices] or [0],
    )


def _build_regressor(kind: str, label_col: str, seed: int) -> Estimator:
    column_params = {"labelCol": label_col, "predictionCol": prediction_column(kind)}
    tree_params = {**column_params, "maxDepth": TREE_DEPTH, "seed": seed}
    match kind:
        case "lr":
            # maxIter and tol only apply if the system is still singular because there are too few laps.
            return LinearRegression(
                **column_params,
                featuresCol="independent_features",
                maxIter=1000,
                tol=1e-12,
            )
        case "rf":
            return RandomForestRegressor(**tree_params, numTrees=FOREST_TREES)
        case "gbt":
            return GBTRegressor(
                **tree_params, maxIter=BOOSTING_ROUNDS, stepSize=BOOSTING_LEARNING_RATE
            )
        case "dt":
            return DecisionTreeRegressor(**tree_params)
    raise ValueError(f"unknown model {kind!r}; use lr, rf, gbt or dt")


def fit_models(
    train_df: DataFrame,
    kinds: Sequence[str],
    label_col: str = LABEL,
    input_cols: Sequence[str] = INPUT_COLUMNS,
    seed: int = SEED,
) -> PipelineModel | None:
    """Fit the given regressors concurrently on one cached copy of ``train_df``. Return None if it is empty.

    Supported kinds are ``lr`` (least squares), ``rf`` (random forest), ``gbt`` (gradient-boosted trees) and ``dt``
    (decision tree). The pipeline adds a ``prediction_<kind>`` column for each, so their outputs need no join.
    """
    with cached(train_df.select("current_tire", label_col, *input_cols)) as laps:
        row_count, *is_varying = laps.agg(
            F.count("*"), *(F.min(name) < F.max(name) for name in input_cols)
        ).collect()[0]
        if not row_count:
            return None
        encoding = fit_encoding(laps, input_cols)
        varying_cols = list(compress(input_cols, is_varying))
        stages = [
            *encoding.stages,
            _build_feature_selector(input_cols, varying_cols, tire_count(encoding)),
        ]
        # Clear the metadata so indicators are treated as continuous: same tree splits, but no minimum row count.
        encoded_df = PipelineModel(stages).transform(laps).withMetadata("features", {})
        fit_tasks = [
            partial(_build_regressor(kind, label_col, seed).fit, encoded_df)
            for kind in kinds
        ]
        return PipelineModel(
            [*stages, *run_concurrently(train_df.sparkSession, fit_tasks)]
        )


def score(
    model: PipelineModel | None, laps: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add the model's predictions to the laps. Return an empty DataFrame if ``model`` is None."""
    prediction_cols = [prediction_column(kind) for kind in kinds]
    if model is None:
        return laps.withColumns(
            dict.fromkeys(prediction_cols, F.lit(None).cast("double"))
        ).limit(0)
    return model.transform(laps).select(*laps.columns, *prediction_cols)
