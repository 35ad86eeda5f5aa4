"""Regression metrics as aggregate expressions, so that any number of models can be evaluated in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName, to_column


def mse(prediction: ColumnOrName, label: str) -> Column:
    error = to_column(prediction) - F.col(label)
    return F.avg(error * error)


def rmse(prediction: ColumnOrName, label: str) -> Column:
    return F.sqrt(mse(prediction, label))


def mae(prediction: ColumnOrName, label: str) -> Column:
    return F.avg(F.abs(to_column(prediction) - F.col(label)))


def compute_error_metrics(
    df: DataFrame, label: str, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per model with ``test_rows``, ``rmse``, ``mse`` and ``mae``, or no rows if ``df`` is empty."""
    model_metrics = (
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            rmse(prediction, label).alias("rmse"),
            mse(prediction, label).alias("mse"),
            mae(prediction, label).alias("mae"),
        )
        for name, prediction in predictions.items()
    )
    return (
        df.agg(F.array(*model_metrics).alias("errors"))
        .select(F.inline("errors"))
        .dropna()
    )
