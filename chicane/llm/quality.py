"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, so the fit is linear. Each partition computes partial
sums of the normal equations, and only the total, whose size is fixed by the feature count, is collected.
Isotonic regression then maps ridge scores to probabilities. It is fitted on exact leave-one-out scores,
so both steps can use every example without calibrating on optimistic in-sample scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.text_statistics import STATISTICS, text_statistics
from chicane.llm.workspace import Workspace

_EXAMPLES_PER_TASK = 20_000
_ROW_BATCH_SIZE = 2048
# Calibration bins per unit of ridge score, and the bounds that scores are clipped to, assuming 0/1 labels.
_STEPS, _LOWEST, _HIGHEST = 1024, -1.0, 2.0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel. The last feature is a constant intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), num_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    @property
    def width(self) -> int:
        return len(self.phases) + 1

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a batch's feature matrix as (row slice, block) pairs of at most ``_ROW_BATCH_SIZE`` rows."""
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(inputs), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            cosine_features = np.cos(
                inputs[rows] @ self.frequencies + self.phases
            ) * math.sqrt(2 / len(self.phases))
            yield rows, np.column_stack(
                [cosine_features, np.ones(len(cosine_features))]
            )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and the monotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1 for a ``text_statistics`` column."""

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            scores = np.empty(len(batch))
            for rows, block in self.features.blocks(batch):
                scores[rows] = block @ self.weights
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_probabilities).clip(
                    0, 1
                )
            )

        return predict_probability(statistics)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality. Null text is treated as empty."""
        return documents.withColumn("score", self.probability(text_statistics("text")))


def isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins sorted by score. Return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, label_sums]).astype(float):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.transpose(pools)
    return scores / sizes, labels / sizes


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    size = features.width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            labels = batch["label"].to_numpy()
            for rows, block in features.blocks(batch["statistics"]):
                augmented = np.column_stack([block, labels[rows]])
                products += augmented.T @ augmented
        upper_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": upper_indices, "value": products.flat[upper_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((size, size))
    total.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total += np.triu(total, 1).T
    return total[:-1, :-1], total[:-1, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        fitted, leverage = np.empty((2, len(labels)))
        for rows, block in features.blocks(statistics):
            fitted[rows], leverage[rows] = block @ weights, np.vecdot(
                block @ gram_inverse, block
            )
        return pa.array(
            ((fitted - leverage * labels.to_numpy()) / (1 - leverage)).clip(
                _LOWEST, _HIGHEST
            )
        )

    bins = (
        examples.select(
            "label", leave_one_out_score("statistics", "label").alias("score")
        )
        .groupBy(F.floor(F.col("score") * _STEPS).alias("step"))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
        .toArrow()
        .sort_by("step")
    )
    return isotonic_curve(*(column.to_numpy() for column in bins.columns[1:]))


def fit_quality_model(
    examples: DataFrame,
    features: int = 512,
    bandwidth: float = 1.5,
    penalty: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on all rows of ``statistics`` (see ``text_statistics``) and ``label`` (from 0, bad, to 1, good).

    The kernel's length scale is ``bandwidth`` times the typical distance of an example from the centroid,
    in standard deviations. Rows containing a null are ignored. With no examples, every text scores 0.5.
    """
    examples = examples.select("statistics", F.col("label").cast("double")).dropna()
    with Workspace(examples.sparkSession) as workspace:
        examples = workspace.table(examples)
        stddev_exprs = [
            F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
        ]
        count, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
        # The lower bound stops a near-constant statistic from dominating every distance.
        stddevs = np.array([max(stddev or 0, 0.01) for stddev in stddevs])
        feature_map = FourierFeatures.draw(
            stddevs * bandwidth * math.sqrt(len(STATISTICS)), features, seed
        )
        if not count:
            return QualityModel(
                feature_map, np.zeros(feature_map.width), np.zeros(1), np.full(1, 0.5)
            )

        examples = examples.coalesce(math.ceil(count / _EXAMPLES_PER_TASK))
        gram, moments = _normal_equations(examples, feature_map)
        # Invert by eigendecomposition: OpenBLAS's LU can deadlock after the process forks, e.g. to start a JVM.
        gram_inverse = np.linalg.pinv(
            gram + penalty * np.eye(feature_map.width), hermitian=True
        )
        weights = gram_inverse @ moments
        return QualityModel(
            feature_map,
            weights,
            *_calibrate(examples, feature_map, weights, gram_inverse),
        )
