"""Distributed training of a fully connected regression network.

MLlib has no such regressor. Training rows are hash-partitioned by key into rounds, and each round into replicas.
Every replica runs mini-batch Adam from the current weights, and the next round starts from their average
(McMahan et al., 2017, "Communication-Efficient Learning of Deep Networks from Decentralized Data"). As a result,
more rows mean more sequential steps, results are independent of cluster size, and failed tasks can be retried.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.scratch import materialize

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters.

    Attributes:
        replicas: Number of model replicas trained in parallel, each in one task. An epoch takes about
            ``rows / (replicas * batch_size)`` sequential steps, so increase it with data and cluster size.
        shard_rows: Approximate maximum rows per replica before the weights are averaged. With much larger
            shards, the replicas diverge too far for averaging to be effective.
    """

    hidden: tuple[int, ...] = (64, 64)
    learning_rate: float = 0.001
    epochs: int = 5
    batch_size: int = 64
    seed: int = 99
    replicas: int = 4
    shard_rows: int = 16384


class EpochMetrics(NamedTuple):
    """Error metrics after ``epoch`` epochs, on the label's original scale."""

    epoch: int
    train_rows: int
    validation_rows: int
    train_mse: float
    train_mae: float
    validation_mse: float | None
    validation_mae: float | None


@dataclass(frozen=True)
class Network:
    """A network with ReLU hidden layers and one linear output.

    ``centre`` and ``spread`` hold the scaling parameters for the inputs, followed by the label.
    ``steps`` is the number of sequential updates applied to the weights.
    """

    widths: tuple[int, ...]
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    steps: int = 0

    def layers(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return one matrix view per layer of a vector shaped like the weights. The last row is the bias."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.widths)]
        parts = np.split(
            flat_params, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        scaled = (inputs - self.centre[:-1]) / self.spread[:-1]
        return (
            _forward_pass(self.layers(self.weights), scaled)[-1][:, 0] * self.spread[-1]
            + self.centre[-1]
        )

    def prediction(self, input_col: str = "inputs") -> Column:
        """Return a column of predictions for the given array column."""

        def predict(column: pa.Array) -> pa.Array:
            return pa.array(self.predict(_to_matrix(column, self.widths[0])))

        return F.arrow_udf(predict, "double")(input_col)


def _to_matrix(column: pa.Array, width: int) -> np.ndarray:
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, width)
    )


def _forward_pass(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        linear = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(linear if layer is layers[-1] else np.maximum(linear, 0))
    return activations


def _run_adam_steps(
    network: Network, state: np.ndarray, samples: np.ndarray, config: Settings
) -> np.ndarray:
    """Train on the scaled samples and return an updated copy of ``state`` (weights, Adam moments, step count)."""
    state = state.copy()
    weights, momentum, variance = state[:-1].reshape(3, -1)
    gradient = np.zeros_like(weights)
    layers = network.layers(weights)
    layer_grads = network.layers(gradient)
    for start in range(0, len(samples), config.batch_size):
        batch = samples[start : start + config.batch_size]
        *layer_inputs, output = _forward_pass(layers, batch[:, :-1])
        delta = 2 * (output - batch[:, -1:]) / len(batch)
        for layer, layer_grad, layer_input in reversed(
            list(zip(layers, layer_grads, layer_inputs))
        ):
            layer_grad[:-1], layer_grad[-1] = layer_input.T @ delta, delta.sum(axis=0)
            delta = (delta @ layer[:-1].T) * (layer_input > 0)
        state[-1] += 1
        momentum += (1 - _BETA_1) * (gradient - momentum)
        variance += (1 - _BETA_2) * (gradient**2 - variance)
        step_size = (
            config.learning_rate
            * np.sqrt(1 - _BETA_2 ** state[-1])
            / (1 - _BETA_1 ** state[-1])
        )
        weights -= step_size * momentum / (np.sqrt(variance) + _EPSILON)
    return state


def _train_round(
    df: DataFrame, network: Network, state: np.ndarray, config: Settings, epoch: int
) -> np.ndarray:
    """Train each replica on its shard and return the average of their states, weighted by row count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        samples = _to_matrix(
            shard.sort_by("place")["row"].combine_chunks(), network.widths[0] + 1
        )
        new_state = _run_adam_steps(
            network, state, (samples - network.centre) / network.spread, config
        )
        return pa.table(
            {
                "replica": shard["replica"][:1],
                "rows": [len(shard)],
                "state": [new_state],
            }
        )

    shards = df.select(
        "replica", "row", F.xxhash64("draw", F.lit(epoch)).alias("place")
    ).groupBy("replica")
    results = (
        shards.applyInArrow(
            train_shard, "replica bigint, rows bigint, state array<double>"
        )
        .toArrow()
        .sort_by("replica")
    )
    if not len(results):
        return state
    return np.average(
        _to_matrix(results["state"].combine_chunks(), len(state)),
        axis=0,
        weights=results["rows"].to_numpy(),
    )


def _evaluate_epoch(df: DataFrame, network: Network, epoch: int) -> EpochMetrics:
    errors_df = df.select(
        "split", F.abs(network.prediction() - F.col("label")).alias("miss")
    )
    split_errors = [
        F.when(F.col("split") == split_name, F.col("miss"))
        for split_name in ("train", "validation")
    ]
    mean_errors = (
        F.avg(error)
        for abs_error in split_errors
        for error in (abs_error * abs_error, abs_error)
    )
    metrics = EpochMetrics(
        epoch, *errors_df.agg(*map(F.count, split_errors), *mean_errors).collect()[0]
    )
    log.info("%s", metrics)
    return metrics


def _initialize_network(
    train_df: DataFrame, config: Settings
) -> tuple[Network, int] | None:
    """Return a Glorot-uniform network with scaling fitted on ``train_df``, and the row count; None if empty."""
    column_stats = (
        train_df.select(F.posexplode(F.array_append("inputs", F.col("label"))))
        .groupBy("pos")
        .agg(F.count("*"), F.avg("col"), F.stddev_pop("col"))
        .collect()
    )
    if not column_stats:
        return None
    _, counts, *moments = np.array(sorted(column_stats)).T
    # Round away floating-point noise that depends on the order in which partitions were summed.
    mean, stddev = np.float32(moments).astype(np.float64).round(9)
    widths = (len(mean) - 1, *config.hidden, 1)
    num_weights = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths))
    # Clamp the divisor to at least 1, so a rare indicator stays near 1 and a constant input at 0.
    network = Network(widths, np.zeros(num_weights), mean, np.maximum(stddev, 1.0))
    rng = np.random.default_rng(config.seed)
    for layer in network.layers(network.weights):
        limit = np.sqrt(6 / sum(layer[:-1].shape))
        layer[:-1] = rng.uniform(-limit, limit, layer[:-1].shape)
    return network, int(counts[0])


def fit_network(
    df: DataFrame, key_cols: tuple[str, ...], config: Settings = Settings()
) -> tuple[Network | None, list[EpochMetrics]]:
    """Fit a network to predict ``label`` from the ``inputs`` array, using rows whose ``split`` is ``train``.

    Returns the network (None without training rows) and its train and validation metrics from epoch 0 on.
    ``key_cols`` identify a row and, with the seed, determine its round, replica and shuffle order in each epoch.
    """
    train_df = df.filter(F.col("split") == "train")
    initialized = _initialize_network(train_df, config)
    if initialized is None:
        return None, []
    network, train_count = initialized
    num_rounds = ceil(train_count / (config.replicas * config.shard_rows))
    key_hash = F.xxhash64(F.lit(config.seed), *key_cols)
    sharded_df = train_df.select(
        key_hash.alias("draw"),
        F.pmod(key_hash, F.lit(config.replicas)).alias("replica"),
        F.array_append("inputs", F.col("label")).alias("row"),
        F.pmod(F.shiftright(key_hash, 32), F.lit(num_rounds)).alias("round"),
    )
    sharded_df = materialize(
        sharded_df.repartition("round", "replica"), "shards", partition_by=["round"]
    )

    eval_df = df.filter(F.col("split").isin("train", "validation"))
    num_weights = len(network.weights)
    state = np.concatenate([network.weights, np.zeros(2 * num_weights + 1)])
    history = [_evaluate_epoch(eval_df, network, 0)]
    rng = np.random.default_rng(config.seed)
    for epoch in range(1, config.epochs + 1):
        for round_id in rng.permutation(num_rounds).tolist():
            state = _train_round(
                sharded_df.filter(F.col("round") == round_id),
                network,
                state,
                config,
                epoch,
            )
        network = replace(network, weights=state[:num_weights], steps=round(state[-1]))
        history.append(_evaluate_epoch(eval_df, network, epoch))
    return network, history
