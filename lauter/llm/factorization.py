"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a vector of latent factors. The dot product of two features'
factors is their interaction weight, so the model can learn pairs that are only predictive together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64

from lauter.llm.arrays import list_array, lengths_to_offsets, struct_array
from lauter.llm.frames import short_lived_shuffles
from lauter.sources.scratch import materialize_counting

FEATURES_SCHEMA = "array<struct<feature: int, value: float>>"


class TrainingConfig(NamedTuple):
    """Training hyperparameters. The penalties act as priors, so they matter less with more data."""

    rank: int = 8
    weight_penalty: float = 0.2
    factor_penalty: float = 10.0
    learning_rate: float = 0.1
    batch_rows: int = 256
    steps: int = 300
    passes: int = 3
    shard_rows: int = 20_000
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A model whose `parameters` have one row per feature (weight, factors) and a final bias row."""

    parameters: np.ndarray

    def probability(self, rows: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each `FEATURES_SCHEMA` row."""
        return self._predict(*_flatten_features(rows))[0]

    def gradient(self, rows: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss."""
        features, values, lengths = _flatten_features(rows)
        probability, factor_sums = self._predict(features, values, lengths)
        errors = (probability - labels) / len(labels)
        size = len(self.parameters)
        weighted_errors = np.repeat(errors, lengths) * values
        gradient = np.empty_like(self.parameters)
        gradient[:, 0] = np.bincount(features, weighted_errors, size)
        gradient[-1, 0] = errors.sum()
        for column, factor_sum in enumerate(factor_sums, 1):
            other_terms = (
                np.repeat(factor_sum, lengths)
                - values * self.parameters[:, column][features]
            )
            gradient[:, column] = np.bincount(
                features, weighted_errors * other_terms, size
            )
        return gradient

    def _predict(
        self, features: np.ndarray, values: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        nonempty_rows = np.flatnonzero(lengths)
        starts = lengths_to_offsets(lengths)[nonempty_rows]

        def sum_by_row(entries: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(lengths))
            totals[nonempty_rows] = np.add.reduceat(entries, starts)
            return totals

        weights, *factors = self.parameters.T
        logits = weights[-1] + sum_by_row(values * weights[features])
        factor_sums = []
        for factor in factors:
            terms = values * factor[features]
            factor_sums.append(sum_by_row(terms))
            logits += (np.square(factor_sums[-1]) - sum_by_row(np.square(terms))) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def _flatten_features(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices and values, and the number of features per row."""
    features, values = (field.to_numpy() for field in rows.flatten().flatten())
    return features.astype(np.intp), values, rows.value_lengths().to_numpy()


def fit_factorization_machine(
    examples: DataFrame, num_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model to all (`label`, `features`) rows using iterative parameter mixing.

    In each pass, shards of about `shard_rows` examples train independently from the same parameters
    and the results are averaged. Examples are deduplicated first. With no examples, the model
    always predicts probability 0.
    """
    with short_lived_shuffles(examples.sparkSession):
        examples, num_examples = materialize_counting(
            examples.select("label", "features").distinct()
        )
    parameters = np.zeros((num_features + 1, config.rank + 1), np.float32)
    if not num_examples:
        parameters[-1, 0] = -np.inf
        return FactorizationMachine(parameters)
    rng = np.random.default_rng(config.seed)
    parameters[:-1, 1:] = rng.normal(0, 0.02, (num_features, config.rank))

    num_shards = -(-num_examples // config.shard_rows)
    sharded = examples.withColumn("place", xxhash64("label", "features"))
    sharded = sharded.withColumn("shard", pmod("place", num_shards))
    with short_lived_shuffles(examples.sparkSession):
        for epoch in range(config.passes):
            parameters = _train_and_average_shards(
                sharded, parameters, num_examples, config, epoch
            )
    return FactorizationMachine(parameters)


def _train_and_average_shards(
    sharded: DataFrame,
    parameters: np.ndarray,
    num_examples: int,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run one training pass on each shard and return the averaged parameters."""
    param_cols = [f"parameter_{column}" for column in range(parameters.shape[1])]

    def train_shard(shard: pa.Table) -> pa.Table:
        updated = descend(
            parameters, shard.sort_by("place"), num_examples, config, epoch
        )
        # Every shard emits the bias row, so counting bias rows gives the number of shards.
        indices = np.append(np.flatnonzero(updated[:-1].any(axis=1)), len(updated) - 1)
        return pa.table([indices, *updated[indices].T], ["feature", *param_cols])

    schema = ", ".join(["feature long", *(f"{name} float" for name in param_cols)])
    shard_params = sharded.groupBy("shard").applyInArrow(train_shard, schema)
    sums = (F.sum(name).alias(name) for name in param_cols)
    totals = (
        shard_params.groupBy("feature").agg(count("*").alias("shards"), *sums).toArrow()
    )
    param_sums = np.zeros_like(parameters)
    param_sums[totals["feature"].to_numpy()] = np.column_stack(
        [totals[name] for name in param_cols]
    )
    return param_sums / int(totals["shards"].to_numpy().max())


def descend(
    parameters: np.ndarray,
    examples: pa.Table,
    num_examples: int,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run one pass of Adam on a shard, with L1 regularization on weights and L2 on factors.

    `num_examples` is the total across all shards. Features absent from this shard are affected only
    by regularization, so their parameters are set to 0.
    """
    features, values, lengths = _flatten_features(examples["features"].combine_chunks())
    is_active = np.bincount(features, minlength=len(parameters)) > 0
    is_active[-1] = True
    features = (np.cumsum(is_active, dtype=np.int32) - 1)[features]
    rows = list_array(
        struct_array(feature=features, value=values), lengths_to_offsets(lengths)
    )
    labels = examples["label"].to_numpy()
    updated = np.zeros_like(parameters)
    updated[is_active] = _run_adam(
        parameters[is_active], rows, labels, num_examples, config, epoch
    )
    return updated


def _run_adam(
    parameters: np.ndarray,
    rows: pa.Array,
    labels: np.ndarray,
    num_examples: int,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    rng = np.random.default_rng([config.seed, epoch])
    steps = max(config.steps, -(-len(rows) // config.batch_rows))
    batches = np.resize(
        rng.permutation(len(rows)), (steps, min(config.batch_rows, len(rows)))
    )

    model = FactorizationMachine(parameters := parameters.copy(order="F"))
    weights = parameters[:-1, 0]
    factors = parameters[:-1, 1:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    # Factors interact with every other feature in a row, so they use a lower learning rate.
    learning_rates = config.learning_rate * np.array(
        [1] + [0.1] * config.rank, np.float32
    )
    for step, batch in enumerate(batches, 1):
        gradient = model.gradient(rows.take(batch), labels[batch])
        gradient[:-1, 1:] += config.factor_penalty / num_examples * factors
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (np.square(gradient) - second_moment)
        decay = 1 - (epoch + (step - 1) / steps) / config.passes
        step_size = (
            learning_rates * decay / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        parameters -= step_size * first_moment / (1 - 0.9**step)
        shrinkage = step_size[:-1, 0] * config.weight_penalty / num_examples
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return parameters
