"""A discrete hidden Markov model with distributed Baum-Welch training.

Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989). A sequence is a binary value
of one or more 16-bit symbols and is never split. Each task processes sequences of similar length
in vectorized batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lauter.llm.arrays import (
    bounded_slices,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
)

SYMBOL_DTYPE = np.dtype("<u2")

_SYMBOL_BATCH_SIZE = 2**18


class HiddenMarkovModel(NamedTuple):
    """The probabilities `start[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _PackedSequences(NamedTuple):
    """Sequences sorted by descending length and packed in time-major order."""

    symbols: np.ndarray
    rows: np.ndarray
    steps: list[int]


def train(
    sequences: DataFrame,
    prior: np.ndarray,
    symbol_counts: np.ndarray,
    states: int,
    passes: int,
    seed: int,
) -> HiddenMarkovModel:
    """Fit a model to the `symbols` column of `sequences`, scanning all rows once per pass.

    `symbol_counts` holds observed frequencies, and `prior` holds pseudo-counts split across states.
    """
    # Start with high self-transition probabilities so early passes separate languages and styles.
    noise = np.random.default_rng(seed).lognormal(size=(len(symbol_counts), states))
    emission = (symbol_counts + prior)[:, None] * noise
    transition = 0.9 * np.eye(states) + 0.1 / states
    model = HiddenMarkovModel(
        np.full(states, 1 / states), transition, emission / emission.sum(0)
    )
    for _ in range(passes):
        counts = _aggregate_expected_counts(sequences, model)
        state_probs = counts[: states + 1] + 1 / states
        state_probs /= state_probs.sum(1, keepdims=True)
        emission = counts[states + 1 :] + prior[:, None] / states
        model = HiddenMarkovModel(
            state_probs[0], state_probs[1:], emission / emission.sum(0)
        )
    return model


def log10_likelihood(model: HiddenMarkovModel, sequences: Column) -> Column:
    """Return the exact log10 probability of each sequence, marginalized over all state paths."""

    def score_batch(batch: pa.Array) -> pa.Array:
        totals = np.zeros(len(batch))
        for packed in _pack_sequences(batch):
            totals += np.bincount(
                packed.rows, np.log10(_forward(model, packed)[1]), len(batch)
            )
        return pa.array(totals)

    return arrow_udf(score_batch, "double")(sequences)


def expected_counts(model: HiddenMarkovModel, sequences: pa.Array) -> np.ndarray:
    """Compute expected counts with the forward-backward algorithm, one column per state.

    The rows hold start counts, then transitions from each state, then emissions of each symbol.
    """
    states = len(model.start)
    counts = np.zeros((1 + states + len(model.emission), states))
    starts = counts[0]
    transitions = counts[1 : states + 1]
    emissions = counts[states + 1 :]
    transition_t = np.ascontiguousarray(model.transition.T)
    for packed in _pack_sequences(sequences):
        posterior, scale = _forward(model, packed)
        weighted_beta = model.emission.take(packed.symbols, 0)
        weighted_beta /= scale[:, None]
        steps = packed.steps
        for prev_start, start, stop in zip(steps[-3::-1], steps[-2::-1], steps[::-1]):
            next_weighted_beta = weighted_beta[start:stop]
            active = slice(prev_start, prev_start + stop - start)
            alpha = posterior[active]
            beta = next_weighted_beta.dot(transition_t)
            transitions += alpha.T.dot(next_weighted_beta)
            alpha *= beta
            weighted_beta[active] *= beta
        starts += posterior[: steps[1]].sum(0)
        for state in range(states):
            emissions[:, state] += np.bincount(
                packed.symbols, posterior[:, state], len(emissions)
            )
    transitions *= model.transition
    return counts


def _aggregate_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Sum `expected_counts` across partitions. Each emits one table bounded by the model size."""
    state_cols = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emission), len(state_cols))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (expected_counts(model, batch[0]) for batch in batches), np.zeros(shape)
        )
        nonzero_rows = np.flatnonzero(counts.any(1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["event", *state_cols]
        )

    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])
    partial_counts = sequences.select("symbols").mapInArrow(count_partition, schema)
    events, *sums = partial_counts.groupBy("event").sum(*state_cols).toArrow().columns
    counts = np.zeros(shape)
    counts[events.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _pack_sequences(sequences: pa.Array) -> Iterator[_PackedSequences]:
    data, offsets = flat_bytes(sequences)
    symbols = data.view(SYMBOL_DTYPE)
    offsets = offsets // SYMBOL_DTYPE.itemsize
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    for row_slice in bounded_slices(
        lengths_to_offsets(lengths[longest_first]), _SYMBOL_BATCH_SIZE
    ):
        rows = longest_first[row_slice]
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths[rows[0]]))
        steps = lengths_to_offsets(active_counts)
        rows = rows[concat_ranges(0, active_counts)]
        packed_symbols = symbols[offsets[rows] + row_numbers(steps)].astype(np.intp)
        yield _PackedSequences(packed_symbols, rows, steps.tolist())


def _forward(
    model: HiddenMarkovModel, packed: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled forward probabilities and the scaling factor at each position.

    The scaling factor is the probability of the symbol given the preceding symbols.
    """
    alpha = model.emission.take(packed.symbols, 0)
    scale = np.empty(len(packed.symbols))
    predicted = np.tile(model.start, (packed.steps[1], 1))
    ones = np.ones_like(model.transition)
    for start, stop in zip(packed.steps, packed.steps[1:]):
        current = alpha[start:stop]
        current *= predicted[: stop - start]
        totals = current.dot(ones)
        current /= totals
        scale[start:stop] = totals[:, 0]
        predicted = current.dot(model.transition)
    return alpha, scale
