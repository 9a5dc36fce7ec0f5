"""Sampling a corpus so that its tokens meet target shares of source, language and topic at once.

The cluster sums the tokens of each combination of levels. Iterative proportional fitting, after
Deming and Stephan (1940), rakes that table to all marginals, and a cell's fitted share of its own
tokens is the probability with which its documents are drawn. No document is drawn twice.

Every level has a target of its own, however many there are. A small table is raked in memory
and a large one on the cluster, by the same steps and to the same probabilities.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    create_map,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from lauter.llm.arrays import row_numbers, struct_array
from lauter.llm.frames import (
    make_text_udf,
    short_lived_shuffles,
    unique_column_name,
    valid_utf8_text,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from lauter.llm.words import Words, count_terms
from lauter.operators.joins import BROADCAST_BYTES, join_lookup, broadcast_if_small
from lauter.sources.scratch import IterationCheckpoint, materialize

log = logging.getLogger(__name__)

_KEYWORD_BYTES = 6
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9
_CONFLICT_MESSAGE = "The targets conflict: one is missed by %.2g of the sample."

# Conflicting targets would drive a factor to infinity.
_MAX_FACTOR = 1e12


class SmoothedTarget(NamedTuple):
    """Target shares in proportion to each level's tokens to the power `exponent`."""

    exponent: float = 0.5


# Given weights need not sum to 1. Levels that they do not name get none; null is a level.
Target = SmoothedTarget | Mapping[str | int | None, float]


def with_text_profile(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add `n_tokens`, here the words of `text`, and a `topic`, for a corpus that has neither.

    The topic is the text's most frequent long word, hashed to a number below `topics`. A text
    without long words, such as a null or empty one, has a null topic.
    """

    def profile(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        long = np.flatnonzero(words.lengths >= _KEYWORD_BYTES)
        bags = count_terms(
            row_numbers(words.offsets)[long], words.hashes()[long], len(texts)
        )
        keywords = np.zeros(len(texts), np.int64)
        np.maximum.at(
            keywords, row_numbers(bags.offsets), bags.counts << 32 | bags.terms % 2**32
        )
        topic = pa.array(
            (keywords % 2**32 % topics).astype(np.int32), mask=keywords == 0
        )
        return struct_array(n_tokens=np.diff(words.offsets), topic=topic)

    return with_struct_fields(
        docs, make_text_udf(profile, "n_tokens long, topic int")(valid_utf8_text())
    )


def with_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float = 0.5,
    tokens: str = "n_tokens",
    seed: int = 0,
    local_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's `probability` and whether it is `selected`, for `fraction` of all tokens.

    `targets` maps columns to their target shares. A level with fewer tokens than its share asks for
    gives all it has, and the others make up the rest. Targets that cannot all be met are
    approached, and the gap is logged. A table of cells beyond `local_bytes` stays on the cluster.

    Every row comes back. Null or negative tokens count as none, and a cell with none is never
    drawn. The draw depends on `doc_id`, `text` and the seed alone, so repeated rows stay or go
    together, and a rerun or a lost executor changes nothing.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("Mixing needs a target, and a fraction above 0 and at most 1")
    for target in targets.values():
        given = () if isinstance(target, SmoothedTarget) else target.values()
        if not all(0 <= weight < math.inf for weight in given):
            raise ValueError("Target weights must be finite and not negative")
    keys = {f"value_{n}": col(name).cast("string") for n, name in enumerate(targets)}
    cells = docs.groupBy(*(value.alias(name) for name, value in keys.items())).agg(
        F.sum(greatest(col(tokens), lit(0))).cast("double").alias("tokens")
    )
    row_bytes = 48 + sum(8 + octet_length(text_or_empty(name)) for name in keys)
    seen = Observation()
    cells = materialize(
        cells.filter("tokens > 0").observe(seen, F.sum(row_bytes).alias("bytes"))
    )

    raked = (
        _rake_locally if (seen.get["bytes"] or 0) <= local_bytes else _rake_distributed
    )
    lookup = raked(cells, dict(zip(keys, targets.values())), fraction)
    draw = pmod(xxhash64(lit(seed), "doc_id", text_or_empty()), 2**53) / 2**53
    return (
        with_lookup(docs, lookup, keys)
        .withColumn("probability", coalesce("probability", lit(0.0)))
        .withColumn("selected", draw < col("probability"))
    )


def sample_mixture(
    docs: DataFrame, targets: Mapping[str, Target], fraction: float = 0.5
) -> DataFrame:
    """The rows that `with_mixture` selects by their `with_text_profile`, unchanged."""
    name = unique_column_name(docs, "row")
    needed = dict.fromkeys(
        ["doc_id", "text", *(column for column in targets if column != "topic")]
    )
    profiled = with_text_profile(docs.select(*needed, struct("*").alias(name)))
    return (
        with_mixture(profiled, targets, fraction).filter("selected").select(f"{name}.*")
    )


def rake(
    available: np.ndarray,
    members: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    budget: float,
) -> np.ndarray:
    """The share of each cell's available tokens to take, so that all marginals follow the weights.

    For each dimension, `members` has every cell's level and `weights` every level's weight. A share
    is the product of one factor per level of the cell, or 1 if that is less.
    """
    is_wanted = np.all(
        [weight[member] > 0 for member, weight in zip(members, weights)], axis=0
    )
    available = available * is_wanted
    budget = min(budget, available.sum())
    goals = [
        _allocate_budget(weight, np.bincount(member, available, len(weight)), budget)
        for member, weight in zip(members, weights)
    ]
    factors = is_wanted.astype(float)
    for _ in range(_MAX_ITERATIONS):
        gap = 0.0
        for member, goal in zip(members, goals):
            taken = np.bincount(member, available * np.minimum(factors, 1), len(goal))
            gap = max(gap, np.abs(taken - goal).max(initial=0))
            factors *= np.divide(goal, taken, out=np.ones(len(goal)), where=taken > 0)[
                member
            ]
            np.minimum(factors, _MAX_FACTOR, out=factors)
        if gap <= _TOLERANCE * budget:
            break
    else:
        log.warning(_CONFLICT_MESSAGE, gap / budget)
    return np.minimum(factors, 1)


def _rake_locally(
    cells: DataFrame, targets: Mapping[str, Target], fraction: float
) -> DataFrame:
    """Each cell's levels and its `probability`, by `rake`."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in targets])
    available = table["tokens"].to_numpy()
    members = []
    weights = []
    for name, target in targets.items():
        levels = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        members.append(levels.indices.to_numpy())
        if isinstance(target, SmoothedTarget):
            weights.append(np.bincount(members[-1], available) ** target.exponent)
        else:
            given = _stringify_keys(target)
            weights.append(
                np.array([given.get(one, 0.0) for one in levels.dictionary.to_pylist()])
            )
    probability = rake(available, members, weights, fraction * available.sum())
    table = table.drop_columns("tokens").append_column(
        "probability", pa.array(probability)
    )
    return broadcast_if_small(
        cells.sparkSession.createDataFrame(table), 4 * table.nbytes
    )


def _rake_distributed(
    cells: DataFrame, targets: Mapping[str, Target], fraction: float
) -> DataFrame:
    """The same by an aggregate and a join for each marginal. Only totals are collected."""
    tokens, available, factor = map(col, ("tokens", "available", "factor"))
    is_wanted = (
        array_min(array(*(_target_weight(*target) for target in targets.items()))) > 0
    )
    cells = cells.withColumn("factor", is_wanted.cast("double"))
    cells = cells.withColumn("available", tokens * factor)
    (budget,) = cells.agg(least(fraction * F.sum(tokens), F.sum(available))).first()

    state = IterationCheckpoint(cells.sparkSession)
    raked = cells
    sums = F.sum(tokens).alias("tokens"), F.sum(available).alias("available")
    for name, target in targets.items():
        levels = (
            cells.groupBy(name)
            .agg(*sums)
            .withColumn("weight", _target_weight(name, target))
        )
        levels = materialize(levels)
        goals = levels.select(
            name, _allocation_column(levels, budget).alias(f"goal_{name}")
        )
        raked = state.store(join_lookup(raked, goals, [name]))

    share = least(factor, lit(1.0))
    taken = col("taken")
    with short_lived_shuffles(cells.sparkSession):
        for _ in range(_MAX_ITERATIONS):
            gap = 0.0
            for name in targets:
                goal, seen = col(f"goal_{name}"), Observation()
                marginal = raked.groupBy(name).agg(
                    F.sum(available * share).alias("taken")
                )
                joined = join_lookup(raked, marginal, [name])
                joined = joined.observe(seen, F.max(F.abs(taken - goal)).alias("gap"))
                scaled = factor * when(taken > 0, goal / taken).otherwise(1.0)
                joined = joined.withColumn("factor", least(scaled, lit(_MAX_FACTOR)))
                raked = state.store(joined.drop("taken"))
                gap = max(gap, seen.get["gap"])
            if gap <= _TOLERANCE * budget:
                break
        else:
            log.warning(_CONFLICT_MESSAGE, gap / budget)
    return raked.select(*targets, share.alias("probability"))


def _stringify_keys(
    weights: Mapping[str | int | None, float],
) -> dict[str | None, float]:
    return {
        None if one is None else str(one): float(weight)
        for one, weight in weights.items()
    }


def _target_weight(name: str, target: Target) -> Column:
    """The weight of the level in column `name`, which has so many `tokens`."""
    if isinstance(target, SmoothedTarget):
        return col("tokens") ** target.exponent
    given = _stringify_keys(target)
    of_null = given.pop(None, 0.0)
    entries = (lit(part) for entry in given.items() for part in entry)
    weight = try_element_at(create_map(*entries).cast("map<string, double>"), col(name))
    return when(col(name).isNull(), of_null).otherwise(coalesce(weight, lit(0.0)))


def _allocation_column(levels: DataFrame, budget: float) -> Column:
    """`_goals` for the rows of `levels`, from their `weight` and their `available` tokens."""
    weight = col("weight")
    available = col("available")
    rate = 0.0
    full = None
    while True:
        is_full = (weight == 0) | (rate * weight > available)
        count, spent, open_weight = levels.agg(
            count_if(is_full),
            F.sum(when(is_full, available)),
            F.sum(when(~is_full, weight)),
        ).first()
        if not open_weight:
            return available
        if count == full:
            return least(available, rate * weight)
        rate = max(rate, (budget - (spent or 0)) / open_weight)
        full = count


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Divide the budget by the weights, giving no level more than it has."""
    is_full = weights == 0
    while not is_full.all():
        shares = weights / weights[~is_full].sum()
        goals = np.where(
            is_full, available, (budget - available[is_full].sum()) * shares
        )
        if (goals <= available).all():
            return goals
        is_full |= goals > available
    return available
