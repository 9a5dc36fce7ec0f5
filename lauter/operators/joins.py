"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, octet_length

from lauter.sources.scratch import materialize

# Maximum size for which this library adds an explicit broadcast hint.
BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(rows: DataFrame, measured_bytes: float) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise use a shuffle."""
    return broadcast(rows) if measured_bytes <= BROADCAST_BYTES else rows


def materialize_lookup(rows: DataFrame, nested_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup, estimating its size in the same pass, and broadcast it if it is small.

    `nested_bytes` is the per-row size of array and struct columns.
    """
    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    lengths = (coalesce(octet_length(name), lit(0)) for name in string_cols)
    row_bytes = sum(lengths, lit(32 + 8 * len(rows.columns)) + nested_bytes)
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    return broadcast_if_small(materialized, observation.get["bytes"] or 0)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup with few rows per key, using null-safe equality.

    Use this to attach group aggregates to rows without a window, which would put the whole group
    in one task. Adaptive query execution (AQE) broadcasts the lookup if it is small and otherwise
    splits skewed keys across tasks. Skew join optimization requires a shuffle directly beneath each
    side of the join. The null-safe condition forces those shuffles even when the lookup is an
    aggregate that is already partitioned by the join keys.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_prefix(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except those in `keep`."""
    return rows.toDF(
        *(name if name in keep else prefix + name for name in rows.columns)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), frames)
