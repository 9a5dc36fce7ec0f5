"""Ranking and running sums that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, floor

from lauter.functions import ColumnOrName
from lauter.operators.joins import join_lookup


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies limits of up to 1,000 before the shuffle (`WindowGroupLimit`), so even a hot
    key shuffles at most `n` rows per map task. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_per_key(df, keys, order_by, 1, "place_in_key").drop("place_in_key")


def latest_first(time_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build the `latest_per_key` ordering: time descending, tie-breakers ascending, nulls last."""
    return [desc(time_col), *map(asc_nulls_last, tie_breakers)]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Tie-breakers make the result independent of input order."""
    return first_per_key(df, keys, latest_first(time_col, tie_breakers))


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 65_536,
) -> DataFrame:
    """Add a running sum of `value_col` per key, excluding the current row.

    Rows are ordered by `position_col`, which must hold distinct integers within each key. Sums
    within blocks and across block totals are computed separately, so with 32-bit positions and the
    default block size no window partition exceeds 65,536 rows.
    """

    def exclusive_sum(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    block_keys = [*keys, "block"]
    df = df.withColumn("block", floor(col(position_col) / block_size))
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(value_col).alias(value_col))
        .select(*block_keys, exclusive_sum(keys, "block").alias("block_start"))
    )
    return (
        join_lookup(df, block_offsets, block_keys)
        .withColumn(
            output_col, col("block_start") + exclusive_sum(block_keys, position_col)
        )
        .drop("block", "block_start")
    )
