"""Counts and percentages. Partial aggregation before the shuffle keeps skewed groups cheap."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from lauter.functions import ColumnOrName, to_column
from lauter.functions.numbers import percent, rounded_percent


def group_count(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str = "row_count"
) -> DataFrame:
    """Count rows per group. Keys are not normalized, and null forms its own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def category_counts(
    column: ColumnOrName, categories: Iterable[str], suffix: str = ""
) -> list[Column]:
    """Build one count aggregate per category, named `<category><suffix>`; 0 if it is absent."""
    column = to_column(column)
    return [
        count_if(column == category).alias(category + suffix) for category in categories
    ]


def coverage_percent(condition: ColumnOrName) -> Column:
    """Return the percentage (0 to 100, two decimals) of a group's rows that match `condition`."""
    return rounded_percent(count_if(condition), count("*"))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (`by`, `column_name`, `value`) rows, so a single scan covers all columns."""
    return df.unpivot(list(by), list(columns), "column_name", "value")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` per `column_name` and `value`, including nulls."""
    return group_count(unpivot_columns(df, columns, by), [*by, "column_name", "value"])


def commonest(value_col: str, count_col: str) -> Column:
    """Return a group's mode: the non-null value with the highest count, the smallest on ties."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(isnotnull(value_col), sort_key))["value"]


def with_percent_of_total(
    counts: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add each count as an unrounded percentage of the grand total."""
    return counts.withColumn(
        output_col, percent(count_col, counts.agg(F.sum(count_col)).scalar())
    )
