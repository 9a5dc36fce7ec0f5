"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, percentile_approx, size, when

from lauter.operators.joins import join_lookup
from lauter.operators.summaries import group_count
from lauter.sources.scratch import materialize_counting

_ACCURACY = 10_000
# Three times the sketch's maximum rank error, so the bounds are guaranteed to contain the median.
_MARGIN = 3 / _ACCURACY


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, max_sort_rows: int = 1_000_000
) -> DataFrame:
    """Compute the exact `median` of a non-null numeric column per key.

    Groups with an even row count use the mean of the two middle values.

    Spark's `median` holds a whole group in one task's memory. Here a quantile sketch bounds a
    narrow band around the median, rows below the band are only counted, and only the band is
    sorted. Bands with more than `max_sort_rows` distinct values are narrowed iteratively. `df` is
    scanned twice for the initial band, so it should be materialized.
    """
    df = df.select(*keys, col(value_col).alias("value"))
    bounds = percentile_approx("value", [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY)
    bands = df.groupBy(*keys).agg(count("*").alias("size"), bounds.alias("band"))
    counts = group_count(
        _clip_to_band(join_lookup(df, bands, keys)), [*keys, "size", "value"]
    )
    counts, num_oversized = materialize_counting(
        counts, col("size") * 3 * _MARGIN > max_sort_rows
    )
    while num_oversized:
        counts, num_oversized = _narrow_bands(counts, keys, max_sort_rows)
    median_entries = _select_median_entries(counts, keys, "value").groupBy(*keys)
    return median_entries.agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def _clip_to_band(df: DataFrame) -> DataFrame:
    """Drop values above the band and replace those below it with null, which sorts first."""
    value, band = col("value"), col("band")
    return df.filter(value.isNull() | (value <= band[1])).withColumn(
        "value", when(value >= band[0], value)
    )


def _select_median_entries(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Select the one or two entries per key that cover a median rank, by cumulative `row_count`."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn("through", F.sum("row_count").over(window)).filter(
        "through >= (size + 1) DIV 2 AND through - row_count <= size DIV 2"
    )


def _narrow_bands(
    counts: DataFrame, keys: Sequence[str], max_sort_rows: int
) -> tuple[DataFrame, int]:
    """Bucket each band's distinct values by quantile and keep the one or two median buckets."""
    percentiles = [step / 100 for step in range(1, 100)]
    boundaries = counts.groupBy(*keys).agg(
        percentile_approx("value", percentiles).alias("cuts")
    )

    def is_below_value(boundary: Column) -> Column:
        return boundary < col("value")

    buckets = (
        join_lookup(counts, boundaries, keys)
        .groupBy(*keys, "size", size(F.filter("cuts", is_below_value)).alias("slice"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("value").alias("width"),
        )
    )
    bands = (
        _select_median_entries(buckets, keys, "slice")
        .groupBy(*keys)
        .agg(
            array(F.min("low"), F.max("high")).alias("band"),
            F.sum("width").alias("width"),
        )
    )
    narrowed = (
        _clip_to_band(join_lookup(counts, bands, keys))
        .groupBy(*keys, "size", "width", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    materialized, num_oversized = materialize_counting(
        narrowed, col("width") > max(max_sort_rows, 2)
    )
    return materialized.drop("width"), num_oversized
