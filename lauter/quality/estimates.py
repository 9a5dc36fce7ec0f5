"""Estimates for tables too large to profile exactly. Only bounded-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from lauter.functions.numbers import is_finite, percent
from lauter.functions.times import utc_date
from lauter.operators.columns import drop_nulls
from lauter.plans.layers import filter_non_null_state
from lauter.plans.warehouse import Warehouse
from lauter.quality.violations import violation_counts

# Sketches keep 2**14 entries, for a standard error below 0.8 percent.
SKETCH_SIZE_LOG2 = 14


def _limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most `spark.lauter.sketchTasks` partitions (4,096 by default).

    Each task emits one sketch per group, so this bounds the input to the task that merges them.
    """
    return rows.coalesce(
        int(rows.sparkSession.conf.get("spark.lauter.sketchTasks", "4096"))
    )


def estimate_distinct_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per load and column.

    A theta sketch keeps the smallest hashes of a set, so duplicates and row order do not affect it.
    """

    def build_column_stats(name: str) -> Column:
        # Sketches ignore empty strings, so hash the values first to count them too.
        hashed = when(isnotnull(name), xxhash64(name))
        estimate = theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_SIZE_LOG2))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_count"),
            estimate.alias("distinct_estimate"),
        )

    return (
        raw.transform(_limit_sketch_partitions)
        .groupBy("ingestion_timestamp")
        .agg(array(*map(build_column_stats, columns)).alias("columns"))
        .select("ingestion_timestamp", inline("columns"))
    )


def store_daily_sketches(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store an HLL sketch of ids (at most 16 KB) per state and UTC day, and return the full table.

    Only the date partitions present in `raw` are overwritten, so history is never rescanned.
    """
    load_date = utc_date("ingestion_timestamp").alias("load_date")
    sketches = (
        drop_nulls(raw, "id", "state_province")
        .transform(_limit_sketch_partitions)
        .groupBy(col("state_province").alias("state"), load_date)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("id"), SKETCH_SIZE_LOG2).alias("ids"),
        )
    )
    table = warehouse.table("daily_listing_sketches")
    table.replace_partitions(sketches, "load_date")
    return table.read()


def estimate_rolling_listings(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct ids per state and stored date, using only sketches.

    The rolling window spans `days` calendar days, up to and including each date.
    """
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(days)))))
        .groupBy("state", date_add("load_date", "days_later").alias("load_date"))
        .agg(
            F.max(when(is_current_day, col("row_count"))).alias("row_count"),
            F.max(when(is_current_day, hll_sketch_estimate("ids"))).alias(
                "day_estimate"
            ),
            hll_sketch_estimate(hll_union_agg("ids")).alias("week_estimate"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_coordinate_quantiles(
    staged: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles of finite coordinates per state and axis (rank error <= 1/`accuracy`)."""
    values = filter_non_null_state(staged).unpivot(
        "state", ["latitude", "longitude"], "axis", "value"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        values.filter(is_finite("value"))
        .transform(_limit_sketch_partitions)
        .groupBy("state", "axis")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", fractions, accuracy).alias("estimate"),
        )
        .withColumn("percent_point", lit(list(percentiles)))
        .select(
            "state",
            "axis",
            "value_count",
            inline(arrays_zip("percent_point", "estimate")),
        )
        .select("state", "axis", "percent_point", "value_count", "estimate")
    )


def estimate_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return every value with relative frequency >= `min_support`, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. Here
    that is under a quarter of `min_support`, so a 0.75 * `min_support` threshold meets both bounds.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support) + 1
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k(`{name}`, {top_k}, {max_items_tracked})").alias("top"),
        )
        for name in columns
    ]
    return (
        rows.transform(_limit_sketch_partitions)
        .agg(count("*").alias("total_rows"), array(*sketches).alias("columns"))
        .select("total_rows", inline("columns"))
        .selectExpr(
            "column_name",
            "inline(top) AS (frequent_value, count_estimate)",
            "total_rows",
        )
        .filter(isnotnull("frequent_value"))
        .filter(col("count_estimate") >= 0.75 * min_support * col("total_rows"))
    )


def estimate_failure_rates(
    raw: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the raw suite's failure rates from a Bernoulli sample of the rows."""
    return (
        raw.sample(fraction=fraction, seed=seed)
        .agg(*violation_counts(), count("brewery_type").alias("typed"))
        .selectExpr("""stack(3,
                'id', element_count, null_ids,
                'name', element_count, null_names,
                'brewery_type', typed, unexpected_types
            ) AS (column_name, sample_rows, sample_failures)""")
        .withColumn("estimated_percent", percent("sample_failures", "sample_rows"))
    )
