"""Compare row counts, value distributions and state totals across loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    unix_micros,
    when,
)

from lauter.operators.expectations import RowCountBetween
from lauter.operators.joins import join_lookup, broadcast_if_small
from lauter.operators.ranking import with_exclusive_running_sum
from lauter.operators.summaries import group_count, value_counts
from lauter.plans.layers import SUMMARY_INPUTS, clean, stage, summarize
from lauter.sources.scratch import materialize_counting

LOAD_COLUMN = "ingestion_timestamp"
_MICROS_PER_DAY = 86_400_000_000


def number_loads(raw: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized loads, with `row_count` and zero-based `load_no`, and their count."""
    # Derive the constant from row_count so that both reads of `loads` share one scan of `raw`.
    increment = least("row_count", lit(1))
    loads = group_count(raw, [LOAD_COLUMN]).withColumns(
        {"micros": unix_micros(LOAD_COLUMN), "one": increment}
    )
    numbered = with_exclusive_running_sum(
        loads, [], "micros", "one", "load_no", block_size=_MICROS_PER_DAY
    )
    return materialize_counting(numbered.select(LOAD_COLUMN, "load_no", "row_count"))


def with_load(df: DataFrame, loads: DataFrame, load_count: int) -> DataFrame:
    """Join load metadata, broadcasting it if small to avoid a shuffle on a low-cardinality key."""
    return join_lookup(
        df,
        broadcast_if_small(loads, 8 * len(loads.columns) * load_count),
        [LOAD_COLUMN],
    )


def volume_anomalies(
    raw: DataFrame,
    bounds: RowCountBetween,
    lookback_loads: int = 5,
    tolerance_percent: float = 20,
) -> DataFrame:
    """Compare each load's row count with the rolling median of prior loads and with `bounds`."""
    is_current_load = col("loads_later") == 0
    baseline = col("baseline")
    deviation = col("deviation_percent")
    loads, _ = number_loads(raw)
    return (
        loads.withColumn("loads_later", explode(lit(list(range(lookback_loads + 1)))))
        .groupBy(col("load_no") + col("loads_later"))
        .agg(
            F.max(when(is_current_load, col(LOAD_COLUMN))).alias(LOAD_COLUMN),
            F.max(when(is_current_load, col("row_count"))).alias("row_count"),
            median(when(~is_current_load, col("row_count"))).alias("baseline"),
        )
        .filter("row_count IS NOT NULL")
        .select(LOAD_COLUMN, "row_count", "baseline")
        .withColumn("deviation_percent", 100 * (col("row_count") - baseline) / baseline)
        .withColumn(
            "verdict",
            when(baseline.isNull(), "no_baseline")
            .when(deviation < -tolerance_percent, "low")
            .when(deviation > tolerance_percent, "high")
            .otherwise("normal"),
        )
        .withColumn("within_fixed_bounds", bounds.holds(col("row_count")))
    )


def distribution_drift(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's total variation distance (0 to 1) between consecutive loads.

    Each value's relative frequency is emitted for its own load and, negated, for the next, so
    summing them gives the change between loads.
    """
    loads, load_count = number_loads(raw)
    load_sizes = loads.withColumnRenamed("row_count", "load_rows")
    frequencies = with_load(
        value_counts(raw, columns, by=[LOAD_COLUMN]), load_sizes, load_count
    ).selectExpr(
        "column_name",
        "value",
        """stack(2, load_no, row_count / load_rows,
                    load_no + 1, -row_count / load_rows) AS (load_no, share)""",
    )
    drift = (
        frequencies.groupBy("load_no", "column_name", "value")
        .agg(F.sum("share").alias("shift"), (count("*") == 1).alias("one_sided"))
        .groupBy("load_no", "column_name")
        .agg(
            (F.sum(F.abs("shift")) / 2).alias("drift"),
            expr("count_if(one_sided AND shift > 0)").alias("new_values"),
            expr("count_if(one_sided AND shift < 0)").alias("vanished_values"),
        )
    )
    previous_loads = loads.selectExpr(
        "load_no + 1 AS load_no", f"{LOAD_COLUMN} AS previous_load"
    )
    return drift.join(loads.join(previous_loads, "load_no"), "load_no").select(
        LOAD_COLUMN,
        "column_name",
        "previous_load",
        "drift",
        "new_values",
        "vanished_values",
    )


def state_trend(raw: DataFrame) -> DataFrame:
    """Return brewery totals and coverage per state and load, filling missing totals with 0."""
    loads, load_count = number_loads(raw)
    summaries = summarize(
        clean(stage(raw), SUMMARY_INPUTS, [LOAD_COLUMN]), [LOAD_COLUMN]
    )
    metric_columns = ["total_breweries", "pct_with_websites", "pct_with_coordinates"]
    window = Window.partitionBy("state").orderBy("load_no")
    # Expand each row over the missing loads after it. A state's first row also covers earlier ones.
    range_start = when(lag("load_no").over(window).isNull(), 0).otherwise(
        col("load_no")
    )
    range_end = lead("load_no", 1, load_count).over(window) - 1
    total = col("total_breweries")
    return (
        with_load(summaries, loads, load_count)
        .withColumn("covers", sequence(range_start, range_end))
        .withColumn("covered", explode("covers"))
        .selectExpr(
            "state",
            "covered AS load_no",
            *(
                f"if(covered = load_no, {name}, NULL) AS {name}"
                for name in metric_columns
            ),
        )
        .fillna({"total_breweries": 0})
        .withColumn("total_change", total - lag(total).over(window))
        .join(loads, "load_no")
        .select(LOAD_COLUMN, "state", *metric_columns, "total_change")
    )
