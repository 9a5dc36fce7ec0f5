"""Infer an expectation suite by profiling historical loads."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    expr,
    lit,
    median,
    struct,
    timestamp_micros,
    unix_micros,
)

from lauter.directory import TEXT_COLUMNS
from lauter.functions.text import text_key
from lauter.functions.times import to_utc
from lauter.history.loads import LOAD_COLUMN
from lauter.operators.expectations import (
    InSet,
    NotNull,
    RowCountBetween,
    Suite,
    evaluate_suite,
)
from lauter.operators.ranking import first_per_key
from lauter.plans.checks import raw_suite
from lauter.plans.warehouse import Warehouse
from lauter.quality.estimates import estimate_frequent_values
from lauter.sources.inputs import literal_frame
from lauter.sources.scratch import materialize


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds for suggesting expectations from past loads. Shares are fractions from 0 to 1."""

    # A column is required if its median null rate across loads is at most this value.
    max_null_share: float = 0.015
    # Minimum frequency of an allowed value, relative to all rows and to the most frequent value.
    # The second threshold filters out aliases and misspellings.
    min_value_share: float = 0.002
    min_share_of_commonest: float = 0.015
    # Suggest a value set only if it is small enough and covers enough of the non-null rows.
    # Sparse columns are skipped because unseen values are likely to appear.
    max_set_size: int = 100
    min_set_coverage: float = 0.9
    max_set_null_share: float = 0.5
    # The row count may differ from the median by this fraction or by four median absolute
    # deviations, whichever is larger.
    row_count_margin: float = 0.2


def infer_suite(
    history: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    name: str = "suggested_suite",
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> Suite:
    """Infer row count bounds, required columns and allowed value sets for a typical load.

    Inference is robust to bad data: medians keep a broken load from loosening the expectations,
    and rare values and case or whitespace variants are excluded from the allowed sets.
    """
    profile = _profile_loads(history, columns)
    if not profile.loads:
        return Suite(name, [RowCountBetween(min_value=1)])

    margin = max(thresholds.row_count_margin * profile.rows, 4 * profile.deviation)
    min_rows = math.floor(profile.rows - margin)
    max_rows = math.ceil(profile.rows + margin)
    not_null_checks = [
        NotNull(column)
        for column in columns
        if profile.null_shares[column] <= thresholds.max_null_share
    ]
    dense_columns = [
        column
        for column in columns
        if profile.null_shares[column] <= thresholds.max_set_null_share
    ]
    frequent_values = (
        _find_frequent_values(history, dense_columns, profile.loads, thresholds)
        if dense_columns
        else []
    )
    in_set_checks = [
        InSet(column, values)
        for column, values, covered_count in frequent_values
        if len(values) <= thresholds.max_set_size
        and covered_count >= thresholds.min_set_coverage * profile.filled[column]
    ]
    return Suite(
        name,
        [RowCountBetween(max(1, min_rows), max_rows), *not_null_checks, *in_set_checks],
    )


def _profile_loads(history: DataFrame, columns: Sequence[str]) -> Row:
    """Return the load count, row count median and MAD, median null rates and non-null totals."""
    non_null_counts = (count(column).alias(column) for column in columns)
    loads = materialize(
        history.groupBy(LOAD_COLUMN).agg(
            count("*").alias("row_count"), *non_null_counts
        )
    )
    median_row_count = loads.agg(median("row_count")).scalar()
    null_shares = (
        expr(f"median(1 - `{name}` / row_count) AS `{name}`") for name in columns
    )
    return (
        loads.withColumn("deviation", F.abs(col("row_count") - median_row_count))
        .agg(
            count("*").alias("loads"),
            median("row_count").alias("rows"),
            median("deviation").alias("deviation"),
            struct(*(expr(f"sum(`{name}`) AS `{name}`") for name in columns)).alias(
                "filled"
            ),
            struct(*null_shares).alias("null_shares"),
        )
        .first()
    )


def _find_frequent_values(
    history: DataFrame,
    columns: Sequence[str],
    load_count: int,
    thresholds: SuggestionThresholds,
) -> list[tuple[str, list[str], int]]:
    """Return up to 1 / `min_value_share` frequent values per column and their total row count.

    Counts are estimated with a sketch, which avoids shuffling high-cardinality columns.
    """
    min_share = thresholds.min_value_share
    count_estimate = col("count_estimate")
    # Each load repeats every listing, so require two rows per load to exclude single-listing values.
    frequent_values = estimate_frequent_values(history, columns, min_share).filter(
        (count_estimate >= 2 * load_count)
        & (count_estimate >= min_share * col("total_rows"))
    )
    normalized = frequent_values.withColumn("form", text_key("frequent_value")).filter(
        "form IS NOT NULL"
    )
    canonical_values = first_per_key(
        normalized, ["column_name", "form"], [count_estimate.desc(), "frequent_value"]
    )
    mode_count = F.max(count_estimate).over(Window.partitionBy("column_name"))
    value_sets = (
        canonical_values.withColumn("relative_share", count_estimate / mode_count)
        .filter(col("relative_share") >= thresholds.min_share_of_commonest)
        .groupBy("column_name")
        .agg(array_sort(collect_list("frequent_value")), F.sum(count_estimate))
    )
    return sorted(value_sets.collect())


def suggest_suite(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Infer a suite from earlier loads, store it under `suites/` and evaluate it on the latest load.

    Returns one row per expectation with its `kwargs`, its result and the full `suite_document`.
    If there is only one load, it is used for both inference and evaluation.
    """
    min_micros, max_micros = raw.agg(
        unix_micros(F.min(LOAD_COLUMN)), unix_micros(F.max(LOAD_COLUMN))
    ).first()
    is_latest_load = col(LOAD_COLUMN) == timestamp_micros(lit(max_micros))
    suite = infer_suite(
        raw if min_micros == max_micros else raw.filter(~is_latest_load)
    )
    suite_json = suite.to_json()
    file_name = f"{suite.name}-{to_utc():%Y%m%dT%H%M%S.%fZ}.json"
    warehouse.folder("suites").create_text(file_name, suite_json)

    kwargs_rows = [
        (entry_no, json.dumps(asdict(entry)))
        for entry_no, entry in enumerate(suite.expectations, 1)
    ]
    entries = literal_frame(warehouse.spark, kwargs_rows, "entry_no int, kwargs string")
    results = evaluate_suite(raw.filter(is_latest_load), raw_suite(suite_json))
    return results.join(entries, "entry_no").select(
        *("entry_no", "expectation_type", "column_name", "kwargs"),
        *("success", "element_count", "unexpected_count", "unexpected_percent"),
        lit(suite_json).alias("suite_document"),
    )
