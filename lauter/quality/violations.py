"""Reports of the rows and values that fail data quality checks, for remediation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, lit

from lauter.directory import ACCEPTED_TYPES
from lauter.functions.flags import any_of, is_not_in, concat_true_flags
from lauter.functions.numbers import percent, safe_double
from lauter.functions.text import normalized
from lauter.operators import assertions
from lauter.operators.joins import union_all
from lauter.operators.summaries import group_count
from lauter.plans.layers import RENAMES, clean, raw_row_hash, stage
from lauter.plans.warehouse import Warehouse

DISPLAY_COLUMNS = (
    "brewery_id",
    "brewery_name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "ingestion_timestamp",
)
CANDIDATE_KEYS = ("brewery_id", "brewery_name", "phone", "website_url")
OUTCOMES = ("passing", "quarantine")


def violation_conditions() -> dict[str, Column]:
    """Return the raw suite's row-level violation conditions, keyed by name."""
    return {
        "null_id": isnull("id"),
        "null_name": isnull("name"),
        "unaccepted_type": is_not_in("brewery_type", ACCEPTED_TYPES),
    }


def violation_counts() -> list[Column]:
    """Return aggregates counting all raw rows and those matching each of `violation_conditions`."""
    names = ("null_ids", "null_names", "unexpected_types")
    checks = zip(names, violation_conditions().values(), strict=True)
    return [
        count("*").alias("element_count"),
        *(count_if(c).alias(name) for name, c in checks),
    ]


def _union_by_layer(violations: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(layer).alias("layer"), "*") for layer, df in violations.items()
    )
    return union_all(labeled_dfs)


def find_null_violations(raw_df: DataFrame) -> DataFrame:
    """Return each layer's rows with a null id or name, once per null column."""
    staged_df = stage(raw_df)
    required_columns = ["brewery_id", "brewery_name"]
    violations = {
        "raw": assertions.find_null_rows(raw_df, ["id", "name"]).withColumnsRenamed(
            RENAMES
        ),
        "staged": assertions.find_null_rows(staged_df, required_columns),
        # Cleaned rows are a subset of staged rows, and staging drops null names. Only the null-id
        # group can therefore contain a violation, so only that group needs to be ranked.
        "cleaned": assertions.find_null_rows(
            clean(staged_df.filter("brewery_id IS NULL"), DISPLAY_COLUMNS),
            required_columns,
        ),
    }
    projected = {
        layer: df.select("column_name", *DISPLAY_COLUMNS)
        for layer, df in violations.items()
    }
    return _union_by_layer(projected)


def find_uniqueness_violations(
    raw_df: DataFrame, cleaned_keys: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Return duplicate values of the raw id and of each candidate key in the cleaned layer."""
    violations = {
        "raw": assertions.find_duplicate_values(raw_df, ["id"]),
        "cleaned": assertions.find_duplicate_values(
            clean(stage(raw_df), cleaned_keys), cleaned_keys
        ),
    }
    return _union_by_layer(violations).withColumnRenamed("value", "repeated_value")


def find_unaccepted_types(raw_df: DataFrame) -> DataFrame:
    """Return each layer's unaccepted brewery types and whether normalization fixes them."""
    staged_df = stage(raw_df)
    layers = {
        "raw": raw_df,
        "staged": staged_df,
        "cleaned": clean(staged_df, ["brewery_type"]),
    }
    violations = {
        layer: assertions.find_unaccepted_values(df, "brewery_type", ACCEPTED_TYPES)
        for layer, df in layers.items()
    }
    repairable = normalized("brewery_type").isin(*ACCEPTED_TYPES)
    return _union_by_layer(violations).withColumn("repairable", repairable)


def find_duplicates_within_loads(raw_df: DataFrame) -> DataFrame:
    """Return ids duplicated within a load. A `variant_count` of 1 means exact duplicates."""
    return (
        group_count(
            raw_df, ["ingestion_timestamp", "id", raw_row_hash().alias("variant")]
        )
        .groupBy("ingestion_timestamp", col("id").alias("brewery_id"))
        .agg(
            F.sum("row_count").alias("brewery_count"), count("*").alias("variant_count")
        )
        .filter("brewery_count > 1")
    )


def count_violations_by(raw_df: DataFrame, column: str) -> DataFrame:
    """Evaluate the raw suite's column expectations for each value of `column`, including null."""
    counts_df = raw_df.groupBy(column).agg(
        *violation_counts(),
        count("brewery_type").alias("typed"),
        count_if(any_of(violation_conditions().values())).alias("failing_rows"),
    )
    return counts_df.select(
        *counts_df.columns[:-2],
        percent("unexpected_types", "typed").alias("unexpected_type_percent"),
        "failing_rows",
        (col("failing_rows") == 0).alias("success"),
    )


def quarantine(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split raw rows into passing and quarantined sets and return the latter with their `reasons`.

    Both sets are partitions of `raw_screened`. They are written in one scan and published
    atomically, so they always come from the same run.
    """
    has_invalid_coordinate = any_of(
        isnotnull(name) & isnull(safe_double(name))
        for name in ("longitude", "latitude")
    )
    flagged_df = raw_df.withColumn(
        "reasons",
        concat_true_flags(
            {**violation_conditions(), "bad_coordinate": has_invalid_coordinate}
        ),
    )
    flagged_df = flagged_df.withColumn(
        "outcome", expr("if(reasons = '', 'passing', 'quarantine')")
    )
    screened_df = warehouse.table("raw_screened").replace_partitions(
        flagged_df, "outcome", OUTCOMES
    )
    return screened_df.filter("outcome = 'quarantine'").drop("outcome")
