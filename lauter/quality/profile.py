"""Exact profiling of text columns: completeness, padding, cardinality, spelling and consistency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from lauter.functions.flags import non_blank
from lauter.functions.numbers import percent
from lauter.functions.text import normalized, trim_whitespace
from lauter.operators.joins import join_lookup
from lauter.operators.summaries import commonest, value_counts
from lauter.sources.inputs import literal_frame


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one profile row per text column in a single scan, checking each distinct value once."""
    # Add a zero-count row for every column so that an empty table still produces a profile.
    zero_counts = literal_frame(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, row_count bigint",
    )
    counts = (
        value_counts(df, columns)
        .unionByName(zero_counts)
        .withColumn("bare", trim_whitespace("value"))
    )
    return counts.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        expr("sum(if(value IS NULL, row_count, 0))").alias("null_count"),
        expr("sum(if(bare = '', row_count, 0))").alias("blank_count"),
        expr("sum(if(bare NOT IN ('', value), row_count, 0))").alias("padded_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        commonest("value", "row_count").alias("top_value"),
        expr("max(if(value IS NULL, 0, row_count))").alias("top_count"),
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ only in case or padding, along with their most frequent spelling."""
    group_keys = ["column_name", "normalized"]
    spellings = (
        value_counts(df, columns)
        .select(
            "column_name",
            col("value").alias("spelling"),
            normalized("value").alias("normalized"),
            "row_count",
        )
        .filter("normalized != ''")
    )
    top_variant = when(count("*") > 1, commonest("spelling", "row_count"))
    preferred = spellings.groupBy(*group_keys).agg(
        top_variant.alias("preferred_spelling")
    )
    return join_lookup(
        spellings, preferred.filter("preferred_spelling IS NOT NULL"), group_keys
    )


def compare_deprecated_fields(
    df: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Count matches, mismatches and missing values for each deprecated column and its replacement."""

    def compare_columns(old: str, new: str) -> Column:
        has_old, has_new = non_blank(old), non_blank(new)
        return (
            when(~has_old & ~has_new, "both_missing")
            .when(~has_old, "only_current")
            .when(~has_new, "only_deprecated")
            .when(col(old) == col(new), "equal")
            .when(normalized(old) == normalized(new), "equal_normalized")
            .otherwise("different")
        )

    comparisons = df.select(
        *(compare_columns(old, new).alias(old) for old, new in replacements.items())
    )
    counts = value_counts(comparisons, list(replacements)).toDF(
        "field_name", "verdict", "row_count"
    )
    field_total = F.sum("row_count").over(Window.partitionBy("field_name"))
    return counts.withColumn("row_percent", percent("row_count", field_total))
