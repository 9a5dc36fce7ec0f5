"""Reports on rows dropped during cleaning, and on stale or ambiguous deduplication results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from lauter.directory import HOME_COUNTRY
from lauter.functions.flags import concat_true_flags
from lauter.functions.text import normalized
from lauter.operators.joins import join_lookup, materialize_lookup
from lauter.operators.summaries import group_count
from lauter.plans.layers import TIE_BREAKERS, at_home, clean, stage


def _with_filter_flags(raw: DataFrame) -> DataFrame:
    """Add mutually exclusive `no_name` and `not_us` flags, with `no_name` taking precedence."""
    is_non_us = ~normalized("country").eqNullSafe(HOME_COUNTRY)
    return raw.withColumns(
        {"no_name": isnull("name"), "not_us": isnotnull("name") & is_non_us}
    )


def count_dropped_rows_by_rule(raw: DataFrame) -> DataFrame:
    """Count the rows each rule drops between the raw and summary layers, per load."""
    filter_counts = (
        _with_filter_flags(raw)
        .groupBy("ingestion_timestamp")
        .agg(
            count("*").alias("raw_rows"),
            count_if("no_name").alias("no_name"),
            count_if("not_us").alias("not_us"),
        )
    )
    cleaned_counts = (
        clean(stage(raw), ["ingestion_timestamp", "state_province"])
        .groupBy("ingestion_timestamp")
        .agg(count("*").alias("kept"), count("state_province").alias("summarized"))
    )
    return (
        filter_counts.join(cleaned_counts, "ingestion_timestamp", "left")
        .fillna(0)
        .selectExpr(
            *filter_counts.columns,
            "raw_rows - no_name - not_us - kept AS superseded",
            "kept - summarized AS no_state",
            "summarized",
        )
    )


def find_tie_conflicts(staged: DataFrame) -> DataFrame:
    """Find ids whose latest rows conflict and need a tie-breaker, and list the differing columns.

    Ties are detected from ids and timestamps, so only tied rows are shuffled with all columns.
    """
    version_keys = ["brewery_id", "ingestion_timestamp"]
    candidates = at_home(staged)
    ties = (
        group_count(candidates, version_keys)
        .groupBy("brewery_id")
        .agg(
            F.max("ingestion_timestamp").alias("ingestion_timestamp"),
            max_by("row_count", "ingestion_timestamp").alias("newest_rows"),
        )
        .filter("newest_rows > 1")
    )
    tied_rows = join_lookup(
        candidates,
        materialize_lookup(ties.select(*version_keys)),
        version_keys,
        "left_semi",
    )
    variants = group_count(tied_rows, [*version_keys, *TIE_BREAKERS])
    conflict_flags = {
        name: expr(
            f"min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        )
        for name in TIE_BREAKERS
    }
    return (
        variants.groupBy(*version_keys)
        .agg(
            F.sum("row_count").alias("tied_rows"),
            count("*").alias("variant_count"),
            concat_true_flags(conflict_flags).alias("differing_columns"),
        )
        .filter("variant_count > 1")
    )


def find_stale_records(raw: DataFrame) -> DataFrame:
    """Find cleaned rows that are stale because newer rows for the same id were filtered out."""
    report_columns = ["brewery_id", "brewery_name", "state_province"]
    cleaned = clean(stage(raw), [*report_columns, "ingestion_timestamp"])
    dropped_counts = (
        _with_filter_flags(raw)
        .filter("no_name OR not_us")
        .groupBy(
            col("id").alias("brewery_id"),
            col("ingestion_timestamp").alias("dropped_at"),
        )
        .agg(count_if("no_name").alias("no_name"), count_if("not_us").alias("not_us"))
    )
    return (
        cleaned.withColumnRenamed("ingestion_timestamp", "kept_at")
        .join(dropped_counts, "brewery_id")
        .filter("dropped_at > kept_at")
        .groupBy(*report_columns, "kept_at")
        .agg(
            F.max("dropped_at").alias("newest_at"),
            F.sum("no_name").alias("newer_nameless"),
            F.sum("not_us").alias("newer_not_us"),
        )
    )


def summarize_country_filter_losses(staged: DataFrame) -> DataFrame:
    """Count rows, spellings, ids and ids missing from the cleaned layer per normalized country."""
    us_ids = at_home(staged).select("brewery_id", lit(True).alias("at_home")).distinct()
    id_country_counts = group_count(staged, ["brewery_id", "country"])
    dropped_id = when(isnull("at_home"), col("brewery_id"))
    country_counts = (
        join_lookup(id_country_counts, us_ids, ["brewery_id"], "left")
        .groupBy(normalized("country").alias("country_key"))
        .agg(
            F.sum("row_count").alias("staged_rows"),
            count_distinct("country").alias("spelling_count"),
            count_distinct("brewery_id").alias("id_count"),
            count_distinct(dropped_id).alias("lost_ids"),
        )
    )
    is_kept = col("country_key").eqNullSafe(HOME_COUNTRY)
    return country_counts.select(
        "country_key", is_kept.alias("is_kept"), *country_counts.columns[1:]
    )
