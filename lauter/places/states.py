"""Extensions of the state summary: all countries, rollups, drill-downs and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    least,
    lit,
    when,
)

from lauter.directory import ACCEPTED_TYPES
from lauter.functions.flags import non_blank, is_not_in
from lauter.functions.numbers import deterministic_uniform, percent
from lauter.functions.text import normalized, text_key, website_host
from lauter.operators.columns import drop_nulls
from lauter.operators.ranking import top_per_key
from lauter.operators.summaries import (
    category_counts,
    group_count,
    with_percent_of_total,
)
from lauter.plans.layers import (
    COUNTERS,
    MEASURES,
    SUMMARY_INPUTS,
    counter_aggregates,
    deduplicate,
    summarize,
    with_percentages,
    filter_non_null_state,
)


def summarize_all_countries(staged: DataFrame) -> DataFrame:
    """Summarize by country and state, using each brewery's latest row regardless of country."""
    deduplicated = deduplicate(staged, [*SUMMARY_INPUTS, "country"])
    return summarize(deduplicated, [normalized("country").alias("country_key")])


def place_rollup(cleaned: DataFrame) -> DataFrame:
    """Compute the summary measures per city and roll them up to state and national level."""
    level = get(lit(["city", "state", None, "nation"]), grouping_id().cast("int"))
    rollup_counts = (
        filter_non_null_state(cleaned)
        .groupBy("state", "city")
        .agg(*counter_aggregates())
        .rollup("state", "city")
        .agg(
            level.alias("place_level"), *(F.sum(name).alias(name) for name in COUNTERS)
        )
    )
    return with_percentages(rollup_counts).select(
        "place_level", "state", "city", *MEASURES
    )


def category_mix(cleaned: DataFrame) -> DataFrame:
    """Count each category per state, including `missing` and `other`, with national shares."""
    categories = [*ACCEPTED_TYPES, "missing", "other"]
    category = when(is_not_in("brewery_type", ACCEPTED_TYPES), "other").otherwise(
        coalesce("brewery_type", lit("missing"))
    )
    state_counts = (
        filter_non_null_state(cleaned)
        .withColumn("category", category)
        .groupBy("state")
        .agg(count("*").alias("state_total"), *category_counts("category", categories))
    )
    map_entries = (
        f"'{name}', 100.0D * sum(`{name}`) / sum(state_total)" for name in categories
    )
    national_percents = state_counts.selectExpr(
        f"map({', '.join(map_entries)})"
    ).scalar()
    return state_counts.unpivot(
        ["state", "state_total"], categories, "category", "brewery_count"
    ).select(
        "state",
        "category",
        "brewery_count",
        percent("brewery_count", "state_total").alias("state_percent"),
        national_percents[col("category")].alias("national_percent"),
    )


def top_cities(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Return each state's top `n` cities by brewery count, ignoring case and padding in names."""
    city_counts = group_count(
        filter_non_null_state(cleaned),
        ["state", text_key("city").alias("city_key")],
        "brewery_count",
    )
    state_totals = city_counts.groupBy("state").agg(
        F.sum("brewery_count").alias("state_total")
    )
    order_by = [desc("brewery_count"), "city_key"]
    ranked = top_per_key(
        drop_nulls(city_counts, "city_key"), ["state"], order_by, n, "city_rank"
    )
    return ranked.join(state_totals, "state").select(
        "state",
        "city_rank",
        "city_key",
        "brewery_count",
        percent("brewery_count", "state_total").alias("state_percent"),
    )


def count_website_hosts(cleaned: DataFrame) -> DataFrame:
    """Count breweries and states per website host. Invalid URLs are grouped under a null host."""
    host_counts = (
        cleaned.filter(non_blank("website_url"))
        .groupBy(website_host("website_url").alias("host"))
        .agg(
            count("*").alias("brewery_count"),
            count_distinct("state_province").alias("state_count"),
        )
    )
    return with_percent_of_total(host_counts, "brewery_count", "website_percent")


def sample_by_state(
    cleaned: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample per state, with a sampling `weight` for extrapolation."""
    eligible = filter_non_null_state(drop_nulls(cleaned, "brewery_id"))
    order_by = [deterministic_uniform(seed, "brewery_id"), "brewery_id"]
    sample = top_per_key(eligible, ["state"], order_by, sample_size, "draw").drop(
        "draw"
    )
    weight = col("state_total") / least("state_total", lit(sample_size))
    return sample.join(group_count(eligible, ["state"], "state_total"), "state").select(
        *eligible.columns, "state_total", weight.alias("weight")
    )
