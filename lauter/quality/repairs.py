"""Measure how fixing the issues found by the other reports would change the state summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lower, regexp_replace

from lauter.functions.text import text_key
from lauter.operators.summaries import group_count
from lauter.plans.layers import MEASURES, SUMMARY_INPUTS, clean, deduplicate, summarize

# Aliases for the United States, lowercased and with non-letter characters removed.
US_ALIASES = ("unitedstates", "unitedstatesofamerica", "us", "usa")


def summarize_after_repairs(staged: DataFrame) -> DataFrame:
    """Recompute the summary with relaxed rules, adding each state's `published_total` and `gain`.

    Accepts US aliases, falls back to the deprecated state when the state is blank, and trims and
    lowercases states. `published_total` is summed across all published spellings of the state.
    """
    country_key = regexp_replace(lower("country"), r"\P{L}+", "")
    deduplicated = deduplicate(
        staged.filter(country_key.isin(*US_ALIASES)),
        [*SUMMARY_INPUTS, "deprecated_state"],
    )
    state = coalesce(text_key("state_province"), text_key("deprecated_state"))
    repaired_summary = summarize(deduplicated.withColumn("state_province", state))
    published_counts = group_count(
        clean(staged, ["state_province"]), [text_key("state_province").alias("state")]
    )
    return repaired_summary.join(published_counts, "state", "left").selectExpr(
        "state",
        *MEASURES,
        "coalesce(row_count, 0) AS published_total",
        "total_breweries - coalesce(row_count, 0) AS gain",
    )
