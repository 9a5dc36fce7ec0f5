"""Build stage: publish the staged, cleaned and summary layers from the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lauter.operators.summaries import group_count
from lauter.plans.layers import SUMMARY_INPUTS, clean, summarize, filter_non_null_state
from lauter.plans.warehouse import Warehouse


def build_layers(warehouse: Warehouse, loaded_at: datetime | None = None) -> DataFrame:
    """Publish the staged and cleaned views, then materialize and return the summary.

    The summary is not refreshed until the next build.
    """
    warehouse.publish_views(loaded_at)
    cleaned = clean(warehouse.layer("staged"), SUMMARY_INPUTS)
    return warehouse.publish_table("summary", summarize(cleaned))


def summary_staleness(warehouse: Warehouse) -> DataFrame:
    """Compare each state's stored summary total with its current count in the cleaned view."""
    stored = warehouse.layer("summary").selectExpr(
        "state", "total_breweries AS stored_total"
    )
    live = group_count(
        filter_non_null_state(warehouse.layer("cleaned")), ["state"], "live_total"
    )
    totals = stored.join(live, "state", "full").fillna(0)
    return totals.selectExpr("*", "stored_total != live_total AS is_stale")
