"""Identify complete feed scans and their pages from paginated API responses.

A *scan* is one attempt to paginate through one feed for one run date. It reads pages 1, 2, ... up
to the first missing, failed or empty page, and is complete if that page is empty. Responses may be
out of order or duplicated. All decisions are made by aggregating per-page metadata, so even a very
long feed is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, min_by, when

from lauter.functions import json_text
from lauter.operators.columns import with_column_evaluated_once
from lauter.operators.joins import join_lookup
from lauter.operators.ranking import with_exclusive_running_sum

FEED_KEYS = ["feed_id", "run_date"]
SCAN_KEYS = [*FEED_KEYS, "attempt"]
PAGE_KEYS = [*SCAN_KEYS, "page"]


def classify_pages(responses: DataFrame) -> DataFrame:
    """Add `element_count` for valid pages, otherwise `fault` (no_response, http_error, not_array)."""
    status = col("http_status")
    element_count = when(status < 400, json_text.array_length("body"))
    return with_column_evaluated_once(
        responses, "element_count", element_count
    ).withColumn(
        "fault",
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(isnull("element_count"), "not_array"),
    )


def get_page_metadata(classified_pages: DataFrame) -> DataFrame:
    """Return deduplicated page metadata, without response bodies."""
    return classified_pages.select(*PAGE_KEYS, "fault", "element_count").distinct()


def scan_outcomes(page_metadata: DataFrame, page_size: int) -> DataFrame:
    """Return each scan's stop page, outcome, record and page counts, and `landed` flag.

    The latest complete attempt for each feed and run date is marked `landed`. If there is none,
    the last attempt is marked `feed_failed`.
    """
    page = col("page")
    stop_page = col("stop_page")
    is_data_page = (page >= 1) & (page < stop_page)
    attempt = col("attempt")
    feed_window = Window.partitionBy(*FEED_KEYS)
    latest_complete = F.max(when(col("outcome") == "complete", attempt)).over(
        feed_window
    )
    return (
        join_lookup(page_metadata, _find_terminal_pages(page_metadata), SCAN_KEYS)
        .groupBy(*SCAN_KEYS, "outcome", "stop_page")
        .agg(
            F.sum(when(is_data_page, col("element_count")).otherwise(0)).alias(
                "record_count"
            ),
            count_if(is_data_page & (col("element_count") < page_size)).alias(
                "short_pages"
            ),
            count_if(page > stop_page).alias("ignored_pages"),
        )
        .withColumns(
            {
                "landed": latest_complete.eqNullSafe(attempt),
                "feed_failed": latest_complete.isNull()
                & (attempt == F.max(attempt).over(feed_window)),
            }
        )
    )


def _find_terminal_pages(page_metadata: DataFrame) -> DataFrame:
    """Find the first failed, empty or missing page of each scan.

    Each page emits placeholder rows for the next page and for page 1. A placeholder without a
    matching page indicates a gap.
    """
    expected_pages = page_metadata.selectExpr(
        *SCAN_KEYS,
        """stack(3,
            page, coalesce(fault, if(element_count = 0, 'complete', 'go_on')),
            try_add(page, 1), NULL,
            1, NULL) AS (page, outcome)""",
    )
    return (
        expected_pages.filter("page >= 1")
        .groupBy(*PAGE_KEYS)
        .agg(coalesce(F.max("outcome"), lit("missing_page")).alias("outcome"))
        .filter("outcome != 'go_on'")
        .groupBy(*SCAN_KEYS)
        .agg(
            min_by("outcome", "page").alias("outcome"), F.min("page").alias("stop_page")
        )
    )


def get_landed_pages(
    responses: DataFrame, page_metadata: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the landed scans' distinct pages with their `body` and offset (`records_before`).

    The final empty page is included to distinguish an empty feed from a failed one. Bodies are
    shuffled once, by page, and are deduplicated within each task before the shuffle.
    """
    scans = outcomes.filter("landed").select(*SCAN_KEYS, "stop_page")
    pages = join_lookup(page_metadata, scans, SCAN_KEYS).filter(
        "page BETWEEN 1 AND stop_page"
    )
    offsets = with_exclusive_running_sum(
        pages, FEED_KEYS, "page", "element_count", "records_before"
    )
    bodies = responses.select(*PAGE_KEYS, "body").dropDuplicates(PAGE_KEYS)
    return bodies.join(offsets.select(*PAGE_KEYS, "records_before"), PAGE_KEYS)
