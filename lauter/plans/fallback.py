"""Load each feed's latest valid file, so a feed stays available when one day's file is bad."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from lauter.directory import TEXT_COLUMNS
from lauter.operators.expectations import Suite, evaluate_suite
from lauter.operators.records import conform_or_reject, first_row_per_file
from lauter.operators.summaries import group_count
from lauter.plans.warehouse import Warehouse
from lauter.sources.scratch import materialize

log = logging.getLogger(__name__)

_FILE_KEYS = ("file_path", "feed_id", "run_date")


def load_last_good(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `last_good_records` with each feed's latest accepted file and return the table.

    `last_good_feeds` records the file selected for each feed. `fell_back` is true when the feed's
    file for the latest run date across all feeds is invalid or missing.
    """
    rows = _parse_and_materialize(files)
    selected_files = _select_latest_valid_files(
        first_row_per_file(rows).withColumn("usable", isnull("reason"))
    )
    max_run_date = selected_files.agg(F.max("latest_date")).scalar()
    feeds_table = warehouse.table("last_good_feeds")
    feeds = feeds_table.replace(
        selected_files.withColumn("fell_back", col("published_date") < max_run_date)
    )
    if fallback_count := feeds.filter("fell_back").count():
        log.warning(
            "%d feeds fell back to an earlier date, see %s",
            fallback_count,
            feeds_table.path,
        )
    return warehouse.table("last_good_records").replace(
        _get_selected_records(feeds, rows)
    )


def publish_latest_valid_files(
    files: DataFrame, warehouse: Warehouse, suite: Suite
) -> DataFrame:
    """Validate all files, publish each feed's latest passing file, and return one row per feed.

    Files are selected from the persisted `gate_results`, so rows from a failing file are never
    written to `gated_records`.
    """
    rows = _parse_and_materialize(files)
    results = warehouse.table("gate_results").replace(_validate_files(rows, suite))
    file_checks = results.filter("entry_no = 1").withColumnRenamed(
        "passes_gate", "usable"
    )
    feeds = warehouse.table("gated_feeds").replace(
        _select_latest_valid_files(file_checks)
    )
    published = warehouse.table("gated_records").replace(
        _get_selected_records(feeds, rows)
    )
    return feeds.join(
        group_count(published, ["feed_id"]), "feed_id", "left"
    ).selectExpr(
        "feed_id",
        "latest_date",
        "failed_files",
        "published_date",
        "coalesce(row_count, 0) AS published_rows",
        "published_date <=> latest_date AS is_current",
    )


def _parse_and_materialize(files: DataFrame) -> DataFrame:
    """Materialize the files' raw rows, parsing during the scan to avoid shuffling file contents."""
    timestamped = files.withColumnRenamed("written_at", "ingestion_timestamp")
    return materialize(
        conform_or_reject(
            timestamped, TEXT_COLUMNS, [*_FILE_KEYS, "ingestion_timestamp"]
        )
    )


def _validate_files(rows: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate the suite separately for each file. Rejected files have no records and fail."""
    results = evaluate_suite(
        rows, suite, [*_FILE_KEYS, "reason"], counted=isnotnull("record_no")
    )
    return results.withColumn("passes_gate", isnull("reason") & col("suite_success"))


def _select_latest_valid_files(file_checks: DataFrame) -> DataFrame:
    latest_valid = F.max(when(col("usable"), struct("run_date", "file_path")))
    return file_checks.groupBy("feed_id").agg(
        F.max("run_date").alias("latest_date"),
        count_if(~col("usable")).alias("failed_files"),
        latest_valid["run_date"].alias("published_date"),
        latest_valid["file_path"].alias("file_path"),
    )


def _get_selected_records(feeds: DataFrame, rows: DataFrame) -> DataFrame:
    selected = rows.filter("record_no IS NOT NULL").join(
        feeds, "file_path", "left_semi"
    )
    return selected.select("feed_id", "record_no", "run_date", *TEXT_COLUMNS)
