"""Queries that run each streaming job over a data directory and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.joins import union_all
from lauter.plans.data_folder import LOADED_AT
from lauter.plans.incremental import CleanedTable, IncrementalSummary
from lauter.plans.warehouse import Warehouse
from lauter.sources.inputs import SCHEMAS, input_path
from lauter.streaming import files, pages, rows
from lauter.streaming.running import read_stream

_RAW_INPUT_TABLES = ("raw_breweries", "raw_arrivals")


def _read_input_streams(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    return union_all(
        read_stream(spark, input_path(data_dir, name), SCHEMAS[name])
        for name in table_names
    )


def stream_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feeds from a stream of API pages and return the status per feed and run date.

    A feed can be loaded as soon as its last page arrives, without waiting for slower feeds.
    """
    warehouse = Warehouse.scratch(spark)
    pages.assemble_pages(
        _read_input_streams(spark, data_dir, "api_pages"), warehouse
    ).awaitTermination()
    return pages.PageAssembler(warehouse).status()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extraction's requests, retries, failures and records per hour.

    Metrics update as responses arrive, so API problems are visible before a run fails.
    """
    warehouse = Warehouse.scratch(spark)
    pages.watch_fetching(
        _read_input_streams(spark, data_dir, "api_pages"), warehouse
    ).awaitTermination()
    return warehouse.table("fetch_health").read()


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each snapshot file exactly once, quarantine invalid files, and return the history.

    Files are loaded on arrival, however late, rather than with the next daily run.
    """
    warehouse = Warehouse.scratch(spark)
    files.load_files(
        _read_input_streams(spark, data_dir, "snapshot_files"), warehouse
    ).awaitTermination()
    return files.read_loaded_history(warehouse)


def stream_staged_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage a stream of raw rows.

    Producers may redeliver a row many times, with any delay; it appears in the table only once.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_input_streams(spark, data_dir, *_RAW_INPUT_TABLES)
    rows.stage_distinct(raw_df, warehouse, loaded_at=LOADED_AT).awaitTermination()
    return rows.DistinctRowsTable(warehouse).read()


def stream_cleaned_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned table from a stream of raw rows.

    The table always has one row per id and converges to a full refresh, regardless of arrival order.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_input_streams(spark, data_dir, *_RAW_INPUT_TABLES)
    rows.keep_cleaned(raw_df, warehouse, loaded_at=LOADED_AT).awaitTermination()
    return CleanedTable(warehouse).read().drop("merge_action")


def stream_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-state summary, retracting old counts when a brewery changes.

    Each micro-batch adjusts counts only for the breweries it changed.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_input_streams(spark, data_dir, "raw_breweries")
    rows.keep_summary(raw_df, warehouse, loaded_at=LOADED_AT).awaitTermination()
    return IncrementalSummary(warehouse).read().drop("total_change")


def stream_daily_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw suite's validation result per ingestion day.

    Each day has one row, updated as data arrives, however late. A failing day does not stop the
    stream.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_input_streams(spark, data_dir, *_RAW_INPUT_TABLES)
    rows.watch_expectations(raw_df, warehouse).awaitTermination()
    return warehouse.table("daily_verdicts").read()
