"""Streaming jobs that load raw rows into each layer and validate them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from lauter.directory import RAW_SCHEMA
from lauter.functions.times import utc_date
from lauter.operators.expectations import RowCountBetween
from lauter.operators.ranking import first_per_key
from lauter.plans.checks import raw_suite, get_row_count_bounds
from lauter.plans.incremental import CleanedTable, IncrementalSummary
from lauter.plans.layers import STAGED_COLUMNS, raw_row_hash, stage
from lauter.plans.warehouse import Warehouse
from lauter.quality.violations import violation_counts
from lauter.sources.files import Folder
from lauter.sources.inputs import literal_frame
from lauter.sources.scratch import cached
from lauter.streaming.running import (
    read_appended,
    read_partitions,
    start,
    build_foreach_batch_writer,
)
from lauter.streaming.winners import stream_latest_record_changes


class DistinctRowsTable:
    """The `staged_distinct` table, which stores deduplicated staged rows with their raw row hash.

    Duplicates must be dropped however late they arrive, so the table itself is the deduplication
    state. Unlike `dropDuplicates` state, it need not fit on the executors, and heavily duplicated
    rows are reduced before the shuffle. Duplicates share an ingestion timestamp, so hashes are read
    only from the date partitions present in a batch.
    """

    def __init__(self, warehouse: Warehouse, loaded_at: datetime | None = None):
        self.spark = warehouse.spark
        self.path = warehouse.path("staged_distinct")
        self.loaded_at = loaded_at

    def read(self) -> DataFrame:
        """Read the staged rows stored so far."""
        schema = stage(literal_frame(self.spark, [], RAW_SCHEMA)).schema
        return read_appended(self.spark, self.path, schema).select(*STAGED_COLUMNS)

    def add(self, raw: DataFrame) -> None:
        """Append only rows not already stored, so replaying or resuming a batch is idempotent."""
        dedup_cols = {
            "digest": raw_row_hash(),
            "load_date": utc_date("ingestion_timestamp"),
        }
        deduped_df = first_per_key(
            stage(raw.withColumns(dedup_cols), self.loaded_at), ["digest"], ["digest"]
        )
        if not Folder(self.spark, self.path).names():
            self._append(deduped_df)
            return
        with cached(deduped_df):
            load_dates = [
                load_date
                for (load_date,) in deduped_df.select("load_date").distinct().collect()
            ]
            existing_df = read_partitions(
                self.spark, self.path, deduped_df.schema, "load_date", load_dates
            )
            self._append(deduped_df.join(existing_df, "digest", "left_anti"))

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("load_date").parquet(self.path)


def stage_distinct(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Write a stream of raw rows to the warehouse's `DistinctRowsTable`."""
    writer = build_foreach_batch_writer(
        raw, DistinctRowsTable(warehouse, loaded_at).add
    )
    return start(writer, warehouse, "staged_distinct", every)


def keep_cleaned(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Upsert the latest records into `CleanedTable`. The stream must be the table's only writer."""
    return _start_latest_records_stream(
        raw, warehouse, CleanedTable(warehouse).take_winners, every, loaded_at
    )


def keep_summary(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Update both `CleanedTable` and `IncrementalSummary`. Do not run alongside `keep_cleaned`."""
    summary = IncrementalSummary(warehouse)

    def process_batch(latest_df: DataFrame, batch_id: int) -> None:
        summary.cleaned.take_winners(latest_df, batch_id)
        summary.catch_up()

    return _start_latest_records_stream(raw, warehouse, process_batch, every, loaded_at)


def _start_latest_records_stream(
    raw: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    loaded_at: datetime | None,
) -> StreamingQuery:
    writer = (
        stream_latest_record_changes(raw, loaded_at)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, warehouse, "cleaned_winners", every)


def daily_verdicts(raw: DataFrame, bounds: RowCountBetween) -> DataFrame:
    """Compute the raw suite's counts and result per UTC ingestion day, for a batch or a stream."""
    no_violations = expr("null_ids + null_names + unexpected_types = 0")
    return (
        raw.groupBy(utc_date("ingestion_timestamp").alias("load_date"))
        .agg(*violation_counts())
        .withColumn("row_count_ok", bounds.holds(col("element_count")))
        .withColumn("success", col("row_count_ok") & no_violations)
    )


def watch_expectations(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    bounds: RowCountBetween | None = None,
) -> StreamingQuery:
    """Maintain the `daily_verdicts` table, using the raw suite's row count bounds by default.

    A day that fails validation is recorded and does not stop the stream.
    """
    results_df = daily_verdicts(raw, bounds or get_row_count_bounds(raw_suite()))
    writer = build_foreach_batch_writer(
        results_df, warehouse.table("daily_verdicts").replace, mode="complete"
    )
    return start(writer, warehouse, "daily_verdicts", every)
