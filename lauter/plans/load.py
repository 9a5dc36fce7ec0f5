"""Load snapshot files into raw rows for one or more run dates."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lauter.directory import TEXT_COLUMNS
from lauter.errors import JobFailed
from lauter.functions.times import clock, to_utc
from lauter.operators.columns import fail_on_null, add_fixed_timestamp
from lauter.operators.joins import broadcast_if_small
from lauter.operators.records import conform_or_reject, first_row_per_file
from lauter.plans.layers import SUMMARY_INPUTS, clean, stage, summarize
from lauter.plans.warehouse import Warehouse
from lauter.sources.inputs import literal_frame
from lauter.sources.scratch import materialize

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "run_date date, file_count bigint, rejected_files bigint, records_read bigint, "
    "rows_before bigint, rows_after bigint, counts_match boolean"
)


@dataclass(frozen=True)
class FileCounts:
    """File and record counts for one run date. `records_read` covers accepted files only."""

    run_date: date
    file_count: int = 0
    rejected_files: int = 0
    records_read: int = 0

    @property
    def loadable(self) -> bool:
        """Whether at least one file was accepted."""
        return self.rejected_files < self.file_count


def ingest_files(
    files: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, list[FileCounts]]:
    """Validate files and store the results in `file_checks`, with a `reason` for each rejection.

    Returns the accepted files' records, with their `run_date`, and the counts for each date. Rows
    that share a `file_path` are parts of one file, which is accepted or rejected as a whole. Each
    file is read and parsed once.
    """
    file_keys = ["file_path", "feed_id", "run_date"]
    metadata_columns = [*file_keys, "element_count", "bad_elements"]
    rows = materialize(conform_or_reject(files, TEXT_COLUMNS, metadata_columns))
    file_checks = (
        first_row_per_file(rows)
        .groupBy(*file_keys)
        .agg(
            F.max("reason").alias("reason"),
            F.sum("element_count").alias("element_count"),
            F.sum("bad_elements").alias("bad_elements"),
            expr("count(reason) BETWEEN 1 AND count(*) - 1 AS partly_good"),
        )
    )
    checks_table = warehouse.table("file_checks")
    file_checks = checks_table.replace_partitions(file_checks, "run_date")
    daily_stats = file_checks.groupBy("run_date").agg(
        count("*"),
        count("reason"),
        expr("sum(if(reason IS NULL, element_count, 0))"),
        expr("sum(if(partly_good, octet_length(file_path), 0))"),
    )
    daily_counts, total_path_bytes = [], 0
    for *fields, path_bytes in sorted(daily_stats.collect()):
        daily_counts.append(counts := FileCounts(*fields))
        total_path_bytes += path_bytes
        if counts.rejected_files:
            log.warning("Files were rejected, see %s: %s", checks_table.path, counts)

    # Invalid parts yield no records, so only the valid parts of rejected files need filtering out.
    if total_path_bytes:
        rejected_paths = file_checks.filter("partly_good").select("file_path")
        rows = rows.join(
            broadcast_if_small(rejected_paths, total_path_bytes),
            "file_path",
            "left_anti",
        )
    return (
        rows.filter("record_no IS NOT NULL").select("run_date", *TEXT_COLUMNS),
        daily_counts,
    )


def load_raw(
    files: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    ingested_at: datetime | None = None,
) -> int:
    """Overwrite the raw table with one run date's records and return the new row count.

    All rows share one ingestion timestamp (default: now). Raises `JobFailed` if no file is
    accepted. On any failure, the previous table remains published.
    """
    records, daily_counts = ingest_files(
        files.filter(col("run_date") == run_date), warehouse
    )
    (counts,) = daily_counts or [FileCounts(run_date)]
    if not counts.loadable:
        raise JobFailed(
            f"None of the {counts.file_count} files of {run_date} can be loaded"
        )
    return _overwrite_raw(records, warehouse, counts, ingested_at)


def _overwrite_raw(
    records: DataFrame,
    warehouse: Warehouse,
    counts: FileCounts,
    ingested_at: datetime | None,
) -> int:
    row_count = warehouse.replace_raw(
        add_fixed_timestamp(records, "ingestion_timestamp", ingested_at)
    ).count()
    log.info(
        "%s: read %d records, loaded %d rows",
        counts.run_date,
        counts.records_read,
        row_count,
    )
    return row_count


def audit_loads(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load each run date in order and append its row count reconciliation to `load_audit`."""
    records, daily_counts = ingest_files(files, warehouse)
    rows_before = (
        warehouse.layer("raw").count() if warehouse.table("raw").exists() else 0
    )
    audit_rows = []
    for counts in daily_counts:
        daily_records = records.filter(col("run_date") == counts.run_date)
        rows_after = (
            _overwrite_raw(daily_records, warehouse, counts, None)
            if counts.loadable
            else rows_before
        )
        source_stats = (
            counts.run_date,
            counts.file_count,
            counts.rejected_files,
            counts.records_read,
        )
        audit_rows.append(
            (*source_stats, rows_before, rows_after, rows_after == counts.records_read)
        )
        rows_before = rows_after
    table = warehouse.table("load_audit")
    return table.append(literal_frame(warehouse.spark, audit_rows, _AUDIT_SCHEMA))


def load_history(
    files: DataFrame, warehouse: Warehouse, ingested_at: Column | None = None
) -> list[FileCounts]:
    """Load all run dates in `files` into `raw_history` in one job and return the counts per date.

    Only partitions with an accepted file are overwritten. `ingested_at` (default: now) may be an
    expression that references `run_date`.
    """
    records, daily_counts = ingest_files(files, warehouse)
    timestamp = clock(to_utc()) if ingested_at is None else ingested_at
    rows = fail_on_null(
        records.withColumn("ingestion_timestamp", timestamp), "ingestion_timestamp"
    )
    loadable_dates = [counts.run_date for counts in daily_counts if counts.loadable]
    warehouse.table("raw_history").replace_partitions(rows, "run_date", loadable_dates)
    return daily_counts


def backfill_summaries(
    files: DataFrame,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the summary for each run date from `first` to `last` and return `summary_history`.

    `run_date` is an extra key in the two existing shuffles, so any range runs as a single job.
    Partitions for dates outside the range or without files are left unchanged.
    """
    if first:
        files = files.filter(col("run_date") >= first)
    if last:
        files = files.filter(col("run_date") <= last)
    records, daily_counts = ingest_files(files, warehouse)
    staged = stage(add_fixed_timestamp(records, "ingestion_timestamp"))
    summaries = summarize(clean(staged, SUMMARY_INPUTS, ["run_date"]), ["run_date"])
    history = warehouse.table("summary_history")
    history.replace_partitions(
        summaries, "run_date", [counts.run_date for counts in daily_counts]
    )
    return history.read()
