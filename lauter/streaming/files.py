"""Streaming ingestion of landed snapshot files into a history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from lauter.directory import RAW_COLUMNS, RAW_SCHEMA, TEXT_COLUMNS
from lauter.operators.records import conform_or_reject
from lauter.plans.warehouse import Warehouse
from lauter.streaming.running import read_appended, start, build_parquet_writer

_TABLE = "streamed_files"
_STORED_SCHEMA = (
    f"file_path string, feed_id bigint, reason string, record_no bigint, {RAW_SCHEMA}, "
    "destination string, run_date date"
)


def load_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append records from valid files to the history and quarantine invalid files.

    History and quarantine are partitions of one sink, so each file is parsed once and committed to
    exactly one of them.
    """
    timestamped_df = files.withColumnRenamed("written_at", "ingestion_timestamp")
    lineage_cols = ["file_path", "feed_id", "run_date", "ingestion_timestamp"]
    routed_df = (
        conform_or_reject(timestamped_df, TEXT_COLUMNS, lineage_cols)
        .filter("record_no IS NOT NULL OR reason IS NOT NULL")
        .withColumn("destination", expr("if(reason IS NULL, 'history', 'quarantine')"))
    )
    writer = build_parquet_writer(
        routed_df, warehouse.path(_TABLE), "destination", "run_date"
    )
    return start(writer, warehouse, _TABLE, every)


def read_loaded_history(warehouse: Warehouse) -> DataFrame:
    """Read the records loaded so far. Their ingestion timestamp is the source file's write time."""
    history_df = _read_destination(warehouse, "history")
    return history_df.select("file_path", "record_no", "run_date", *RAW_COLUMNS)


def read_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return the files quarantined so far, each with its rejection `reason`."""
    quarantine_df = _read_destination(warehouse, "quarantine")
    return quarantine_df.select("file_path", "run_date", "feed_id", "reason")


def _read_destination(warehouse: Warehouse, destination: str) -> DataFrame:
    stored_df = read_appended(warehouse.spark, warehouse.path(_TABLE), _STORED_SCHEMA)
    return stored_df.filter(col("destination") == destination)
