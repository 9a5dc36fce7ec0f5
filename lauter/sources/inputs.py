"""Readers for a data directory's input tables, and a helper for small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.directory import FILE_SCHEMA, PAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from lauter.sources.tables import Table

# Each table is `<name>.parquet` in the data directory, as a single file or a directory of files.
SCHEMAS = {
    "api_pages": PAGE_SCHEMA,
    "snapshot_files": FILE_SCHEMA,
    "raw_breweries": RAW_SCHEMA,
    "raw_arrivals": RAW_SCHEMA,
    "expectation_suites": "suite_file string, content string",
    "declared_assertions": (
        "assertion_id bigint, layer string, column_name string, check_name string, "
        "accepted array<string>"
    ),
    "match_labels": "pair_id bigint, id_a string, id_b string, same_brewery boolean",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from a data directory or from a warehouse's `raw` or `raw_history` table."""
    table = Table(spark, data_dir)
    if table.exists():
        return table.read().select(*RAW_COLUMNS)
    return read_input(spark, data_dir, "raw_breweries")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
