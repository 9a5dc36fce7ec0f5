"""Shared layer readers, dates and timestamps for queries against a data folder."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lauter.plans.layers import clean, stage
from lauter.plans.warehouse import Warehouse
from lauter.sources.inputs import input_path, read_raw
from lauter.sources.tables import Table

# Fixed to make query results reproducible. The jobs themselves accept any date or timestamp.
API_DATE = date(2026, 5, 8)
SNAPSHOT_DATE = date(2026, 5, 5)
INGESTED_AT = datetime(2026, 5, 8, 6, tzinfo=UTC)
LOADED_AT = datetime(2026, 5, 8, 12, tzinfo=UTC)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged layer from the folder's raw table."""
    return stage(read_raw(spark, data_dir), LOADED_AT)


def read_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `columns` from the cleaned layer, reading only the raw columns they require."""
    return clean(read_staged(spark, data_dir), columns)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse whose raw layer contains the same rows as `read_raw`."""
    warehouse = Warehouse.scratch(spark)
    is_published = Table(spark, data_dir).exists()
    warehouse.adopt_raw(
        data_dir if is_published else input_path(data_dir, "raw_breweries")
    )
    return warehouse
