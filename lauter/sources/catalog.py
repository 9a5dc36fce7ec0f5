"""Catalog registration that exposes published data to SQL users.

Locations are made absolute because the catalog resolves relative paths against its own directory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lauter.sources.files import Folder


def sql_string(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    location = Folder(spark, location).absolute()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {sql_string(location)}")


def register_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Point an external table at a Parquet directory, creating the table if needed.

    Updating the location is a single catalog operation, and dependent views pick up the change.
    A view or managed table with the same name is not owned by this job, so it raises `ValueError`
    instead of being replaced.
    """
    location = Folder(spark, location).absolute()
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type != "EXTERNAL":
            raise ValueError(
                f"{name} is in the catalog already, as a {table_type.lower()} relation"
            )
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(location)}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. Each read runs the query on the current data."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
