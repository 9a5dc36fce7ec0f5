"""Storage layout and catalog registration for the pipeline's tables and views."""

from __future__ import annotations

import re
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.directory import RAW_COLUMNS, RAW_SCHEMA, TEXT_COLUMNS
from lauter.operators.columns import conform_strings, fail_on_null
from lauter.plans.layers import cleaned_view_sql, staged_view_sql
from lauter.sources.catalog import create_namespace, register_table, register_view
from lauter.sources.files import Folder
from lauter.sources.scratch import create_scratch_dir
from lauter.sources.snapshots import Snapshots
from lauter.sources.tables import NotPublishedError, Table

# Table or view name of each layer within its namespace.
RELATIONS = {
    "raw": "breweries",
    "staged": "breweries",
    "cleaned": "breweries",
    "summary": "state_stats",
}
VIEW_LAYERS = ("staged", "cleaned")


class Warehouse:
    """A root directory of tables, with one catalog namespace `<prefix>_<layer>` per layer.

    Storage is the source of truth, and the catalog is synced with it whenever a layer is read.
    This lets jobs run as separate applications, with or without a shared metastore.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "brewery"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
            raise ValueError(
                f"The prefix must be a lower-case identifier, not {prefix!r}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._registered: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse whose files last until the application exits."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        """Return the path of the named folder or table."""
        return f"{self.root}/{name}"

    def folder(self, name: str = "") -> Folder:
        """Return the named folder for small files, or the root folder by default."""
        return Folder(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        """Return the named Parquet table."""
        return Table(self.spark, self.path(name))

    def snapshots(self) -> Snapshots:
        """Return the store of landed snapshots."""
        return Snapshots(self.spark, self.path("snapshots"))

    def name(self, layer: str) -> str:
        """A layer's name in the catalog, such as `brewery_cleaned.breweries`."""
        return f"{self.prefix}_{layer}.{RELATIONS[layer]}"

    def layer(self, layer: str) -> DataFrame:
        """Read a layer through the catalog. Raises `NotPublishedError` if it is not published."""
        self._register("raw" if layer in VIEW_LAYERS else layer)
        if layer in VIEW_LAYERS and not self.spark.catalog.tableExists(
            self.name(layer)
        ):
            self.publish_views()
        return self.spark.table(self.name(layer))

    def replace_raw(self, df: DataFrame) -> DataFrame:
        """Overwrite the raw table. The write fails if any ingestion timestamp is null."""
        return self.publish_table("raw", _conform_to_raw_schema(df))

    def append_raw(self, df: DataFrame) -> None:
        """Append rows to the raw table. The views reflect them immediately; the summary does not.

        The append is published as a new table version, so a failed write adds no rows. External
        files registered by `adopt_raw` are read-only, so the warehouse must have its own raw table.
        """
        table = self.table("raw")
        if not table.exists():
            raise NotPublishedError(
                f"{self.root} has no raw table of its own to add to"
            )
        table.append(_conform_to_raw_schema(df))
        self._register("raw")

    def adopt_raw(self, path: str) -> None:
        """Register external data as the raw layer until the first load.

        `path` points to Parquet files or another warehouse's table. Raises `NotPublishedError` if
        there is no raw table there, as a missing table would read as empty and pass every assertion.
        """
        if self.table("raw").exists():
            raise ValueError(f"{self.root} has a raw table of its own")
        external_table = Table(self.spark, path)
        if external_table.exists():
            path, schema = external_table.location()
        else:
            try:
                schema = self.spark.read.parquet(path).schema
            except AnalysisException as error:
                raise NotPublishedError(f"There is no raw table at {path}") from error
        if missing := [name for name in RAW_COLUMNS if name not in schema.names]:
            raise NotPublishedError(
                f"{path} is no raw table: it lacks {', '.join(missing)}"
            )
        self._point("raw", path, StructType.fromDDL(RAW_SCHEMA))

    def publish_table(self, layer: str, df: DataFrame, **metadata: object) -> DataFrame:
        """Overwrite a layer's table, updating the catalog only after the write completes."""
        published_df = self.table(layer).replace(df, **metadata)
        self._register(layer)
        return published_df

    def publish_views(self, loaded_at: datetime | None = None) -> None:
        """Publish the staged and cleaned layers as views over the raw table."""
        self._register("raw")
        queries = staged_view_sql(self.name("raw"), loaded_at), cleaned_view_sql(
            self.name("staged")
        )
        for layer, query in zip(VIEW_LAYERS, queries, strict=True):
            self._create_namespace(layer)
            register_view(self.spark, self.name(layer), query)

    def _register(self, layer: str) -> None:
        table = self.table(layer)
        if table.exists() or layer not in self._registered:
            self._point(layer, *table.location())

    def _point(self, layer: str, location: str, schema: StructType) -> None:
        if self._registered.get(layer) != location:
            self._create_namespace(layer)
            register_table(self.spark, self.name(layer), location, schema)
            self._registered[layer] = location

    def _create_namespace(self, layer: str) -> None:
        create_namespace(
            self.spark, f"{self.prefix}_{layer}", self.path(f"namespaces/{layer}")
        )


def _conform_to_raw_schema(df: DataFrame) -> DataFrame:
    """Conform `df` to the raw table's fixed schema, regardless of its input types."""
    conformed = conform_strings(df, TEXT_COLUMNS, keep=["ingestion_timestamp"])
    return fail_on_null(conformed, "ingestion_timestamp")
