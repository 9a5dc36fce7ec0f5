"""Versioned tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode clears a directory before writing, so a failed job loses the table. Here each
write goes to a new directory, and a numbered manifest, created last, records which directories
are current:

    <table>/data/write=<id>/...        the output of one Spark write
    <table>/versions/0000000007.json   the folders, schema and notes of version 7

A table supports one writer at a time. Nothing is deleted: earlier versions remain available to
active readers, and `unused_folders` lists their directories for a retention policy.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.sources.files import Folder


class NotPublishedError(LookupError):
    """Raised when the requested table or partition has not been published."""


@dataclass(frozen=True)
class Version:
    """The manifest of a published table version. Version 0 is the state before the first write."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table stored under one path. Each write reads back and returns the rows it wrote."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._has_version(1)

    def version(self) -> Version:
        """Find the current version by binary search, since streaming creates too many to list."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._has_version(n),
        )
        return self.version_at(first_missing - 1)

    def version_at(self, number: int) -> Version:
        """Return the given version, or an empty one if it has not been published."""
        if not self._has_version(number):
            return Version()
        return Version(**json.loads(self._folder.read_text(_version_file_path(number))))

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        version = self._published()
        return self._read(version, version.folders)

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without listing the others. Raise `NotPublishedError` if missing."""
        version = self._published()
        folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) == str(value)
        ]
        if not folders:
            raise NotPublishedError(f"{self.path} holds nothing for {value}")
        return self._read(version, folders)

    def location(self) -> tuple[str, StructType]:
        """Return the current data path (a glob if needed) and schema for catalog registration."""
        version = self._published()
        folders = ",".join(version.folders)
        path = self._data_path(
            folders if len(version.folders) == 1 else f"{{{folders or 'none'}}}"
        )
        return path, StructType.fromJson(version.schema)

    def replace(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table with `rows`, publishing `notes` in the same commit."""
        previous = self.version()
        return self._publish(previous, [], [self._write(rows)], rows.schema, notes)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table."""
        previous = self.version()
        return self._publish(
            previous, previous.folders, [self._write(rows)], rows.schema, {}
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_column: str,
        covered: Iterable[object] = (),
        **notes: object,
    ) -> DataFrame:
        """Overwrite the partitions present in `rows` and leave the others unchanged.

        Partitions listed in `covered` are overwritten even if `rows` has no data for them.
        """
        previous = self.version()
        write_folder = self._write(rows, partition_column)
        added = [
            f"{write_folder}/{name}"
            for name in self._folder.names(f"data/{write_folder}")
        ]
        replaced = {*map(str, covered), *map(_parse_partition_value, added)}
        retained = [
            folder
            for folder in previous.folders
            if _parse_partition_value(folder) not in replaced
        ]
        return self._publish(previous, retained, added, rows.schema, notes)

    def unused_folders(self) -> list[str]:
        """List the directories of failed, fully superseded and in-progress writes."""
        referenced = {folder.split("/")[0] for folder in self.version().folders}
        return [
            self._data_path(name)
            for name in self._folder.names("data")
            if name not in referenced
        ]

    def _has_version(self, number: int) -> bool:
        return self._folder.has(_version_file_path(number))

    def _published(self) -> Version:
        version = self.version()
        if not version.number:
            raise NotPublishedError(f"{self.path} has not been written")
        return version

    def _data_path(self, folder: str = "") -> str:
        return f"{self._folder.path}/data/{folder}"

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = f"write={uuid4()}"
        rows.write.format(self.file_format).partitionBy(*partition_by).save(
            self._data_path(folder)
        )
        return folder

    def _publish(
        self,
        previous: Version,
        retained: list[str],
        added: list[str],
        schema: StructType,
        notes: dict,
    ) -> DataFrame:
        version = Version(
            previous.number + 1, retained + added, schema.jsonValue(), notes
        )
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        return self._read(version, added)

    def _read(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self.file_format).schema(schema)
        if any("/" in folder for folder in folders):
            reader = reader.option("basePath", self._data_path())
        return reader.load([self._data_path(folder) for folder in folders]).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )


def _version_file_path(number: int) -> str:
    return f"versions/{number:010}.json"


def _parse_partition_value(folder: str) -> str:
    """Return the decoded value of the last `name=value` segment in a directory path."""
    return unquote(folder.rpartition("=")[2])
