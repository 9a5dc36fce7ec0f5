"""Merge-on-read tables with one row per key. Upserts write only deltas; lookups scan the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, xxhash64

from lauter.operators.joins import join_lookup, broadcast_if_small
from lauter.operators.ranking import first_per_key
from lauter.sources.tables import Table, Version


class KeyedTable(Table):
    """A base directory plus one change set per upsert. Reads return the latest row per key.

    Every row records the `revision` that wrote it. Once `max_change_sets` change sets accumulate,
    they are compacted into one, or into the base if they total at least a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolved(self._published())

    def lookup(self, keys_df: DataFrame, max_key_count: int) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, which has at most `max_key_count` rows.

        Only columns used downstream are read. Keys are matched by hash, so a rare collision can
        also return a row for another key.
        """
        version = self._published()
        key_hash = xxhash64(*self.keys)
        hashes_df = broadcast_if_small(
            keys_df.select(key_hash.alias("key_hash")), 8 * max_key_count
        )
        stored_df = self._read(version, version.folders)
        return self._latest(
            stored_df.join(hashes_df, key_hash == col("key_hash"), "left_semi")
        )

    def last_changes(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        version = self._published()
        return self._read(version, version.folders[-1:])

    def upsert(self, rows: DataFrame, **notes: object) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        previous = self.version()
        rows = rows.withColumn("revision", lit(previous.number + 1))
        self._publish(
            previous, self._folded(previous), [self._write(rows)], rows.schema, notes
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [desc("revision")])

    def _resolved(self, version: Version) -> DataFrame:
        base_df = self._read(version, version.folders[:1])
        if len(version.folders) == 1:
            return base_df
        changes_df = self._read(version, version.folders[1:])
        unchanged_df = join_lookup(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._latest(changes_df))

    def _folded(self, version: Version) -> list[str]:
        if len(version.folders) <= self.max_change_sets:
            return version.folders
        base_folder, *change_folders = version.folders
        base_size, *change_sizes = (
            self._folder.size(f"data/{name}") for name in version.folders
        )
        if 4 * sum(change_sizes) >= base_size:
            return [self._write(self._resolved(version))]
        return [
            base_folder,
            self._write(self._latest(self._read(version, change_folders))),
        ]
