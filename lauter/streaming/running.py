"""Helpers for reading and writing Parquet streams and starting streaming queries."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lauter.plans.warehouse import Warehouse
from lauter.sources.files import Folder

# State grows with the data, so use RocksDB to keep it on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream a Parquet file or directory, reading about `batch_bytes` per micro-batch."""
    # The file source requires a directory or a glob, so convert the path to a glob.
    parent, _, name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path.rstrip("/")).rpartition(
        "/"
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The default `maxFileAge` would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent or '.'}/{{{name}}}")


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Start the named query, or resume it from its checkpoint.

    `every` is the trigger interval, e.g. "1 minute". Without it, the query processes all available
    input and stops. `STATE_SETTINGS` apply only to this query and never override session settings.
    """
    conf = warehouse.spark.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.option(
            "checkpointLocation", warehouse.path(f"checkpoints/{name}")
        ).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def build_parquet_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a Parquet append writer. The file sink's metadata log makes writes exactly-once."""
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame before its first batch."""
    existing_paths = [path] if Folder(spark, path).has("") else []
    return spark.read.schema(schema).parquet(*existing_paths)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Iterable[object],
) -> DataFrame:
    """Like `read_appended`, but read only the given partitions, without listing the others."""
    table_dir = Folder(spark, path)
    existing_paths = [
        f"{path}/{column}={value}"
        for value in values
        if table_dir.has(f"{column}={value}")
    ]
    reader = spark.read.schema(schema)
    return (reader.option("basePath", path) if existing_paths else reader).parquet(
        *existing_paths
    )


def build_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], object], mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `process_batch`, which must be idempotent."""
    return df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
