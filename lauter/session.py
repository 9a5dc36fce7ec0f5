"""SparkSession configuration for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One value can hold a whole snapshot file, so the default of 4,096 would exceed task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Sketches per state and day form hundreds of groups; by default Spark starts sorting at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A job or micro-batch generates more than the default 100 classes, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to `spark-submit` and `settings`.

    Results do not depend on `SETTINGS`, so every job also runs in an externally created session.
    """
    builder = SparkSession.builder.appName("lauter").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
