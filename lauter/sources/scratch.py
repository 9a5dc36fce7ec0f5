"""Checkpointing and caching for reused intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from lauter.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, where every task sees the same disk, may leave it unset.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lauter-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary_folder("lauter")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back.

    This truncates the lineage and lets Spark plan later joins from actual rather than estimated size.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession))


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and, in the same pass, count all of them or those matching `condition`."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


class IterationCheckpoint:
    """Materializes the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_checkpoint_dir(spark))

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may be derived from the previous one."""
        materialized_df = _write_and_read_back(
            rows, self._shared.create_temporary_folder("lauter")
        )
        self._shared.remove_temporary_folders(keep=1)
        return materialized_df


def _write_and_read_back(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(path := f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
