"""Shared fixtures for the Spark session, warehouse and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from lauter.plans.warehouse import Warehouse
from lauter.session import build_session
from lauter.sources.inputs import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.samples import write_table

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:12]}")


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in generate_edge_case_tables().items():
        write_table(data_dir / f"{table_name}.parquet", rows, SCHEMAS[table_name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name, schema in SCHEMAS.items():
        write_table(data_dir / f"{table_name}.parquet", [], schema)
    return str(data_dir)
