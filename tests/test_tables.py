"""Tests for table storage: atomic writes, partitions, upserts, the catalog and checkpoints."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lauter.operators import joins
from lauter.plans.warehouse import Warehouse
from lauter.sources import catalog, scratch
from lauter.sources.files import Folder
from lauter.sources.keyed_tables import KeyedTable
from lauter.sources.tables import NotPublishedError, Table
from tests.samples import create_df, create_raw_df, raw_row, collect_sorted

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(NotPublishedError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(create_df(spark, [("b", 2)], SCHEMA))
    assert collect_sorted(table.append(create_df(spark, [("c", 3)], SCHEMA))) == [
        ("c", 3)
    ]
    assert collect_sorted(snapshot_df) == [("a", 1)]
    assert collect_sorted(table.read()) == [("b", 2), ("c", 3)]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert collect_sorted(table.read(), "id") == [0, 1, 2]


def test_only_written_or_covered_partitions_are_replaced(spark, table):
    special_key = "2026-05-08T06:00:00+00:00 /=%"
    table.replace_partitions(
        create_df(spark, [("a", 1), ("b", 2), (special_key, 3)], SCHEMA), "key"
    )
    table.replace_partitions(
        create_df(spark, [(special_key, 4)], SCHEMA), "key", covered=["b"]
    )
    assert collect_sorted(table.read()) == [(special_key, 4), ("a", 1)]
    assert collect_sorted(table.read_partition(special_key)) == [(special_key, 4)]
    with pytest.raises(NotPublishedError):
        table.read_partition("b")


def test_finds_latest_table_version(table):
    versions_dir = Path(table.path, "versions")
    versions_dir.mkdir(parents=True)
    for version in range(1, 20):
        (versions_dir / f"{version:010}.json").write_text(f'{{"number": {version}}}')
        assert table.version().number == version


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note.txt", "Bräu")
    with pytest.raises(FileExistsError):
        folder.create_text("note.txt", "other")
    assert (folder.names(), folder.read_text("note.txt")) == (["note.txt"], "Bräu")


@pytest.mark.parametrize("base_rows", [5, 5000])
def test_upserts_match_dict_updates_across_compactions(spark, tmp_path, base_rows):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    rng = Random(3)
    expected = {f"k{rng.random()}": 0 for _ in range(base_rows)}
    table.upsert(create_df(spark, expected.items(), SCHEMA).coalesce(1))
    for step in range(1, 6):
        changes = dict.fromkeys(
            rng.sample([None, "", "a", "b", *list(expected)[:2]], 3), step
        )
        table.upsert(create_df(spark, changes.items(), SCHEMA).coalesce(1))
        expected |= changes
    assert dict(collect_sorted(table.read(), "key", "value")) == expected
    assert dict(collect_sorted(table.last_changes(), "key", "value")) == changes
    assert len(table.version().folders) <= 3

    keys_df = create_df(spark, [(None,), ("a",), ("absent",)], "key string")
    for estimated_rows in (3, joins.BROADCAST_BYTES):
        actual = dict(
            collect_sorted(table.lookup(keys_df, estimated_rows), "key", "value")
        )
        assert actual == {key: expected[key] for key in (None, "a") if key in expected}


def test_catalog_table_reflects_schema_change(spark, warehouse):
    warehouse.publish_table("summary", spark.range(1))
    warehouse.publish_table("summary", create_df(spark, [("a", 1)], SCHEMA))
    assert collect_sorted(spark.table(warehouse.name("summary"))) == [("a", 1)]


def test_warehouse_accepts_relative_path(spark, warehouse):
    relative_warehouse = Warehouse(
        spark, os.path.relpath(f"{warehouse.root} 50% full"), warehouse.prefix
    )
    for brewery_id in ("first", "second"):
        relative_warehouse.replace_raw(create_raw_df(spark, [raw_row(brewery_id)]))
        assert collect_sorted(relative_warehouse.layer("cleaned"), "brewery_id") == [
            brewery_id
        ]


def test_publish_does_not_overwrite_managed_table(spark, warehouse, tmp_path):
    catalog.create_namespace(
        spark, f"{warehouse.prefix}_summary", str(tmp_path / "it's theirs")
    )
    spark.range(2).write.saveAsTable(warehouse.name("summary"))
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish_table("summary", create_df(spark, [("a", 1)], SCHEMA))
    assert spark.table(warehouse.name("summary")).count() == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, match_count = scratch.materialize_counting(
        spark.range(10), col("id") > 6
    )
    assert (materialized_df.count(), match_count) == (10, 3)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint(spark)
    first_df = checkpoint.store(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert all(map(Path.exists, files))
    assert collect_sorted(
        checkpoint.store(first_df.selectExpr("id + 1 AS id")), "id"
    ) == [1, 2, 3]
    assert not any(map(Path.exists, files))


def test_append_raw_commits_new_version_atomically(spark, warehouse):
    initial_df = warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    with pytest.raises(PySparkException):
        warehouse.append_raw(
            create_raw_df(spark, [raw_row("lost"), raw_row("timeless", at=None)])
        )
    warehouse.append_raw(create_raw_df(spark, [raw_row("b")]))
    assert warehouse.table("raw").version().number == 2
    assert collect_sorted(
        spark.read.parquet(initial_df.inputFiles()[0].rpartition("/")[0]), "id"
    ) == ["a"]
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}_other")
    for reader in (warehouse, other_warehouse):
        assert collect_sorted(reader.layer("raw"), "id") == ["a", "b"]


def test_append_raw_does_not_modify_external_data(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "theirs")
    raw_df = create_raw_df(spark, [raw_row("a")])
    raw_df.write.parquet(external_path)
    warehouse.adopt_raw(external_path)
    with pytest.raises(NotPublishedError):
        warehouse.append_raw(raw_df)
    assert spark.read.parquet(external_path).count() == 1
