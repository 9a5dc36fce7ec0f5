"""Test the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, md5, when

from lauter.operators.joins import join_lookup
from lauter.operators.summaries import group_count
from lauter.plans import checks
from lauter.plans.build import build_layers
from lauter.plans.incremental import CleanedTable
from lauter.plans.layers import SUMMARY_INPUTS
from lauter.reports import discover_queries
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_raw_df,
    raw_row,
    collect_sorted,
)

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def written(spark, monkeypatch, capsys):
    """Yield a context manager that captures each write's plan, with auto-broadcast disabled."""

    @contextmanager
    def capture_plans():
        plans = []

        def wrap_write(write):
            def explain_and_write(writer, *args, **kwargs):
                writer._df.explain("formatted")
                plans.append(capsys.readouterr().out)
                return write(writer, *args, **kwargs)

            return explain_and_write

        with monkeypatch.context() as patch:
            for method in ("save", "parquet"):
                patch.setattr(
                    DataFrameWriter,
                    method,
                    wrap_write(getattr(DataFrameWriter, method)),
                )
            yield plans

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield capture_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_plan_nodes(plans: list[str], name: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {name}\b.*?\n\n", "".join(plans), re.MULTILINE | re.DOTALL
    )


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(.*)", plan)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("staged_records", 0),
        ("conform_string_schema", 0),
        ("snapshot_file_check", 0),
        ("cleaned_records", 1),
        ("suite_results", 1),
        ("approx_frequent_values", 1),
        ("state_stats", 2),
        ("column_profile", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(plan, name, shuffles):
    operators = get_plan_operators(plan(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


def test_deduplicates_within_partitions_before_shuffle(plan):
    plan_text = plan("cleaned_records")
    operators = get_plan_operators(plan_text)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert re.search(r"PushedFilters: .*IsNotNull\(name\)", plan_text)


def test_scans_prune_unused_columns(plan):
    assert get_scanned_columns(plan("expect_in_set")) == {"brewery_type"}
    assert not get_scanned_columns(plan("top_cities_by_state")) & {
        "latitude",
        "phone",
        "website_url",
    }


def test_json_is_parsed_once(plan):
    assert plan("conform_string_schema").count("from_json(") == 1


def test_joining_group_counts_uses_skew_join(spark, capsys):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), md5(col("id").cast("string"))
    )
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        joined_df = join_lookup(skewed_df, group_count(skewed_df, ["key"]), ["key"])
        assert len(joined_df.collect()) == 90_000
        joined_df.explain()
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["load_raw_table", "last_good_snapshot_load", "gated_publish", "snapshot_diff"],
)
def test_file_content_is_scanned_once_and_never_shuffled(spark, odd_dir, written, name):
    with written() as plans:
        QUERIES[name](spark, odd_dir).write.format("noop").mode("append").save()
    assert sum("content#" in scan for scan in find_plan_nodes(plans, "Scan")) == 1
    assert "content#" not in "".join(find_plan_nodes(plans, "Exchange"))


def test_assertions_scan_only_columns_needed_for_checks_and_cleaning(
    spark, odd_dir, written
):
    with written() as plans:
        QUERIES["run_assertions"](spark, odd_dir)
    raw_columns = {"id", "name", "brewery_type", "country", "ingestion_timestamp"}
    assert get_scanned_columns(plans[-1]) == raw_columns | {"state", "total_breweries"}


def test_assertions_share_one_deduplication_window(spark, warehouse, written):
    warehouse.replace_raw(
        create_raw_df(spark, [raw_row("a", at=OLD_TIMESTAMP), raw_row("a")])
    )
    build_layers(warehouse)

    def find_and_write_null_names(layers):
        null_names_df = layers["cleaned"].where("brewery_name IS NULL")
        null_names_df.write.format("noop").mode("append").save()
        return null_names_df

    rules = checks.consistency_assertions() | {"recorded": find_and_write_null_names}
    with written() as plans:
        checks.assert_layers(warehouse, handwritten=rules)
    assert [get_plan_operators(plan).count("Window") for plan in plans] == [1, 0, 0]


def test_cleaned_layer_is_not_materialized_for_single_rule(spark, warehouse, written):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    build_layers(warehouse)
    rules = {
        "named": "SELECT * FROM cleaned WHERE brewery_name IS NULL",
        "no_id": "-- Never cleaned.\nSELECT id AS not_cleaned FROM raw WHERE id IS NULL",
    }
    with written() as plans:
        checks.assert_layers(warehouse, handwritten=rules)
    assert len(plans) == 1


def test_merge_without_ties_prunes_target_columns(spark, warehouse, written):
    cleaned_table = CleanedTable(warehouse)
    cleaned_table.merge(
        create_raw_df(spark, [raw_row("a", at=OLD_TIMESTAMP), raw_row("b")])
    )
    with written() as plans:
        cleaned_table.merge(
            create_raw_df(
                spark, [raw_row("a"), raw_row("b", at=OLD_TIMESTAMP), raw_row("c")]
            )
        )
    (scan,) = (
        scan for scan in find_plan_nodes(plans, "Scan") if "cleaned_current" in scan
    )
    assert get_scanned_columns(scan) == {
        "brewery_id",
        "ingestion_timestamp",
        "revision",
        *SUMMARY_INPUTS,
    }


def test_predicate_pushdown_skips_already_logged_loads(spark, warehouse, written):
    checks.log_load_validations(
        warehouse.replace_raw(create_raw_df(spark, [raw_row("a", at=OLD_TIMESTAMP)])),
        warehouse,
    )
    warehouse.append_raw(
        create_raw_df(
            spark, [raw_row("a", at=NEW_TIMESTAMP), raw_row("late", at=OLD_TIMESTAMP)]
        )
    )
    with written() as plans:
        log_df = checks.log_load_validations(warehouse.layer("raw"), warehouse)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingestion_timestamp,2026-05-08",
        plans[-1],
    )
    assert collect_sorted(log_df, "element_count") == [1] * 8


def test_full_rows_are_shuffled_only_for_ties(spark, odd_dir, written):
    with written() as plans:
        QUERIES["dedup_tie_conflicts"](spark, odd_dir).write.format("noop").mode(
            "append"
        ).save()
    assert get_scanned_columns(plans[0]) == {
        "id",
        "name",
        "country",
        "ingestion_timestamp",
    }
    operators = get_plan_operators(plans[1])
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_arrival_triage_prefilters_existing_rows_with_broadcast_semi_joins(
    spark, odd_dir, written
):
    with written() as plans:
        QUERIES["arrival_triage"](spark, odd_dir).write.format("noop").mode(
            "append"
        ).save()
    assert [
        "LeftSemi" in join for join in find_plan_nodes(plans, "BroadcastHashJoin")
    ] == [True, True]
