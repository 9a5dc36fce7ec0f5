"""Tests for assertions, expectation suites and the stages that save their results and fail the run."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, raise_error

from lauter.directory import RAW_SCHEMA
from lauter.errors import JobFailed
from lauter.operators import assertions
from lauter.operators.assertions import Assertion
from lauter.operators.expectations import (
    Between,
    InSet,
    InvalidSuiteError,
    LengthBetween,
    MatchesRegex,
    NotNull,
    RowCountBetween,
    Suite,
    evaluate_suite,
    suite_statistics,
)
from lauter.plans import checks
from lauter.plans.build import build_layers
from lauter.plans.layers import summarize
from lauter.quality.declared import summarize_stored_suites
from lauter.quality.violations import quarantine
from lauter.sources.inputs import SCHEMAS, read_raw
from lauter.sources.tables import NotPublishedError
from tests.comparing import assert_same_rows
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted,
    write_table,
)

SMALL_SUITE = checks.with_row_count_bounds(checks.raw_suite(), 1, 10)


def test_null_handling_differs_by_check_type(spark):
    df = create_df(
        spark, [(None,), (None,), ("",), ("",), ("a",), ("A",)], "key string"
    )
    assert collect_sorted(assertions.find_null_rows(df, ["key"])) == [("key", None)] * 2
    assert collect_sorted(assertions.find_duplicate_values(df, ["key"])) == [
        ("key", "", 2)
    ]
    assert collect_sorted(assertions.find_duplicate_keys(df, ["key"])) == [
        (None, 2),
        ("", 2),
    ]
    assert collect_sorted(assertions.find_unaccepted_values(df, "key", ["a"])) == [
        ("", 2),
        ("A", 1),
    ]


def test_unique_check_distinguishes_ambiguous_dst_timestamps(spark):
    timestamps = [(datetime(2026, 10, 25, hour, 30, tzinfo=UTC),) for hour in (0, 1)]
    layers = {"raw": create_df(spark, timestamps, "at timestamp")}
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        results_df = assertions.evaluate_assertions(
            layers, {1: Assertion("raw", "unique", "at")}
        )
        assert collect_sorted(results_df, "status") == ["passed"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_invalid_or_failed_assertion_does_not_block_others(spark):
    values = [0.0, -0.0, float("nan"), float("nan"), None, None]
    layers = {"points": create_df(spark, zip(values), "x double")}
    declared_assertions = [
        Assertion("points", "unique", "x"),
        Assertion("points", "no_duplicate_keys", "x"),
        Assertion("points", "accepted_values", "x", ["0.0"]),
        Assertion("points", "not_null", "X"),
        Assertion("lines", "not_null", "x"),
    ]
    results_df = assertions.evaluate_assertions(
        layers, dict(enumerate(declared_assertions))
    )
    assert collect_sorted(results_df, "assertion_id", "failures", "status") == [
        (0, 2, "failed"),
        (1, 3, "failed"),
        *((index, None, "invalid") for index in (2, 3, 4)),
    ]


@pytest.mark.parametrize(
    ("count", "success"),
    [(6_999, False), (7_000, True), (15_000, True), (15_001, False)],
)
def test_raw_suite_row_count_bounds_are_inclusive(spark, count, success):
    suite = Suite("size", [checks.get_row_count_bounds(checks.raw_suite())])
    assert collect_sorted(evaluate_suite(spark.range(count), suite), "success") == [
        success
    ]


def test_empty_table_fails_only_row_count_expectation(spark):
    results_df = evaluate_suite(create_raw_df(spark, []), checks.raw_suite())
    assert collect_sorted(results_df, "entry_no", "success", "unexpected_percent") == [
        (1, True, None),
        (2, True, None),
        (3, False, None),
        (4, True, None),
    ]
    assert collect_sorted(suite_statistics(results_df)) == [(False, 4, 3, 1, 75.0)]


@pytest.mark.parametrize(
    "entries",
    [
        "[]",
        "{}",
        "[1]",
        '[{"expectation_type": "expect_miracles"}]',
        '[{"expectation_type": "expect_column_values_to_not_be_null"}]',
        '[{"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": []}}]',
        *(
            f'[{{"expectation_type": "expect_table_row_count_to_be_between", "kwargs": {kwargs}}}]'
            for kwargs in ("[]", '{"min_value": NaN}', '{"min_value": true}')
        ),
    ],
)
def test_rejects_invalid_suite(entries):
    with pytest.raises(InvalidSuiteError):
        checks.raw_suite(f'{{"expectations": {entries}}}')


def test_suite_round_trips_through_json():
    suite = Suite(
        "mine", [NotNull("id"), InSet("city", ["Bend", ""]), RowCountBetween(1, None)]
    )
    assert checks.raw_suite(suite.to_json()) == suite


def test_failed_validation_is_saved_and_reported_before_raising(spark, warehouse):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    checks.validate_raw(warehouse, SMALL_SUITE, OLD_TIMESTAMP)
    warehouse.replace_raw(create_raw_df(spark, [raw_row(None, None)]))
    with pytest.raises(JobFailed, match="2 expectations failed"):
        checks.validate_raw(
            warehouse, Suite("<mine>", SMALL_SUITE.expectations), NEW_TIMESTAMP
        )

    results_df = warehouse.table("validation_results").read()
    assert results_df.count() == 8
    run_columns = [
        "run_id",
        "expectation_suite_name",
        "validation_target",
        "success_percent",
    ]
    assert collect_sorted(results_df.select(*run_columns).distinct()) == [
        ("2026-05-07T00:00:00.000000+00:00", "breweries_suite", "raw.breweries", 100.0),
        ("2026-05-08T00:00:00.000000+00:00", "<mine>", "raw.breweries", 50.0),
    ]
    passed_html, failed_html = (
        path.read_text() for path in sorted(Path(warehouse.root).glob("reports/v*"))
    )
    assert (
        "4 of 4" in passed_html
        and "2 of 4" in failed_html
        and "&lt;mine&gt;" in failed_html
    )


def test_all_assertion_results_are_saved_before_raising(spark, warehouse):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a"), raw_row("b", None)]))
    build_layers(warehouse)
    with pytest.raises(JobFailed, match=r"not_null\(raw.name\)"):
        checks.assert_layers(warehouse)
    assert (
        collect_sorted(warehouse.table("assertion_results").read(), "passed")
        == [False] + [True] * 11
    )


def test_validation_log_does_not_modify_existing_runs(spark, warehouse):
    checks.log_load_validations(
        create_raw_df(spark, [raw_row(None, at=OLD_TIMESTAMP)]), warehouse, SMALL_SUITE
    )
    corrected_df = create_raw_df(
        spark, [raw_row("a", at=OLD_TIMESTAMP), raw_row("a", at=NEW_TIMESTAMP)]
    )
    for _ in range(2):
        log_df = checks.log_load_validations(corrected_df, warehouse, SMALL_SUITE)
    assert collect_sorted(log_df.groupBy("run_id", "suite_success").count()) == [
        ("2026-05-07T00:00:00.000000+00:00", False, 4),
        ("2026-05-08T00:00:00.000000+00:00", True, 4),
    ]


def test_union_of_quarantined_and_passing_rows_equals_input(spark, warehouse, odd_dir):
    raw_df = read_raw(spark, odd_dir)
    quarantine(create_raw_df(spark, [raw_row("earlier"), raw_row(None)]), warehouse)
    quarantined_df = quarantine(raw_df, warehouse)
    screened_table = warehouse.table("raw_screened")
    passing_df = screened_table.read_partition("passing").drop("outcome")
    assert_same_rows(quarantined_df.union(passing_df).drop("reasons"), raw_df)

    raise_on_null_name = coalesce("name", raise_error("id"))
    with pytest.raises(PySparkException):
        quarantine(raw_df.withColumn("city", raise_on_null_name), warehouse)
    assert screened_table.version().number == 2


def test_custom_rules_save_results_and_fail_run_even_if_some_raise(spark, warehouse):
    warehouse.replace_raw(
        create_raw_df(spark, [raw_row("a", latitude="45", phone="555")] * 2)
    )
    rules = {
        "paired": "SELECT * FROM staged WHERE isnull(latitude) != isnull(longitude);",
        "no_phone": "WITH own AS (TABLE cleaned) SELECT * FROM own WHERE phone NOT RLIKE '5{3}'",
        "lost": lambda layers: layers["raw"][["id"]].exceptAll(
            layers["cleaned"][["brewery_id"]]
        ),
        "breaks_midway": "SELECT * FROM raw WHERE assert_true(id = 'b') IS NOT NULL",
        "no_query": f"DROP TABLE {warehouse.name('summary')}",
    }
    with pytest.raises(NotPublishedError):
        checks.assert_layers(warehouse, handwritten=rules)
    build_layers(warehouse)
    with pytest.raises(
        JobFailed, match="4 assertions failed: breaks_midway, lost, no_query, paired"
    ):
        checks.assert_layers(warehouse, handwritten=rules)
    results_df = warehouse.table("assertion_results").read()
    assert dict(
        collect_sorted(results_df.filter("layer IS NULL"), "check_name", "failures")
    ) == {
        "paired": 2,
        "no_phone": 0,
        "lost": 1,
        "breaks_midway": None,
        "no_query": None,
    }
    assert results_df.count() == 12 + len(rules) and spark.catalog.tableExists(
        warehouse.name("summary")
    )


@pytest.mark.parametrize("loaded_at", [None, OLD_TIMESTAMP])
def test_rules_sharing_cleaned_layer_read_same_rows_as_view(
    spark, warehouse, loaded_at
):
    rules = {
        "all": "TABLE cleaned",
        "no_id": "SELECT * FROM cleaned WHERE brewery_id IS NULL",
        "not_in_view": f"TABLE cleaned EXCEPT ALL TABLE {warehouse.name('cleaned')}",
        "other_time": "SELECT loaded_at FROM cleaned EXCEPT SELECT loaded_at FROM staged",
    }

    def run_and_count_failures() -> dict:
        with suppress(JobFailed):
            checks.assert_layers(warehouse, run_at=NEW_TIMESTAMP, handwritten=rules)
        failed_df = warehouse.table("assertion_results").read().filter("NOT passed")
        name_expr = "coalesce(layer || '.' || column_name, check_name) AS name"
        return dict(collect_sorted(failed_df.selectExpr(name_expr, "failures")))

    warehouse.replace_raw(create_raw_df(spark, []))
    build_layers(warehouse, loaded_at)
    assert run_and_count_failures() == {}
    edge_case_rows = [
        raw_row(None),
        raw_row("", "", latitude="NaN"),
        raw_row("a"),
        raw_row("a", at=OLD_TIMESTAMP),
    ]
    warehouse.append_raw(
        create_raw_df(
            spark, [*edge_case_rows, *edge_case_rows, raw_row("nameless", None)]
        )
    )
    assert run_and_count_failures() == {
        "all": 3,
        "no_id": 1,
        "raw.id": 2,
        "raw.name": 1,
        "staged.brewery_id": 2,
        "cleaned.brewery_id": 1,
    }


def test_rules_sharing_cleaned_layer_match_negative_zero_and_nan(spark, warehouse):
    latitudes = ["-0.0", "NaN", "-1"] * 100
    rows = [
        raw_row(f"b{index}", latitude=latitude)
        for index, latitude in enumerate(latitudes)
    ]
    warehouse.replace_raw(create_raw_df(spark, rows))
    build_layers(warehouse)
    rules = {
        "on_equator": "SELECT * FROM cleaned WHERE latitude = 0",
        "beyond_pole": "SELECT * FROM cleaned WHERE latitude > 90",
    }
    with pytest.raises(JobFailed):
        checks.assert_layers(warehouse, handwritten=rules)
    results_df = warehouse.table("assertion_results").read().filter("layer IS NULL")
    assert dict(collect_sorted(results_df, "check_name", "failures")) == dict.fromkeys(
        rules, 100
    )


def test_unreadable_cleaned_view_fails_only_dependent_rules(warehouse, tmp_path):
    # Simulate a schema mismatch by writing the phone column as double instead of string.
    schema = RAW_SCHEMA.replace("phone string", "phone double")
    write_table(tmp_path / "raw" / "rows.parquet", [raw_row("a", phone=555.0)], schema)
    warehouse.adopt_raw(str(tmp_path / "raw"))
    warehouse.publish_table("summary", summarize(warehouse.layer("cleaned").limit(0)))
    rules = dict.fromkeys(["one", "two"], "TABLE cleaned")
    rules["no_id"] = "SELECT * FROM raw WHERE id IS NULL"
    with pytest.raises(JobFailed, match="2 assertions failed: one, two"):
        checks.assert_layers(warehouse, handwritten=rules)
    results_df = warehouse.table("assertion_results").read()
    assert collect_sorted(results_df, "failures") == [None] * 2 + [0] * 13


def test_unpaired_surrogate_does_not_block_suite_evaluation(spark):
    surrogate_suite = Suite("\ud83c", [InSet("name", ["\ud83c", "🍺"])])
    suites = [
        ("odd", surrogate_suite.to_json()),
        ("plain", SMALL_SUITE.to_json()),
        ("rules", checks.value_suite().to_json()),
    ]
    summary_df = summarize_stored_suites(
        create_df(spark, suites, SCHEMAS["expectation_suites"]),
        create_raw_df(spark, [raw_row("a", "🍺")]),
    )
    assert collect_sorted(summary_df, "suite_file", "status") == [
        ("odd", "passed"),
        ("plain", "passed"),
        ("rules", "invalid"),
    ]


def test_value_expectations_respect_mostly_threshold(spark):
    raw_df = create_raw_df(
        spark,
        [
            raw_row("a", latitude=latitude)
            for latitude in ("90", "-1e1", "NaN", "🍺🍺", None)
        ],
    )
    expectations = [
        Between("latitude", -90, 90, mostly=0.5),
        Between("latitude", 0, mostly=0.3),
        LengthBetween("latitude", max_value=2),
        MatchesRegex("latitude", "[0-9]", mostly=0.51),
        MatchesRegex("phone", "x"),
        NotNull("latitude"),
    ]
    results_df = evaluate_suite(
        raw_df, checks.raw_suite(Suite("mixed", expectations).to_json())
    )
    assert collect_sorted(
        results_df, "entry_no", "checked_count", "unexpected_count", "success"
    ) == [
        (1, 4, 2, True),
        (2, 4, 3, False),
        (3, 4, 2, False),
        (4, 4, 2, False),
        (5, 0, 0, True),
        (6, 5, 1, False),
    ]


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (Between, {}),
        (Between, {"min_value": 2, "max_value": 1}),
        (LengthBetween, {"min_value": "1"}),
        (Between, {"min_value": 1, "mostly": 1.5}),
        (MatchesRegex, {"regex": "("}),
        (MatchesRegex, {}),
    ],
)
def test_rejects_value_expectation_with_invalid_arguments(spark, kind, arguments):
    entry = {
        "expectation_type": kind.expectation_type,
        "kwargs": {"column": "id", **arguments},
    }
    with pytest.raises(InvalidSuiteError):
        checks.raw_suite(json.dumps({"expectations": [entry]}))
