"""Tests for the CLI, invoked as a scheduler would call it."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from lauter.cli import main
from lauter.functions.times import to_utc
from lauter.plans import checks
from lauter.sources.inputs import SCHEMAS, input_path
from tests.samples import (
    make_listings,
    create_raw_df,
    raw_row,
    collect_sorted,
    write_table,
)


@pytest.fixture
def run(spark, warehouse):
    def run_command(*args: object) -> int:
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        return main([*map(str, args), *warehouse_args], spark)

    return run_command


@pytest.fixture
def api(tmp_path) -> str:
    """Return the URL template of a fake, file-backed API serving three listings."""
    for page, records in enumerate([make_listings(2), make_listings(1, "c"), []], 1):
        (tmp_path / f"page-{page}-of-200").write_text(json.dumps(records))
    return tmp_path.as_uri() + "/page-{page}-of-{page_size}"


@pytest.fixture
def suite(tmp_path) -> Path:
    path = tmp_path / "suite.json"
    path.write_text(checks.with_row_count_bounds(checks.raw_suite(), 1, 10).to_json())
    return path


def test_daily_job_defaults_to_current_date(run, warehouse, api, suite):
    assert run("daily", "--api", api, "--suite", suite) == 0
    assert collect_sorted(warehouse.layer("summary"), "state", "total_breweries") == [
        ("Oregon", 3)
    ]
    assert warehouse.snapshots().read(to_utc().date()).count() == 3


def test_stages_run_individually_and_return_expected_exit_codes(
    run, warehouse, api, suite, capsys
):
    date_args = ["--run-date", "2026-05-08"]
    assert [run("load", *date_args), run("build")] == [2, 2]
    assert run("extract", "--api", api, *date_args) == 0
    assert [
        run("load", *date_args),
        run("load", *date_args),
        run("build"),
        run("assert"),
    ] == [0] * 4
    assert [run("validate", "--suite", suite), run("validate")] == [0, 1]
    suite.write_text('{"expectations": []}')
    assert run("validate", "--suite", suite) == 2

    assert run("backfill", "--first", "2026-05-08") == 0
    assert collect_sorted(
        warehouse.table("summary_history").read(), "total_breweries"
    ) == [3]
    assert run("unused") == 0
    assert set(warehouse.table("raw").unused_folders()) < set(
        capsys.readouterr().out.split()
    )


def test_invalid_raw_path_fails_job_and_preserves_summary(
    run, warehouse, odd_dir, tmp_path
):
    assert run("build", "--raw", input_path(odd_dir, "raw_breweries")) == 0
    (tmp_path / "empty").mkdir()
    for invalid_path in (
        tmp_path / "mistyped",
        tmp_path / "empty",
        input_path(odd_dir, "api_pages"),
    ):
        assert [
            run(job, "--raw", invalid_path) for job in ("build", "assert", "validate")
        ] == [2, 2, 2]
    assert warehouse.table("summary").version().number == 1


def test_assert_includes_rules_from_directory(spark, run, warehouse, tmp_path):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a", latitude="45")]))
    assert [run("build"), run("assert", "--rules", tmp_path)] == [0, 2]
    (tmp_path / "paired.sql").write_text(
        checks.consistency_assertions()["coordinates_paired"]
    )
    assert run("assert", "--rules", tmp_path) == 1


def test_load_requires_run_date(run):
    with pytest.raises(SystemExit):
        run("load")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load --run-date 2026-05-05 --file-table {snapshot_files}", "raw"),
        (
            "load-history --run-date 2026-05-04 --file-table {snapshot_files}",
            "raw_history",
        ),
        ("load-audited --file-table {snapshot_files}", "load_audit"),
        ("load-last-good --file-table {snapshot_files}", "last_good_records"),
        ("load-gated --file-table {snapshot_files}", "gated_records"),
        (
            "extract-dates 2026-05-08 --recorded {api_pages} --retry-delay 0",
            "feed_tries",
        ),
        ("merge --rows {raw_arrivals}", "summary_current"),
        ("stream expectations --source {raw_arrivals}", "daily_verdicts"),
        ("validate-loads --raw {raw_breweries}", "validation_log"),
        ("quarantine --raw {raw_breweries}", "raw_screened"),
        ("sketch --raw {raw_breweries}", "daily_listing_sketches"),
        ("merge-listings --raw {raw_breweries}", "listing_clusters"),
        ("fill-gaps --raw {raw_breweries}", "recovered_states"),
        ("score-pairs --raw {raw_breweries} --pairs {match_labels}", "scored_pairs"),
    ],
)
def test_job_writes_output_table_to_warehouse(run, warehouse, odd_dir, command, table):
    args = [
        input_path(odd_dir, token.strip("{}")) if token.startswith("{") else token
        for token in command.split()
    ]
    assert run(*args) == 0
    assert warehouse.table(table).read().count() > 0


def test_report_prints_to_stdout_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    report_args = ["report", "column_profile", "--data", odd_dir]
    assert main(report_args, spark) == 0
    assert "state_province" in capsys.readouterr().out
    assert main([*report_args, "--output", str(tmp_path / "profile")], spark) == 0
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 16


def test_report_reads_warehouse_raw_table(spark, warehouse, capsys):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a", state_province="Maine")]))
    assert main(["report", "state_stats", "--data", warehouse.path("raw")], spark) == 0
    assert "Maine" in capsys.readouterr().out


def test_report_accepts_date_override(spark, odd_dir, tmp_path):
    report_args = [
        "report",
        "load_raw_table",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "rows"),
    ]
    assert main([*report_args, "--dates", "2020-01-01"], spark) == 0
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 0


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "cleaned_records\n    Each brewery's newest" in capsys.readouterr().out


def test_stale_summary_fails_check_until_rebuilt(run, spark, warehouse):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    assert run("build") == 0
    warehouse.append_raw(create_raw_df(spark, [raw_row("b")]))
    assert [run("stale"), run("build"), run("stale")] == [1, 0, 0]


def test_invalid_declared_assertion_fails_run(run, spark, warehouse, tmp_path):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    assertion_rows = [
        (1, "cleaned", "phone", "unique", None),
        (2, "archive", "id", "not_null", None),
    ]
    write_table(tmp_path / "declared", assertion_rows, SCHEMAS["declared_assertions"])
    assert run("assert", "--declared", tmp_path / "declared") == 1
    results_df = warehouse.table("assertion_results").read()
    assert collect_sorted(results_df, "layer", "passed") == [
        ("archive", False),
        ("cleaned", True),
    ]
