"""Data quality stages: assert and validate. Both persist their results before failing a run."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from lauter.directory import ACCEPTED_TYPES, TEXT_COLUMNS
from lauter.errors import JobFailed
from lauter.functions.times import to_utc, utc_text
from lauter.operators.assertions import (
    Assertion,
    Violations,
    count_violations,
    evaluate_assertions,
    references_layer,
)
from lauter.operators.columns import cast_rename, add_query_timestamp
from lauter.operators.expectations import (
    RowCountBetween,
    Suite,
    evaluate_suite,
    parse_suite,
)
from lauter.operators.joins import broadcast_if_small
from lauter.plans.layers import CLEANED_COLUMNS, clean
from lauter.plans.validation_report import render_report
from lauter.plans.warehouse import RELATIONS, Warehouse
from lauter.sources.scratch import materialize_counting
from lauter.sources.tables import Table

log = logging.getLogger(__name__)

ASSERTIONS = (
    Assertion("raw", "not_null", "id"),
    Assertion("raw", "not_null", "name"),
    Assertion("staged", "not_null", "brewery_id"),
    Assertion("staged", "not_null", "brewery_name"),
    Assertion("staged", "accepted_values", "brewery_type", ACCEPTED_TYPES),
    Assertion("cleaned", "not_null", "brewery_id"),
    Assertion("cleaned", "unique", "brewery_id"),
    Assertion("cleaned", "not_null", "brewery_name"),
    Assertion("cleaned", "accepted_values", "brewery_type", ACCEPTED_TYPES),
    Assertion("cleaned", "no_duplicate_keys", "brewery_id"),
    Assertion("summary", "not_null", "state"),
    Assertion("summary", "not_null", "total_breweries"),
)

DEFAULT_SUITE_NAME = "breweries_suite"
VALIDATION_TARGET = "raw.breweries"
RAW_TYPES = dict.fromkeys(TEXT_COLUMNS, "string") | {"ingestion_timestamp": "timestamp"}


def raw_suite(suite_json: str | None = None) -> Suite:
    """Parse a JSON suite (default: `raw_suite.json`). Raises `InvalidSuiteError` if invalid."""
    if suite_json is None:
        suite_json = (files(__package__) / "raw_suite.json").read_text(encoding="utf-8")
    return parse_suite(suite_json, RAW_TYPES, DEFAULT_SUITE_NAME)


def value_suite() -> Suite:
    """Load the range, pattern and length expectations for raw values from `value_suite.json`."""
    return raw_suite(
        (files(__package__) / "value_suite.json").read_text(encoding="utf-8")
    )


def consistency_assertions() -> dict[str, Violations]:
    """Load the custom cross-column and cross-layer SQL assertions from `assertions/`."""
    sql_files = sorted(
        (files(__package__) / "assertions").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def get_row_count_bounds(suite: Suite) -> RowCountBetween:
    """Return the suite's first row-count expectation, or an unbounded one if it has none."""
    row_count_checks = (
        check for check in suite.expectations if isinstance(check, RowCountBetween)
    )
    return next(row_count_checks, RowCountBetween())


def with_row_count_bounds(
    suite: Suite, min_rows: int | None, max_rows: int | None
) -> Suite:
    """Copy the suite with new row-count bounds, to validate a subset or a larger dataset."""
    bounds = RowCountBetween(min_rows, max_rows)
    expectations = [
        bounds if isinstance(check, RowCountBetween) else check
        for check in suite.expectations
    ]
    return replace(suite, expectations=expectations)


def build_file_suite() -> Suite:
    """Build the raw suite for a single feed file, with the minimum row count set to one."""
    suite = raw_suite()
    return with_row_count_bounds(suite, 1, get_row_count_bounds(suite).max_value)


def prune_to_asserted_columns(
    layers: Mapping[str, DataFrame],
    assertions: Iterable[Assertion],
    cleaned_is_stored: bool = False,
) -> dict[str, DataFrame]:
    """Return the layers, with the cleaned layer pruned to the columns the assertions need.

    Catalyst cannot prune that layer unless it is materialized, as every column is a tie-breaker.
    """
    required_cols = {
        "brewery_id",
        *(check.column_name for check in assertions if check.layer == "cleaned"),
    }
    columns = [name for name in CLEANED_COLUMNS if name in required_cols]
    if cleaned_is_stored:
        return {**layers, "cleaned": layers["cleaned"].select(*columns)}
    return {**layers, "cleaned": clean(layers["staged"], columns)}


def assertion_results(
    layers: Mapping[str, DataFrame],
    assertions: Sequence[Assertion] = ASSERTIONS,
    cleaned_is_stored: bool = False,
) -> DataFrame:
    """Return one row per assertion with its `failures`. `passed` is false if it could not run."""
    pruned_layers = prune_to_asserted_columns(layers, assertions, cleaned_is_stored)
    results = evaluate_assertions(pruned_layers, dict(enumerate(assertions)))
    return results.selectExpr(
        "layer", "check_name", "column_name", "failures", "status = 'passed' AS passed"
    )


def assert_layers(
    warehouse: Warehouse,
    assertions: Sequence[Assertion] = ASSERTIONS,
    run_at: datetime | None = None,
    handwritten: Mapping[str, Violations] | None = None,
) -> None:
    """Run assertions on the published layers, save to `assertion_results`, then raise on failure.

    Custom (`handwritten`) assertions are saved with their name as `check_name` and a null layer and
    column. Every read of the cleaned view ranks all raw rows, so the view is materialized once if
    multiple custom assertions reference it.
    """
    required_layers = (
        RELATIONS if handwritten else {"staged", *(check.layer for check in assertions)}
    )
    layers = {
        layer: warehouse.layer(layer) for layer in RELATIONS if layer in required_layers
    }
    reference_count = sum(
        references_layer(query, "cleaned") for query in (handwritten or {}).values()
    )
    materialized = _try_materialize(layers["cleaned"]) if reference_count > 1 else None
    if materialized is not None:
        layers["cleaned"] = materialized
    results = assertion_results(
        layers, assertions, cleaned_is_stored=materialized is not None
    )
    if handwritten:
        custom_results = count_violations(layers, handwritten).selectExpr(
            "assertion_name AS check_name", "failures", "failures <=> 0 AS passed"
        )
        results = results.unionByName(custom_results, allowMissingColumns=True)
    saved_rows = _save_run_results(
        warehouse.table("assertion_results"), results, to_utc(run_at)
    )
    _raise_on_failures(
        "assertions", [_assertion_name(row) for row in saved_rows if not row.passed]
    )


def _try_materialize(cleaned: DataFrame) -> DataFrame | None:
    """Materialize the cleaned view to scratch space. Return None on error so the run continues."""
    # Store doubles as strings, because Parquet predicate pushdown distinguishes -0.0 from 0.0.
    double_types = {name: dtype for name, dtype in cleaned.dtypes if dtype == "double"}
    stringified = cast_rename(cleaned, dict.fromkeys(double_types, "string"), {})
    is_query_time = col("loaded_at") == current_timestamp()
    try:
        materialized, query_time_count = materialize_counting(
            stringified, is_query_time
        )
    except Exception as error:
        log.warning(
            "The cleaned layer cannot be stored: %s",
            str(error).strip().partition("\n")[0],
        )
        return None
    materialized = cast_rename(materialized, double_types, {})
    # Views without a fixed `loaded_at` use the query timestamp; the copy must too, to match `staged`.
    return (
        add_query_timestamp(materialized, "loaded_at")
        if query_time_count
        else materialized
    )


def _assertion_name(row: Row) -> str:
    return (
        f"{row.check_name}({row.layer}.{row.column_name})"
        if row.layer
        else row.check_name
    )


def validate_raw(
    warehouse: Warehouse, suite: Suite | None = None, run_at: datetime | None = None
) -> None:
    """Run `validate` on the published raw table, using `raw_suite.json` by default."""
    validate(
        warehouse.layer("raw"),
        VALIDATION_TARGET,
        suite or raw_suite(),
        warehouse,
        run_at,
    )


def validate(
    df: DataFrame,
    target: str,
    suite: Suite,
    warehouse: Warehouse,
    run_at: datetime | None = None,
) -> None:
    """Evaluate a suite, save to `validation_results`, write an HTML report, then raise on failure.

    Call this before a write to prevent invalid rows from being published.
    """
    run_at = to_utc(run_at)
    results = evaluate_suite(df, suite).withColumn("validation_target", lit(target))
    saved_rows = _save_run_results(
        warehouse.table("validation_results"), results, run_at
    )
    filename = f"validation-{to_utc():%Y%m%dT%H%M%S.%fZ}.html"
    report_path = warehouse.folder("reports").create_text(
        filename, render_report(saved_rows)
    )
    log.info("Validation report: %s", report_path)
    failures = (row for row in saved_rows if not row.success)
    _raise_on_failures(
        "expectations",
        [f"{row.expectation_type}({row.column_name or target})" for row in failures],
    )


def _save_run_results(table: Table, results: DataFrame, run_at: datetime) -> list[Row]:
    """Overwrite the run's `run_id` partition and return its results, one row per check."""
    run_id = run_at.isoformat(timespec="microseconds")
    return table.replace_partitions(
        results.withColumn("run_id", lit(run_id)), "run_id"
    ).collect()


def _raise_on_failures(check_type: str, failures: Sequence[str]) -> None:
    if failures:
        raise JobFailed(
            f"{len(failures)} {check_type} failed: {', '.join(sorted(failures))}",
            len(failures),
        )


def log_load_validations(
    raw: DataFrame, warehouse: Warehouse, suite: Suite | None = None
) -> DataFrame:
    """Validate each load as a separate run, append to `validation_log`, and return the log.

    The run ID is the load's ingestion timestamp. Runs already in the log are not re-evaluated or
    modified.
    """
    table = warehouse.table("validation_log")
    if table.exists():
        raw = get_unlogged_rows(raw, table.read())
    table.append(
        evaluate_suite(raw, suite or raw_suite(), by=["ingestion_timestamp"])
        .withColumn("run_id", utc_text("ingestion_timestamp"))
        .withColumn("validation_target", lit(VALIDATION_TARGET))
        .drop("ingestion_timestamp")
    )
    return table.read()


def get_unlogged_rows(raw: DataFrame, validation_log: DataFrame) -> DataFrame:
    """Return the rows of loads whose `run_id` is not yet in the log.

    New loads are identified from the timestamp column alone. Their time range is then pushed down
    into the scan of the remaining columns, so it skips files from older loads.
    """
    time_col = "ingestion_timestamp"
    loads = raw.select(time_col).distinct().withColumn("run_id", utc_text(time_col))
    new_loads, load_count = materialize_counting(
        loads.join(validation_log, "run_id", "left_anti").select(time_col)
    )
    min_micros, max_micros = new_loads.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    in_range = col(time_col).between(
        *(timestamp_micros(lit(bound)) for bound in (min_micros, max_micros))
    )
    return raw.filter(in_range).join(
        broadcast_if_small(new_loads, 32 * load_count), time_col, "left_semi"
    )
