"""Run user-defined checks from a table of assertions or expectation suite documents.

These tables are hand-written and do not grow with the data, so they are compiled into the plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lauter.operators.assertions import Assertion, evaluate_assertions
from lauter.operators.expectations import (
    InvalidSuiteError,
    RowCountBetween,
    Suite,
    ColumnValueExpectation,
    evaluate_suites,
    parse_suite,
    suite_statistics,
)
from lauter.plans.checks import DEFAULT_SUITE_NAME, prune_to_asserted_columns
from lauter.plans.layers import build_layer_dataframes

log = logging.getLogger(__name__)


def declared_assertions(declarations: DataFrame) -> dict[int, Assertion]:
    """Collect all declared assertions, including invalid ones, keyed by `assertion_id`."""
    return {
        row.assertion_id: Assertion(
            row.layer, row.check_name, row.column_name, row.accepted
        )
        for row in declarations.collect()
    }


def run_declared_assertions(declarations: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one result per declared assertion. Invalid or failing ones do not stop the others."""
    assertions = declared_assertions(declarations)
    return evaluate_assertions(
        prune_to_asserted_columns(build_layer_dataframes(raw), assertions.values()),
        assertions,
    )


def run_stored_suites(documents: DataFrame, df: DataFrame) -> DataFrame:
    """Evaluate all valid suites in a single scan of `df`. Invalid suites are logged and skipped.

    Stored suites support only strict null, set membership and row count checks. Column value
    expectations, which tolerate some failing rows, are run by `validate`.
    """
    suites = {}
    for document in documents.collect():
        try:
            suite = parse_suite(document.content, dict(df.dtypes), DEFAULT_SUITE_NAME)
            if any(
                isinstance(entry, ColumnValueExpectation)
                for entry in suite.expectations
            ):
                raise InvalidSuiteError("a stored suite cannot hold value rules")
        except InvalidSuiteError as error:
            log.warning("Suite %s is invalid: %s", document.suite_file, error)
        else:
            suites[document.suite_file] = suite
    if suites:
        results = evaluate_suites(df, suites)
    else:
        # Build an empty DataFrame with the result schema.
        results = evaluate_suites(df, {"": Suite("", [RowCountBetween()])}).filter(
            "false"
        )
    return results.withColumnRenamed("suite_key", "suite_file")


def summarize_stored_suites(documents: DataFrame, df: DataFrame) -> DataFrame:
    """Return each document's status (passed, failed or invalid), with counts for valid suites."""
    results = run_stored_suites(documents, df)
    statistics = suite_statistics(results, by=["suite_file", "expectation_suite_name"])
    success = col("success")
    status = when(success, "passed").when(~success, "failed").otherwise("invalid")
    return documents.join(statistics, "suite_file", "left").select(
        "suite_file",
        status.alias("status"),
        *statistics.drop("suite_file", "success").columns,
    )
