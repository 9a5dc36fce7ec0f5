"""Expectation suites: data quality checks defined in JSON and evaluated in a single table scan.

A suite document is `{"expectation_suite_name": ..., "expectations": [{"expectation_type": ...,
"kwargs": {...}}]}`. To add a type, subclass `Expectation` and register it in `EXPECTATION_TYPES`.
"""

from __future__ import annotations

import json
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, asdict, dataclass, field, fields
from typing import ClassVar

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    try_divide,
)

from lauter.functions import ColumnOrName
from lauter.functions.flags import is_not_in
from lauter.functions.numbers import percent, safe_double

RESULT_COLUMNS = (
    "entry_no",
    "expectation_type",
    "column_name",
    "success",
    "element_count",
    "unexpected_count",
    "unexpected_percent",
)
TOLERANCE_COLUMNS = ("checked_count", "mostly")
_RESULT_TYPE = (
    "struct<expectation_type: string, column_name: string, success: boolean, "
    "unexpected_count: bigint, checked_count: bigint, mostly: double>"
)

# JSON can encode unpaired surrogates such as "\ud83c", which never occur in stored strings.
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


class InvalidSuiteError(ValueError):
    """Raised when a suite document cannot be run against the table."""


class Expectation(ABC):
    """Base class for suite entries. Subclasses are dataclasses whose fields are the `kwargs`."""

    expectation_type: ClassVar[str]

    @abstractmethod
    def fits(self, column_types: Mapping[str, str]) -> bool:
        """Return whether the arguments are valid for the given table schema."""

    @abstractmethod
    def measure(self, counted: Column) -> tuple[Column, Column | None, Column | None]:
        """Return the success, unexpected count and checked count aggregates over `counted` rows."""

    def result(self, counted: Column) -> Column:
        """Return the expectation's type, column and metrics as a struct."""
        column = getattr(self, "column", None)
        mostly = getattr(self, "mostly", None)
        result_fields = (self.expectation_type, column, *self.measure(counted), mostly)
        return struct(*map(lit, result_fields)).cast(_RESULT_TYPE)


@dataclass(frozen=True)
class NotNull(Expectation):
    """Expect a column to contain no nulls. The percentage is relative to all rows."""

    expectation_type: ClassVar[str] = "expect_column_values_to_not_be_null"
    column: str

    def fits(self, column_types: Mapping[str, str]) -> bool:
        return isinstance(self.column, str) and self.column in column_types

    def measure(self, counted: Column) -> tuple[Column, Column, Column]:
        null_count = count_if(counted & isnull(self.column))
        return null_count == 0, null_count, count_if(counted)


@dataclass(frozen=True)
class InSet(Expectation):
    """Expect non-null strings to be in `value_set`. The percentage is relative to non-null rows."""

    expectation_type: ClassVar[str] = "expect_column_values_to_be_in_set"
    column: str
    value_set: Sequence[str]

    def fits(self, column_types: Mapping[str, str]) -> bool:
        return (
            isinstance(self.column, str)
            and column_types.get(self.column) == "string"
            and isinstance(self.value_set, list | tuple)
            and all(isinstance(value, str) for value in self.value_set)
        )

    def measure(self, counted: Column) -> tuple[Column, Column, Column]:
        allowed_values = [
            value for value in self.value_set if not _SURROGATE_PATTERN.search(value)
        ]
        invalid_count = count_if(counted & is_not_in(self.column, allowed_values))
        return (
            invalid_count == 0,
            invalid_count,
            count_if(counted & isnotnull(self.column)),
        )


@dataclass(frozen=True)
class RowCountBetween(Expectation):
    """Expect the row count to be within inclusive bounds. `None` means unbounded."""

    expectation_type: ClassVar[str] = "expect_table_row_count_to_be_between"
    min_value: float | None = None
    max_value: float | None = None

    def fits(self, column_types: Mapping[str, str]) -> bool:
        return all(
            bound is None or _is_number(bound)
            for bound in (self.min_value, self.max_value)
        )

    def holds(self, row_count: Column) -> Column:
        """Return whether `row_count` is within the bounds."""
        return _is_within_bounds(row_count, self.min_value, self.max_value)

    def measure(self, counted: Column) -> tuple[Column, None, None]:
        return self.holds(count_if(counted)), None, None


@dataclass(frozen=True)
class ColumnValueExpectation(Expectation):
    """Expect at least a fraction `mostly` of a string column's non-null values to pass a rule."""

    column: str
    mostly: float = field(default=1.0, kw_only=True)

    @abstractmethod
    def is_kept_by(self, value: Column) -> Column:
        """Return true if the value passes the rule, and false or null otherwise."""

    def fits(self, column_types: Mapping[str, str]) -> bool:
        is_string = (
            isinstance(self.column, str) and column_types.get(self.column) == "string"
        )
        return is_string and _is_number(self.mostly) and 0 <= self.mostly <= 1

    def measure(self, counted: Column) -> tuple[Column, Column, Column]:
        checked_count = count_if(counted & isnotnull(self.column))
        valid_count = count_if(counted & self.is_kept_by(col(self.column)))
        success = (checked_count == 0) | (
            try_divide(valid_count, checked_count) >= self.mostly
        )
        return success, checked_count - valid_count, checked_count


@dataclass(frozen=True)
class Between(ColumnValueExpectation):
    """Expect numeric strings within inclusive bounds. One bound may be omitted; NaN never passes."""

    expectation_type: ClassVar[str] = "expect_column_values_to_be_between"
    min_value: float | None = None
    max_value: float | None = None

    def fits(self, column_types: Mapping[str, str]) -> bool:
        bounds = [
            bound for bound in (self.min_value, self.max_value) if bound is not None
        ]
        is_valid_range = (
            bool(bounds) and all(map(_is_number, bounds)) and bounds[0] <= bounds[-1]
        )
        return is_valid_range and super().fits(column_types)

    def is_kept_by(self, value: Column) -> Column:
        return _is_within_bounds(safe_double(value), self.min_value, self.max_value)


@dataclass(frozen=True)
class LengthBetween(Between):
    """Expect the length in code points to be within inclusive bounds. One bound may be omitted."""

    expectation_type: ClassVar[str] = "expect_column_value_lengths_to_be_between"

    def is_kept_by(self, value: Column) -> Column:
        return _is_within_bounds(length(value), self.min_value, self.max_value)


@dataclass(frozen=True)
class MatchesRegex(ColumnValueExpectation):
    """Expect strings to contain a match for a Java regular expression."""

    expectation_type: ClassVar[str] = "expect_column_values_to_match_regex"
    regex: str

    def fits(self, column_types: Mapping[str, str]) -> bool:
        if not isinstance(self.regex, str) or _SURROGATE_PATTERN.search(self.regex):
            return False
        try:
            getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(
                self.regex
            )
        except IllegalArgumentException:
            return False
        return super().fits(column_types)

    def is_kept_by(self, value: Column) -> Column:
        return value.rlike(self.regex)


EXPECTATION_TYPES = {
    cls.expectation_type: cls
    for cls in (NotNull, InSet, RowCountBetween, Between, LengthBetween, MatchesRegex)
}


def _is_number(value: object) -> bool:
    return type(value) in (int, float)


def _is_within_bounds(
    number: Column, min_value: float | None, max_value: float | None
) -> Column:
    min_value = -math.inf if min_value is None else min_value
    return number.between(min_value, math.inf if max_value is None else max_value)


@dataclass(frozen=True)
class Suite:
    """A named, ordered list of expectations."""

    name: str
    expectations: Sequence[Expectation]

    def columns(self) -> set[str]:
        """Return the columns referenced by the expectations."""
        return {entry.column for entry in self.expectations if hasattr(entry, "column")}

    def to_json(self) -> str:
        """Serialize the suite to the JSON format read by `parse_suite`."""
        entries = [
            {"expectation_type": entry.expectation_type, "kwargs": asdict(entry)}
            for entry in self.expectations
        ]
        return json.dumps(
            {"expectation_suite_name": self.name, "expectations": entries}, indent=2
        )


def parse_suite(text: str, column_types: Mapping[str, str], default_name: str) -> Suite:
    """Parse a suite and validate it against a table schema. Any invalid entry rejects the suite."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not a JSON value")

    try:
        document = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError) as error:
        raise InvalidSuiteError(
            f"the document is not well-formed JSON: {error}"
        ) from error
    match document:
        case {"expectations": [_, *_] as entries}:
            name = document.get("expectation_suite_name")
            expectations = [_parse_entry(entry, column_types) for entry in entries]
            name = (
                _SURROGATE_PATTERN.sub("\ufffd", name)
                if isinstance(name, str)
                else default_name
            )
            return Suite(name, expectations)
    raise InvalidSuiteError("the document has no list of expectations, or an empty one")


def _parse_entry(entry: object, column_types: Mapping[str, str]) -> Expectation:
    match entry:
        case {"expectation_type": str(name)} if name in EXPECTATION_TYPES:
            expectation_cls = EXPECTATION_TYPES[name]
            arguments = entry.get("kwargs", {})
        case _:
            raise InvalidSuiteError(f"unknown type of expectation in {entry!r}")
    if isinstance(arguments, dict):
        init_kwargs = {
            field_def.name: arguments.get(field_def.name)
            for field_def in fields(expectation_cls)
            if field_def.default is MISSING or arguments.get(field_def.name) is not None
        }
        expectation = expectation_cls(**init_kwargs)
        if expectation.fits(column_types):
            return expectation
    raise InvalidSuiteError(
        f"{name} cannot run on the table with the arguments {arguments!r}"
    )


def evaluate_suites(
    df: DataFrame,
    suites: Mapping[str, Suite],
    by: Sequence[ColumnOrName] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Evaluate all expectations of one or more suites in a single aggregation.

    Returns one row per `by` group, `suite_key` and expectation, with `RESULT_COLUMNS`, the suite's
    name and overall result, and `TOLERANCE_COLUMNS`. Rows that do not match `counted` are excluded
    from the metrics, but their groups still appear in the output.
    """
    counted = lit(True) if counted is None else counted
    suite_structs = [
        struct(
            lit(key).alias("suite_key"),
            lit(suite.name).alias("expectation_suite_name"),
            array(*(entry.result(counted) for entry in suite.expectations)).alias(
                "results"
            ),
        )
        for key, suite in suites.items()
    ]
    aggregated = df.groupBy(*by).agg(
        count_if(counted).alias("element_count"), array(*suite_structs).alias("suites")
    )
    passed = expr("size(filter(results, result -> result.success))")
    total = size("results")
    suite_metrics = {
        "suite_success": passed == total,
        "success_percent": percent(passed, total),
    }
    key_cols = [*aggregated.columns[:-2], "suite_key", "expectation_suite_name"]
    return (
        aggregated.select("*", inline("suites"))
        .withColumns(suite_metrics)
        .selectExpr("*", "posexplode(results) AS (index, result)")
        .selectExpr("*", "index + 1 AS entry_no", "result.*")
        .withColumn("unexpected_percent", percent("unexpected_count", "checked_count"))
        .select(*key_cols, *RESULT_COLUMNS, *suite_metrics, *TOLERANCE_COLUMNS)
    )


def evaluate_suite(
    df: DataFrame,
    suite: Suite,
    by: Sequence[ColumnOrName] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Evaluate a single suite. See `evaluate_suites`."""
    return evaluate_suites(df, {suite.name: suite}, by, counted).drop("suite_key")


def suite_statistics(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return overall `success` and the evaluated, successful and unsuccessful expectation counts."""
    evaluated = count("*")
    successful = count_if("success")
    return results.groupBy(*by).agg(
        (successful == evaluated).alias("success"),
        evaluated.alias("evaluated_expectations"),
        successful.alias("successful_expectations"),
        (evaluated - successful).alias("unsuccessful_expectations"),
        percent(successful, evaluated).alias("success_percent"),
    )
