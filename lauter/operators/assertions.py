"""Data quality assertions: checks that report violations and pass when there are none."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from lauter.functions.flags import all_not_null, is_not_in
from lauter.operators.joins import broadcast_if_small, union_all
from lauter.operators.summaries import unpivot_columns, group_count, value_counts
from lauter.sources.inputs import literal_frame

log = logging.getLogger(__name__)

# SQL expression per check type, giving the failure count for a `value` found in `row_count` rows.
CHECKS = {
    "not_null": "if(value IS NULL, row_count, 0)",
    "unique": "int(value IS NOT NULL AND row_count > 1)",
    "no_duplicate_keys": "int(row_count > 1)",
    "accepted_values": "int(value IS NOT NULL AND array_contains(accepted, value) IS NOT TRUE)",
}

# A custom assertion: a query that returns violating rows. Either SQL that references layers as
# tables, or a function that takes a mapping of layer names to DataFrames.
Violations = str | Callable[[Mapping[str, DataFrame]], DataFrame]

_DECLARED_ASSERTION_SCHEMA = (
    "assertion_id bigint, valid boolean, layer string, check_name string, column_name string, "
    "accepted array<string>"
)


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the null column's name in `column_name`."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    return df.filter(~all_not_null(*columns)).select(
        explode(null_columns).alias("column_name"), "*"
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated non-null `value` per `column_name`, with its `row_count`."""
    non_null_df = unpivot_columns(df, columns).filter("value IS NOT NULL")
    return find_duplicate_keys(non_null_df, ["column_name", "value"])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its `row_count`. Null is treated as a regular key value."""
    return group_count(df, keys).filter("row_count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Iterable[str]
) -> DataFrame:
    """Return each non-null value of `column` with no exact match in `accepted`, and its `row_count`."""
    return group_count(df.filter(is_not_in(column, accepted)), [column])


@dataclass(frozen=True)
class Assertion:
    """A check from `CHECKS`, declared on a column of a named layer."""

    layer: str
    check_name: str
    column_name: str
    accepted: Sequence[str | None] | None = None

    def fits(self, column_types: Mapping[str, str]) -> bool:
        """Return whether the assertion can run on a layer with this schema."""
        if self.check_name == "accepted_values":
            return (
                self.accepted is not None
                and column_types.get(self.column_name) == "string"
            )
        return self.check_name in CHECKS and self.column_name in column_types


def evaluate_assertions(
    layers: Mapping[str, DataFrame], assertions: Mapping[int, Assertion]
) -> DataFrame:
    """Count the `failures` of each assertion, using a single scan per layer.

    `status` is passed, failed, or invalid if the assertion cannot run on its layer. Failures are
    null rows for `not_null` and distinct offending values for the other checks.
    """
    spark = next(iter(layers.values())).sparkSession
    schemas = {layer: dict(df.dtypes) for layer, df in layers.items()}
    valid_assertions = {
        key: a for key, a in assertions.items() if a.fits(schemas.get(a.layer, {}))
    }
    assertions_df = literal_frame(
        spark,
        [(key, key in valid_assertions, *astuple(a)) for key, a in assertions.items()],
        _DECLARED_ASSERTION_SCHEMA,
    )
    key_columns = ["assertion_id", "layer", "column_name", "check_name"]
    # Seed one row per assertion so that each has a result even when its layer is empty.
    results_df = assertions_df.selectExpr(
        *key_columns, "if(valid, 0L, NULL) AS failures"
    )
    if valid_assertions:
        counts_df = union_all(
            _count_asserted_values(df, layer_assertions).withColumn("layer", lit(layer))
            for layer, df in layers.items()
            if (
                layer_assertions := [
                    a for a in valid_assertions.values() if a.layer == layer
                ]
            )
        )
        when_clauses = " ".join(
            f"WHEN '{check}' THEN {failures}" for check, failures in CHECKS.items()
        )
        valid_df = broadcast_if_small(
            assertions_df.filter("valid"), len(repr(valid_assertions).encode())
        )
        joined_df = counts_df.join(valid_df, ["layer", "column_name"])
        results_df = results_df.union(
            joined_df.selectExpr(*key_columns, f"CASE check_name {when_clauses} END")
        )
    failures = F.sum("failures")
    status = (
        when(failures == 0, "passed").when(failures > 0, "failed").otherwise("invalid")
    )
    return results_df.groupBy(*key_columns).agg(
        failures.alias("failures"), status.alias("status")
    )


def count_violations(
    layers: Mapping[str, DataFrame], queries: Mapping[str, Violations]
) -> DataFrame:
    """Run each query and return its `assertion_name` with its `failures`.

    Each query runs as a separate job. If one fails during planning or execution, the error is
    logged, its `failures` is null, and the remaining queries still run.
    """
    spark = next(iter(layers.values())).sparkSession
    results = []
    for name, query in queries.items():
        try:
            violations = (
                _run_as_subquery(query, layers)
                if isinstance(query, str)
                else query(layers)
            )
            results.append((name, violations.count()))
        except Exception as error:
            log.error(
                "Assertion %s cannot run: %s",
                name,
                str(error).strip().partition("\n")[0],
            )
            results.append((name, None))
    return literal_frame(spark, results, "assertion_name string, failures bigint")


def references_layer(query: Violations, layer: str) -> bool:
    """Return whether the query is SQL that mentions the layer name outside of comments."""
    if not isinstance(query, str):
        return False
    statement = re.sub(r"--.*|/\*(?s:.*?)\*/", " ", query)
    return layer.lower() in re.findall(r"\w+", statement.lower())


def _run_as_subquery(sql: str, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Run the SQL as a subquery, so that commands such as DROP TABLE are syntax errors."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in layers)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    spark = next(iter(layers.values())).sparkSession
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **layers)


def _count_asserted_values(df: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return `value_counts` for the columns the assertions reference, with values cast to string."""
    columns = sorted({a.column_name for a in assertions})
    compared_columns = {a.column_name for a in assertions if a.check_name != "not_null"}
    column_types = dict(df.dtypes)

    def to_comparable_string(name: str) -> Column:
        if name not in compared_columns:
            # Only nulls matter, so collapse all other values into one to minimize the shuffle.
            return when(isnotnull(name), "")
        if column_types[name] == "timestamp":
            # With daylight saving time, two instants an hour apart can format as the same string.
            return unix_micros(name).cast("string")
        # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
        return (col(name) + 0 if column_types[name] == "double" else col(name)).cast(
            "string"
        )

    return value_counts(
        df.select(*map(to_comparable_string, columns)).toDF(*columns), columns
    )
