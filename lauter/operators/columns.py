"""Projections and filters. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    raise_error,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from lauter.functions.flags import all_not_null
from lauter.functions.text import normalized
from lauter.functions.times import clock, to_utc


def conform_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` as strings, followed by the `keep` columns unchanged.

    Names are matched exactly. Missing columns are filled with null, nested columns are serialized
    to JSON, and all others are cast to string.
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def as_string(name: str) -> Column | str:
        match column_types.get(name):
            case StringType():
                return name
            case ArrayType() | MapType() | StructType():
                return to_json(name, {"ignoreNullFields": "false"})
            case None:
                return lit(None).cast("string")
        return col(name).cast("string")

    return df.select(*map(as_string, columns), *keep).toDF(*columns, *keep)


def cast_rename(
    df: DataFrame,
    casts: Mapping[str, str | Callable[[str], Column]],
    renames: Mapping[str, str],
) -> DataFrame:
    """Apply `casts`, each a target type or a conversion function, and then apply `renames`."""
    cast_columns = {
        name: col(name).cast(cast) if isinstance(cast, str) else cast(name)
        for name, cast in casts.items()
    }
    return df.withColumns(cast_columns).withColumnsRenamed(dict(renames))


def add_fixed_timestamp(
    df: DataFrame, name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a literal timestamp, now by default, that is constant across rows and later reads."""
    return df.withColumn(name, clock(to_utc(timestamp)))


def add_query_timestamp(
    df: DataFrame, name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a timestamp evaluated at query time, or the fixed `timestamp` if given."""
    return df.withColumn(name, clock(timestamp))


def drop_nulls(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings and NaN do not count as null."""
    return df.filter(all_not_null(*required_columns))


def fail_on_null(df: DataFrame, column: str) -> DataFrame:
    """Fail any job that reads a null in `column`, since Parquet does not enforce NOT NULL."""
    error = raise_error(lit(f"{column} is required"))
    return df.withColumn(column, coalesce(column, error))


def keep_normalized(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose trimmed, lowercased `column` equals `value`, leaving the column unchanged."""
    return df.filter(normalized(column) == value)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a projected expression into each filter on it, but never a generator's output.
    """
    return df.withColumn(name, explode(array(expr)))
