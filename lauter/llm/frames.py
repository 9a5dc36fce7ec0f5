"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from lauter.llm.arrays import SLICE_BYTES, SLICE_ROWS, text_slices

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash would have many collisions at 10^12 values."""
    return F.struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of non-null texts."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes, slice_rows):
                yield func(texts[row_slice])

    return arrow_udf(apply_to_slices, return_type)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Use this when each step materializes its result, so only one step's shuffle is on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of `lookup` to `df` with a null-safe left join.

    `keys` maps the lookup's join keys to expressions on `df`. The lookup's key columns are renamed
    for the join to avoid ambiguity with columns of `df`.
    """
    key_aliases = {key: unique_column_name(df, f"lookup_{key}") for key in keys}
    conditions = [
        value.eqNullSafe(col(key_aliases[key])) for key, value in keys.items()
    ]
    value_cols = [name for name in lookup.columns if name not in keys]
    joined = df.drop(*value_cols).join(
        lookup.withColumnsRenamed(key_aliases), conditions, "left"
    )
    return joined.drop(*key_aliases.values())


def row_keys() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {"doc_id": col("doc_id"), "version": xxhash64(text_or_empty())}
