"""Parse files containing JSON arrays of records into rows with a fixed set of string columns.

Each input row is one file, with its text in `content`. A file is *accepted* if it is a single
well-formed array of objects; otherwise the entire file is rejected. Parsing requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    when,
)

from lauter.functions import json_text
from lauter.operators.columns import with_column_evaluated_once


def validate_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` from each file and replace its `content` with a `verdict` and counts.

    The verdict is `not_array` unless the content is a single well-formed array, `bad_element` if
    any element is not an object, and otherwise `empty` or `ok`.
    """
    files_with_size = files.withColumn(
        "size_bytes", octet_length("content").cast("long")
    )
    accepted_verdict = when(col("element_count") == 0, "empty").otherwise("ok")
    validated = _parse_files(files_with_size, columns).withColumn(
        "verdict", coalesce("reason", accepted_verdict)
    )
    return validated.drop("records", "reason")


def is_accepted() -> Column:
    """Return a predicate that matches files that passed validation."""
    return col("verdict").isin("ok", "empty")


def conform_records(
    files: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode accepted files into records with `keep_cols`, a 1-based `record_no` and `columns`.

    Each column holds the top-level field with exactly that name, or null. Strings are unchanged,
    numbers keep their original formatting, and other values are serialized as compact JSON.
    """
    records = posexplode(json_text.objects("content", columns))
    return _select_text_columns(
        files.select(*keep_cols, records.alias("index", "record")), columns, keep_cols
    )


def conform_or_reject(
    files: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Like `conform_records`, but emit one row with a null `record_no` for a file without records.

    Adds `reason`, which is the verdict for rejected files and null for accepted ones. `keep_cols`
    may include the file's `element_count` and `bad_elements`.
    """
    keep_cols = [*keep_cols, "reason"]
    records = posexplode_outer("records").alias("index", "record")
    return _select_text_columns(
        _parse_files(files, columns).select(*keep_cols, records), columns, keep_cols
    )


def first_row_per_file(conformed: DataFrame) -> DataFrame:
    """Return the first row for each file in the output of `conform_or_reject`."""
    return conformed.filter("record_no IS NULL OR record_no = 1")


def explode_elements(
    files: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Like `conform_records`, but allow any element type and add the element as `record_json`.

    The string columns are null for non-object elements.
    """
    elements = posexplode(json_text.elements("content"))
    exploded = files.select(*keep_cols, elements.alias("index", "element")).withColumns(
        {
            "record": json_text.fields("element", columns),
            "record_json": json_text.to_plain_text("element"),
        }
    )
    return _select_text_columns(exploded, columns, [*keep_cols, "record_json"])


def _parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse and validate in one pass. Only rejected files are reparsed, to determine the reason."""
    parsed = with_column_evaluated_once(
        files, "records", json_text.objects("content", columns)
    )
    is_rejected = isnull("records")
    element_types = when(is_rejected, json_text.element_types("content"))
    parsed = with_column_evaluated_once(parsed, "kinds", element_types)
    invalid_count = nullif(array_size(array_remove("kinds", "object")), lit(0))
    element_count = when(invalid_count > 0, array_size("kinds")).otherwise(
        array_size("records")
    )
    diagnostics = {
        "element_count": element_count.cast("long"),
        "bad_elements": when(is_rejected, invalid_count).otherwise(0).cast("long"),
        "reason": when(invalid_count > 0, "bad_element").when(is_rejected, "not_array"),
    }
    return parsed.withColumns(diagnostics).drop("content", "kinds")


def _select_text_columns(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    text_cols = (
        json_text.to_plain_text(col("record")[name]).alias(name) for name in columns
    )
    return df.select(
        *keep_cols, (col("index") + 1).cast("long").alias("record_no"), *text_cols
    )
