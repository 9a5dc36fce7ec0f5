"""Helpers for building small test inputs. All listings, addresses and malformed text are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lauter.directory import FILE_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA

RUN_DATE = date(2026, 5, 8)
PREVIOUS_RUN_DATE = date(2026, 5, 7)
OLD_TIMESTAMP = datetime(2026, 5, 7, tzinfo=UTC)
NEW_TIMESTAMP = datetime(2026, 5, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_listing(
    id: str | None, name: str | None = "Some Ales", **fields: object
) -> dict:
    """Build a listing whose default values pass every check."""
    defaults = {
        "brewery_type": "micro",
        "state_province": "Oregon",
        "country": "United States",
    }
    return {"id": id, "name": name, **defaults, **fields}


def make_listings(count: int, prefix: str = "b") -> list[dict]:
    return [make_listing(f"{prefix}{index}") for index in range(count)]


def raw_row(
    id: str | None,
    name: str | None = "Some Ales",
    at: datetime = NEW_TIMESTAMP,
    **fields,
) -> dict:
    return {**make_listing(id, name, **fields), "ingestion_timestamp": at}


def file_row(feed_id: int, content: str | list, run_date: date = RUN_DATE) -> dict:
    return {
        "file_path": f"{run_date}/feed-{feed_id}.json",
        "run_date": run_date,
        "feed_id": feed_id,
        "written_at": datetime(
            run_date.year, run_date.month, run_date.day, 4, tzinfo=UTC
        ),
        "content": _to_json_text(content, indent=2),
    }


def scan(
    feed_id: int,
    *pages: str | list | int | None,
    attempt: int = 1,
    run_date: date = RUN_DATE,
):
    """Build one attempt's response rows. Each page is a body, an error status or None (no response)."""
    return [
        {
            "feed_id": feed_id,
            "run_date": run_date,
            "attempt": attempt,
            "page": page_number,
            "fetched_at": datetime(
                2026, 5, run_date.day, attempt, page_number % 60, tzinfo=UTC
            ),
            "http_status": page if page is None or isinstance(page, int) else 200,
            "body": (
                None
                if page is None
                else "[]" if isinstance(page, int) else _to_json_text(page)
            ),
        }
        for page_number, page in enumerate(pages, 1)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, RAW_SCHEMA)


def create_file_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, FILE_SCHEMA)


def create_page_df(spark: SparkSession, *scans: list[dict]) -> DataFrame:
    return create_df(spark, [page for pages in scans for page in pages], PAGE_SCHEMA)


def write_table(path: Path, rows: Iterable[dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples (or values if one column is given), sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _to_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    column_types = dict(field.split() for field in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    fields = [
        (name, _ARROW_TYPES[type_name]) for name, type_name in column_types.items()
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def _to_json_text(content: str | list, indent: int | None = None) -> str:
    if isinstance(content, str):
        return content
    return json.dumps(content, indent=indent, ensure_ascii=False)
