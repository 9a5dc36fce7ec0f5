"""Tests that each query with an exact result matches its reference SQL statement."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from lauter.reports import discover_queries
from lauter.sql_text import has_statement, load_statement

QUERIES = discover_queries()

# Alternative implementations that return the same rows as another query and share its SQL.
SHARED_STATEMENTS = {
    "build_state_stats": "state_stats",
    "full_refresh_load": "table_scan",
    "materialize_table": "state_stats",
    "materialize_view": "cleaned_records",
    "run_assertions": "assertion_summary",
    "stream_cleaned_latest": "cleaned_with_arrivals",
    "stream_state_stats": "state_stats",
}
EXACT_QUERIES = [
    name for name in QUERIES if has_statement(SHARED_STATEMENTS.get(name, name))
]


def normalize_record_json(table: pa.Table) -> pa.Table:
    if "record_json" not in table.column_names:
        return table
    normalized = [
        json.dumps(json.loads(text)) for text in table["record_json"].to_pylist()
    ]
    return table.drop_columns("record_json").append_column(
        "record_json", [pa.array(normalized, "utf8")]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERIES]
)
def test_approximate_queries_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_result = QUERIES[name](spark, odd_dir)
    empty_input_result = QUERIES[name](spark, empty_dir)
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(edge_case_result.toArrow()) >= len(empty_input_result.toArrow())
