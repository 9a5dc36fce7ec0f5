"""Test line deduplication against reference SQL and hand-computed results."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from lauter.llm import queries
from lauter.llm.lines import drop_common_lines, without_common_lines
from lauter.operators import joins
from lauter.sql_text import load_statement
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    records,
    settings,
    create_df_with_conflicting_columns,
)

BOILERPLATE_LINE = "Accept all cookies É."
LINE_IN_TWO_DOCS = "only two documents have this line"
SHORT_LINE = "é" * 19


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir, capsys):
    result_df = queries.common_lines(spark, small_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            result_df, pa.table(connection.sql(load_statement("common_lines")))
        )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_keeps_common_lines_only_in_last_document(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    last_doc_text = (
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{LINE_IN_TWO_DOCS}\n{SHORT_LINE}"
    )
    cases = [
        (
            1,
            f"{BOILERPLATE_LINE}\nown\n\t{BOILERPLATE_LINE.upper()} \r\n{SHORT_LINE}\n",
            f"own\n{SHORT_LINE}\n",
            5,
            (0, 2),
        ),
        (2, BOILERPLATE_LINE, "", 1, (0,)),
        (2, f"{LINE_IN_TWO_DOCS}\n{BOILERPLATE_LINE}", LINE_IN_TWO_DOCS, 2, (1,)),
        (2, f"{LINE_IN_TWO_DOCS}\n{BOILERPLATE_LINE}", LINE_IN_TWO_DOCS, 2, (1,)),
        (
            3,
            f"{BOILERPLATE_LINE.lower()}\n{SHORT_LINE}",
            f"{BOILERPLATE_LINE.lower()}\n{SHORT_LINE}",
            2,
            (),
        ),
        (4, last_doc_text, last_doc_text, 4, ()),
        (None, f"{LINE_IN_TWO_DOCS}\n{BOILERPLATE_LINE}", LINE_IN_TWO_DOCS, 2, (1,)),
        (5, None, None, 1, ()),
        (6, "", "", 1, ()),
        (
            0,
            f"{BOILERPLATE_LINE}\nx\n" * 50_000,
            "x\n" * 50_000,
            100_001,
            tuple(range(0, 100_000, 2)),
        ),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        deduplicated_df = drop_common_lines(
            create_df_with_conflicting_columns(
                documents(spark, [case[:2] for case in cases])
            )
        )
        actual = records(deduplicated_df, "doc_id", "text", "n_lines", "dropped_lines")
    assert Counter((*row[:3], tuple(row[3])) for row in actual) == Counter(
        (case[0], *case[2:]) for case in cases
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_common_lines_are_unchanged(spark, rows):
    docs_df = create_df_with_conflicting_columns(documents(spark, rows))
    assert_same_rows(without_common_lines(docs_df), docs_df)
