"""Tests for streaming deduplication: latest-record selection and per-ID overhead."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from lauter.directory import RAW_SCHEMA
from lauter.plans.incremental import CleanedTable, IncrementalSummary
from lauter.plans.layers import TIE_BREAKERS
from lauter.streaming import rows, winners
from lauter.streaming.running import read_stream
from tests.samples import OLD_TIMESTAMP, raw_row, collect_sorted, write_table


class FakeGroupState:
    """Test double for Spark's GroupState for a single ID."""

    def __init__(self, current_record: str | None):
        self.getOption = current_record and (current_record,)

    def update(self, value: tuple) -> None:
        self.getOption = value


def serialize_record(
    micros: int | None, name: str = "Ale", id: str | None = "a", **fields: str
) -> str:
    tie_breaker_values = map({"brewery_name": name, **fields}.get, TIE_BREAKERS)
    return json.dumps(
        [id, None if micros is None else str(micros), *tie_breaker_values],
        separators=(",", ":"),
    )


def run_state_update(
    current_record: str | None, *batches: list[str]
) -> list[pd.DataFrame]:
    pdf_iter = (pd.DataFrame({"brewery_id": "a", "row": batch}) for batch in batches)
    return list(
        winners._update_latest_record_state(
            ("a",), pdf_iter, FakeGroupState(current_record)
        )
    )


def test_state_update_avoids_column_lookups_and_reuses_column_index(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(pd.DataFrame, "__getitem__", None)
        (first_pdf,) = run_state_update(None, [serialize_record(1)])
        (second_pdf,) = run_state_update(
            serialize_record(1),
            [serialize_record(2)],
            [serialize_record(3), serialize_record(0)],
        )
    assert first_pdf.columns is second_pdf.columns
    assert first_pdf.to_dict("records") == [
        {"winner": serialize_record(1), "beaten": None}
    ]
    assert second_pdf.to_dict("records") == [
        {"winner": serialize_record(3), "beaten": serialize_record(1)}
    ]


# These IDs deliberately resemble fragments of a JSON-serialized record.
@pytest.mark.parametrize("id", [None, "", "null", 'a","99', "a\\", '\\"', "🍺\n"])
def test_selects_latest_record_for_edge_case_ids(id):
    records = [
        serialize_record(micros, name, id)
        for micros in (None, -1, -20)
        for name in "BAC"
    ]
    (change_pdf,) = run_state_update(None, records[:4], records, records[5:])
    assert change_pdf["winner"].tolist() == [serialize_record(-1, "A", id)]
    assert run_state_update(serialize_record(-1, "A", id), records) == []


def test_tied_record_does_not_replace_current_record():
    zero, minus_zero, nan = (
        serialize_record(1, latitude=text) for text in ("0.0", "-0.0", "NaN")
    )
    assert (
        run_state_update(zero, [minus_zero, nan, serialize_record(1)])
        == run_state_update(minus_zero, [zero])
        == []
    )


def test_edge_case_ids_stay_distinct_and_only_higher_ranked_records_are_upserted(
    spark, warehouse, tmp_path
):
    def process_batch(batch_name: str, *records: dict) -> list:
        write_table(
            tmp_path / "arriving" / f"{batch_name}.parquet", records, RAW_SCHEMA
        )
        stream_df = read_stream(spark, str(tmp_path / "arriving"), RAW_SCHEMA)
        rows.keep_summary(stream_df, warehouse).awaitTermination()
        changes_df = CleanedTable(warehouse).table.last_changes()
        former_state_expr = "replaced.state_province AS former_state"
        return collect_sorted(
            changes_df.selectExpr("brewery_id", "state_province", former_state_expr)
        )

    first_batch = [raw_row(id, at=OLD_TIMESTAMP) for id in (None, "", "null")] + [
        raw_row("timeless", at=None)
    ]
    assert process_batch("first", *first_batch, *first_batch) == [
        (row["id"], "Oregon", None) for row in first_batch
    ]
    assert process_batch("empty") == []
    assert process_batch(
        "second",
        *first_batch,
        raw_row(None, state_province="Maine"),
        raw_row("", "", at=OLD_TIMESTAMP, state_province=None),
        raw_row("null", None),
        raw_row("null", country="Ireland"),
        raw_row("timeless", at=OLD_TIMESTAMP, state_province="Maine"),
    ) == [
        (None, "Maine", "Oregon"),
        ("", None, "Oregon"),
        ("timeless", "Maine", "Oregon"),
    ]
    totals = collect_sorted(
        IncrementalSummary(warehouse).read(), "state", "total_breweries"
    )
    assert totals == [("Maine", 2), ("Oregon", 1)]
