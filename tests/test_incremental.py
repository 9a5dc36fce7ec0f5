"""Incremental merges match a full refresh, regardless of batch order or interruptions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from lauter.plans.incremental import CleanedTable, IncrementalSummary
from lauter.plans.layers import build_layer_dataframes
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_raw_df,
    raw_row,
    collect_sorted,
)


def test_merge_actions(spark, warehouse):
    existing_rows = [raw_row(id) for id in ("late", "abroad", "tie", "copy", None)]
    existing_rows += [
        raw_row("newer", at=OLD_TIMESTAMP),
        raw_row("padded", brewery_type=" nano"),
    ]
    incoming_rows = [
        raw_row("late", "A", OLD_TIMESTAMP),
        raw_row("abroad", "A", country="Ireland"),
        raw_row("tie", "A"),
        raw_row("copy"),
        raw_row(None, "A"),
        raw_row("newer"),
        raw_row("padded", brewery_type="micro"),
        raw_row("first", at=OLD_TIMESTAMP),
    ]
    cleaned_table = CleanedTable(warehouse)
    cleaned_table.merge(create_raw_df(spark, existing_rows), NEW_TIMESTAMP)
    cleaned_table.merge(create_raw_df(spark, incoming_rows), NEW_TIMESTAMP)
    merged_df = cleaned_table.read()
    assert dict(collect_sorted(merged_df, "brewery_id", "merge_action")) == {
        **dict.fromkeys(["late", "abroad", "copy", "padded"], "unchanged"),
        **dict.fromkeys(["tie", None, "newer"], "updated"),
        "first": "inserted",
    }

    cleaned_table.merge(create_raw_df(spark, incoming_rows), NEW_TIMESTAMP)
    assert cleaned_table.table.last_changes().count() == 0
    failing_df = create_raw_df(spark, incoming_rows).withColumn(
        "city", raise_error("id").cast("string")
    )
    with pytest.raises(PySparkException):
        cleaned_table.merge(failing_df, NEW_TIMESTAMP)
    assert_same_rows(
        cleaned_table.read(), merged_df.withColumn("merge_action", lit("unchanged"))
    )


def test_out_of_order_and_replayed_batches_match_full_refresh(spark, warehouse):
    rows = generate_edge_case_tables()["raw_breweries"]
    summary = IncrementalSummary(warehouse)
    for start in (2, 0, 2, 1):
        summary.apply(create_raw_df(spark, rows[start::3]), NEW_TIMESTAMP)
    full_refresh = build_layer_dataframes(create_raw_df(spark, rows), NEW_TIMESTAMP)
    assert_same_rows(
        summary.cleaned.read().drop("merge_action"), full_refresh["cleaned"]
    )
    assert_same_rows(summary.read().drop("total_change"), full_refresh["summary"])


@pytest.mark.parametrize("merges_missed", [1, 2])
def test_summary_applies_missed_merges_exactly_once_after_restart(
    spark, warehouse, merges_missed
):
    summary = IncrementalSummary(warehouse)
    summary.apply(
        create_raw_df(
            spark, [raw_row("a", at=OLD_TIMESTAMP), raw_row("b", at=OLD_TIMESTAMP)]
        )
    )
    updates_df = create_raw_df(
        spark, [raw_row("a", state_province="Maine"), raw_row("b", state_province=None)]
    )
    for _ in range(merges_missed):
        summary.cleaned.merge(updates_df)

    restarted = IncrementalSummary(warehouse)
    restarted.catch_up()
    summary_columns = ["state", "total_breweries", "micro_breweries", "total_change"]
    assert collect_sorted(restarted.read(), *summary_columns) == [("Maine", 1, 1, 1)]
    restarted.apply(updates_df)
    assert collect_sorted(restarted.read(), *summary_columns) == [("Maine", 1, 1, 0)]
