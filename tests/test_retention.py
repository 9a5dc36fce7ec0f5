"""Test that rows moved out of the raw table are not lost or duplicated if a job is interrupted."""

from __future__ import annotations

from datetime import timedelta

import pytest

from lauter.plans import retention
from lauter.plans.warehouse import Warehouse
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_raw_df,
    raw_row,
    collect_sorted,
)

LATEST_TIMESTAMP = NEW_TIMESTAMP + timedelta(days=1)
HOUR = timedelta(hours=1)


def interrupt_before_publish(monkeypatch, job, *args):
    def raise_interrupted(*_, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish_table", raise_interrupted)
        job(*args)


def test_withdraw_load_restores_previous_records(spark, warehouse, monkeypatch):
    withdrawn_rows = [
        raw_row(listing_id, state_province="Maine")
        for listing_id in ("only", "moved", None, "outdated")
    ]
    retained_rows = [
        raw_row("moved", at=OLD_TIMESTAMP),
        raw_row(None, at=OLD_TIMESTAMP, state_province="Maine"),
    ]
    warehouse.replace_raw(
        create_raw_df(
            spark,
            [*withdrawn_rows, *retained_rows, raw_row("outdated", at=LATEST_TIMESTAMP)],
        )
    )
    interrupt_before_publish(
        monkeypatch, retention.withdraw_load, warehouse, NEW_TIMESTAMP
    )

    for _ in range(2):
        log_df = retention.withdraw_load(warehouse, NEW_TIMESTAMP)
        assert collect_sorted(
            log_df, "brewery_id", "effect", "restored_state", "restored_from"
        ) == [
            (None, "same_values", "Maine", OLD_TIMESTAMP),
            ("moved", "reverted", "Oregon", OLD_TIMESTAMP),
            ("only", "removed", None, None),
        ]
    assert warehouse.table("withdrawn_rows").read().count() == len(withdrawn_rows)
    summary = collect_sorted(warehouse.layer("summary"), "state", "total_breweries")
    assert summary == [("Maine", 1), ("Oregon", 2)]


def test_expire_rows_retains_current_records_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    old_rows = [
        raw_row(listing_id, at=OLD_TIMESTAMP)
        for listing_id in ("renewed", "lone", "lone")
    ]
    old_rows += [
        raw_row("lone", None, OLD_TIMESTAMP),
        raw_row("abroad", at=OLD_TIMESTAMP, country="Ireland"),
    ]
    warehouse.replace_raw(create_raw_df(spark, [*old_rows, raw_row("renewed")]))
    interrupt_before_publish(monkeypatch, retention.expire_rows, warehouse, HOUR)
    warehouse.append_raw(create_raw_df(spark, [raw_row("came meanwhile")]))

    for _ in range(2):
        counts = collect_sorted(retention.expire_rows(warehouse, HOUR))
        assert counts == [
            (OLD_TIMESTAMP, True, 5, 2, 3),
            (NEW_TIMESTAMP, False, 2, 2, 0),
        ]
    assert warehouse.table("raw").version().number == 3

    warehouse.append_raw(create_raw_df(spark, [raw_row("lone")]))
    assert collect_sorted(retention.expire_rows(warehouse, HOUR))[0] == (
        OLD_TIMESTAMP,
        True,
        5,
        0,
        5,
    )
