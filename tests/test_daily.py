"""Tests for the daily job's run statuses, restarts and retries."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest

from lauter.errors import JobFailed
from lauter.plans import checks, daily
from lauter.plans.daily import DailyRun
from lauter.sources.api import LivePageSource, RecordedPageSource, RetryPolicy
from tests.samples import (
    RUN_DATE,
    PREVIOUS_RUN_DATE,
    make_listing,
    make_listings,
    create_page_df,
    collect_sorted,
    scan,
)

SUITE = checks.with_row_count_bounds(checks.raw_suite(), 1, 10)


def make_daily_run(warehouse, *records, run_date=RUN_DATE):
    responses_df = create_page_df(
        warehouse.spark, scan(1, list(records), [], run_date=run_date)
    )
    return DailyRun(
        warehouse,
        run_date,
        RecordedPageSource(responses_df),
        SUITE,
        retry_delay_seconds=7,
    )


def get_stage_summaries(run):
    return [
        (stage.status, stage.result_count, stage.reused) for stage in run.ledger.load()
    ]


def unreachable(run_date):
    raise ConnectionError("the API is down")


@pytest.mark.parametrize(
    ("record", "status", "endings"),
    [
        (make_listing(None), "assertions_failed", [("failed", 3), ("skipped", None)]),
        (
            make_listing("a", brewery_type="NANO"),
            "expectations_failed",
            [("succeeded", 0), ("failed", 1)],
        ),
    ],
)
def test_failed_check_fails_run_without_rollback(warehouse, record, status, endings):
    run = make_daily_run(warehouse, record)
    with pytest.raises(JobFailed):
        run.run()
    assert run.ledger.run_status() == status
    assert [stage[:2] for stage in get_stage_summaries(run)[3:]] == endings
    assert collect_sorted(warehouse.layer("summary"), "total_breweries") == [1]
    assert warehouse.table("validation_results").exists() == (
        status == "expectations_failed"
    )


def test_restart_resumes_from_first_unfinished_stage(warehouse):
    run = make_daily_run(warehouse, *make_listings(3))
    run.run(until="load")
    assert run.ledger.run_status() == "unfinished"
    replace(run, source=unreachable).run()
    assert run.ledger.run_status() == "passed"
    assert [stage[1:] for stage in get_stage_summaries(run)] == [
        (3, True),
        (3, True),
        (1, False),
        (0, False),
        (0, False),
    ]
    assert warehouse.table("raw").version().number == 1

    make_daily_run(warehouse, *make_listings(2)).run(until="extract")
    assert get_stage_summaries(run) == [("succeeded", 2, False)]


def test_restart_reloads_after_another_date_is_loaded(warehouse):
    run = make_daily_run(warehouse, make_listing("today"))
    run.run(until="load")
    make_daily_run(
        warehouse, make_listing("yesterday"), run_date=PREVIOUS_RUN_DATE
    ).run(until="load")
    run.run(until="load")
    assert get_stage_summaries(run) == [("succeeded", 1, True), ("succeeded", 1, False)]
    assert collect_sorted(warehouse.layer("raw"), "id") == ["today"]


def test_erroring_stage_is_attempted_three_times_and_not_marked_finished(
    warehouse, monkeypatch
):
    delays = []
    monkeypatch.setattr(daily, "time", SimpleNamespace(sleep=delays.append))
    run = make_daily_run(warehouse, make_listing("a"))
    with pytest.raises(ConnectionError):
        replace(run, source=unreachable).run()
    assert (delays, get_stage_summaries(run)) == ([7, 7], [])

    sources = iter([unreachable, unreachable, run.source])
    replace(run, source=lambda run_date: next(sources)(run_date)).run(until="extract")
    assert get_stage_summaries(run) == [("succeeded", 1, False)]


def test_empty_load_fails_run_and_preserves_raw_table(spark, warehouse):
    make_daily_run(
        warehouse, make_listing("yesterday"), run_date=PREVIOUS_RUN_DATE
    ).run(until="load")
    run = make_daily_run(warehouse, make_listing("today"), "no object")
    with pytest.raises(JobFailed):
        run.run()
    assert run.ledger.run_status() == "load_failed"
    assert collect_sorted(warehouse.layer("raw"), "id") == ["yesterday"]


@pytest.mark.parametrize(("outage", "expected_waits"), [(1, [5]), (2, [5, 7])])
def test_extract_succeeds_on_retry_after_transient_outage(
    spark, warehouse, monkeypatch, outage, expected_waits
):
    waits = []
    monkeypatch.setattr(daily, "time", SimpleNamespace(sleep=waits.append))

    def fetch(page, **request):
        return (
            (503, None)
            if len(waits) < outage
            else (200, '[{"id": "a"}]' if page == 1 else "[]")
        )

    source = LivePageSource(
        spark.range(1).toDF("feed_id"), fetch, RetryPolicy(1, 5, waits.append), 1
    )
    run = replace(make_daily_run(warehouse), source=source)
    run.run(until="extract")
    assert (waits, get_stage_summaries(run)) == (
        expected_waits,
        [("succeeded", 1, False)],
    )


def test_extract_succeeds_and_is_reused_but_load_fails_without_complete_feed(
    spark, warehouse
):
    run = replace(
        make_daily_run(warehouse),
        source=RecordedPageSource(create_page_df(spark, scan(1, 503))),
    )
    for last_stage in ("load", "validate"):
        with pytest.raises(JobFailed):
            run.run(last_stage)
    skipped_stages = [("skipped", None, False)] * 3
    assert get_stage_summaries(run) == [
        ("succeeded", 0, True),
        ("failed", None, False),
        *skipped_stages,
    ]
