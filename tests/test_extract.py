"""Tests for pagination, the live API source and landed snapshots, using synthetic responses."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from lauter.directory import PAGE_SIZE
from lauter.errors import SourceUnavailable
from lauter.functions.times import to_utc
from lauter.operators.paging import classify_pages, get_page_metadata, scan_outcomes
from lauter.plans.extract import extract, extract_with_retries, landed_records
from lauter.sources.api import LivePageSource, RecordedPageSource, RetryPolicy
from lauter.sources.http import http_fetcher
from lauter.sources.tables import NotPublishedError
from tests.samples import (
    RUN_DATE,
    PREVIOUS_RUN_DATE,
    create_df,
    make_listings,
    create_page_df,
    collect_sorted,
    scan,
)

FULL_PAGE = make_listings(PAGE_SIZE)


def read_landed_ids(warehouse, run_date=RUN_DATE):
    records_df = landed_records(warehouse.snapshots().read(run_date))
    return collect_sorted(records_df, "feed_id", "record_no", "id")


def test_scan_outcomes_report_last_page_and_stop_reason(spark):
    responses_df = create_page_df(
        spark,
        scan(1, FULL_PAGE, FULL_PAGE, make_listings(37), []),
        scan(2, FULL_PAGE, make_listings(3), FULL_PAGE, " [ ] ") * 3,
        scan(3, FULL_PAGE, [], FULL_PAGE, 500),
        scan(4, FULL_PAGE, 404, []),
        scan(5, '{"error": 1}', []),
        scan(6, None, []),
        scan(7, FULL_PAGE, FULL_PAGE, [])[::2],
        scan(8, FULL_PAGE),
        scan(9, FULL_PAGE, [])[1:],
    )
    outcomes_df = scan_outcomes(
        get_page_metadata(classify_pages(responses_df)), PAGE_SIZE
    )
    assert collect_sorted(outcomes_df.drop("run_date", "attempt", "feed_failed")) == [
        (1, "complete", 4, 437, 1, 0, True),
        (2, "complete", 4, 403, 1, 0, True),
        (3, "complete", 2, 200, 0, 2, True),
        (4, "http_error", 2, 200, 0, 1, False),
        (5, "not_array", 1, 0, 0, 1, False),
        (6, "no_response", 1, 0, 0, 1, False),
        (7, "missing_page", 2, 200, 0, 1, False),
        (8, "missing_page", 2, 200, 0, 0, False),
        (9, "missing_page", 1, 0, 0, 1, False),
    ]


def test_extract_lands_latest_complete_attempt_and_reports_failed_feeds(
    spark, warehouse, caplog
):
    responses_df = create_page_df(
        spark,
        scan(1, make_listings(1, "first"), []),
        scan(1, make_listings(2, "second"), [7], [], attempt=2) * 2,
        scan(1, make_listings(1, "third"), 500, attempt=3),
        scan(2, make_listings(1), None),
        scan(2, 503, attempt=2),
    )
    assert extract(RecordedPageSource(responses_df), warehouse, RUN_DATE) == 3
    assert read_landed_ids(warehouse) == [
        (1, 1, "second0"),
        (1, 2, "second1"),
        (1, 3, None),
    ]
    failed_df = warehouse.table("scan_outcomes").read().filter("feed_failed")
    assert collect_sorted(failed_df, "feed_id", "outcome") == [(2, "http_error")]
    assert "1 feeds failed" in caplog.text


def test_snapshot_writes_all_fields_as_utf8_json_to_current_date_partition(
    spark, warehouse
):
    today = to_utc().date()
    body = '[\r\n {"name": "Bräu 🍺", "phone": null, "unknown": {"records": 1.50}}\n]'
    responses_df = create_page_df(spark, scan(7, body, [])).withColumn(
        "run_date", lit(today)
    )
    extract(RecordedPageSource(responses_df), warehouse)

    paths = [
        Path(unquote(urlparse(uri).path))
        for uri in warehouse.snapshots().read().inputFiles()
    ]
    assert {path.parent.name for path in paths} == {f"run_date={today}"}
    text = "".join(path.read_text(encoding="utf-8") for path in paths)
    assert "Bräu 🍺" in text and "1.50" in text
    pages = sorted(map(json.loads, text.splitlines()), key=lambda line: line["page"])
    assert [page["records"] for page in pages] == [json.loads(body), []]


def test_rerun_overwrites_only_its_partition_and_failed_run_preserves_data(
    spark, warehouse
):
    def run_extract(prefix, run_date):
        responses_df = create_page_df(
            spark, scan(1, make_listings(1, prefix), [], run_date=run_date)
        )
        extract(RecordedPageSource(responses_df), warehouse, run_date)

    run_extract("a", PREVIOUS_RUN_DATE)
    run_extract("b", RUN_DATE)
    run_extract("c", PREVIOUS_RUN_DATE)
    failing_source = LivePageSource(
        spark.range(1).toDF("feed_id"), lambda **request: (500, None), RetryPolicy(0)
    )
    with pytest.raises(SourceUnavailable):
        extract(failing_source, warehouse, RUN_DATE)
    pages_df = spark.range(1).selectExpr(
        "1 AS feed_id", "1 AS page", "0 AS records_before"
    )
    with pytest.raises(PySparkException):
        failing_columns = {"run_date": lit(RUN_DATE), "body": raise_error(lit("lost"))}
        warehouse.snapshots().write(pages_df.withColumns(failing_columns), [RUN_DATE])

    assert read_landed_ids(warehouse, PREVIOUS_RUN_DATE) == [(1, 1, "c0")]
    assert read_landed_ids(warehouse, RUN_DATE) == [(1, 1, "b0")]
    with pytest.raises(NotPublishedError):
        warehouse.snapshots().read(RUN_DATE.replace(day=1))


def test_live_source_paginates_and_retries_failed_feeds(spark, warehouse):
    def fetch(feed_id, attempt, page, page_size):
        if feed_id == 3 or (feed_id, attempt, page) == (2, 1, 2):
            return (200, "<html>") if attempt == 1 else (503, None)
        last_page = {0: 0, 1: 7, 2: 2}[feed_id]
        return 200, json.dumps([{"id": f"{page}/{page_size}"}] * (page <= last_page))

    feeds_df = create_df(spark, [(0,), (1,), (1,), (2,), (3,)], "feed_id bigint")
    responses_df = LivePageSource(
        feeds_df, fetch, RetryPolicy(1, 0), parallel_requests=2, stretch_pages=2
    )(RUN_DATE)
    extract(RecordedPageSource(responses_df), warehouse, RUN_DATE)

    assert read_landed_ids(warehouse) == [
        (feed_id, page, f"{page}/200")
        for feed_id, last_page in [(1, 7), (2, 2)]
        for page in range(1, last_page + 1)
    ]
    request_counts = collect_sorted(responses_df.groupBy("feed_id", "attempt").count())
    assert request_counts == [
        (0, 1, 1),
        (1, 1, 8),
        (2, 1, 2),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]


def test_http_fetcher_returns_response_on_success_and_error(tmp_path):
    (tmp_path / "7-1-200").write_text('["é"]', encoding="utf-8-sig")
    (tmp_path / "7-2-200").write_bytes(b"\xff")
    fetch = http_fetcher(tmp_path.as_uri() + "/{feed_id}-{page}-{page_size}")
    responses = [
        fetch(feed_id=7, attempt=1, page=page, page_size=200) for page in (1, 2, 3)
    ]
    assert responses == [(200, '["é"]'), (200, None), (None, None)]


def test_http_fetcher_reuses_connection_until_reset():
    connections = []

    def connect(host, timeout):
        connections.append(targets := [])

        def request(method, target, headers):
            if len(targets) == 3:
                raise ConnectionResetError
            targets.append(target)

        def get_response():
            return SimpleNamespace(
                status=503 if targets[-1].endswith("2") else 200, read=lambda: b"[]"
            )

        return SimpleNamespace(
            request=request, getresponse=get_response, close=lambda: None
        )

    fetch = http_fetcher(
        "fake://directory.example/list?page={page}", connect={"fake": connect}
    )
    assert [fetch(page=page)[0] for page in range(1, 6)] == [200, 503, 200, 200, 200]
    assert [len(targets) for targets in connections] == [3, 2] and connections[1][
        0
    ] == "/list?page=4"


def test_failed_feeds_share_retry_delay_and_land_first_complete_attempt(
    spark, warehouse, caplog
):
    responses_df = create_page_df(
        spark,
        scan(1, make_listings(1, "lost"), 503),
        scan(1, make_listings(2, "first"), [], attempt=2),
        scan(1, make_listings(1, "later"), [], attempt=3),
        scan(2, None),
        scan(2, "{", attempt=3),
        scan(2, [], attempt=4),
        scan(1, [], run_date=PREVIOUS_RUN_DATE),
    )
    delays = []
    feeds_df = extract_with_retries(
        RecordedPageSource(responses_df),
        warehouse,
        [PREVIOUS_RUN_DATE, RUN_DATE],
        RetryPolicy(sleep=delays.append),
    )
    assert collect_sorted(feeds_df) == [
        (PREVIOUS_RUN_DATE, 1, "landed", 1, "complete", 0, 0),
        (RUN_DATE, 1, "landed", 2, "http_error,complete", 300, 2),
        (RUN_DATE, 2, "failed", 3, "no_response,missing_page,not_array", 600, None),
    ]
    assert delays == [300, 300] and "1 feeds stayed down" in caplog.text
    assert read_landed_ids(warehouse) == [(1, 1, "first0"), (1, 2, "first1")]
