"""Tests for raw, history and fallback snapshot loads. Malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import date
from random import Random

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from lauter.directory import RAW_COLUMNS, TEXT_COLUMNS
from lauter.errors import JobFailed
from lauter.functions.times import clock
from lauter.operators.records import validate_files
from lauter.plans import fallback, load
from lauter.plans.checks import build_file_suite
from lauter.sources.snapshots import read_array_files
from tests.samples import (
    RUN_DATE,
    PREVIOUS_RUN_DATE,
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_file_df,
    file_row,
    make_listing,
    make_listings,
    create_raw_df,
    raw_row,
    collect_sorted,
)

FIRST_RUN_DATE = date(2026, 5, 6)


def test_load_raw_conforms_run_date_records_and_reports_rejected_files(
    spark, warehouse, caplog
):
    content = '[{"id": 7, "phone": "", "latitude": 45.50, "NAME": "x", "city": [true], "id": 8}]'
    files = [
        file_row(1, content),
        file_row(2, [make_listing("lost"), None]),
        file_row(3, '{"id": "lone"}'),
        file_row(4, []),
        file_row(5, make_listings(3), PREVIOUS_RUN_DATE),
    ]
    assert (
        load.load_raw(create_file_df(spark, files), warehouse, RUN_DATE, NEW_TIMESTAMP)
        == 1
    )

    (row,) = warehouse.layer("raw").toArrow().to_pylist()
    expected_values = {"id": "8", "phone": "", "latitude": "45.50", "city": "[true]"}
    assert row == dict.fromkeys(RAW_COLUMNS) | expected_values | {
        "ingestion_timestamp": NEW_TIMESTAMP
    }
    assert collect_sorted(
        warehouse.table("file_checks").read(), "feed_id", "reason"
    ) == [
        (1, None),
        (2, "bad_element"),
        (3, "not_array"),
        (4, None),
    ]
    assert "rejected_files=2" in caplog.text


def test_invalid_part_rejects_entire_file(spark, warehouse):
    parts = [
        file_row(1, make_listings(2)),
        file_row(1, [1]),
        file_row(2, make_listings(1, "kept")),
    ] * 2
    load.load_raw(create_file_df(spark, parts), warehouse, RUN_DATE)
    assert collect_sorted(warehouse.layer("raw"), "id") == ["kept0", "kept0"]
    assert warehouse.layer("raw").select("ingestion_timestamp").distinct().count() == 1


def test_failed_load_preserves_table_and_empty_array_truncates_it(spark, warehouse):
    load.load_raw(
        create_file_df(spark, [file_row(1, make_listings(5))]), warehouse, RUN_DATE
    )
    for files in (
        [file_row(1, "[")],
        [file_row(1, make_listings(1), PREVIOUS_RUN_DATE)],
    ):
        with pytest.raises(JobFailed):
            load.load_raw(create_file_df(spark, files), warehouse, RUN_DATE)
    with pytest.raises(PySparkException, match="ingestion_timestamp is required"):
        warehouse.replace_raw(
            create_raw_df(spark, [raw_row("a"), raw_row("b", at=None)])
        )
    assert warehouse.layer("raw").count() == 5
    assert (
        load.load_raw(create_file_df(spark, [file_row(1, [])]), warehouse, RUN_DATE)
        == 0
    )


def test_audit_reports_failed_run_date(spark, warehouse):
    files = [
        file_row(1, make_listings(5), FIRST_RUN_DATE),
        file_row(1, "", PREVIOUS_RUN_DATE),
        file_row(1, make_listings(3)),
        file_row(2, [1]),
    ]
    assert collect_sorted(
        load.audit_loads(create_file_df(spark, files), warehouse)
    ) == [
        (FIRST_RUN_DATE, 1, 0, 5, 0, 5, True),
        (PREVIOUS_RUN_DATE, 1, 1, 0, 5, 5, False),
        (RUN_DATE, 2, 1, 3, 5, 3, True),
    ]


def test_history_reload_overwrites_only_dates_with_valid_files(spark, warehouse):
    run_dates = [FIRST_RUN_DATE, PREVIOUS_RUN_DATE, RUN_DATE]
    files_df = create_file_df(
        spark, [file_row(1, make_listings(1), run_date) for run_date in run_dates]
    )
    load.load_history(files_df, warehouse, clock(OLD_TIMESTAMP))
    with pytest.raises(PySparkException):
        load.load_history(files_df, warehouse, lit(None).cast("timestamp"))
    reload_files = [
        file_row(1, make_listings(2, "c"), FIRST_RUN_DATE),
        file_row(1, "{", PREVIOUS_RUN_DATE),
    ]
    load.load_history(
        create_file_df(spark, reload_files), warehouse, clock(NEW_TIMESTAMP)
    )

    history_df = warehouse.table("raw_history").read()
    assert collect_sorted(history_df, "run_date", "id", "ingestion_timestamp") == [
        (FIRST_RUN_DATE, "c0", NEW_TIMESTAMP),
        (FIRST_RUN_DATE, "c1", NEW_TIMESTAMP),
        (PREVIOUS_RUN_DATE, "b0", OLD_TIMESTAMP),
        (RUN_DATE, "b0", OLD_TIMESTAMP),
    ]


def test_backfill_overwrites_only_dates_in_range(spark, warehouse):
    def run_backfill(contents, **date_range):
        files = map(
            file_row, [1] * 3, contents, [FIRST_RUN_DATE, PREVIOUS_RUN_DATE, RUN_DATE]
        )
        summaries_df = load.backfill_summaries(
            create_file_df(spark, files), warehouse, **date_range
        )
        return collect_sorted(summaries_df, "run_date", "total_breweries")

    assert run_backfill([make_listings(1)] * 3, last=PREVIOUS_RUN_DATE) == [
        (FIRST_RUN_DATE, 1),
        (PREVIOUS_RUN_DATE, 1),
    ]
    assert run_backfill(
        [make_listings(2), [], make_listings(2)], first=PREVIOUS_RUN_DATE
    ) == [(FIRST_RUN_DATE, 1), (RUN_DATE, 2)]


def test_each_feed_falls_back_to_latest_valid_file(spark, warehouse, caplog):
    previous_files = [
        file_row(feed_id, make_listings(1, "old"), PREVIOUS_RUN_DATE)
        for feed_id in (1, 2, 3, 4)
    ]
    current_files = [
        file_row(1, make_listings(1, "new")),
        file_row(2, "["),
        file_row(3, []),
        file_row(5, ""),
    ]
    records_df = fallback.load_last_good(
        create_file_df(spark, previous_files + current_files), warehouse
    )
    assert collect_sorted(records_df, "feed_id", "id") == [
        (1, "new0"),
        (2, "old0"),
        (4, "old0"),
    ]
    feeds_df = warehouse.table("last_good_feeds").read()
    assert collect_sorted(feeds_df.filter("fell_back"), "feed_id") == [2, 4]
    assert "2 feeds fell back" in caplog.text


def test_file_failing_validation_publishes_no_rows(spark, warehouse):
    files = [
        file_row(1, make_listings(2, "old"), PREVIOUS_RUN_DATE),
        file_row(
            1, [make_listing("good"), make_listing("cased", brewery_type="MICRO")]
        ),
        file_row(2, make_listings(1, "new")),
        file_row(3, []),
        file_row(4, "["),
    ]
    feeds_df = fallback.publish_latest_valid_files(
        create_file_df(spark, files), warehouse, build_file_suite()
    )
    assert collect_sorted(feeds_df.drop("latest_date")) == [
        (1, 1, PREVIOUS_RUN_DATE, 2, False),
        (2, 0, RUN_DATE, 1, True),
        (3, 1, None, 0, False),
        (4, 1, None, 0, False),
    ]
    assert collect_sorted(warehouse.table("gated_records").read(), "id") == [
        "new0",
        "old0",
        "old1",
    ]
    assert warehouse.table("gate_results").read().count() == 4 * len(files)


def test_reads_array_files_from_directory(spark, warehouse, tmp_path):
    input_dir = tmp_path / "delivered files"
    input_dir.mkdir()
    (input_dir / "feed-1.json").write_text(
        json.dumps([make_listing("a")], indent=2), encoding="utf-8-sig"
    )
    (input_dir / "feed-2.json").write_bytes(b"")
    (input_dir / "feed-3.json").write_bytes(b'[{"id": "\xff"}]')
    (input_dir / "notes.txt").write_text("not a snapshot")

    assert (
        load.load_raw(
            read_array_files(spark, str(input_dir), RUN_DATE), warehouse, RUN_DATE
        )
        == 1
    )
    checks_df = warehouse.table("file_checks").read()
    assert collect_sorted(checks_df, "feed_id", "reason") == [
        (1, None),
        (2, "not_array"),
        (3, "not_array"),
    ]
    with pytest.raises(AnalysisException):
        read_array_files(spark, str(tmp_path / "absent"), RUN_DATE)


def test_read_array_files_lists_directory_once(spark, tmp_path):
    (tmp_path / "feed-1.json").write_text("[]")
    (tmp_path / "feed-2.json").touch()
    files_df = read_array_files(spark, str(tmp_path), RUN_DATE)
    (tmp_path / "feed-3.json").write_text("[]")
    assert collect_sorted(files_df, "feed_id", "content") == [(1, "[]"), (2, "")]


def test_large_directory_is_read_into_multiple_partitions(spark, tmp_path):
    feed_ids = list(range(4200))
    for feed_id in feed_ids:
        content = (
            json.dumps([{"id": Random(feed_id).randbytes(2000).hex()}])
            if feed_id % 2
            else ""
        )
        (tmp_path / f"feed-{feed_id}.json").write_text(content)
    files_df = read_array_files(spark, str(tmp_path), RUN_DATE)
    assert files_df.rdd.getNumPartitions() > 1
    assert collect_sorted(files_df, "feed_id") == feed_ids
    empty_files_df = files_df.withColumn("task", spark_partition_id()).filter(
        "content = ''"
    )
    assert collect_sorted(empty_files_df, "feed_id") == feed_ids[::2]
    assert len(set(collect_sorted(empty_files_df, "task"))) > 1


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_files_with_special_characters_in_path_are_read_once(spark, tmp_path, pattern):
    input_dir = tmp_path / "a b+c%20"
    input_dir.mkdir()
    stems = ["a b", "a+b", "a%20b", "100%", "a#b?", "Bräu\N{NO-BREAK SPACE}酒"]
    json_files = {
        f"{stem}-{len(content)}.json": content
        for stem in stems
        for content in ("", "[]")
    }
    ignored_files = dict.fromkeys(["_draft.json", ".hidden.json", "notes.txt"], "")
    for name, content in (json_files | ignored_files).items():
        (input_dir / name).write_text(content)

    files_df = read_array_files(spark, f"{input_dir}{pattern}", RUN_DATE)
    expected = [
        (f"file:{input_dir}/{name}", content) for name, content in json_files.items()
    ]
    assert collect_sorted(files_df, "file_path", "content") == sorted(expected)


def test_load_and_validation_agree_on_oversized_and_deeply_nested_json(
    spark, warehouse
):
    long_number = "9" * 1001
    nested_array = "[" * 1100 + "]" * 1100
    fields = [
        f'"phone": {long_number}',
        f'"unused": {long_number}',
        f'"unused": {nested_array}',
    ]
    fields += [f'"{"k" * 50_001}": 1', f'"phone": {nested_array}']
    files_df = create_file_df(
        spark,
        [file_row(n, f'[{{"id": "{n}", {field}}}]') for n, field in enumerate(fields)],
    )
    load.load_raw(files_df, warehouse, RUN_DATE)

    loaded_phones = dict(collect_sorted(warehouse.layer("raw"), "id", "phone"))
    assert loaded_phones.items() >= {"0": long_number, "1": None, "2": None}.items()
    accepted_ids = collect_sorted(
        warehouse.table("file_checks").read().filter("reason IS NULL"), "feed_id"
    )
    valid_ids = collect_sorted(
        validate_files(files_df, TEXT_COLUMNS).filter("verdict = 'ok'"), "feed_id"
    )
    assert accepted_ids == valid_ids == list(map(int, loaded_phones))
