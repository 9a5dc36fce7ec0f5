"""Test that streaming results match batch results across micro-batches, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pytest

from lauter.directory import FILE_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from lauter.plans.data_folder import LOADED_AT
from lauter.plans.incremental import CleanedTable
from lauter.plans.load import load_raw
from lauter.sql_text import load_statement
from lauter.streaming import files, pages, rows
from lauter.streaming.running import read_stream
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    RUN_DATE,
    make_listings,
    create_page_df,
    create_raw_df,
    collect_sorted,
    scan,
    write_table,
)

TABLES = generate_edge_case_tables()
RAW_ROWS = TABLES["raw_breweries"]
ALL_RAW_ROWS = TABLES["raw_arrivals"] + RAW_ROWS


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Stream three files over two runs, simulating a crash before the first run's last commit."""

    def run_with_restart(start_query, records, schema, **kwargs):
        source_dir = tmp_path / "arriving [files]"
        for file_indices in ([0, 1], [2]):
            for file_index in file_indices:
                write_table(
                    source_dir / f"{file_index}.parquet", records[file_index::3], schema
                )
            stream_df = read_stream(spark, str(source_dir), schema, batch_bytes=1)
            start_query(stream_df, warehouse, **kwargs).awaitTermination()
            if file_indices == [0, 1]:
                # Delete the second micro-batch's commit file so that it is replayed on restart.
                (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
                for name in ("1", ".1.crc"):
                    (commits_dir / name).unlink()

    return run_with_restart


def test_staged_rows_are_written_exactly_once(feed, warehouse, odd_dir):
    assert rows.DistinctRowsTable(warehouse).read().count() == 0
    feed(rows.stage_distinct, ALL_RAW_ROWS, RAW_SCHEMA, loaded_at=LOADED_AT)
    expected = run_sql(load_statement("stream_staged_distinct"), odd_dir)
    assert_same_rows(rows.DistinctRowsTable(warehouse).read(), expected)


def test_late_rows_update_results_for_their_original_date(feed, warehouse, odd_dir):
    feed(rows.watch_expectations, ALL_RAW_ROWS, RAW_SCHEMA)
    expected = run_sql(load_statement("stream_daily_expectations"), odd_dir)
    assert_same_rows(warehouse.table("daily_verdicts").read(), expected)


def test_each_file_is_loaded_or_quarantined_exactly_once(feed, warehouse, odd_dir):
    feed(files.load_files, TABLES["snapshot_files"], FILE_SCHEMA)
    expected_history = run_sql(load_statement("stream_snapshot_load"), odd_dir)
    assert_same_rows(files.read_loaded_history(warehouse), expected_history)
    rejected_sql = f"""
        SELECT file_path, run_date, feed_id, verdict AS reason
        FROM ({load_statement("checked_files")}) WHERE NOT accepted"""
    assert_same_rows(
        files.read_quarantined_files(warehouse), run_sql(rejected_sql, odd_dir)
    )


def test_each_request_is_counted_exactly_once(feed, warehouse, odd_dir):
    feed(pages.watch_fetching, TABLES["api_pages"], PAGE_SCHEMA)
    expected = run_sql(load_statement("stream_fetch_health"), odd_dir)
    assert_same_rows(warehouse.table("fetch_health").read(), expected)


def test_assembles_out_of_order_pages(feed, warehouse, odd_dir):
    feed(pages.assemble_pages, TABLES["api_pages"], PAGE_SCHEMA)
    assembler = pages.PageAssembler(warehouse)
    assert warehouse.spark.read.parquet(assembler.received_path).count() == len(
        TABLES["api_pages"]
    )
    assert_same_rows(
        assembler.status(), run_sql(load_statement("stream_page_assembly"), odd_dir)
    )
    expected = run_sql(load_statement("snapshot_write"), odd_dir)
    assert collect_sorted(
        assembler.snapshot(RUN_DATE), "feed_id", "page", "records_before"
    ) == sorted(
        (row["feed_id"], row["page"], row["records_before"])
        for row in expected.to_pylist()
    )


def test_snapshot_uses_only_latest_complete_attempt(spark, warehouse):
    assembler = pages.PageAssembler(warehouse)
    first_attempt = scan(1, make_listings(2, "first"), [])
    second_attempt = scan(1, make_listings(1, "second"), [], attempt=2)

    assembler.add(
        create_page_df(spark, first_attempt[1:], second_attempt[1:]), batch_id=0
    )
    assert assembler.snapshot(RUN_DATE).count() == 0
    for batch_id, page, expected_ids in [
        (1, first_attempt[0], ["first0", "first1"]),
        (2, second_attempt[0], ["second0"]),
    ]:
        assembler.add(create_page_df(spark, [page]), batch_id)
        load_raw(assembler.snapshot(RUN_DATE), warehouse, RUN_DATE)
        assert collect_sorted(warehouse.layer("raw"), "id") == expected_ids


def test_batches_before_scan_start_are_not_reread(spark, warehouse):
    assembler = pages.PageAssembler(warehouse)
    assembler.add(create_page_df(spark, scan(1, make_listings(1), [])), batch_id=0)
    Path(assembler.received_path, "batch=0", "made-up-damage.parquet").write_text(
        "no Parquet"
    )
    assembler.add(
        create_page_df(spark, scan(1, make_listings(1)), scan(2, make_listings(2), [])),
        batch_id=1,
    )
    assert collect_sorted(assembler.status(), "feed_id", "record_count") == [
        (1, 1),
        (2, 2),
    ]


def test_stream_refuses_to_overwrite_rows_from_another_writer(spark, warehouse):
    cleaned_table = CleanedTable(warehouse)
    cleaned_table.merge(create_raw_df(spark, RAW_ROWS))
    with pytest.raises(ValueError, match="this stream alone"):
        cleaned_table.take_winners(cleaned_table.table.read(), batch_id=0)
