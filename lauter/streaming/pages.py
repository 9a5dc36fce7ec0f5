"""Streaming jobs that assemble feeds from paginated API responses and track request metrics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from lauter.directory import PAGE_SIZE
from lauter.functions.times import utc_hour
from lauter.operators.joins import join_lookup, broadcast_if_small
from lauter.operators.paging import (
    FEED_KEYS,
    PAGE_KEYS,
    SCAN_KEYS,
    classify_pages,
    get_landed_pages,
    get_page_metadata,
    scan_outcomes,
)
from lauter.plans.warehouse import Warehouse
from lauter.sources.files import Folder
from lauter.sources.keyed_tables import KeyedTable
from lauter.sources.scratch import materialize
from lauter.sources.snapshots import with_feed_file_path
from lauter.streaming.running import read_partitions, start, build_foreach_batch_writer

_PAGE_SCHEMA = "feed_id bigint, run_date date, attempt int, page int, body string"
_RECEIVED_SCHEMA = f"{_PAGE_SCHEMA}, fault string, element_count int, batch bigint"
_LANDED_SCHEMA = f"{_PAGE_SCHEMA}, records_before bigint, landing string"


class PageAssembler:
    """Buffers out-of-order pages and lands a feed as soon as one of its attempts is complete.

    Pending pages are stored in one directory per micro-batch, because a large feed would not fit in
    per-feed state. Each scan's row in `scan_progress` records its first batch, so older directories
    are not reread. Landed pages become visible only once that row references their `landing` id, so
    an interrupted or replayed batch exposes no partial or duplicate output.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.received_path = warehouse.path("received_pages")
        self.landed_path = warehouse.path("assembled_pages")
        self.scans = KeyedTable(self.spark, warehouse.path("scan_progress"), SCAN_KEYS)

    def status(self) -> DataFrame:
        """Return the attempt count and the landed page and record counts per feed and run date."""
        return self._feeds().drop("landing")

    def snapshot(self, run_date: date) -> DataFrame:
        """Return a run date's landed pages in the `Snapshots.read` schema, ready to load."""
        pages_df = read_partitions(
            self.spark, self.landed_path, _LANDED_SCHEMA, "run_date", [run_date]
        )
        landed_scans_df = self._feeds().withColumnRenamed("landed_attempt", "attempt")
        committed_df = join_lookup(
            pages_df, landed_scans_df, [*SCAN_KEYS, "landing"], "left_semi"
        )
        return with_feed_file_path(
            committed_df.selectExpr(
                "run_date", "feed_id", "page", "records_before", "body AS content"
            )
        )

    def add(self, responses: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless already stored, then evaluate and update the affected scans."""
        batch_dir = Folder(self.spark, f"{self.received_path}/batch={batch_id}")
        if not batch_dir.has("_SUCCESS"):
            pages_df = classify_pages(responses).drop("fetched_at", "http_status")
            pages_df.write.mode("append").parquet(batch_dir.path)

        pending_df = materialize(self._unfinished_scans(batch_id))
        scan_count, first_batch_id = pending_df.agg(
            count("*"), F.min("first_batch")
        ).first()
        received_df = self._received(
            range(first_batch_id, batch_id + 1) if scan_count else []
        )

        def get_scan_pages(scans_df: DataFrame) -> DataFrame:
            return join_lookup(
                received_df,
                broadcast_if_small(scans_df, 64 * scan_count),
                SCAN_KEYS,
                "left_semi",
            )

        metadata_df = materialize(get_page_metadata(get_scan_pages(pending_df)))
        landing_id = lit(uuid4().hex)
        outcomes_df = materialize(
            scan_outcomes(metadata_df, PAGE_SIZE).join(pending_df, SCAN_KEYS)
        )
        pages_df = get_landed_pages(
            get_scan_pages(outcomes_df.filter("landed")), metadata_df, outcomes_df
        )
        pages_df.withColumn("landing", landing_id).write.parquet(
            self.landed_path, "append", "run_date"
        )
        progress_df = outcomes_df.withColumn("landing", when(col("landed"), landing_id))
        progress_cols = ["first_batch", "stop_page", "record_count", "landing"]
        self.scans.upsert(progress_df.select(*SCAN_KEYS, *progress_cols))

    def _received(self, batch_ids: Iterable[int]) -> DataFrame:
        return read_partitions(
            self.spark, self.received_path, _RECEIVED_SCHEMA, "batch", batch_ids
        )

    def _unfinished_scans(self, batch_id: int) -> DataFrame:
        """Return the batch's scans that have not landed yet, each with its `first_batch`."""
        batch_scans_df = (
            self._received([batch_id])
            .groupBy(*SCAN_KEYS)
            .agg(F.min("batch").alias("first_batch"))
        )
        if not self.scans.exists():
            return batch_scans_df
        existing_df = self.scans.lookup(batch_scans_df, batch_scans_df.count())
        existing_df = existing_df.withColumnRenamed("first_batch", "began")
        pending_df = join_lookup(batch_scans_df, existing_df, SCAN_KEYS, "left").filter(
            "landing IS NULL"
        )
        return pending_df.select(
            *SCAN_KEYS, least("began", "first_batch").alias("first_batch")
        )

    def _feeds(self) -> DataFrame:
        struct_fields = "attempt AS landed_attempt, stop_page - 1L AS page_count, record_count, landing"
        latest_landed = expr(
            f"max(struct({struct_fields})) FILTER (WHERE landing IS NOT NULL) AS landed"
        )
        feeds_df = (
            self.scans.read()
            .groupBy(*FEED_KEYS)
            .agg(count("*").alias("attempt_count"), latest_landed)
        )
        return feeds_df.select(*FEED_KEYS, "attempt_count", "landed.*")


def assemble_pages(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch of responses to a `PageAssembler`."""
    writer = responses.writeStream.foreachBatch(PageAssembler(warehouse).add)
    return start(writer, warehouse, "scan_progress", every)


def compute_hourly_request_metrics(responses: DataFrame) -> DataFrame:
    """Count requests, retries, failures and records per UTC hour, for batch or streaming input.

    Response bodies are reduced to metrics first, so only a few numbers per request are shuffled and
    held in state. Streaming does no map-side combine before the shuffle, so each task first
    deduplicates its Arrow batches. This is stateless and reduces skew from often repeated requests.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    fault = col("fault")
    requests_df = classify_pages(responses).select(
        *PAGE_KEYS, "fetched_at", "fault", "element_count"
    )
    return (
        requests_df.mapInArrow(deduplicate_batches, requests_df.schema)
        .dropDuplicates(PAGE_KEYS)
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(col("attempt") > 1).alias("retry_count"),
            count_if(fault == "no_response").alias("no_response"),
            count_if(fault == "http_error").alias("http_errors"),
            count_if(fault == "not_array").alias("bad_bodies"),
            count_if(fault.isNull()).alias("good_pages"),
            F.sum(coalesce("element_count", lit(0))).alias("record_count"),
        )
    )


def watch_fetching(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains hourly request metrics in the `fetch_health` table."""
    table = warehouse.table("fetch_health")
    writer = build_foreach_batch_writer(
        compute_hourly_request_metrics(responses), table.replace, mode="complete"
    )
    return start(writer, warehouse, "fetch_health", every)
