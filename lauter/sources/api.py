"""API response sources that replay a recording or fetch the live directory on the executors.

Both return one `PAGE_SCHEMA` row per request, so extraction can use them interchangeably.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.directory import PAGE_SCHEMA, PAGE_SIZE
from lauter.errors import SourceUnavailable
from lauter.operators.joins import union_all
from lauter.operators.paging import (
    FEED_KEYS,
    SCAN_KEYS,
    classify_pages,
    get_page_metadata,
    scan_outcomes,
)
from lauter.sources.http import Fetcher
from lauter.sources.scratch import materialize, materialize_counting

PageSource = Callable[[date], DataFrame]

_EMPTY_ARRAY = re.compile(r"\s*\[\s*\]\s*")


class RetryPolicy(NamedTuple):
    """Maximum retries for a failed feed, the delay before each retry, and the sleep function."""

    times: int = 2
    delay_seconds: float = 300
    sleep: Callable[[float], object] = time.sleep


class ScanAttempts(NamedTuple):
    """Responses from all attempts, with their `get_page_metadata` and `scan_outcomes` results."""

    responses: DataFrame
    facts: DataFrame
    outcomes: DataFrame


def scan_with_retries(
    source: RecordedPageSource | LivePageSource,
    run_dates: Sequence[date],
    retry_policy: RetryPolicy,
) -> ScanAttempts:
    """Scan all feeds for the given dates, retrying incomplete feeds after a delay.

    Failed feeds share a single delay per retry, during which no task occupies an executor.
    """
    pending_feeds_df = source.feeds_of(run_dates)
    attempts = []
    for attempt in range(1, retry_policy.times + 2):
        if attempts:
            retry_policy.sleep(retry_policy.delay_seconds)
        responses_df = source.scan(pending_feeds_df, attempt)
        page_metadata_df = materialize(get_page_metadata(classify_pages(responses_df)))
        outcomes_df = (
            pending_feeds_df.withColumn("attempt", lit(attempt))
            .join(scan_outcomes(page_metadata_df, PAGE_SIZE), SCAN_KEYS, "left")
            .fillna({"outcome": "missing_page", "stop_page": 1, "landed": False})
            .fillna(0)
            .withColumn(
                "feed_failed", ~col("landed") & lit(attempt > retry_policy.times)
            )
        )
        outcomes_df, failed_count = materialize_counting(outcomes_df, ~col("landed"))
        attempts.append(ScanAttempts(responses_df, page_metadata_df, outcomes_df))
        if not failed_count:
            break
        pending_feeds_df = outcomes_df.where("NOT landed").select(*FEED_KEYS)
    return ScanAttempts(*map(union_all, zip(*attempts)))


@dataclass(frozen=True)
class RecordedPageSource:
    """Replays a table of recorded responses."""

    responses: DataFrame

    def __call__(self, run_date: date) -> DataFrame:
        return self.responses.where(col("run_date") == run_date)

    def feeds_of(self, run_dates: Sequence[date]) -> DataFrame:
        """Return the distinct feed and run date pairs recorded for the given dates."""
        return (
            self.responses.where(col("run_date").isin(*run_dates))
            .select(*FEED_KEYS)
            .distinct()
        )

    def scan(self, feeds_df: DataFrame, attempt: int) -> DataFrame:
        """Return an attempt's responses, unfiltered by feed to avoid shuffling response bodies."""
        return self.responses.where(col("attempt") == attempt)


@dataclass(frozen=True)
class LivePageSource:
    """Paginates through every `feed_id` in `feeds` without knowing the page counts in advance.

    Each task fetches a page range sequentially and stops at an empty or failed page, so short feeds
    waste no requests. Longer feeds continue in further rounds, each covering twice as many pages as
    the last, with ranges fetched in parallel. Each round is materialized before it is evaluated, so
    executor loss cannot trigger a refetch that returns a different response.
    """

    feeds: DataFrame
    fetch: Fetcher
    retries: RetryPolicy = RetryPolicy()
    parallel_requests: int = 16
    page_size: int = PAGE_SIZE
    stretch_pages: int = 32
    widest_wave: int = 65_536

    def __call__(self, run_date: date) -> DataFrame:
        """Return the responses from all attempts. Raise `SourceUnavailable` if every feed fails."""
        attempts = scan_with_retries(self, [run_date], self.retries)
        landed_count, failed_count = attempts.outcomes.agg(
            count_if("landed"), count_if("feed_failed")
        ).first()
        if failed_count and not landed_count:
            raise SourceUnavailable(
                f"None of the {failed_count} feeds of {run_date} could be read"
            )
        return attempts.responses

    def feeds_of(self, run_dates: Sequence[date]) -> DataFrame:
        """Return every distinct combination of feed and run date."""
        dates = explode(lit(list(run_dates)).cast("array<date>")).alias("run_date")
        return self.feeds.select(col("feed_id").cast("long"), dates).distinct()

    def scan(self, feeds_df: DataFrame, attempt: int) -> DataFrame:
        """Fetch each feed from page 1 to its first empty or failed page."""
        cursors_df = feeds_df.selectExpr(
            *FEED_KEYS, f"{attempt} AS attempt", "1 AS next_page"
        )
        pending, round_dfs = True, []
        while pending:
            round_dfs.append(materialize(self._fetch_wave(cursors_df)))
            cursors_df, pending = materialize_counting(_advance_cursors(round_dfs[-1]))
        return union_all(round_dfs)

    def _fetch_wave(self, cursors_df: DataFrame) -> DataFrame:
        fetch = self.fetch
        page_size = self.page_size
        pages_per_range = self.stretch_pages
        schema = to_arrow_schema(StructType.fromDDL(PAGE_SCHEMA))

        def fetch_page_range(
            feed_id: int, run_date: date, attempt: int, first_page: int
        ) -> Iterator[dict]:
            for page in range(first_page, first_page + pages_per_range):
                request = {"feed_id": feed_id, "attempt": attempt, "page": page}
                status, body = fetch(**request, page_size=page_size)
                response = {
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "body": body,
                }
                yield {**request, **response, "run_date": run_date}
                if body is None or status >= 400 or _EMPTY_ARRAY.fullmatch(body):
                    return

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page_range in (row for batch in batches for row in batch.to_pylist()):
                yield pa.RecordBatch.from_pylist(
                    list(fetch_page_range(**page_range)), schema
                )

        start_page = col("next_page")
        page_count = least(greatest(start_page - 1, lit(1)), lit(self.widest_wave))
        range_starts = explode(
            sequence(start_page, start_page + page_count - 1, lit(pages_per_range))
        )
        return (
            cursors_df.select(*SCAN_KEYS, range_starts.alias("first_page"))
            .repartition(self.parallel_requests, "feed_id", "first_page")
            .mapInArrow(fetch_partition, PAGE_SCHEMA)
        )


def _advance_cursors(round_df: DataFrame) -> DataFrame:
    """Return each feed's next page after a round, omitting feeds with an empty or failed page."""
    has_records = coalesce(col("element_count") > 0, lit(False))
    return (
        classify_pages(round_df)
        .groupBy(*SCAN_KEYS)
        .agg(
            bool_and(has_records).alias("goes_on"),
            (F.max("page") + 1).alias("next_page"),
        )
        .where("goes_on")
    )
