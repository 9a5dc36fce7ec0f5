"""Extract paginated API responses into a snapshot for each run date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from lauter.directory import PAGE_SIZE
from lauter.functions.times import to_utc
from lauter.operators.paging import (
    FEED_KEYS,
    classify_pages,
    get_landed_pages,
    get_page_metadata,
    scan_outcomes,
)
from lauter.operators.records import explode_elements
from lauter.plans.warehouse import Warehouse
from lauter.sources.api import (
    LivePageSource,
    PageSource,
    RecordedPageSource,
    RetryPolicy,
    scan_with_retries,
)
from lauter.sources.scratch import materialize

log = logging.getLogger(__name__)


def extract(
    source: PageSource, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Write each feed's latest complete attempt to the snapshot for `run_date` (default: today).

    Feeds without a complete attempt are skipped, with the reason recorded in `scan_outcomes`. If a
    live source is entirely unavailable, this raises and preserves the date's existing snapshot.
    Returns the number of records landed.
    """
    run_date = run_date or to_utc().date()
    responses = source(run_date)
    page_metadata = materialize(get_page_metadata(classify_pages(responses)))

    outcomes_table = warehouse.table("scan_outcomes")
    observation = Observation()
    outcomes = scan_outcomes(page_metadata, PAGE_SIZE).observe(
        observation,
        count_if("landed").alias("landed"),
        count_if("feed_failed").alias("failed"),
        expr("coalesce(sum(if(landed, record_count, 0)), 0) AS records"),
    )
    outcomes = outcomes_table.replace_partitions(outcomes, "run_date", [run_date])
    landed_count, failed_count, record_count = observation.get.values()
    if failed_count:
        log.warning(
            "%s: %d feeds failed, see %s", run_date, failed_count, outcomes_table.path
        )

    warehouse.snapshots().write(
        get_landed_pages(responses, page_metadata, outcomes), [run_date]
    )
    log.info("%s: landed %d records of %d feeds", run_date, record_count, landed_count)
    return record_count


def extract_with_retries(
    source: RecordedPageSource | LivePageSource,
    warehouse: Warehouse,
    run_dates: Sequence[date],
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Land the first complete attempt per feed and date, and return each feed's status.

    The result is also stored in `feed_tries`. Feeds that exhaust their retries are logged and do
    not block other feeds.
    """
    attempts = scan_with_retries(source, run_dates, retry_policy)
    warehouse.snapshots().write(get_landed_pages(*attempts), run_dates)

    sorted_attempts = sort_array(collect_list(struct("attempt", "outcome")))
    feeds = attempts.outcomes.groupBy(*reversed(FEED_KEYS)).agg(
        when(bool_or("landed"), "landed").otherwise("failed").alias("status"),
        F.max("attempt").alias("try_count"),
        array_join(sorted_attempts["outcome"], ",").alias("outcomes"),
        ((count("*") - 1) * retry_policy.delay_seconds)
        .cast("long")
        .alias("waited_seconds"),
        F.max(when(col("landed"), col("record_count"))).alias("landed_records"),
    )
    status_table = warehouse.table("feed_tries")
    feeds = status_table.replace_partitions(feeds, "run_date", run_dates)
    if failed_count := feeds.filter("status = 'failed'").count():
        log.warning("%d feeds stayed down, see %s", failed_count, status_table.path)
    return feeds


def landed_records(pages: DataFrame) -> DataFrame:
    """Explode landed pages into one row per record, with its position in the feed, id and JSON."""
    return explode_elements(
        pages, ["id"], ["feed_id", "page", "records_before"]
    ).selectExpr(
        "feed_id",
        "records_before + record_no AS record_no",
        "page",
        "id",
        "record_json",
    )
