"""Pre-load data quality reports on API responses and snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from lauter.directory import PAGE_SIZE, TEXT_COLUMNS
from lauter.functions import json_text
from lauter.functions.flags import digest
from lauter.functions.numbers import percent
from lauter.functions.times import safe_timestamp
from lauter.operators.columns import drop_nulls
from lauter.operators.paging import (
    FEED_KEYS,
    classify_pages,
    get_landed_pages,
    get_page_metadata,
    scan_outcomes,
)
from lauter.operators.records import (
    validate_files,
    conform_records,
    is_accepted,
    explode_elements,
)
from lauter.operators.summaries import group_count
from lauter.sources.scratch import materialize


def find_cross_page_duplicates(responses: DataFrame) -> DataFrame:
    """Find ids on multiple pages of a landed scan, as happens when listings shift mid-scan."""
    page_metadata = materialize(get_page_metadata(classify_pages(responses)))
    pages = get_landed_pages(
        responses, page_metadata, scan_outcomes(page_metadata, PAGE_SIZE)
    )
    page_keys = ["run_date", "feed_id", "page"]
    ids = explode_elements(
        pages.withColumnRenamed("body", "content"), ["id"], page_keys
    )
    # Each page is already in a single partition, so counting per page needs no shuffle.
    return (
        group_count(ids, [*page_keys, "id"])
        .groupBy("run_date", "feed_id", "id")
        .agg(
            F.sum("row_count").alias("occurrences"),
            count("*").alias("page_count"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter("page_count > 1 AND id IS NOT NULL")
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Profile the fields and JSON types in accepted files per run date, with first-seen dates."""
    file_keys = ["run_date", "feed_id"]
    objects = files.select(
        *file_keys, explode(json_text.field_types("content")).alias("fields")
    )
    # The outer explode keeps a row for empty objects, so counting first rows counts every object.
    fields = objects.select(*file_keys, posexplode_outer("fields").alias("at", "field"))
    field_keys = [
        col("field.name").alias("field_name"),
        col("field.kind").alias("json_kind"),
    ]
    counts = materialize(
        fields.groupBy("run_date", *field_keys).agg(
            count("*").alias("record_count"),
            count_distinct("feed_id").alias("feed_count"),
            expr("count_if(coalesce(at, 0) = 0)").alias("first_fields"),
        )
    )
    totals = counts.groupBy("run_date").agg(F.sum("first_fields").alias("objects"))
    field_window = Window.partitionBy("field_name", "json_kind")
    return (
        counts.filter("field_name IS NOT NULL")
        .join(totals, "run_date")
        .select(
            *counts.columns[:-1],
            percent("record_count", "objects").alias("record_percent"),
            col("field_name").isin(*TEXT_COLUMNS).alias("is_loaded"),
            F.min("run_date").over(field_window).alias("first_seen"),
        )
    )


def summarize_update_times(files: DataFrame) -> DataFrame:
    """Count missing, valid and invalid `updated_at` values per accepted file, with their range."""
    records = conform_records(files, ["updated_at"], ["run_date", "feed_id"])
    records = records.withColumn("instant", safe_timestamp("updated_at"))
    return records.groupBy("run_date", "feed_id").agg(
        count("*").alias("record_count"),
        (count("*") - count("updated_at")).alias("missing_count"),
        count("instant").alias("valid_count"),
        (count("updated_at") - count("instant")).alias("invalid_count"),
        F.min("instant").alias("oldest_update"),
        F.max("instant").alias("newest_update"),
    )


def summarize_feed_reliability(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Count failed attempts and run dates per feed, and flag feeds whose latest date failed.

    An attempt is an API scan or a snapshot file. A date counts as delivered if any attempt
    succeeded. `last_fault` is the reason for the most recent failure.
    """
    outcomes = scan_outcomes(
        materialize(get_page_metadata(classify_pages(responses))), PAGE_SIZE
    )
    api_attempts = outcomes.selectExpr(
        *FEED_KEYS, "attempt", "nullif(outcome, 'complete') AS fault"
    )
    rejection_reason = when(~is_accepted(), col("verdict"))
    validated_files = validate_files(files, TEXT_COLUMNS)
    file_attempts = validated_files.select(
        *FEED_KEYS, lit(1).alias("attempt"), rejection_reason.alias("fault")
    )
    failure = when(isnotnull("fault"), struct("run_date", "attempt", "fault"))
    is_delivered = col("failed_tries") < col("tries")
    return (
        api_attempts.unionByName(file_attempts)
        .groupBy(*FEED_KEYS)
        .agg(
            count("*").alias("tries"),
            count("fault").alias("failed_tries"),
            F.max(failure).alias("failure"),
        )
        .groupBy("feed_id")
        .agg(
            count("*").alias("run_dates"),
            count_if(~is_delivered).alias("failed_dates"),
            F.sum("tries").alias("tries"),
            F.sum("failed_tries").alias("failed_tries"),
            F.max("failure")["fault"].alias("last_fault"),
            F.max(when(is_delivered, col("run_date"))).alias("last_delivered"),
            max_by(~is_delivered, "run_date").alias("is_failing"),
        )
    )


def find_cross_feed_duplicates(files: DataFrame) -> DataFrame:
    """Find ids delivered by multiple feeds on one run date, and count their distinct records."""
    records = drop_nulls(conform_records(files, TEXT_COLUMNS, FEED_KEYS), "id")
    return (
        records.withColumn("variant", digest(*TEXT_COLUMNS))
        .groupBy("run_date", "id")
        .agg(
            count_distinct("feed_id").alias("feed_count"),
            count_distinct("variant").alias("variant_count"),
        )
        .filter("feed_count > 1")
    )
