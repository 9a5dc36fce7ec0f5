"""One query for each source, sink, transformation and data quality check in the daily job."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.directory import ACCEPTED_TYPES, HOME_COUNTRY, TEXT_COLUMNS
from lauter.errors import JobFailed
from lauter.functions import flags, numbers, text, times
from lauter.operators import (
    assertions,
    columns,
    expectations,
    ranking,
    records,
    summaries,
)
from lauter.plans import checks, layers
from lauter.plans.data_folder import (
    API_DATE,
    INGESTED_AT,
    LOADED_AT,
    read_cleaned,
    create_scratch_warehouse,
)
from lauter.plans.extract import extract
from lauter.plans.warehouse import Warehouse
from lauter.sources.api import RecordedPageSource
from lauter.sources.inputs import read_input, read_raw

_ROW_KEYS = ("id", "ingestion_timestamp")


# Sources and sinks


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot for a run date and return its lines, one per page."""
    warehouse = Warehouse.scratch(spark)
    extract(
        RecordedPageSource(read_input(spark, data_dir, "api_pages")),
        warehouse,
        API_DATE,
    )
    snapshot_df = warehouse.snapshots().read()
    return snapshot_df.select("feed_id", "page", "records_before", "content")


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `raw_arrivals` into the raw table, overwrite it with `raw_breweries`, and read it."""
    warehouse = Warehouse.scratch(spark)
    for table_name in ("raw_arrivals", "raw_breweries"):
        warehouse.replace_raw(read_input(spark, data_dir, table_name))
    return warehouse.layer("raw")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table by its catalog name."""
    return create_scratch_warehouse(spark, data_dir).layer("raw")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged and cleaned views and read the cleaned view."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.publish_views(LOADED_AT)
    return warehouse.layer("cleaned")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary as a catalog table and read it by name."""
    warehouse = Warehouse.scratch(spark)
    cleaned_df = read_cleaned(spark, data_dir, *layers.SUMMARY_INPUTS)
    warehouse.publish_table("summary", layers.summarize(cleaned_df))
    return warehouse.layer("summary")


# Projections and filters


def _read_file_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    files_df = read_input(spark, data_dir, "snapshot_files")
    return records.conform_records(files_df, fields, ["file_path"])


def conform_string_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all valid snapshot files into the raw table's string columns."""
    return _read_file_records(spark, data_dir, *TEXT_COLUMNS)


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give all `raw_arrivals` rows the same ingestion timestamp, as a single load."""
    arrivals_df = read_input(spark, data_dir, "raw_arrivals")
    return columns.add_fixed_timestamp(arrivals_df, "ingestion_timestamp", INGESTED_AT)


def cast_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the raw columns to match the staged layer."""
    return columns.cast_rename(read_raw(spark, data_dir), layers.CASTS, layers.RENAMES)


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing timestamp to all raw rows."""
    return columns.add_query_timestamp(
        read_raw(spark, data_dir), "loaded_at", LOADED_AT
    )


def drop_null_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null name or state."""
    return columns.drop_nulls(read_raw(spark, data_dir), "name", "state_province")


def filter_normalized_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows in the United States, however that is cased or padded."""
    return columns.keep_normalized(read_raw(spark, data_dir), "country", HOME_COUNTRY)


def flag_all_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows whose latitude and longitude both parse as numbers."""
    has_coordinates = flags.all_not_null(
        numbers.safe_double("latitude"), numbers.safe_double("longitude")
    )
    return read_raw(spark, data_dir).select(
        *_ROW_KEYS, has_coordinates.alias("has_coordinates")
    )


def flag_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows with a non-blank website URL."""
    has_website = flags.non_blank("website_url").alias("has_website")
    return read_raw(spark, data_dir).select(*_ROW_KEYS, "website_url", has_website)


# Conversions


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's category alongside its trimmed, lowercase form."""
    category = text.normalized("brewery_type").alias("category")
    return read_raw(spark, data_dir).select(*_ROW_KEYS, "brewery_type", category)


def safe_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's coordinates to doubles; unparseable values become null."""
    coordinate_cols = (
        numbers.safe_double(col_name).alias(col_name)
        for col_name in ("longitude", "latitude")
    )
    return read_raw(spark, data_dir).select(*_ROW_KEYS, *coordinate_cols)


def safe_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each snapshot record's `updated_at` to a timestamp; unparseable values become null."""
    records_df = _read_file_records(spark, data_dir, "updated_at")
    return records_df.withColumn("instant", times.safe_timestamp("updated_at"))


def _count_openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    count_exprs = summaries.category_counts("brewery_type", ["planning", "closed"])
    return read_raw(spark, data_dir).groupBy("state_province", "city").agg(*count_exprs)


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of `planning` to `closed` rows per city, or null if none are closed."""
    ratio = numbers.safe_ratio("planning", "closed")
    return _count_openings_and_closures(spark, data_dir).withColumn("ratio", ratio)


def round_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `planning` to `closed` ratio per city as a percentage with two decimals."""
    percent = numbers.rounded_percent("planning", "closed")
    return _count_openings_and_closures(spark, data_dir).withColumn("percent", percent)


# Aggregation and ranking


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per state, without normalizing state names."""
    return summaries.group_count(read_raw(spark, data_dir), ["state_province"])


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per state, with one column per accepted category."""
    count_exprs = summaries.category_counts("brewery_type", ACCEPTED_TYPES)
    return read_raw(spark, data_dir).groupBy("state_province").agg(*count_exprs)


def coverage_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows with a website in each load."""
    website_pct = summaries.coverage_percent(flags.non_blank("website_url")).alias(
        "pct_with_websites"
    )
    return read_raw(spark, data_dir).groupBy("ingestion_timestamp").agg(website_pct)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each id, without filtering on name or country."""
    raw_df = read_raw(spark, data_dir)
    return ranking.latest_per_key(
        raw_df, ["id"], "ingestion_timestamp", TEXT_COLUMNS[1:]
    )


# Data quality checks


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a null id or name."""
    return assertions.find_null_rows(read_raw(spark, data_dir), ["id", "name"])


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in `raw_arrivals`."""
    return assertions.find_duplicate_values(
        read_input(spark, data_dir, "raw_arrivals"), ["id"]
    )


def assert_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw categories outside the accepted set."""
    return assertions.find_unaccepted_values(
        read_raw(spark, data_dir), "brewery_type", ACCEPTED_TYPES
    )


def assertion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twelve assertions as a dry run, without publishing or saving anything."""
    return checks.assertion_results(
        layers.build_layer_dataframes(read_raw(spark, data_dir))
    )


def _run_expectations(
    spark: SparkSession, data_dir: str, *suite_expectations: expectations.Expectation
) -> DataFrame:
    suite = expectations.Suite("single_check", suite_expectations)
    results_df = expectations.evaluate_suite(read_raw(spark, data_dir), suite)
    return results_df.select(*expectations.RESULT_COLUMNS[1:])


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids and names in the raw table."""
    return _run_expectations(
        spark, data_dir, expectations.NotNull("id"), expectations.NotNull("name")
    )


def expect_row_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table's row count is within the expected bounds for one load."""
    return _run_expectations(
        spark, data_dir, checks.get_row_count_bounds(checks.raw_suite())
    )


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a category outside the accepted set."""
    return _run_expectations(
        spark, data_dir, expectations.InSet("brewery_type", ACCEPTED_TYPES)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw rows only if the suite passes; return its statistics and a `published` flag."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    with suppress(JobFailed):
        checks.validate(raw_df, checks.VALIDATION_TARGET, checks.raw_suite(), warehouse)
        warehouse.replace_raw(raw_df)
    stats_df = expectations.suite_statistics(
        warehouse.table("validation_results").read()
    )
    return stats_df.withColumn("published", lit(warehouse.table("raw").exists()))
