"""Query entry points that run the data quality reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.directory import PAGE_SIZE, TEXT_COLUMNS
from lauter.operators.expectations import RESULT_COLUMNS
from lauter.operators.paging import classify_pages, get_page_metadata, scan_outcomes
from lauter.operators.records import validate_files
from lauter.plans.data_folder import read_cleaned, read_staged
from lauter.plans.warehouse import Warehouse
from lauter.quality import (
    declared,
    estimates,
    feeds,
    losses,
    profile,
    repairs,
    violations,
)
from lauter.sources.inputs import read_input, read_raw
from lauter.sources.scratch import materialize


def page_scan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each extraction attempt ended, and whether it is selected for landing.

    Returns one row per feed, date and attempt. Check this first when a feed is missing from a
    snapshot.
    """
    page_metadata = get_page_metadata(
        classify_pages(read_input(spark, data_dir, "api_pages"))
    )
    return scan_outcomes(materialize(page_metadata), PAGE_SIZE).drop("feed_failed")


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that the API returned on multiple pages of one scan.

    Listings that shift between requests are returned twice, causing duplicates in the raw table.
    """
    return feeds.find_cross_page_duplicates(read_input(spark, data_dir, "api_pages"))


def snapshot_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot file and report whether it would load or why it would be rejected.

    This is cheaper than a load, so invalid files can be reported upstream before one starts.
    """
    return validate_files(
        read_input(spark, data_dir, "snapshot_files"), TEXT_COLUMNS
    ).select(
        "file_path",
        "run_date",
        "feed_id",
        "verdict",
        "size_bytes",
        "element_count",
        "bad_elements",
    )


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types per snapshot date, including those not in the raw schema.

    Returns one row per date, field and type. The load ignores unknown fields, so renames and type
    changes are visible only here.
    """
    return feeds.profile_json_fields(read_input(spark, data_dir, "snapshot_files"))


def source_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each feed's snapshot based on its records' update timestamps.

    Returns one row per date and feed. Use it to detect feeds that deliver daily but are stale.
    """
    return feeds.summarize_update_times(read_input(spark, data_dir, "snapshot_files"))


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed scans and invalid files to identify feeds to escalate to their owners.

    Returns one row per feed with its last successful date, last failure and whether it is failing.
    """
    responses = read_input(spark, data_dir, "api_pages")
    return feeds.summarize_feed_reliability(
        responses, read_input(spark, data_dir, "snapshot_files")
    )


def cross_feed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids delivered by multiple feeds on one date, which per-feed checks cannot detect.

    Multiple variants mean the feeds conflict, and only the tie-breaker decides what is published.
    """
    return feeds.find_cross_feed_duplicates(
        read_input(spark, data_dir, "snapshot_files")
    )


def null_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate the not-null assertions in each layer.

    Assertions report only counts; this includes enough detail to find and fix each row at its
    source.
    """
    return violations.find_null_violations(read_raw(spark, data_dir))


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values in each candidate key, with their counts.

    Shows whether ids, names, phone numbers or websites can uniquely identify a brewery.
    """
    return violations.find_uniqueness_violations(read_raw(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brewery types outside the accepted set in each layer.

    `repairable` distinguishes case or padding issues from unknown types.
    """
    return violations.find_unaccepted_types(read_raw(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that occur more than once in a load, as exact duplicates or conflicting records.

    Returns one row per load and id. Exact duplicates are harmless, while multiple variants indicate
    inconsistent source data.
    """
    return violations.find_duplicates_within_loads(read_raw(spark, data_dir))


def expectations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's column expectation violations per state to trace invalid records."""
    return violations.count_violations_by(read_raw(spark, data_dir), "state_province")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid raw rows separately and return the invalid ones with their reasons.

    Every row goes to exactly one of the two tables, so a few invalid rows need not block the rest.
    """
    return violations.quarantine(read_raw(spark, data_dir), Warehouse.scratch(spark))


def declared_assertion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined assertions against the four layers.

    Returns one row per assertion. Adding a check takes a new table row and no code change.
    """
    return declared.run_declared_assertions(
        read_input(spark, data_dir, "declared_assertions"), read_raw(spark, data_dir)
    )


def suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per expectation in each valid stored suite.

    All suites share one scan of the raw table. Invalid documents are logged and skipped.
    """
    documents = read_input(spark, data_dir, "expectation_suites")
    results = declared.run_stored_suites(documents, read_raw(spark, data_dir))
    return results.select("suite_file", *RESULT_COLUMNS)


def suite_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored suite's status (passed, failed or invalid) and counts.

    Returns one row per document, so an invalid suite is not mistaken for one with no failures.
    """
    documents = read_input(spark, data_dir, "expectation_suites")
    return declared.summarize_stored_suites(documents, read_raw(spark, data_dir))


def layer_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule drops between the raw and summary layers, per load.

    The counts reconcile to each load's raw row count, which helps explain unexpectedly low totals.
    """
    return losses.count_dropped_rows_by_rule(read_raw(spark, data_dir))


def dedup_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries whose latest records share a timestamp but have conflicting values.

    Returns one row per id with the differing columns. The row published for these ids is
    deterministic but arbitrary.
    """
    return losses.find_tie_conflicts(read_staged(spark, data_dir))


def stale_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned breweries whose newer records were nameless or not in the United States.

    The filters run before deduplication, so these are published from a record that is out of date.
    """
    return losses.find_stale_records(read_raw(spark, data_dir))


def country_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the United States filter keeps and loses for each country value.

    One row per normalized country. Lost ids under an alias such as USA are missing from every
    report.
    """
    return losses.summarize_country_filter_losses(read_staged(spark, data_dir))


def repaired_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the state summary after fixing country aliases, missing states and state spellings.

    Returns one row per state with its published total, to show the impact of new cleaning rules.
    """
    return repairs.summarize_after_repairs(read_staged(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding, cardinality and length of each raw text column.

    Returns one row of exact statistics per column, as a basis for choosing new checks.
    """
    return profile.profile_columns(read_raw(spark, data_dir), TEXT_COLUMNS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state and city spelling variants that split one place across multiple summary rows.

    Returns one row per spelling with its most frequent variant, usable as a correction lookup.
    """
    columns = ["state_province", "city"]
    return profile.find_spelling_variants(
        read_cleaned(spark, data_dir, *columns), columns
    )


def deprecated_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deprecated state and street columns with their replacements.

    Returns one row per field and result, showing if the old field is still needed as a fallback.
    """
    replacements = {
        "deprecated_state": "state_province",
        "deprecated_street": "address_1",
    }
    cleaned = read_cleaned(spark, data_dir, *replacements, *replacements.values())
    return profile.compare_deprecated_fields(cleaned, replacements)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each load's identifying columns.

    Returns one row per load and column. Far fewer distinct than non-null values suggest a
    duplicated load.
    """
    columns = ["id", "name", "city", "postal_code", "phone", "website_url"]
    return estimates.estimate_distinct_counts(read_raw(spark, data_dir), columns)


def approx_rolling_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct listings per state from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so the rollup needs no raw rows.
    """
    sketches = estimates.store_daily_sketches(
        read_raw(spark, data_dir), Warehouse.scratch(spark)
    )
    return estimates.estimate_rolling_listings(sketches)


def approx_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's coordinate quantiles for use as range check bounds.

    Returns one row per state, axis and percentile, without sorting the table.
    """
    return estimates.estimate_coordinate_quantiles(read_staged(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values and hot keys that occur in at least 0.5% of the raw rows.

    Uses a single-pass sketch. Run it to check for skew before joining or matching on a column.
    """
    columns = ["id", "name", "phone", "website_url", "postal_code", "state_province"]
    return estimates.estimate_frequent_values(read_raw(spark, data_dir), columns)


def sampled_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw table's failure rates from a 10% random sample."""
    return estimates.estimate_failure_rates(read_raw(spark, data_dir))
