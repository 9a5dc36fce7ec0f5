"""Batch jobs exposed as queries over a data directory, each using its own scratch warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from lauter.directory import RAW_SCHEMA
from lauter.errors import JobFailed
from lauter.functions.times import at_utc_hour, clock
from lauter.operators.expectations import RESULT_COLUMNS
from lauter.plans import checks, fallback, layers, load, retention
from lauter.plans.build import build_layers, summary_staleness
from lauter.plans.daily import DailyRun
from lauter.plans.data_folder import (
    API_DATE,
    INGESTED_AT,
    LOADED_AT,
    SNAPSHOT_DATE,
    read_cleaned,
    read_staged,
    create_scratch_warehouse,
)
from lauter.plans.extract import extract, extract_with_retries, landed_records
from lauter.plans.incremental import CleanedTable, IncrementalSummary
from lauter.plans.warehouse import Warehouse
from lauter.sources.api import RecordedPageSource, RetryPolicy
from lauter.sources.inputs import literal_frame, read_input, read_raw


def extract_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = API_DATE
) -> DataFrame:
    """Land one date's recorded API pages and return the snapshot's records.

    One row per record, read back from the landed files and numbered within its feed. The snapshot
    preserves every field, so a date can be reloaded without calling the API.
    """
    warehouse = Warehouse.scratch(spark)
    extract(
        RecordedPageSource(read_input(spark, data_dir, "api_pages")),
        warehouse,
        run_date,
    )
    return landed_records(warehouse.snapshots().read())


def retried_extraction(
    spark: SparkSession, data_dir: str, *run_dates: date
) -> DataFrame:
    """Replay recorded API outages with retries for `run_dates` (default: all recorded dates).

    One row per date and feed, with attempt outcomes, simulated wait time and landed record count.
    """
    responses = read_input(spark, data_dir, "api_pages")
    run_dates = run_dates or responses.agg(collect_set("run_date")).first()[0]
    source = RecordedPageSource(responses)
    retry_policy = RetryPolicy(sleep=lambda seconds: None)
    return extract_with_retries(
        source, Warehouse.scratch(spark), run_dates, retry_policy
    )


def load_raw_table(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load one date's snapshot files and return the raw table.

    One row per record, all with the same ingestion timestamp. An invalid file is rejected as a
    whole without blocking the others. Values remain strings, so cast errors cannot fail a load.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_input(spark, data_dir, "snapshot_files")
    try:
        load.load_raw(files, warehouse, run_date, INGESTED_AT)
    except JobFailed:
        return literal_frame(spark, [], RAW_SCHEMA)
    return warehouse.layer("raw")


def staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged layer: raw rows with a non-null name, with columns cast and renamed.

    Categories are lowercased and non-numeric coordinates become null. Duplicates are retained.
    """
    return read_staged(spark, data_dir)


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brewery's newest United States row: the cleaned layer, on which most reports rest.

    One row per id. Rows of one time are ordered by their values, so the winner is never by chance.
    """
    return layers.clean(read_staged(spark, data_dir))


def state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state summary from the raw table with one scan, two shuffles and no writes."""
    return layers.summarize(read_cleaned(spark, data_dir, *layers.SUMMARY_INPUTS))


def build_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two views and the summary table, and return the stored summary.

    One row per state, with brewery counts by category and website and coordinate coverage. This
    table is the pipeline's primary output.
    """
    return build_layers(create_scratch_warehouse(spark, data_dir), LOADED_AT)


def run_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the layers, run the twelve built-in assertions and return their saved results.

    One row per assertion with its failure count, showing in which layer bad data is introduced or
    removed. Results are returned even when the assertions would fail the run.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_layers(warehouse, LOADED_AT)
    with suppress(JobFailed):
        checks.assert_layers(warehouse)
    return warehouse.table("assertion_results").read().drop("run_id")


def handwritten_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom cross-column and cross-layer rules alongside the built-in assertions.

    Returns one saved result per custom rule. The last rule references a `rating` column that no
    layer has yet, so it is reported as an error.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_layers(warehouse, LOADED_AT)
    rules = checks.consistency_assertions()
    rules["rating_present"] = "SELECT * FROM cleaned WHERE rating IS NULL"
    with suppress(JobFailed):
        checks.assert_layers(warehouse, handwritten=rules)
    results = warehouse.table("assertion_results").read().filter("layer IS NULL")
    status = "if(failures IS NULL, 'error', if(passed, 'passed', 'failed')) AS status"
    return results.selectExpr("check_name AS assertion_name", "failures", status)


def validate_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table against its suite and return the saved results.

    The suite checks the load's completeness and plausibility. One row per expectation, with its
    failing row count. The job also writes an HTML report.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    with suppress(JobFailed):
        checks.validate_raw(warehouse)
    run_columns = [
        "suite_success",
        "success_percent",
        "expectation_suite_name",
        "validation_target",
    ]
    return (
        warehouse.table("validation_results")
        .read()
        .select(*RESULT_COLUMNS, *run_columns)
    )


def validate_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw values against ranges, patterns and lengths, and return the saved results.

    One row per rule. Each has a tolerance threshold, so occasional bad values do not fail a run.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    with suppress(JobFailed):
        checks.validate_raw(warehouse, checks.value_suite())
    rule_columns = ["entry_no", "expectation_type", "column_name", "mostly"]
    metric_columns = [
        "checked_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    ]
    return (
        warehouse.table("validation_results")
        .read()
        .select(*rule_columns, *metric_columns, "suite_success")
    )


def validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each load as a separate run and return the log of all runs.

    One row per load and expectation. Failed runs are retained to show when an issue began.
    """
    results = checks.log_load_validations(
        read_raw(spark, data_dir), Warehouse.scratch(spark)
    )
    return results.select(
        "run_id",
        *RESULT_COLUMNS,
        "suite_success",
        "expectation_suite_name",
        "validation_target",
    )


def _build_replay_run(warehouse: Warehouse, data_dir: str, run_date: date) -> DailyRun:
    source = RecordedPageSource(read_input(warehouse.spark, data_dir, "api_pages"))
    return DailyRun(warehouse, run_date, source, retry_delay_seconds=1)


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = API_DATE
) -> DataFrame:
    """Run the daily job end to end and return the published summary with the run status.

    The stages are extract, load, build, assert and validate. The summary is published even if the
    checks fail, so consumers should check `run_status` before relying on it.
    """
    warehouse = Warehouse.scratch(spark)
    job = _build_replay_run(warehouse, data_dir, run_date)
    with suppress(JobFailed):
        job.run()
    if warehouse.table("summary").exists():
        summary = warehouse.layer("summary")
    else:
        summary = layers.build_layer_dataframes(literal_frame(spark, [], RAW_SCHEMA))[
            "summary"
        ]
    return summary.withColumn("run_status", lit(job.ledger.run_status()))


def daily_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    previous_date: date = date(2026, 5, 6),
    resume_date: date = date(2026, 5, 7),
) -> DataFrame:
    """Run one date, stop the next after its load stage, resume it, and return its stage results.

    One row per stage with its status and count. `reused` marks completed stages that the resumed
    run skipped instead of extracting and loading again.
    """
    warehouse = Warehouse.scratch(spark)
    for run_date, last_stage in [
        (previous_date, "validate"),
        (resume_date, "load"),
        (resume_date, "validate"),
    ]:
        job = _build_replay_run(warehouse, data_dir, run_date)
        with suppress(JobFailed):
            job.run(last_stage)
    return job.ledger.read()


def backfill_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every landed run date and return the stored summaries.

    One row per run date and state, using only that date's files. Run this after a rule changes.
    """
    files = read_input(spark, data_dir, "snapshot_files")
    return load.backfill_summaries(files, Warehouse.scratch(spark))


def load_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run date in order and reconcile records read against rows stored.

    One row per date. A mismatch means that a load lost rows or left the previous table in place.
    """
    return load.audit_loads(
        read_input(spark, data_dir, "snapshot_files"), Warehouse.scratch(spark)
    )


def raw_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run dates into one history table, reload the earliest, and return the table.

    The raw table holds a single date, while the history table retains all dates. A reload
    overwrites only its own partition.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_input(spark, data_dir, "snapshot_files")
    daily_counts = load.load_history(
        files, warehouse, at_utc_hour("run_date", INGESTED_AT.hour)
    )
    if daily_counts:
        earliest_files = files.filter(col("run_date") == daily_counts[0].run_date)
        load.load_history(earliest_files, warehouse, clock(INGESTED_AT))
    return warehouse.table("raw_history").read()


def last_good_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the records from each feed's latest loadable file.

    A feed whose file is invalid or missing falls back to its earlier records and stays available.
    """
    files = read_input(spark, data_dir, "snapshot_files")
    return fallback.load_last_good(files, Warehouse.scratch(spark))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's latest file that passes the raw suite and return the publish status.

    One row per feed. Unlike the daily job, this validates before publishing, so consumers never
    see a failing file.
    """
    files = read_input(spark, data_dir, "snapshot_files")
    return fallback.publish_latest_valid_files(
        files, Warehouse.scratch(spark), checks.build_file_suite()
    )


def stale_summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, append `raw_arrivals` to the raw table, and report which states are stale.

    The views reflect new rows; the materialized summary does not. One row per state with both totals.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_raw(read_raw(spark, data_dir))
    build_layers(warehouse, LOADED_AT)
    warehouse.append_raw(read_input(spark, data_dir, "raw_arrivals"))
    return summary_staleness(warehouse)


def retract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the layers, retract the latest load, and return the change log.

    One row per brewery whose cleaned row came from that load, with the record it falls back to.
    """
    warehouse = Warehouse.scratch(spark)
    raw = warehouse.replace_raw(read_raw(spark, data_dir))
    build_layers(warehouse, LOADED_AT)
    return retention.withdraw_load(warehouse, retention.get_latest_load_time(raw))


def expire_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw rows older than a week, except those the cleaned layer still depends on.

    One row per load with its retained and archived row counts. Downstream layers are unchanged but
    faster to compute.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_raw(read_raw(spark, data_dir))
    return retention.expire_rows(warehouse, timedelta(hours=168))


def cleaned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table, upsert `raw_arrivals`, and return each row with its merge action.

    The result matches a full refresh, but historical raw rows are not reread and only changes are
    written.
    """
    cleaned = CleanedTable(Warehouse.scratch(spark))
    cleaned.merge(read_raw(spark, data_dir), LOADED_AT)
    cleaned.merge(read_input(spark, data_dir, "raw_arrivals"), LOADED_AT)
    return cleaned.read()


def incremental_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned and summary tables, apply `raw_arrivals`, and return the summary.

    Each changed brewery is subtracted from its old counts and added to its new ones, avoiding a
    full recomputation.
    """
    summary = IncrementalSummary(Warehouse.scratch(spark))
    summary.apply(read_raw(spark, data_dir), LOADED_AT)
    summary.apply(read_input(spark, data_dir, "raw_arrivals"), LOADED_AT)
    return summary.read()
