"""Command-line interface with one subcommand per job, for manual or scheduled runs.

The exit code is 0 if the job succeeded, 1 if it ran and reported a failure, and 2 if it could not
start, for example because of an invalid suite or a missing snapshot.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lauter.directory import FILE_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from lauter.errors import JobFailed, SourceUnavailable
from lauter.functions.times import to_utc
from lauter.learning import categories, matches, states, suites
from lauter.matching import duplicates
from lauter.operators.expectations import InvalidSuiteError, Suite
from lauter.plans import checks, fallback, load, retention
from lauter.plans.build import build_layers, summary_staleness
from lauter.plans.daily import STAGES, DailyRun
from lauter.plans.extract import extract, extract_with_retries
from lauter.plans.incremental import IncrementalSummary
from lauter.plans.layers import clean, stage
from lauter.plans.warehouse import Warehouse
from lauter.quality import declared, estimates, violations
from lauter.reports import discover_queries
from lauter.session import build_session
from lauter.sources.api import LivePageSource, RecordedPageSource, RetryPolicy
from lauter.sources.files import Folder
from lauter.sources.http import http_fetcher
from lauter.sources.inputs import SCHEMAS
from lauter.sources.snapshots import read_array_files
from lauter.sources.tables import NotPublishedError
from lauter.streaming import files, pages, rows
from lauter.streaming.running import read_stream

log = logging.getLogger(__name__)

JobHandler = Callable[[Warehouse, argparse.Namespace], object]
OptionAdder = Callable[[argparse.ArgumentParser], object]

_JOBS: dict[str, tuple[JobHandler, Sequence[OptionAdder]]] = {}

# Maps each stream name to its source schema and start function.
_STREAMS = {
    "pages": (PAGE_SCHEMA, pages.assemble_pages),
    "fetch-health": (PAGE_SCHEMA, pages.watch_fetching),
    "files": (FILE_SCHEMA, files.load_files),
    "staged": (RAW_SCHEMA, rows.stage_distinct),
    "cleaned": (RAW_SCHEMA, rows.keep_cleaned),
    "summary": (RAW_SCHEMA, rows.keep_summary),
    "expectations": (RAW_SCHEMA, rows.watch_expectations),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lauter").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except (JobFailed, SourceUnavailable) as exc:
        log.error("%s failed: %s", options.command, exc)
        return 1
    except (InvalidSuiteError, NotPublishedError) as exc:
        log.error("%s cannot run: %s", options.command, exc)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lauter", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, job_options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--warehouse", required=True, help="the root folder of all tables"
        )
        command.add_argument(
            "--prefix", default="brewery", help="of the layers' catalog names"
        )
        for add_option in job_options:
            add_option(command)
        command.set_defaults(run=_run_job)

    report = commands.add_parser(
        "report", help=_run_report.__doc__, description=_run_report.__doc__
    )
    report.add_argument(
        "query", choices=discover_queries(), metavar="query", help="see `queries`"
    )
    report.add_argument(
        "--data",
        required=True,
        help="a folder of input tables, or a warehouse's table of raw rows",
    )
    report.add_argument(
        "--output", help="a new folder for all rows; else the first are printed"
    )
    _make_date_option(
        "--dates", "the run dates, for a query that takes some", nargs="+", default=[]
    )(report)
    report.set_defaults(run=_run_report)

    commands.add_parser("queries", help=_list_queries.__doc__)
    return parser


def _list_queries() -> None:
    """Print the name and description of every query that `report` can run."""
    for name, query in discover_queries().items():
        print(f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}\n")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    result = discover_queries()[options.query](spark, options.data, *options.dates)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(100, truncate=40)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    if getattr(options, "raw", None):
        warehouse.adopt_raw(options.raw)
    job, _ = _JOBS[options.command]
    job(warehouse, options)


def _register_job(
    name: str, *options: OptionAdder
) -> Callable[[JobHandler], JobHandler]:
    def register(job: JobHandler) -> JobHandler:
        _JOBS[name] = job, options
        return job

    return register


# Option definitions and input helpers


def _make_option(name: str, help_text: str, **kwargs: object) -> OptionAdder:
    return lambda command: command.add_argument(name, help=help_text, **kwargs)


def _make_date_option(name: str, help_text: str, **kwargs: object) -> OptionAdder:
    return _make_option(
        name, help_text, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--api", help="a URL with {page}, {page_size} and perhaps {feed_id}"
    )
    source.add_argument("--recorded", help="a Parquet table of recorded responses")
    command.add_argument(
        "--feeds", help="a Parquet table of the API's feed_id; else feed 0 alone"
    )
    command.add_argument(
        "--retries", help="of a failed feed or broken stage", type=int, default=2
    )
    command.add_argument(
        "--retry-delay", help="seconds before a retry", type=float, default=300
    )
    command.add_argument(
        "--parallel-requests", help="to the API at most", type=int, default=16
    )


_RUN_DATE_OPTION = _make_date_option(
    "--run-date", "the date of the snapshot; today in UTC by default"
)
_SUITE_OPTION = _make_option(
    "--suite", "a suite document to use in place of the built-in one"
)
_RAW_OPTION = _make_option(
    "--raw", "a Parquet raw table to use, for a warehouse that loads none itself"
)
_RULES_OPTION = _make_option(
    "--rules", "a folder of .sql files, each a query whose rows are violations"
)
_FILE_TABLE_HELP = "a Parquet table of snapshot files"
_REQUIRED_FILE_TABLE_OPTION = _make_option(
    "--file-table", _FILE_TABLE_HELP, required=True
)
_FILE_TABLE_OPTION = _make_option(
    "--file-table", f"{_FILE_TABLE_HELP}; else the landed snapshots"
)


def _read_parquet(warehouse: Warehouse, path: str, schema: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _create_page_source(
    warehouse: Warehouse, options: argparse.Namespace
) -> RecordedPageSource | LivePageSource:
    if options.recorded:
        return RecordedPageSource(
            _read_parquet(warehouse, options.recorded, PAGE_SCHEMA)
        )
    spark = warehouse.spark
    feeds = (
        spark.read.parquet(options.feeds)
        if options.feeds
        else spark.range(1).toDF("feed_id")
    )
    retry_policy = RetryPolicy(options.retries, options.retry_delay)
    return LivePageSource(
        feeds, http_fetcher(options.api), retry_policy, options.parallel_requests
    )


def _read_snapshot_files(
    warehouse: Warehouse, path: str | None, run_date: date | None = None
) -> DataFrame:
    return (
        _read_parquet(warehouse, path, FILE_SCHEMA)
        if path
        else warehouse.snapshots().read(run_date)
    )


def _load_suite(warehouse: Warehouse, path: str | None) -> Suite:
    if path is None:
        return checks.raw_suite()
    folder, separator, name = path.rpartition("/")
    return checks.raw_suite(
        Folder(warehouse.spark, folder if separator else ".").read_text(name)
    )


def _load_rules(warehouse: Warehouse, path: str | None) -> dict[str, str]:
    if path is None:
        return {}
    folder = Folder(warehouse.spark, path)
    sql_files = [name for name in folder.names() if name.endswith(".sql")]
    if not sql_files:
        raise NotPublishedError(f"{path} holds no .sql file")
    return {name.removesuffix(".sql"): folder.read_text(name) for name in sql_files}


def _cleaned(warehouse: Warehouse, columns: Sequence[str]) -> DataFrame:
    return clean(stage(warehouse.layer("raw")), columns)


# The daily job and its stages


@_register_job(
    "daily",
    _RUN_DATE_OPTION,
    _add_source_options,
    _SUITE_OPTION,
    _make_option(
        "--until", "the last stage to run", choices=STAGES, default=STAGES[-1]
    ),
    _RULES_OPTION,
)
def _run_daily(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Extract, load, build, assert and validate one date, resuming where its last run stopped."""
    DailyRun(
        warehouse,
        options.run_date or to_utc().date(),
        _create_page_source(warehouse, options),
        _load_suite(warehouse, options.suite),
        retries=options.retries,
        retry_delay_seconds=options.retry_delay,
        handwritten=_load_rules(warehouse, options.rules),
    ).run(options.until)


@_register_job("extract", _RUN_DATE_OPTION, _add_source_options)
def _extract(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Paginate through every feed and write the records as the snapshot for one date."""
    extract(_create_page_source(warehouse, options), warehouse, options.run_date)


@_register_job(
    "extract-dates",
    _make_date_option("run_dates", "the dates of the snapshots", nargs="+"),
    _add_source_options,
)
def _extract_dates(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write each feed's first complete attempt per date, and record feeds that never succeeded."""
    retry_policy = RetryPolicy(options.retries, options.retry_delay)
    extract_with_retries(
        _create_page_source(warehouse, options),
        warehouse,
        options.run_dates,
        retry_policy,
    )


@_register_job(
    "load",
    _make_date_option("--run-date", "the date of the snapshot", required=True),
    _FILE_TABLE_OPTION,
    _make_option(
        "--json-folder",
        "a folder of .json files that each hold one array, to load instead",
    ),
)
def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the raw table with the records from one date's snapshot."""
    if options.json_folder:
        snapshot = read_array_files(
            warehouse.spark, options.json_folder, options.run_date
        )
    else:
        snapshot = _read_snapshot_files(warehouse, options.file_table, options.run_date)
    load.load_raw(snapshot, warehouse, options.run_date)


@_register_job("build", _RAW_OPTION)
def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the staged and cleaned views and write the state summary."""
    build_layers(warehouse)


@_register_job(
    "assert",
    _RAW_OPTION,
    _RULES_OPTION,
    _make_option("--declared", "a Parquet table of assertions to run instead"),
)
def _run_assertions(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the twelve assertions and any SQL rules on the published layers and save the results."""
    assertions = checks.ASSERTIONS
    if options.declared:
        assertions_df = _read_parquet(
            warehouse, options.declared, SCHEMAS["declared_assertions"]
        )
        assertions = list(declared.declared_assertions(assertions_df).values())
    checks.assert_layers(
        warehouse, assertions, handwritten=_load_rules(warehouse, options.rules)
    )


@_register_job("validate", _RAW_OPTION, _SUITE_OPTION)
def _validate_raw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate the raw table against an expectation suite, and save the results and a report."""
    checks.validate_raw(warehouse, _load_suite(warehouse, options.suite))


# Alternative load modes


@_register_job(
    "backfill",
    _FILE_TABLE_OPTION,
    _make_date_option("--first", "the first run date; the earliest by default"),
    _make_date_option("--last", "the last run date; the latest by default"),
)
def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill the state summary for each run date in a range."""
    snapshots = _read_snapshot_files(warehouse, options.file_table)
    load.backfill_summaries(snapshots, warehouse, options.first, options.last)


@_register_job(
    "load-history",
    _FILE_TABLE_OPTION,
    _make_date_option("--run-date", "the one date to load; else all"),
)
def _load_history(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load snapshots into the raw history, overwriting only the dates being loaded."""
    snapshots = _read_snapshot_files(warehouse, options.file_table, options.run_date)
    if options.run_date:
        snapshots = snapshots.filter(snapshots.run_date == options.run_date)
    load.load_history(snapshots, warehouse)


@_register_job("load-audited", _FILE_TABLE_OPTION)
def _load_audited(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load each run date in order and record the counts of rows written and records read."""
    load.audit_loads(_read_snapshot_files(warehouse, options.file_table), warehouse)


@_register_job("load-last-good", _REQUIRED_FILE_TABLE_OPTION)
def _load_latest_loadable(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the records from each feed's latest loadable file."""
    fallback.load_last_good(
        _read_snapshot_files(warehouse, options.file_table), warehouse
    )


@_register_job("load-gated", _REQUIRED_FILE_TABLE_OPTION, _SUITE_OPTION)
def _load_validated(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the records from each feed's latest file that passes an expectation suite."""
    suite = (
        _load_suite(warehouse, options.suite)
        if options.suite
        else checks.build_file_suite()
    )
    fallback.publish_latest_valid_files(
        _read_snapshot_files(warehouse, options.file_table), warehouse, suite
    )


@_register_job(
    "merge", _make_option("--rows", "a Parquet table of raw rows", required=True)
)
def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge new raw rows into the stored cleaned table and the live summary."""
    IncrementalSummary(warehouse).apply(
        _read_parquet(warehouse, options.rows, RAW_SCHEMA)
    )


@_register_job(
    "stream",
    _make_option("name", "which stream to run", choices=_STREAMS),
    _make_option("--source", "a folder in which Parquet files arrive", required=True),
    _make_option(
        "--every",
        "how often to look, such as '1 minute'; else take what is there and end",
    ),
)
def _run_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    schema, start_query = _STREAMS[options.name]
    stream_df = read_stream(warehouse.spark, options.source, schema)
    start_query(stream_df, warehouse, every=options.every).awaitTermination()


# Raw table rollback and retention


@_register_job(
    "retract",
    _make_option("--load", "its time", type=datetime.fromisoformat, required=True),
)
def _retract_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Roll back one load, rebuild the summary and record what each brewery reverted to."""
    retention.withdraw_load(warehouse, options.load)


@_register_job(
    "expire",
    _make_option(
        "--hours", "to keep before the latest load", type=float, required=True
    ),
)
def _archive_expired(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Archive expired raw rows that no current brewery record depends on."""
    retention.expire_rows(warehouse, timedelta(hours=options.hours))


# Tables derived from the raw table


@_register_job("stale", _RAW_OPTION)
def _check_stale_summary(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compare the stored summary with the cleaned view, save the result and fail if it is stale."""
    staleness_df = warehouse.table("summary_staleness").replace(
        summary_staleness(warehouse)
    )
    if stale_count := staleness_df.filter("is_stale").count():
        raise JobFailed(
            f"The summary is out of date for {stale_count} states", stale_count
        )


@_register_job("validate-loads", _RAW_OPTION, _SUITE_OPTION)
def _validate_loads(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate each load that is not yet in the validation log."""
    checks.log_load_validations(
        warehouse.layer("raw"), warehouse, _load_suite(warehouse, options.suite)
    )


@_register_job("quarantine", _RAW_OPTION)
def _quarantine(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Split the raw table into valid and quarantined rows and write them separately."""
    violations.quarantine(warehouse.layer("raw"), warehouse)


@_register_job("sketch", _RAW_OPTION)
def _build_sketches(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a sketch of the raw table's listings per state and day."""
    estimates.store_daily_sketches(warehouse.layer("raw"), warehouse)


@_register_job("merge-listings", _RAW_OPTION)
def _merge_listings(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write one golden record per brewery and the mapping from listings to those records."""
    duplicates.publish_merged(
        _cleaned(warehouse, duplicates.MERGE_INPUT_COLUMNS), warehouse
    )


@_register_job("fill-gaps", _RAW_OPTION)
def _impute_missing(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a suggested category and state for every listing."""
    categories.suggest_types(_cleaned(warehouse, categories.INPUT_COLUMNS), warehouse)
    states.recover_states(_cleaned(warehouse, states.INPUTS), warehouse)


@_register_job(
    "score-pairs",
    _RAW_OPTION,
    _make_option("--pairs", "a Parquet table of pairs", required=True),
)
def _score_pairs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Train on the labelled pairs and write a match score for every pair."""
    pairs = _read_parquet(warehouse, options.pairs, SCHEMAS["match_labels"])
    matches.score_pairs(pairs, _cleaned(warehouse, matches.INPUTS), warehouse)


@_register_job("suggest-suite", _RAW_OPTION)
def _suggest_suite(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Infer an expectation suite from past loads and show its results on the latest load."""
    results_df = suites.suggest_suite(warehouse.layer("raw"), warehouse)
    results_df.drop("suite_document").orderBy("entry_no").show(100, truncate=60)


@_register_job("unused")
def _list_unused_folders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List directories no table uses, without deleting them. Run only while no job is writing."""
    for name in warehouse.folder().names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)
