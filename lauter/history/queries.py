"""Query entry points that run the history reports on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lauter.history import arrivals, listings, loads
from lauter.plans.checks import raw_suite, get_row_count_bounds
from lauter.plans.data_folder import read_staged
from lauter.sources.inputs import read_input, read_raw


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: date = date(2026, 5, 4),
    new: date = date(2026, 5, 5),
) -> DataFrame:
    """Return the listings added, removed or changed between two snapshot dates.

    Derives a change feed from full snapshots: one row per id that differs, with its changed columns.
    """
    return listings.diff_snapshots(
        read_input(spark, data_dir, "snapshot_files"), old, new
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery's SCD Type 2 history.

    One row per id and version. Validity periods are contiguous, so a point-in-time lookup matches
    a single version.
    """
    return listings.versions(read_staged(spark, data_dir))


def listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing's presence across loads to tell delistings from pagination errors.

    One row per id. Gaps are measured in loads, so a day without a load is not a gap.
    """
    return listings.summarize_presence(read_raw(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brewery category transitions per state.

    One row per state and pair of categories. Openings and closures appear as transitions.
    """
    return listings.type_transitions(read_staged(spark, data_dir))


def state_stats_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's brewery total and coverage across loads.

    One row per load and state. States missing from a load get a total of 0 to make drops visible.
    """
    return loads.state_trend(read_raw(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count with recent loads and with the raw suite's fixed bounds.

    The rolling baseline detects truncated loads regardless of the size of the dataset.
    """
    return loads.volume_anomalies(
        read_raw(spark, data_dir), get_row_count_bounds(raw_suite())
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the category, country and state distributions between consecutive loads.

    One row per load and column, from 0 for identical distributions to 1 for disjoint ones.
    """
    return loads.distribution_drift(
        read_raw(spark, data_dir), ["brewery_type", "country", "state_province"]
    )


def field_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that changed, lost or gained each field in each load.

    One row per load and column. A spike indicates a load-level issue rather than a record-level one.
    """
    return listings.field_changes(read_raw(spark, data_dir))


def arrival_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming raw row as a replay, a new listing, an update, a tie or a late row.

    Previews the effect of merging a batch and shows how far its sources lag.
    """
    return arrivals.classify_arrivals(
        read_input(spark, data_dir, "raw_arrivals"), read_raw(spark, data_dir)
    )
