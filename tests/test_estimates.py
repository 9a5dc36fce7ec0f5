"""Approximate and sampled results stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from lauter.directory import ACCEPTED_TYPES
from lauter.places import queries as places
from lauter.places.states import sample_by_state
from lauter.plans.data_folder import read_cleaned
from lauter.quality import estimates
from lauter.quality import queries as quality
from lauter.sources.inputs import input_path
from lauter.sql_text import load_statement
from tests.comparing import run_sql
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted,
)


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(data_dir):
    return pq.read_table(input_path(data_dir, "raw_breweries")).to_pylist()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_distinct_counts_per_load(spark, data_dir, raw):
    values = defaultdict(list)
    for row in raw:
        for column in ("id", "name", "city", "postal_code", "phone", "website_url"):
            values[row["ingestion_timestamp"], column] += [row[column]] * (
                row[column] is not None
            )
    assert collect_sorted(quality.approx_distinct_profile(spark, data_dir)) == [
        (*key, len(group), approx_count(len(set(group))))
        for key, group in sorted(values.items())
    ]


def test_high_cardinality_estimate_is_unaffected_by_duplicates(spark):
    ids_df = spark.range(300_000).selectExpr(
        "string(id) AS id", "0 AS ingestion_timestamp"
    )
    unique_estimate, duplicated_estimate = (
        estimates.estimate_distinct_counts(df, ["id"]).first().distinct_estimate
        for df in (ids_df, ids_df.union(ids_df).repartition(5))
    )
    assert unique_estimate == duplicated_estimate == approx_count(300_000)


def test_approx_distinct_listings_per_day_and_week(spark, data_dir, raw):
    ids = defaultdict(list)
    for row in (row for row in raw if None not in (row["id"], row["state_province"])):
        ids[row["state_province"], row["ingestion_timestamp"].date()].append(row["id"])

    def get_weekly_ids(state, day):
        return {
            id
            for days_ago in range(7)
            for id in ids.get((state, day - timedelta(days_ago)), [])
        }

    assert collect_sorted(quality.approx_rolling_listings(spark, data_dir)) == [
        (
            *key,
            len(daily_ids),
            approx_count(len(set(daily_ids))),
            approx_count(len(get_weekly_ids(*key))),
        )
        for key, daily_ids in sorted(ids.items())
    ]


def test_weekly_estimate_uses_stored_daily_sketches(spark, warehouse):
    for timestamp, ids in [
        (OLD_TIMESTAMP, ["a", ""]),
        (NEW_TIMESTAMP, ["a", "b"]),
        (NEW_TIMESTAMP, ["a", "c"]),
    ]:
        raw_df = create_raw_df(spark, [raw_row(id, at=timestamp) for id in ids])
        sketches = estimates.store_daily_sketches(raw_df, warehouse)
    weekly_estimates = collect_sorted(
        estimates.estimate_rolling_listings(sketches), "load_date", "week_estimate"
    )
    assert weekly_estimates == [(OLD_TIMESTAMP.date(), 2), (NEW_TIMESTAMP.date(), 3)]


def test_coordinate_quantiles(spark, data_dir):
    values = defaultdict(list)
    for row in run_sql(load_statement("staged_records"), data_dir).to_pylist():
        for axis in ("latitude", "longitude"):
            if None not in (row["state_province"], row[axis]) and math.isfinite(
                row[axis]
            ):
                values[row["state_province"], axis].append(row[axis])
    actual = collect_sorted(quality.approx_coordinate_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(values)
    for state, axis, percentile, count, estimate in actual:
        sorted_values = sorted(values[state, axis])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        target_rank = count * percentile / 100
        tolerance = count / 100 + 1
        assert (
            count == len(sorted_values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_frequent_values(spark, data_dir, raw):
    columns = ("id", "name", "phone", "website_url", "postal_code", "state_province")
    counts = Counter(
        (name, row[name]) for row in raw for name in columns if row[name] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(quality.approx_frequent_values(spark, data_dir))
    }
    assert {key for key in counts if counts[key] >= 0.005 * len(raw)} <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == len(raw) and counts[key] >= 0.0025 * total
        assert abs(estimate - counts[key]) <= 0.0025 * total


def test_sampled_failure_rates(spark, data_dir, raw):
    types = [row["brewery_type"] for row in raw if row["brewery_type"] is not None]
    failure_flags = {
        name: [row[name] is None for row in raw] for name in ("id", "name")
    }
    failure_flags["brewery_type"] = [name not in ACCEPTED_TYPES for name in types]
    actual = collect_sorted(quality.sampled_expectations(spark, data_dir))
    assert [row[0] for row in actual] == sorted(failure_flags)
    for column, sample_size, failures, percent in actual:
        eligible_count = len(failure_flags[column])
        rate = sum(failure_flags[column]) / len(failure_flags[column])
        assert (
            abs(sample_size - eligible_count / 10)
            <= 1.5 * math.sqrt(eligible_count) + 1
        )
        assert (
            abs(failures - sample_size * rate)
            <= 5 * math.sqrt(sample_size * rate * (1 - rate)) + 3
        )
        assert percent == pytest.approx(100 * failures / sample_size)


def test_stratified_sample_weights_sum_to_state_totals(spark, data_dir):
    cleaned_rows = collect_sorted(
        read_cleaned(spark, data_dir, "brewery_id", "state_province").dropna()
    )
    totals = Counter(state for _, state in cleaned_rows)
    sample_df = places.review_sample_by_state(spark, data_dir)
    sampled_rows = collect_sorted(
        sample_df, "brewery_id", "state", "state_total", "weight"
    )
    assert {row[:2] for row in sampled_rows} <= set(cleaned_rows) and len(
        set(sampled_rows)
    ) == len(sampled_rows)
    assert Counter(row[1] for row in sampled_rows) == {
        state: min(n, 20) for state, n in totals.items()
    }
    assert all(row[2:] == (n := totals[row[1]], n / min(n, 20)) for row in sampled_rows)


def test_sample_depends_on_seed_not_row_order(spark):
    listings = [(f"b{number:03}", "Oregon") for number in range(400)]

    def sample_ids(rows, seed):
        cleaned_df = create_df(spark, rows, "brewery_id string, state_province string")
        return collect_sorted(sample_by_state(cleaned_df, 100, seed), "brewery_id")

    assert (
        sample_ids(listings, 1)
        == sample_ids(listings[::-1], 1)
        != sample_ids(listings, 2)
    )
    assert 35 <= sum(id < "b200" for id in sample_ids(listings, 1)) <= 65
