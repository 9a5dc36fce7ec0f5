"""Tests for the machine learning jobs, evaluated on holdout data."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, when

from lauter.directory import ACCEPTED_TYPES
from lauter.learning import (
    anomalies,
    categories,
    matches,
    queries,
    regions,
    states,
    suites,
)
from lauter.operators.expectations import InSet, NotNull, RowCountBetween
from lauter.plans.checks import raw_suite
from lauter.plans.data_folder import read_cleaned
from lauter.plans.layers import clean, stage
from lauter.sources.inputs import SCHEMAS, read_input
from tests.comparing import assert_same_rows
from tests.samples import (
    NEW_TIMESTAMP,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted,
)
from tests.test_operators import great_circle_km


@pytest.fixture(params=["small_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_holdout_fraction(rows, label_col):
    labelled = [row for row in rows if row[label_col] is not None]
    assert not any(row.held_out for row in rows if row[label_col] is None)
    return sum(row.held_out for row in labelled) / len(labelled)


def test_regions_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    rows = queries.market_regions(spark, data_dir).collect()
    centroids = {
        (row.region_no, row.centre_latitude, row.centre_longitude) for row in rows
    }
    assert len(centroids) == len({row.region_no for row in rows} & set(range(1, 21)))
    points = [(row.latitude, row.longitude) for row in rows]
    for row, point in zip(rows, points):
        min_distance = min(
            great_circle_km(point, centroid[1:]) for centroid in centroids
        )
        assert row.distance_km == pytest.approx(min_distance, abs=0.001)
    median_point = [statistics.median(axis) for axis in zip(*points)]
    baseline_distance = sum(great_circle_km(point, median_point) for point in points)
    assert sum(row.distance_km for row in rows) <= 0.35 * baseline_distance


def test_suggested_types_beat_majority_class_baseline(spark, warehouse, data_dir):
    cleaned_df = read_cleaned(spark, data_dir, *categories.INPUT_COLUMNS)
    rows = categories.suggest_types(cleaned_df, warehouse).collect()
    assert (
        len(rows) == cleaned_df.count()
        and 0.15 < compute_holdout_fraction(rows, "known_type") < 0.25
    )
    assert all(
        row.predicted_type in ACCEPTED_TYPES and 0 <= row.confidence <= 1
        for row in rows
    )

    train_counts = Counter(
        row.known_type for row in rows if row.known_type and not row.held_out
    )
    holdout_rows = [row for row in rows if row.held_out]
    accuracy = statistics.mean(
        row.known_type == row.predicted_type for row in holdout_rows
    )
    baseline = statistics.mean(
        row.known_type == max(train_counts, key=train_counts.get)
        for row in holdout_rows
    )
    assert accuracy >= baseline + 0.05
    metrics = warehouse.table("suggested_types_quality").read().first()
    assert tuple(metrics) == pytest.approx((len(holdout_rows), accuracy, baseline))


def test_recovered_states_meet_accuracy_threshold(spark, warehouse, data_dir):
    cleaned_df = read_cleaned(spark, data_dir, *states.INPUTS)
    rows = states.recover_states(cleaned_df, warehouse).collect()
    assert (
        len(rows) == cleaned_df.count()
        and 0.15 < compute_holdout_fraction(rows, "known_state") < 0.25
    )
    train_states = {
        row.known_state for row in rows if row.known_state and not row.held_out
    }
    assert {row.predicted_state for row in rows} <= train_states
    holdout_rows = [row for row in rows if row.held_out]
    accuracy = statistics.mean(
        row.known_state == row.predicted_state for row in holdout_rows
    )
    assert accuracy >= 0.75
    metrics = warehouse.table("recovered_states_quality").read().first()
    assert metrics.accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("learn", "label", "decoy"),
    [
        (categories.suggest_types, "brewery_type", "bar"),
        (states.recover_states, "state_province", "x"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, warehouse, odd_dir, learn, label, decoy
):
    cleaned_df = read_cleaned(
        spark, odd_dir, *{*categories.INPUT_COLUMNS, *states.INPUTS}
    )
    baseline_df = learn(cleaned_df, warehouse)
    holdout_ids = collect_sorted(
        baseline_df.filter("held_out").dropna(subset="brewery_id"), "brewery_id"
    )
    perturbed_labels = when(col("brewery_id").isin(holdout_ids), decoy).otherwise(
        col(label)
    )
    perturbed_df = learn(cleaned_df.withColumn(label, perturbed_labels), warehouse)
    assert holdout_ids
    assert_same_rows(
        perturbed_df.drop(perturbed_df.columns[1]),
        baseline_df.drop(baseline_df.columns[1]),
    )


def test_pair_scoring_is_symmetric_and_meets_precision_and_recall_thresholds(
    spark, warehouse, large_dir
):
    pairs_df = read_input(spark, large_dir, "match_labels")
    swapped_df = pairs_df.selectExpr(
        "-1 - pair_id AS pair_id", "id_b", "id_a", "same_brewery"
    )
    cleaned_df = read_cleaned(spark, large_dir, *matches.INPUTS)
    rows = matches.score_pairs(
        pairs_df.union(swapped_df), cleaned_df, warehouse
    ).collect()
    by_id = {row.pair_id: row[1:] for row in rows}
    assert all(by_id[pair_id] == by_id[-1 - pair_id] for pair_id in by_id)
    assert all(0 <= row.match_score <= 1 for row in rows)
    assert 0.15 < compute_holdout_fraction(rows, "same_brewery") < 0.25

    confusion_matrix = Counter(
        (row.same_brewery, row.predicted_same) for row in rows if row.held_out
    )
    precision = confusion_matrix[True, True] / (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    recall = confusion_matrix[True, True] / (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert precision >= 0.8 and recall >= 0.7
    metrics = warehouse.table("scored_pairs_quality").read().first()
    assert (metrics.precision, metrics.recall) == pytest.approx((precision, recall))


def test_models_return_defaults_without_training_data(spark, warehouse):
    unlabelled_rows = [
        raw_row(id, "", brewery_type=None, state_province=None)
        for id in ("a", "b", None)
    ]
    cleaned_df = clean(stage(create_raw_df(spark, unlabelled_rows)))
    assert (
        collect_sorted(
            categories.suggest_types(cleaned_df, warehouse), "predicted_type"
        )
        == ["micro"] * 3
    )
    assert (
        collect_sorted(states.recover_states(cleaned_df, warehouse), "predicted_state")
        == [None] * 3
    )
    pairs_df = create_df(
        spark, [(1, "a", "b", None), (2, "a", "gone", True)], SCHEMAS["match_labels"]
    )
    assert collect_sorted(matches.score_pairs(pairs_df, cleaned_df, warehouse)) == [
        (1, None, False, 0.0, False)
    ]


def test_suggested_suite_profiles_typical_loads_and_flags_anomalous_load(
    spark, warehouse
):
    def make_load(days_ago, size, **fields):
        timestamp = NEW_TIMESTAMP - timedelta(days_ago)
        row_overrides = [
            {"brewery_type": "micro" if n % 3 else "bar", **fields} for n in range(size)
        ]
        return [
            raw_row(f"b{n}", f"Ales {n}", timestamp, **overrides)
            for n, overrides in enumerate(row_overrides)
        ]

    historical_rows = [
        *make_load(4, 300),
        *make_load(3, 300),
        *make_load(2, 300),
        *make_load(1, 20, brewery_type="MICRO"),
    ]
    for row in historical_rows[::10]:
        row["address_3"] = "Rear"
    latest_rows = make_load(0, 100, brewery_type="winery", country=None)
    results_df = suites.suggest_suite(
        create_raw_df(spark, historical_rows + latest_rows), warehouse
    )

    (suite_path,) = Path(warehouse.root).glob("suites/s*.json")
    expectations = raw_suite(suite_path.read_text()).expectations
    assert RowCountBetween(240, 360) in expectations and NotNull("id") in expectations
    assert InSet("brewery_type", ["bar", "micro"]) in expectations
    assert NotNull("phone") not in expectations
    in_set_columns = {
        expectation.column
        for expectation in expectations
        if isinstance(expectation, InSet)
    }
    assert not in_set_columns & {"id", "name", "address_3"}
    assert collect_sorted(results_df.filter("NOT success"), "column_name") == [
        None,
        "brewery_type",
        "country",
    ]


def test_injected_anomalies_rank_above_normal_records(spark):
    def make_record(number, **overrides):
        state, city, longitude = [("Oregon", "Bend", -121), ("Maine", "Bath", -70)][
            number % 2
        ]
        defaults = {
            "state_province": state,
            "city": city,
            "phone": f"2025550{number:03}",
        }
        coordinates = {"latitude": f"44.{number}", "longitude": f"{longitude}.{number}"}
        return raw_row(f"b{number}", **defaults | coordinates | overrides)

    anomalous_rows = [
        make_record(900, city="Bath"),
        make_record(902, longitude="-70.5"),
        make_record(904, phone="ask at the bar"),
    ]
    raw_df = create_raw_df(
        spark, [*map(make_record, range(200)), *anomalous_rows, *anomalous_rows]
    )
    ranked_df = anomalies.rank_records(raw_df)
    assert ranked_df.count() == 203
    top_anomalies = collect_sorted(
        ranked_df.filter("anomaly_rank <= 3"), "id", "row_count", "reasons"
    )
    assert [
        (id, count, reasons.partition(":")[0]) for id, count, reasons in top_anomalies
    ] == [
        ("b900", 2, "state of this city"),
        ("b902", 2, "map area in this state"),
        ("b904", 2, "shape of phone"),
    ]


def test_holdout_match_labels_do_not_leak_into_scores(spark, warehouse, small_dir):
    pairs_df = read_input(spark, small_dir, "match_labels")
    cleaned_df = read_cleaned(spark, small_dir, *matches.INPUTS)
    baseline_df = matches.score_pairs(pairs_df, cleaned_df, warehouse)
    holdout_ids = collect_sorted(baseline_df.filter("held_out"), "pair_id")
    flipped_labels = col("same_brewery") != col("pair_id").isin(holdout_ids)
    perturbed_df = matches.score_pairs(
        pairs_df.withColumn("same_brewery", flipped_labels), cleaned_df, warehouse
    )
    assert holdout_ids
    assert_same_rows(
        perturbed_df.drop("same_brewery"), baseline_df.drop("same_brewery")
    )


def test_single_city_is_clustered_into_twenty_regions(spark):
    rng = Random(2)
    city_points = [
        (str(n), 45 + 0.18 * rng.random(), 9 + 0.25 * rng.random()) for n in range(2000)
    ]
    points_df = create_df(
        spark, city_points, "brewery_id string, latitude double, longitude double"
    )
    assert set(collect_sorted(regions.assign_regions(points_df), "region_no")) == set(
        range(1, 21)
    )


def test_rare_name_token_influences_predicted_type(spark, warehouse):
    cleaned_df = spark.range(60_000).selectExpr(
        "string(id) AS brewery_id",
        "if(id % 2000 = 0, 'Kitchen', 'Ales') AS brewery_name",
        "if(id % 5 < 2, 'brewpub', 'micro') AS brewery_type",
        "true AS has_coordinates",
        *(f"'x' AS {name}" for name in ("address_1", "phone", "website_url")),
    )
    rare_token_df = categories.suggest_types(cleaned_df, warehouse).filter(
        "brewery_id % 2000 = 0"
    )
    assert collect_sorted(rare_token_df, "predicted_type") == ["brewpub"] * 30


def test_long_text_pattern_and_length_are_separate_anomaly_features(spark):
    rows = [*(raw_row(f"b{n}") for n in range(20)), raw_row("b99", "#" * 300)]
    (reasons,) = collect_sorted(
        anomalies.rank_records(create_raw_df(spark, rows)).filter("score > 0"),
        "reasons",
    )
    assert set(reasons.split("; ")) == {
        "shape of name: <#>",
        "length of the longest field: up to 512",
    }
