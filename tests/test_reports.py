"""Test reports on small handwritten datasets whose results are easy to verify manually."""

from __future__ import annotations

from datetime import timedelta

import pytest

from lauter.directory import FILE_SCHEMA, RAW_SCHEMA
from lauter.history.arrivals import classify_arrivals
from lauter.history.listings import field_changes
from lauter.matching.labels import audit_labels, evaluate_rules
from lauter.places.maps import repair_coordinates
from lauter.plans.layers import clean, stage
from lauter.quality.feeds import summarize_feed_reliability, find_cross_feed_duplicates
from lauter.quality.repairs import summarize_after_repairs
from lauter.reports import discover_queries
from lauter.sources.inputs import SCHEMAS
from tests.samples import (
    RUN_DATE,
    PREVIOUS_RUN_DATE,
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_file_df,
    file_row,
    create_df,
    make_listing,
    create_page_df,
    create_raw_df,
    raw_row,
    collect_sorted,
    scan,
    write_table,
)

# Seven daily loads, with one day skipped between the third and fourth.
LOAD_TIMESTAMPS = [NEW_TIMESTAMP + timedelta(days) for days in (0, 1, 2, 4, 5, 6, 7)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named report on a raw table built from the given loads."""

    def run_report(name, *loads):
        rows = [
            {**row, "ingestion_timestamp": timestamp}
            for timestamp, load in zip(LOAD_TIMESTAMPS, loads)
            for row in load
        ]
        write_table(tmp_path / "raw_breweries.parquet", rows, RAW_SCHEMA)
        return discover_queries()[name](spark, str(tmp_path))

    return run_report


def create_label_df(spark, *labels):
    rows = [(label_id, *label) for label_id, label in enumerate(labels)]
    return create_df(spark, rows, SCHEMAS["match_labels"])


def test_classifies_each_arrival_type(spark):
    existing_df = create_raw_df(
        spark, [raw_row("a", at=OLD_TIMESTAMP), raw_row("a"), raw_row(None)]
    )
    arrivals = [
        raw_row("a", at=OLD_TIMESTAMP),
        raw_row("a", "late", OLD_TIMESTAMP),
        raw_row("b", "new_listing", OLD_TIMESTAMP),
        raw_row(None, "tie"),
        raw_row("a", "update", NEW_TIMESTAMP + timedelta(1)),
    ]
    assert collect_sorted(
        classify_arrivals(create_raw_df(spark, arrivals), existing_df),
        "name",
        "verdict",
    ) == [
        ("Some Ales", "replay"),
        *(
            (arrival_type, arrival_type)
            for arrival_type in ("late", "new_listing", "tie", "update")
        ),
    ]


def test_field_changes_compares_each_listing_with_its_previous_load(spark):
    phones_by_id = {
        "same": ("1", "1"),
        "changed": ("1", ""),
        "lost": ("1", None),
        "gained": (None, "1"),
    }
    rows = [
        raw_row(listing_id, at=timestamp, phone=phone)
        for listing_id, phones in phones_by_id.items()
        for timestamp, phone in zip((OLD_TIMESTAMP, NEW_TIMESTAMP), phones, strict=True)
    ]
    changes_df = field_changes(
        create_raw_df(spark, [*rows, *rows, raw_row("first")]), ["phone"]
    )
    assert collect_sorted(changes_df) == [(NEW_TIMESTAMP, "phone", 4, 1, 1, 1, 75.0)]


def test_feed_is_failing_only_if_all_attempts_on_latest_date_failed(spark):
    responses_df = create_page_df(
        spark, scan(1, 503), scan(1, [], attempt=2), scan(2, None)
    )
    files_df = create_file_df(
        spark, [file_row(2, [], PREVIOUS_RUN_DATE), file_row(3, [1], PREVIOUS_RUN_DATE)]
    )
    columns = ["feed_id", "failed_dates", "failed_tries", "last_fault", "is_failing"]
    assert collect_sorted(
        summarize_feed_reliability(responses_df, files_df), *columns
    ) == [
        (1, 0, 1, "http_error", False),
        (2, 1, 1, "no_response", True),
        (3, 1, 1, "bad_element", True),
    ]


def test_cross_feed_duplicates_exclude_duplicates_within_one_feed(spark):
    first_feed_listings = [
        make_listing("own"),
        make_listing("own"),
        make_listing("both"),
        make_listing(None),
    ]
    files = [
        file_row(1, first_feed_listings),
        file_row(2, [make_listing("both", "Other"), make_listing(None)]),
    ]
    duplicates_df = find_cross_feed_duplicates(create_file_df(spark, files))
    assert collect_sorted(duplicates_df.drop("run_date")) == [("both", 2, 2)]


def test_repairs_handle_country_aliases_missing_states_and_spelling_variants(spark):
    rows = [
        raw_row("plain"),
        raw_row("cased", state_province=" OREGON"),
        raw_row("alias", country="U.S.A."),
        raw_row("gap", state_province="", state="Oregon"),
        raw_row("abroad", country="Australia"),
    ]
    summary_df = summarize_after_repairs(stage(create_raw_df(spark, rows)))
    assert collect_sorted(summary_df, "state", "total_breweries", "gain") == [
        ("oregon", 4, 2)
    ]


def test_repair_coordinates_fixes_only_sign_errors_and_swapped_axes(spark):
    points = {f"good{number}": ("44", "-121") for number in range(5)}
    points |= {"sign": ("44", "121"), "swap": ("-121", "44")}
    points |= {"far": ("9", "9"), "unknown": ("NaN", "1")}
    rows = [
        raw_row(listing_id, latitude=lat, longitude=lon)
        for listing_id, (lat, lon) in points.items()
    ]
    repairs_df = repair_coordinates(clean(stage(create_raw_df(spark, rows))))
    assert collect_sorted(
        repairs_df, "brewery_id", "slip", "repaired_latitude", "repaired_longitude"
    ) == [
        ("sign", "longitude_sign", 44, -121),
        ("swap", "swapped", 44, -121),
    ]


def test_audit_checks_consistency_between_labels(spark):
    match_chain = [("a", "b", True), ("c", "b", True), ("c", "d", True)]
    ambiguous_labels = [
        ("a", "c", False),
        ("a", "d", None),
        ("d", "e", True),
        ("e", "d", False),
    ]
    labels_df = create_label_df(
        spark, *match_chain, *ambiguous_labels, ("a", "e", None), ("a", "gone", True)
    )
    audit_df = audit_labels(labels_df, create_raw_df(spark, map(raw_row, "abcde")))
    assert {
        a + b: finding
        for a, b, finding in collect_sorted(audit_df, "id_a", "id_b", "finding")
    } == {
        **dict.fromkeys(["ab", "bc", "cd"], "sound"),
        "ac": "contradicted",
        "ad": "implied",
        "de": "disputed",
        "ae": "open",
        "agone": "unknown_listing",
    }


def test_rules_are_evaluated_against_majority_vote_labels(spark):
    rows = [
        *(raw_row(listing_id, phone="202-555-0100") for listing_id in "abc"),
        raw_row("d"),
        raw_row("e"),
    ]
    labeled_pairs = [
        ("a", "b", True),
        ("a", "c", False),
        ("a", "d", True),
        ("a", "e", True),
    ]
    labels_df = create_label_df(spark, *labeled_pairs, ("e", "a", False))
    metrics_df = evaluate_rules(labels_df, clean(stage(create_raw_df(spark, rows))))
    assert collect_sorted(
        metrics_df.filter("rule IN ('same_phone', 'same_address')")
    ) == [
        ("same_address", 3, 0, None, 0.0),
        ("same_phone", 3, 2, 0.5, 0.5),
    ]


def test_history_adds_version_for_reverted_values_but_not_missed_loads(report):
    versions_df = report(
        "listing_history",
        [
            make_listing("a", "First"),
            make_listing("a", "Loses the tie"),
            make_listing(None),
        ],
        [make_listing("a", "Abroad", country="Ireland")],
        [make_listing("a", "First", phone="not tracked")],
        [make_listing("a", "Second")],
        [make_listing("a", "First")],
    )
    columns = ["version_no", "brewery_name", "valid_from", "valid_to", "sightings"]
    assert collect_sorted(versions_df, *columns) == [
        (1, "First", LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[3], 2),
        (2, "Second", LOAD_TIMESTAMPS[3], LOAD_TIMESTAMPS[4], 1),
        (3, "First", LOAD_TIMESTAMPS[4], None, 1),
    ]


def test_presence_gaps_are_counted_in_loads_not_days(report):
    loads = (["a", "a"], [None], ["b"], ["a", "b"], ["A"], ["a"], ["A"])
    presence_df = report(
        "listing_presence",
        *([make_listing(listing_id, None) for listing_id in load] for load in loads),
    )
    assert collect_sorted(presence_df) == [
        ("A", LOAD_TIMESTAMPS[4], LOAD_TIMESTAMPS[6], 2, 1, 1, 0),
        ("a", LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[5], 3, 3, 2, 1),
        ("b", LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[3], 2, 0, 0, 3),
    ]


def test_drift_is_total_variation_distance_with_null_as_category(report):
    previous_load = [
        make_listing("a", brewery_type=brewery_type)
        for brewery_type in ("micro", "micro", "micro", "bar")
    ]
    current_load = [
        make_listing("a", brewery_type=brewery_type, state_province="OREGON")
        for brewery_type in ("micro", None)
    ]
    assert collect_sorted(report("category_drift", previous_load, current_load)) == [
        (LOAD_TIMESTAMPS[1], "brewery_type", LOAD_TIMESTAMPS[0], 0.5, 1, 1),
        (LOAD_TIMESTAMPS[1], "country", LOAD_TIMESTAMPS[0], 0.0, 0, 0),
        (LOAD_TIMESTAMPS[1], "state_province", LOAD_TIMESTAMPS[0], 1.0, 1, 1),
    ]


def test_transitions_skip_null_types_and_use_state_of_later_record(report):
    observations = [
        ("planning", "X"),
        (None, "X"),
        (" MICRO", None),
        ("micro", "X"),
        ("planning", "Y"),
        ("micro", None),
    ]
    loads = (
        [make_listing("a", brewery_type=brewery_type, state_province=state)]
        for brewery_type, state in observations
    )
    assert collect_sorted(report("category_transitions", *loads)) == [
        (None, "planning", "micro", 2, 1, LOAD_TIMESTAMPS[5]),
        ("Y", "micro", "planning", 1, 1, LOAD_TIMESTAMPS[4]),
    ]


def test_state_missing_from_load_has_zero_total(report):
    first_load = [
        make_listing("a", website_url="a.example"),
        make_listing("b"),
        make_listing("b"),
        make_listing("c"),
    ]
    second_load = [
        make_listing("a", state_province="Maine", latitude="44", longitude="-69")
    ]
    assert collect_sorted(report("state_stats_trend", first_load, second_load)) == [
        (LOAD_TIMESTAMPS[0], "Maine", 0, None, None, None),
        (LOAD_TIMESTAMPS[0], "Oregon", 3, 33.33, 0.0, None),
        (LOAD_TIMESTAMPS[1], "Maine", 1, 0.0, 100.0, 1),
        (LOAD_TIMESTAMPS[1], "Oregon", 0, None, None, -3),
    ]


def test_volume_baseline_is_median_of_previous_five_loads(report):
    row_counts = (10, 12, 20, 9, 30, 12, 12)
    volumes_df = report(
        "load_volume_anomalies",
        *([make_listing("a")] * row_count for row_count in row_counts),
    )
    actual = collect_sorted(volumes_df, "ingestion_timestamp", "baseline", "verdict")
    assert [row[1:] for row in actual] == [
        (None, "no_baseline"),
        (10, "normal"),
        (11, "high"),
        (12, "low"),
        (11, "high"),
        (12, "normal"),
        (12, "normal"),
    ]


def test_tie_conflicts_require_differing_rows_at_latest_timestamp(report):
    previous_load = [
        make_listing("settled", "One"),
        make_listing("settled", "Other"),
        make_listing(None, "Old"),
    ]
    latest_load = [
        make_listing("settled"),
        make_listing("alike", latitude="NaN"),
        make_listing("alike", latitude="nan"),
    ]
    latest_load += [
        make_listing(None, "One"),
        make_listing(None, "One"),
        make_listing(None, "Other", phone="1"),
    ]
    latest_load += [make_listing("settled", "Abroad", country="Ireland")]
    assert collect_sorted(
        report("dedup_tie_conflicts", previous_load, latest_load)
    ) == [(None, LOAD_TIMESTAMPS[1], 3, 2, "brewery_name,phone")]


def test_snapshot_diff_compares_only_feeds_loaded_on_both_dates(spark, tmp_path):
    files = [
        file_row(
            1,
            [
                make_listing("gone"),
                make_listing("edited", "B"),
                make_listing("moved"),
                make_listing(None),
            ],
            PREVIOUS_RUN_DATE,
        ),
        file_row(
            1,
            [
                make_listing("new"),
                make_listing("edited", "C"),
                make_listing("edited", "A", city=""),
            ],
        ),
        file_row(2, [], PREVIOUS_RUN_DATE),
        file_row(2, [make_listing("moved")]),
        file_row(3, [make_listing("in a broken feed")], PREVIOUS_RUN_DATE),
        file_row(3, "["),
    ]
    write_table(tmp_path / "snapshot_files.parquet", files, FILE_SCHEMA)
    assert collect_sorted(
        discover_queries()["snapshot_diff"](
            spark, str(tmp_path), PREVIOUS_RUN_DATE, RUN_DATE
        )
    ) == [
        ("edited", "changed", "name,city", "B", "A"),
        ("gone", "removed", None, "Some Ales", None),
        ("new", "added", None, None, "Some Ales"),
    ]
