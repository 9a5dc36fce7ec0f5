"""Tests for the staged, cleaned and summary layers against hand-computed expected results."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from lauter.directory import RAW_SCHEMA
from lauter.operators.expectations import evaluate_suite
from lauter.plans import layers
from lauter.plans.build import build_layers, summary_staleness
from lauter.plans.checks import assertion_results, raw_suite
from lauter.plans.warehouse import Warehouse
from lauter.reports import discover_queries
from lauter.sources.inputs import input_path, read_raw
from tests.comparing import assert_same_rows
from tests.samples import (
    NEW_TIMESTAMP,
    OLD_TIMESTAMP,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted,
)

US = "United States"
COLUMNS = (
    "id",
    "name",
    "brewery_type",
    "state_province",
    "country",
    "longitude",
    "latitude",
    "website_url",
    "ingestion_timestamp",
)
ROWS = [
    ("a", "Alpha 1", "nano", "Oregon", US, "-122.6", "45.5", None, OLD_TIMESTAMP),
    (
        "a",
        "Alpha 2",
        "MICRO",
        "Oregon",
        US,
        "-122.6",
        "45.5",
        "http://a.example",
        NEW_TIMESTAMP,
    ),
    (
        "b",
        "Bravo",
        " Brewpub ",
        "Oregon",
        "\tUNITED STATES ",
        "n/a",
        "44.0",
        " \t",
        NEW_TIMESTAMP,
    ),
    ("c", "Charlie", "taproom", "Oregon", US, "0", "999", "", NEW_TIMESTAMP),
    ("d", None, "micro", "Texas", US, None, None, None, NEW_TIMESTAMP),
    ("d", "Delta", "large", "Texas", US, "-97.7", "30.3", "x", OLD_TIMESTAMP),
    ("e", "Echo 2", "winery", "Cork", "Ireland", None, None, None, NEW_TIMESTAMP),
    ("e", "Echo 1", "closed", "Texas", US, None, "30.0", None, OLD_TIMESTAMP),
    ("f", "Foxtrot 2", "bar", None, US, None, None, None, NEW_TIMESTAMP),
    ("f", "Foxtrot 1", "bar", "Ohio", US, None, None, None, OLD_TIMESTAMP),
    (None, "Golf", "planning", "Texas", US, None, None, None, NEW_TIMESTAMP),
    (None, "Hotel", "contract", "Texas", US, None, None, None, OLD_TIMESTAMP),
    ("g", "", None, "texas", US, None, None, None, NEW_TIMESTAMP),
    ("h", "India", "winery", "Texas", "USA", None, None, None, NEW_TIMESTAMP),
    ("i", "Kilo B", "proprietor", "Maine", US, None, None, None, NEW_TIMESTAMP),
    (
        "i",
        "Kilo A",
        "regional",
        "Maine",
        US,
        "-70.3",
        "43.7",
        "http://k.example",
        NEW_TIMESTAMP,
    ),
]


@pytest.fixture
def raw(spark):
    return create_raw_df(spark, [dict(zip(COLUMNS, row, strict=True)) for row in ROWS])


def test_each_layer_contains_expected_rows(raw):
    layer_dfs = layers.build_layer_dataframes(raw)
    assert layer_dfs["staged"].count() == 15
    assert collect_sorted(layer_dfs["cleaned"], "brewery_name") == [
        "",
        "Alpha 2",
        "Bravo",
        "Charlie",
        "Delta",
        "Echo 1",
        "Foxtrot 2",
        "Golf",
        "Kilo A",
    ]
    assert collect_sorted(layer_dfs["summary"]) == [
        ("Maine", 1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 100.0, 100.0),
        ("Oregon", 3, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 33.33, 66.67),
        ("Texas", 3, 0, 0, 0, 0, 1, 1, 0, 0, 0, 1, 33.33, 33.33),
        ("texas", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_quality_checks_detect_invalid_rows(raw):
    results_df = assertion_results(layers.build_layer_dataframes(raw))
    assert results_df.count() == 12
    assert collect_sorted(results_df.filter("NOT passed").drop("passed")) == [
        ("cleaned", "not_null", "brewery_id", 1),
        ("raw", "not_null", "id", 2),
        ("raw", "not_null", "name", 1),
        ("staged", "accepted_values", "brewery_type", 2),
        ("staged", "not_null", "brewery_id", 2),
    ]
    metrics = [
        "entry_no",
        "success",
        "element_count",
        "unexpected_count",
        "unexpected_percent",
    ]
    assert collect_sorted(evaluate_suite(raw, raw_suite()), *metrics) == [
        (1, False, 16, 2, 12.5),
        (2, False, 16, 1, 6.25),
        (3, False, 16, None, None),
        (4, False, 16, 4, pytest.approx(100 * 4 / 15)),
    ]


@pytest.mark.parametrize(
    ("column", "winner", "loser"),
    [
        ("name", "Z", "a"),
        ("name", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "🍺"),
        ("brewery_type", " nano", "micro"),
        ("city", "z", None),
        ("latitude", "9", "10"),
        ("latitude", "inf", "NaN"),
        ("latitude", "NaN", "n/a"),
        ("street", "", " "),
    ],
)
def test_deduplication_breaks_ties_by_smallest_staged_value(
    spark, column, winner, loser
):
    rows = [{**raw_row("a"), column: value} for value in (loser, winner, loser)]
    cleaned_df = layers.clean(layers.stage(create_raw_df(spark, rows), NEW_TIMESTAMP))
    assert_same_rows(
        cleaned_df,
        layers.clean(layers.stage(create_raw_df(spark, rows[1:2]), NEW_TIMESTAMP)),
    )


def test_deduplication_is_unaffected_by_row_order_duplicates_and_column_pruning(
    spark, odd_dir
):
    raw_df = read_raw(spark, odd_dir)
    expected_df = layers.clean(layers.stage(raw_df, NEW_TIMESTAMP))
    assert_same_rows(
        layers.clean(layers.stage(raw_df.union(raw_df).repartition(7), NEW_TIMESTAMP)),
        expected_df,
    )
    for columns in (
        ["brewery_type"],
        ["brewery_id", "has_coordinates"],
        layers.SUMMARY_INPUTS,
    ):
        assert_same_rows(
            layers.clean(layers.stage(raw_df), columns), expected_df.select(*columns)
        )


def test_published_views_match_layer_dataframes(spark, warehouse, odd_dir):
    warehouse.adopt_raw(input_path(odd_dir, "raw_breweries"))
    build_layers(warehouse, NEW_TIMESTAMP)
    for layer, expected_df in layers.build_layer_dataframes(
        read_raw(spark, odd_dir), NEW_TIMESTAMP
    ).items():
        assert_same_rows(spark.table(warehouse.name(layer)), expected_df)


def test_views_reflect_raw_changes_and_summary_is_stale_until_rebuilt(spark, warehouse):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    build_layers(warehouse)
    warehouse.replace_raw(create_raw_df(spark, [raw_row("b", state_province="Maine")]))
    warehouse.append_raw(create_raw_df(spark, [raw_row("c", state_province="Maine")]))

    assert collect_sorted(
        spark.table(f"{warehouse.prefix}_cleaned.breweries"), "brewery_id"
    ) == ["b", "c"]
    assert collect_sorted(summary_staleness(warehouse)) == [
        ("Maine", 0, 2, True),
        ("Oregon", 1, 0, True),
    ]
    build_layers(warehouse)
    assert collect_sorted(summary_staleness(warehouse)) == [("Maine", 2, 2, False)]


def test_failed_build_preserves_previous_summary(spark, warehouse, tmp_path):
    source = tmp_path / "raw"
    create_raw_df(spark, [raw_row("a")]).write.parquet(str(source))
    warehouse.adopt_raw(str(source))
    build_layers(warehouse)
    (source / "made-up-damage.parquet").write_text("no Parquet at all")
    spark.catalog.refreshTable(warehouse.name("raw"))
    with pytest.raises(Py4JJavaError, match="not a Parquet file"):
        build_layers(warehouse)
    assert collect_sorted(warehouse.layer("summary"), "state") == ["Oregon"]


def test_layers_are_readable_from_another_warehouse_with_same_root(spark, warehouse):
    warehouse.replace_raw(create_raw_df(spark, [raw_row("a")]))
    build_layers(warehouse)
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}_other")
    assert [
        other_warehouse.layer(layer).count() for layer in ("cleaned", "summary")
    ] == [1, 1]
    warehouse.replace_raw(create_df(spark, [], RAW_SCHEMA))
    assert other_warehouse.layer("cleaned").count() == 0


@pytest.mark.parametrize(
    "name",
    [
        "table_scan",
        "materialize_view",
        "build_state_stats",
        "run_assertions",
        "validate_raw_table",
    ],
)
def test_query_results_match_for_warehouse_raw_table_and_data_dir(
    spark, warehouse, odd_dir, name
):
    raw_df = read_raw(spark, odd_dir)
    query = discover_queries()[name]
    warehouse.replace_raw(raw_df.filter("id IS NULL"))
    warehouse.append_raw(raw_df.filter("id IS NOT NULL"))
    assert_same_rows(query(spark, warehouse.path("raw")), query(spark, odd_dir))
