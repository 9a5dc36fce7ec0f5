"""Queries that run the geographic reports against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.functions.geo import is_valid_point
from lauter.operators.columns import drop_nulls
from lauter.operators.proximity import cluster_dbscan, find_nearest_neighbours
from lauter.places import maps, states
from lauter.plans.data_folder import read_cleaned, read_staged
from lauter.plans.layers import SUMMARY_INPUTS


def country_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state summary for all countries.

    Returns one row per country and state. Each brewery is counted once, using its latest record.
    """
    return states.summarize_all_countries(read_staged(spark, data_dir))


def place_rollup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary measures to city, state and national level in one table.

    Percentages are not additive, so they are precomputed at each level for dashboards.
    """
    return states.place_rollup(read_cleaned(spark, data_dir, "city", *SUMMARY_INPUTS))


def category_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's category distribution with the national distribution.

    Returns one row per state and category, including those the summary only counts in its total.
    """
    return states.category_mix(
        read_cleaned(spark, data_dir, "state_province", "brewery_type")
    )


def top_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five cities by brewery count, with their share of the state total."""
    return states.top_cities(read_cleaned(spark, data_dir, "state_province", "city"))


def website_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per website host to identify shared sites, chains and invalid URLs.

    The summary counts any text as a website; this query breaks down those values.
    """
    return states.count_website_hosts(
        read_cleaned(spark, data_dir, "state_province", "website_url")
    )


def review_sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 breweries per state for manual review.

    The cap is the same for small and large states; `weight` extrapolates results to the full state.
    """
    columns = [
        "brewery_id",
        "state_province",
        "brewery_name",
        "brewery_type",
        "website_url",
    ]
    return states.sample_by_state(read_cleaned(spark, data_dir, *columns))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each state's coordinate coverage is usable on a map.

    The summary's coverage includes out-of-range and (0, 0) points; this counts them separately.
    """
    columns = ["state_province", "has_coordinates", *maps.AXES]
    return maps.summarize_coordinate_quality(read_cleaned(spark, data_dir, *columns))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries more than 800 km from their state's centre.

    The centre is the exact median point, which is robust to outliers.
    """
    columns = ["brewery_id", "state_province", *maps.AXES]
    return maps.find_coordinate_outliers(read_cleaned(spark, data_dir, *columns))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct coordinates that have a sign error or swapped latitude and longitude.

    Returns one row per brewery whose corrected point is within 800 km of its state's centre.
    """
    columns = ["brewery_id", "state_province", *maps.AXES]
    return maps.repair_coordinates(read_cleaned(spark, data_dir, *columns))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from breweries in the same postal area or city.

    `basis` and `donor_count` indicate reliability: a postal area is more precise than a city.
    """
    columns = ["brewery_id", "state_province", "city", "postal_code", *maps.AXES]
    return maps.impute_coordinates(read_cleaned(spark, data_dir, *columns))


def brewery_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per grid cell at three zoom levels.

    Returns one row per non-empty cell with its centroid and top category, ready for plotting.
    """
    return maps.build_density_grid(
        read_cleaned(spark, data_dir, "brewery_type", *maps.AXES)
    )


def _read_mappable_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = read_cleaned(spark, data_dir, "brewery_id", *maps.AXES)
    return drop_nulls(cleaned, "brewery_id").filter(is_valid_point())


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brewery's nearest neighbour and count the other breweries within 10 km.

    Measures local competition regardless of state borders.
    """
    return find_nearest_neighbours(
        _read_mappable_breweries(spark, data_dir), "brewery_id", radius_km=10
    )


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries into districts with DBSCAN (at least three neighbours within 0.5 km).

    Returns one row per mappable brewery, classified as a core, border or noise point.
    """
    points = _read_mappable_breweries(spark, data_dir)
    districts = cluster_dbscan(points, "brewery_id", radius_km=0.5, min_neighbours=3)
    return districts.withColumnsRenamed(
        {"role": "district_role", "group_id": "district_id"}
    )
