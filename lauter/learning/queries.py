"""Query entry points that run the machine learning jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.learning import anomalies, categories, matches, regions, states, suites
from lauter.plans.data_folder import read_cleaned
from lauter.plans.warehouse import Warehouse
from lauter.sources.inputs import read_input, read_raw


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries by location into up to twenty regions.

    Regions follow brewery density, so they are more comparable than states, which vary in size.
    """
    points = read_cleaned(spark, data_dir, "brewery_id", "latitude", "longitude")
    return regions.assign_regions(points)


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every listing, holding out 20% of the labelled rows.

    Use this to impute missing or invalid categories; `confidence` shows which ones need review.
    """
    cleaned = read_cleaned(spark, data_dir, *categories.INPUT_COLUMNS)
    return categories.suggest_types(cleaned, Warehouse.scratch(spark))


def predict_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a state for every listing, holding out 20% of the labelled rows.

    The summary excludes breweries without a state; imputing one allows them to be counted.
    """
    cleaned = read_cleaned(spark, data_dir, *states.INPUTS)
    return states.recover_states(cleaned, Warehouse.scratch(spark))


def learned_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair of listings with a model trained on the labelled pairs.

    Manual review can then be limited to unlabelled pairs with an ambiguous score.
    """
    pairs = read_input(spark, data_dir, "match_labels")
    cleaned = read_cleaned(spark, data_dir, *matches.INPUTS)
    return matches.score_pairs(pairs, cleaned, Warehouse.scratch(spark))


def suggest_expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a runnable expectation suite from past loads and evaluate it on the latest load.

    One row per expectation. The stored suite is a draft to edit and pass to `validate --suite`.
    """
    return suites.suggest_suite(read_raw(spark, data_dir), Warehouse.scratch(spark))


def record_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all distinct raw records by anomaly score, with the reasons for each score.

    The top-ranked records reveal data quality issues that existing checks do not cover.
    """
    return anomalies.rank_records(read_raw(spark, data_dir))
