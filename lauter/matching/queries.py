"""Duplicate detection queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.matching import duplicates, labels
from lauter.plans.data_folder import read_cleaned
from lauter.plans.warehouse import Warehouse
from lauter.sources.inputs import read_input, read_raw


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings in the same city whose names are within an edit distance of two.

    These are usually one brewery entered under two ids, which the cleaned layer cannot deduplicate.
    """
    return duplicates.find_similar_names(
        read_cleaned(spark, data_dir, *duplicates.NAME_INPUT_COLUMNS)
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are transitively linked by shared phone numbers or addresses.

    Returns one row per listing with its cluster. Count clusters rather than ids to count breweries.
    """
    clustered_df = duplicates.with_clusters(
        read_cleaned(spark, data_dir, *duplicates.CLUSTER_INPUT_COLUMNS)
    )
    return clustered_df.select("brewery_id", "cluster_id", "cluster_size")


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one golden record per brewery.

    Each cluster of duplicates becomes one row, with each field taken from the latest listing that
    has it. The listing-to-cluster mapping is also written.
    """
    cleaned_df = read_cleaned(spark, data_dir, *duplicates.MERGE_INPUT_COLUMNS)
    return duplicates.publish_merged(cleaned_df, Warehouse.scratch(spark))


def match_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each labelled pair as sound, disputed, contradicted or implied by others, or open.

    Shows which pairs to relabel before training a model, and which need no manual review.
    """
    pairs = read_input(spark, data_dir, "match_labels")
    return labels.audit_labels(pairs, read_raw(spark, data_dir))


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each match rule against the manual labels.

    Returns one row per rule, to help decide which rules can merge listings automatically.
    """
    cleaned_df = read_cleaned(spark, data_dir, *labels.RULE_INPUT_COLUMNS)
    return labels.evaluate_rules(
        read_input(spark, data_dir, "match_labels"), cleaned_df
    )
