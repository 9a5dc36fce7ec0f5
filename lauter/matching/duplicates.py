"""Detect duplicates that deduplication by id misses, using names, phone numbers and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from lauter.functions.flags import all_of, digest, non_blank
from lauter.functions.text import normalized, phone_key
from lauter.operators.columns import drop_nulls
from lauter.operators.components import connected_components
from lauter.operators.edit_pairs import find_edit_distance_pairs
from lauter.operators.joins import join_lookup
from lauter.operators.summaries import group_count
from lauter.plans.warehouse import Warehouse
from lauter.sources.scratch import materialize

ADDRESS_COLUMNS = ("address_1", "city", "state_province")
COALESCED_COLUMNS = ("brewery_name", "brewery_type", "phone", "website_url")
COORDINATE_COLUMNS = ("latitude", "longitude")

NAME_INPUT_COLUMNS = ("brewery_id", "brewery_name", "city", "state_province")
CLUSTER_INPUT_COLUMNS = ("brewery_id", "phone", *ADDRESS_COLUMNS)
MERGE_INPUT_COLUMNS = (
    "brewery_id",
    *COALESCED_COLUMNS,
    *ADDRESS_COLUMNS,
    *COORDINATE_COLUMNS,
    "has_coordinates",
    "ingestion_timestamp",
)


def place_key(*columns: str) -> Column:
    """Build a match key from trimmed, lowercased location columns; null if any of them is blank."""
    return when(all_of(map(non_blank, columns)), digest(*map(normalized, columns)))


def find_similar_names(cleaned_df: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of listings in the same city whose normalized names are within `max_edits` edits."""
    text_columns = ["brewery_name", "city", "state_province"]
    listings = (
        drop_nulls(cleaned_df, "brewery_id")
        .filter(all_of(map(non_blank, text_columns)))
        .withColumns({name: normalized(name) for name in text_columns})
    )
    return find_edit_distance_pairs(
        listings, "brewery_id", "brewery_name", ["city", "state_province"], max_edits
    )


def with_clusters(cleaned_df: DataFrame) -> DataFrame:
    """Add `cluster_id` and `cluster_size` to each listing, dropping listings with a null id.

    Clusters are the connected components of listings that share a phone number or an address. Each
    listing links only to the smallest id with the same key, which avoids generating all pairs.
    """
    listings = materialize(drop_nulls(cleaned_df, "brewery_id"))
    match_keys = array_compact(
        array(phone_key("phone").cast("binary"), place_key(*ADDRESS_COLUMNS))
    )
    listing_keys = listings.select("brewery_id", explode(match_keys).alias("key"))
    shared_keys = (
        listing_keys.groupBy("key")
        .agg(F.min("brewery_id").alias("anchor"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        join_lookup(listing_keys, shared_keys, ["key"]), "brewery_id", "anchor"
    )
    components = components.toDF("brewery_id", "cluster_id")
    clustered_df = listings.join(components, "brewery_id", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "brewery_id")
    )
    duplicate_counts = group_count(components, ["cluster_id"], "others")
    return join_lookup(
        clustered_df, duplicate_counts, ["cluster_id"], "left"
    ).selectExpr(*clustered_df.columns, "coalesce(others, 0) + 1 AS cluster_size")


def build_golden_records(clustered_df: DataFrame) -> DataFrame:
    """Build one record per cluster, taking each field from the latest listing that has it.

    The address columns all come from a single listing, as do the coordinates. Values are selected
    with `min`, so partial aggregation reduces even a very large cluster before the shuffle.
    """
    age = (-unix_micros("ingestion_timestamp")).alias("age")

    def select_latest(columns: tuple[str, ...], condition: Column) -> list[Column]:
        latest = F.min(when(condition, struct(age, "brewery_id", *columns)))
        return [latest[name].alias(name) for name in columns]

    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("listing_count"),
        F.max("ingestion_timestamp").alias("last_seen"),
        *(
            value
            for name in COALESCED_COLUMNS
            for value in select_latest((name,), non_blank(name))
        ),
        *select_latest(ADDRESS_COLUMNS, lit(True)),
        *select_latest(COORDINATE_COLUMNS, col("has_coordinates")),
    )


def publish_merged(cleaned_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `listing_clusters` and `merged_listings` tables, and return the latter."""
    clustered_df = materialize(with_clusters(cleaned_df).drop("cluster_size"))
    warehouse.table("listing_clusters").replace(
        clustered_df.select("brewery_id", "cluster_id")
    )
    return warehouse.table("merged_listings").replace(
        build_golden_records(clustered_df)
    )
