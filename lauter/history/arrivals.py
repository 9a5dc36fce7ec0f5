"""Compare incoming raw rows with stored rows before merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lauter.history.loads import LOAD_COLUMN
from lauter.operators.joins import join_lookup, materialize_lookup
from lauter.plans.layers import raw_row_hash


def classify_arrivals(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add `verdict` and `stored_at` (the id's latest stored timestamp) to each incoming row.

    `verdict` is `replay` if an identical row is already stored and `new_listing` if the id is new.
    Otherwise it is `update`, `tie` or `late` for a timestamp after, equal to or before `stored_at`.
    Ids are matched null-safely. Only stored rows with an incoming id are aggregated, and only those
    that also match an incoming row's timestamp are hashed.
    """
    incoming_keys = materialize_lookup(incoming_df.select("id", LOAD_COLUMN).distinct())
    id_matches = join_lookup(stored_df, incoming_keys, ["id"], "left_semi")
    latest_timestamps = id_matches.groupBy("id").agg(
        F.max(LOAD_COLUMN).alias("stored_at")
    )
    key_matches = join_lookup(
        stored_df, incoming_keys, ["id", LOAD_COLUMN], "left_semi"
    )
    stored_hashes = key_matches.select(
        raw_row_hash().alias("digest"), lit(True).alias("is_stored")
    ).distinct()
    enriched_df = join_lookup(
        incoming_df, latest_timestamps, ["id"], "left"
    ).withColumn("digest", raw_row_hash())
    ingested_at = col(LOAD_COLUMN)
    stored_at = col("stored_at")
    classification = (
        when(col("is_stored"), "replay")
        .when(stored_at.isNull(), "new_listing")
        .when(ingested_at > stored_at, "update")
        .when(ingested_at == stored_at, "tie")
        .otherwise("late")
    )
    joined_df = join_lookup(enriched_df, stored_hashes, ["digest"], "left")
    return joined_df.select(
        classification.alias("verdict"), "stored_at", *incoming_df.columns
    )
