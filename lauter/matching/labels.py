"""Audit manually labelled listing pairs and evaluate match rules against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    when,
)

from lauter.functions.numbers import safe_ratio
from lauter.functions.text import phone_key, text_key, website_host
from lauter.matching.duplicates import ADDRESS_COLUMNS, place_key
from lauter.operators.components import connected_components
from lauter.operators.joins import join_lookup
from lauter.sources.scratch import materialize

RULE_INPUT_COLUMNS = (
    "brewery_id",
    "brewery_name",
    "phone",
    "website_url",
    *ADDRESS_COLUMNS,
)

# Match rules as SQL predicates that flag listings `a` and `b` as the same brewery.
RULES = {
    "same_phone": "a.phone = b.phone",
    "same_address": "a.address = b.address",
    "same_phone_or_address": "a.phone = b.phone OR a.address = b.address",
    "same_website_host": "a.host = b.host",
    "similar_name_in_city": "a.city = b.city AND levenshtein(a.name, b.name, 2) >= 0",
}


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Count review requests, match labels and non-match labels per pair, with the smaller id first."""
    pair_key = [
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
    ]
    return labels.groupBy(*pair_key).agg(
        count("*").alias("times_sent"),
        count_if("same_brewery").alias("judged_same"),
        count_if(~col("same_brewery")).alias("judged_different"),
    )


def audit_labels(labels: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each pair's label counts with the first `finding` that applies.

    - `unknown_listing`: one of its ids is missing from the raw table.
    - `disputed`: labelled as both a match and a non-match.
    - `contradicted`: labelled as a non-match, but transitively linked by undisputed matches.
    - `implied`: unlabelled, but transitively linked by undisputed matches, so it needs no label.
    - `open` or `sound`: any other unlabelled or labelled pair, respectively.
    """
    pairs = materialize(aggregate_labels(labels))
    matches = pairs.filter("judged_same > 0 AND judged_different = 0")
    components = connected_components(matches, "id_a", "id_b").withColumnRenamed(
        "node", "id"
    )
    known_ids = raw_df.select("id").distinct().join(components, "id", "left")
    listing_components = known_ids.select("id", coalesce("root", "id").alias("chain"))
    judged_same = col("judged_same") > 0
    judged_different = col("judged_different") > 0
    is_connected = col("a.chain") == col("b.chain")
    finding = (
        when(is_connected.isNull(), "unknown_listing")
        .when(judged_same & judged_different, "disputed")
        .when(is_connected & judged_different, "contradicted")
        .when(judged_same | judged_different, "sound")
        .when(is_connected, "implied")
        .otherwise("open")
    )
    return _join_pair_listings(pairs, listing_components, "left").select(
        *pairs.columns, finding.alias("finding")
    )


def evaluate_rules(labels: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Compute `precision` and `recall` for each rule in `RULES` on labelled pairs of cleaned listings.

    Each pair counts once and is labelled by majority vote. Pairs with no majority are excluded.
    """
    labelled_pairs = aggregate_labels(labels).filter("judged_same != judged_different")
    listings = cleaned_df.select(
        col("brewery_id").alias("id"),
        text_key("brewery_name").alias("name"),
        phone_key("phone").alias("phone"),
        website_host("website_url").alias("host"),
        place_key(*ADDRESS_COLUMNS).alias("address"),
        place_key("city", "state_province").alias("city"),
    )
    predictions = _join_pair_listings(labelled_pairs, listings, "inner").selectExpr(
        "judged_same > judged_different AS same",
        *(f"{condition} AS {rule}" for rule, condition in RULES.items()),
    )
    true_positives = count_if(col("same") & col("flagged"))
    return (
        predictions.unpivot("same", list(RULES), "rule", "flagged")
        .groupBy("rule")
        .agg(
            count("*").alias("judged_pairs"),
            count_if("flagged").alias("flagged_pairs"),
            safe_ratio(true_positives, count_if("flagged")).alias("precision"),
            safe_ratio(true_positives, count_if("same")).alias("recall"),
        )
    )


def _join_pair_listings(pairs: DataFrame, listings: DataFrame, how: str) -> DataFrame:
    """Join the listings for `id_a` and `id_b` as struct columns `a` and `b`."""
    lookup_df = listings.select("id", struct(*listings.drop("id").columns))
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, lookup_df.toDF(f"id_{side}", side), [f"id_{side}"], how
        )
    return pairs
