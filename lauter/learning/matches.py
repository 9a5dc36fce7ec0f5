"""Entity matching for brewery listings, trained on manually labelled pairs."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    substring_index,
    when,
)

from lauter.functions.geo import distance_km, is_valid_point
from lauter.functions.numbers import safe_ratio
from lauter.functions.text import phone_key, text_key, website_host, split_words
from lauter.learning.holdout import (
    held_out,
    publish_predictions,
    hit_rate,
    training_rows,
)
from lauter.operators.columns import drop_nulls
from lauter.operators.joins import join_lookup, with_prefix
from lauter.plans.warehouse import Warehouse
from lauter.sources.scratch import materialize

INPUTS = (
    "brewery_id",
    "brewery_name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "postal_code",
    "latitude",
    "longitude",
    "phone",
    "website_url",
)


def _normalize_listings(cleaned: DataFrame) -> DataFrame:
    """Normalize each listing's fields for pairwise comparison."""
    name_words = array_remove(split_words("brewery_name"), "the")
    return drop_nulls(cleaned, "brewery_id").select(
        col("brewery_id").alias("id"),
        "brewery_type",
        name_words.alias("name_words"),
        array_join(name_words, "").alias("name"),
        get(name_words, 0).alias("first_word"),
        split_words("address_1").alias("address_words"),
        *(text_key(name).alias(name) for name in ("city", "state_province")),
        substring_index(text_key("postal_code"), "-", 1).alias("postal_area"),
        phone_key("phone").alias("phone"),
        website_host("website_url").alias("host"),
        *(
            when(is_valid_point(), col(axis)).alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )


def _levenshtein_similarity(a: Column, b: Column) -> Column:
    return 1 - safe_ratio(levenshtein(a, b), greatest(length(a), length(b)))


def _jaccard_similarity(a: Column, b: Column) -> Column:
    return safe_ratio(array_size(array_intersect(a, b)), array_size(array_union(a, b)))


# All comparisons are symmetric, so the order of a pair's ids does not affect its features.
_COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "name": _levenshtein_similarity,
    "first_word": _levenshtein_similarity,
    "name_words": _jaccard_similarity,
    "address_words": _jaccard_similarity,
    "brewery_type": operator.eq,
    "city": operator.eq,
    "state_province": operator.eq,
    "postal_area": operator.eq,
    "phone": operator.eq,
    "host": operator.eq,
}


def _similarity_features() -> Column:
    """Build a pair's feature array, using -1 where either listing is missing the field."""
    features = [
        compare(col(f"a_{name}"), col(f"b_{name}"))
        for name, compare in _COMPARISONS.items()
    ]
    features.append(
        distance_km("a_latitude", "a_longitude", "b_latitude", "b_longitude")
    )
    return array(*(coalesce(feature.cast("double"), lit(-1.0)) for feature in features))


def score_pairs(
    pairs: DataFrame, cleaned: DataFrame, warehouse: Warehouse, seed: int = 0
) -> DataFrame:
    """Store and return a `match_score` for each pair whose ids both exist in `cleaned`.

    A random forest captures feature interactions: a shared name suggests a duplicate within a city
    but a chain across cities. Holdout precision and recall are stored in `scored_pairs_quality`.
    """
    listings = _normalize_listings(cleaned)
    df = pairs.selectExpr(
        "pair_id",
        "same_brewery",
        "least(id_a, id_b) AS a_id",
        "greatest(id_a, id_b) AS b_id",
    )
    for prefix in ("a_", "b_"):
        df = join_lookup(df, with_prefix(listings, prefix), [f"{prefix}id"])
    is_held_out = held_out("same_brewery", seed, "a_id", "b_id").alias("held_out")
    df = df.select(
        "pair_id", "same_brewery", is_held_out, _similarity_features().alias("likeness")
    )
    df = materialize(df).withColumn("features", array_to_vector(col("likeness")))

    is_match = col("same_brewery")
    is_predicted_match = col("predicted_same")
    training = training_rows(df, "same_brewery").withColumn(
        "label", is_match.cast("double")
    )
    (match_rate,) = training.agg(coalesce(avg("label"), lit(0.0))).first()
    score = lit(match_rate)
    if 0 < match_rate < 1:
        # With binary labels, regression trees split like classifiers and output a probability.
        forest = RandomForestRegressor(
            numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=seed
        )
        df = forest.fit(training).transform(df)
        score = col("prediction")

    predictions = df.select(
        "pair_id", "same_brewery", "held_out", score.alias("match_score")
    )
    return publish_predictions(
        predictions.withColumn("predicted_same", col("match_score") >= 0.5),
        warehouse,
        "scored_pairs",
        precision=hit_rate(is_match, among=is_predicted_match),
        recall=hit_rate(is_predicted_match, among=is_match),
    )
