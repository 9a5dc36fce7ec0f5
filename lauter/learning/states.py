"""Impute a missing state from a listing's coordinates, postal code and city.

Each feature, such as a postal prefix or grid cell, casts a weighted vote for its most frequent
state in the training data. The model is a lookup table built by aggregation and applied by a join,
so it scales with the number of locations and never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    substring,
    when,
)

from lauter.functions.geo import is_valid_point
from lauter.functions.text import text_key
from lauter.learning.holdout import (
    held_out,
    publish_predictions,
    hit_rate,
    training_rows,
)
from lauter.operators.joins import join_lookup
from lauter.operators.summaries import commonest, group_count
from lauter.plans.warehouse import Warehouse
from lauter.sources.scratch import materialize

INPUTS = (
    "brewery_id",
    "state_province",
    "city",
    "postal_code",
    "latitude",
    "longitude",
)

_POSTAL_PREFIX_LENGTHS = (5, 3, 2)
_CELL_DEGREES = (0.25, 1, 4)


def _location_features() -> Column:
    postal_code = text_key("postal_code")
    features = {"city": text_key("city")}
    for length in _POSTAL_PREFIX_LENGTHS:
        features[f"postal {length}"] = substring(postal_code, 1, length)
    for degrees in _CELL_DEGREES:
        cell = expr(
            f"concat(floor(latitude / {degrees}), ' ', floor(longitude / {degrees}))"
        )
        features[f"cell {degrees}"] = when(is_valid_point(), cell)
    tokens = (concat(lit(f"{name}: "), value) for name, value in features.items())
    return array_compact(array(*tokens))


def recover_states(
    cleaned: DataFrame, warehouse: Warehouse, seed: int = 0
) -> DataFrame:
    """Store and return a `predicted_state` per listing, defaulting to the most frequent state.

    The holdout accuracy is stored in `recovered_states_quality`.
    """
    known_state = text_key("state_province").alias("known_state")
    df = materialize(
        cleaned.select("brewery_id", known_state, _location_features().alias("clues"))
    )
    df = df.withColumn("held_out", held_out("known_state", seed, "brewery_id"))
    training = training_rows(df, "known_state")
    feature = explode("clues").alias("clue")

    # The +1 downweights rare features; cubing lets one pure feature outweigh several ambiguous ones.
    vote_weight = F.pow(F.max("row_count") / (F.sum("row_count") + 1), 3)
    model = (
        group_count(training.select("known_state", feature), ["clue", "known_state"])
        .groupBy("clue")
        .agg(
            commonest("known_state", "row_count").alias("state"),
            vote_weight.alias("vote"),
        )
    )
    top_states = (
        join_lookup(df.select("brewery_id", feature), model, ["clue"])
        .groupBy("brewery_id", "state")
        .agg(F.sum(col("vote").cast("decimal(10, 9)")).alias("votes"))
        .groupBy("brewery_id")
        .agg(commonest("state", "votes").alias("elected"))
    )
    default_state = group_count(training, ["known_state"]).agg(
        commonest("known_state", "row_count")
    )
    predictions = join_lookup(df, top_states, ["brewery_id"], "left").select(
        "brewery_id",
        "known_state",
        "held_out",
        coalesce("elected", default_state.scalar()).alias("predicted_state"),
    )
    accuracy = hit_rate(col("known_state") == col("predicted_state"))
    return publish_predictions(
        predictions, warehouse, "recovered_states", accuracy=accuracy
    )
