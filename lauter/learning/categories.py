"""Predict missing or invalid brewery categories from name tokens and missing-value indicators."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    lit,
    when,
)

from lauter.directory import ACCEPTED_TYPES
from lauter.functions.flags import non_blank
from lauter.functions.text import split_words
from lauter.learning.holdout import (
    held_out,
    publish_predictions,
    hit_rate,
    training_rows,
)
from lauter.operators.summaries import group_count
from lauter.plans.warehouse import Warehouse
from lauter.sources.scratch import materialize

# Missing values are predictive: e.g. a brewery in planning rarely has an address or coordinates.
_NULL_INDICATOR_COLUMNS = ("address_1", "phone", "website_url")
INPUT_COLUMNS = (
    "brewery_id",
    "brewery_name",
    "brewery_type",
    "has_coordinates",
    *_NULL_INDICATOR_COLUMNS,
)

# Feature hashing uses every token while keeping the model size independent of the vocabulary.
_NUM_FEATURES = 2**14


def _feature_tokens() -> Column:
    presence_tokens = [
        concat(lit(f"{name}:"), non_blank(name).cast("string"))
        for name in _NULL_INDICATOR_COLUMNS
    ]
    coordinates_token = concat(lit("mapped:"), col("has_coordinates").cast("string"))
    return concat(
        split_words("brewery_name"),
        array(*presence_tokens, coordinates_token, lit("listed:")),
    )


def _build_classifier() -> Pipeline:
    hashing_tf = HashingTF(
        inputCol="evidence",
        outputCol="features",
        numFeatures=_NUM_FEATURES,
        binary=True,
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.3)])


def suggest_types(cleaned: DataFrame, warehouse: Warehouse, seed: int = 0) -> DataFrame:
    """Store and return a `predicted_type` and its `confidence` for every listing.

    The model is multinomial naive Bayes, which trains in one pass. Its holdout accuracy is stored
    in `suggested_types_quality`, along with that of a majority-class baseline.
    """
    known_type = when(col("brewery_type").isin(*ACCEPTED_TYPES), col("brewery_type"))
    df = materialize(
        cleaned.select(
            "brewery_id",
            known_type.alias("known_type"),
            _feature_tokens().alias("evidence"),
        )
    ).withColumn("held_out", held_out("known_type", seed, "brewery_id"))
    training = training_rows(df, "known_type")
    class_counts = dict(group_count(training, ["known_type"]).collect())
    classes = sorted(class_counts, key=lambda name: (-class_counts[name], name)) or [
        ACCEPTED_TYPES[0]
    ]

    if len(classes) > 1:
        label = array_position(lit(classes), col("known_type")) - 1
        model = _build_classifier().fit(training.withColumn("label", label))
        df = model.transform(df).withColumn(
            "chances", vector_to_array(col("probability"))
        )
    else:
        df = df.withColumn("chances", lit([1.0 if class_counts else 0.0]))

    predicted_index = array_position("chances", array_max("chances")).cast("int")
    predictions = df.select(
        "brewery_id",
        "known_type",
        "held_out",
        element_at(lit(classes), predicted_index).alias("predicted_type"),
        array_max("chances").alias("confidence"),
    )
    return publish_predictions(
        predictions,
        warehouse,
        "suggested_types",
        accuracy=hit_rate(col("known_type") == col("predicted_type")),
        baseline_accuracy=hit_rate(col("known_type") == classes[0]),
    )
