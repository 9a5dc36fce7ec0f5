"""Rank raw records by anomaly score to find data quality issues that no declared check covers.

Each record is described by categorical features (`traits`): the character pattern of each field,
and values conditioned on another field, such as the state given the city. A value's surprisal is
log2(mode count / value count) within its feature and context, so uniformly distributed fields
contribute nothing. A record's score is the sum of its surprisals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    mask,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lauter.directory import TEXT_COLUMNS
from lauter.functions.flags import digest
from lauter.functions.geo import is_in_coordinate_range
from lauter.functions.numbers import safe_double
from lauter.functions.text import text_key
from lauter.operators.joins import join_lookup
from lauter.operators.ranking import with_exclusive_running_sum
from lauter.operators.summaries import group_count
from lauter.sources.scratch import materialize, materialize_counting

# Feature values with a surprisal below this threshold do not contribute to the score.
MIN_SURPRISAL_BITS = 3
# Sum scores as integer thousandths of a bit so the result is independent of summation order.
_UNITS_PER_BIT = 1000

# Lengths are rounded up to a power of two. All lengths up to this value share one bucket.
_SHORT_TEXT_LENGTH = 64

_UUID = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_CASELESS_LETTERS = r"[\p{M}\p{Lo}]+"
_REPEATED_CHARS = r"(.)\1++"


def _character_pattern(text: Column) -> Column:
    """Collapse text to character-class runs and drop each "Aa ": "12 Main St" becomes "<9 Aa>"."""
    is_ascii = octet_length(text) == F.length(text)
    normalized = when(is_ascii, text).otherwise(
        regexp_replace(text, _CASELESS_LETTERS, "a")
    )
    pattern = regexp_replace(mask(normalized, *map(lit, "Aa9")), _REPEATED_CHARS, "$1")
    return (
        when(text.isNull(), "null")
        .when(text.rlike(_UUID), "UUID")
        .otherwise(concat(lit("<"), replace(pattern, lit("Aa ")), lit(">")))
    )


def _length_bucket(length: Column) -> Column:
    upper_bound = F.pow(2, ceil(log2(greatest(length, lit(_SHORT_TEXT_LENGTH))))).cast(
        "long"
    )
    return concat(lit("up to "), upper_bound.cast("string"))


def _feature_struct(name: Column | str, context: Column, value: Column) -> Column:
    feature = struct(lit(name), context, value)
    return feature.cast("struct<trait: string, context: string, value: string>")


def _with_features(records: DataFrame) -> DataFrame:
    """Add `traits`, an array of (trait, context, value) features. Those with a null do not apply."""
    temp_columns = {
        "state_key": text_key("state_province"),
        "north": safe_double("latitude"),
        "east": safe_double("longitude"),
    }
    state = col("state_key")
    no_context = lit("")
    in_range = is_in_coordinate_range("north", "east")
    grid_cell = expr("10 * int(rint(north / 10)) || '/' || 10 * int(rint(east / 10))")
    area = when(in_range, grid_cell).when(~in_range, "off the globe")
    # Apply one expression to all fields; sixteen copies would generate too much code for the JIT.
    pattern_features = zip_with(
        lit([f"shape of {name}" for name in TEXT_COLUMNS]),
        array(*TEXT_COLUMNS),
        lambda name, text: _feature_struct(name, no_context, _character_pattern(text)),
    )
    max_length = greatest(*map(F.length, TEXT_COLUMNS))
    record_features = array(
        _feature_struct(
            "length of the longest field", no_context, _length_bucket(max_length)
        ),
        _feature_struct("category", no_context, text_key("brewery_type")),
        _feature_struct("country in this state", state, text_key("country")),
        _feature_struct("map area in this state", state, area),
        _feature_struct("state of this city", text_key("city"), state),
        _feature_struct(
            "state of this postal area", substring(text_key("postal_code"), 1, 3), state
        ),
        _feature_struct(
            "old and new state agree", no_context, text_key("state") == state
        ),
        _feature_struct(
            "old and new street agree",
            no_context,
            text_key("street") == text_key("address_1"),
        ),
    )
    return (
        records.withColumns(temp_columns)
        .withColumn("traits", concat(pattern_features, record_features))
        .drop(*temp_columns)
    )


def rank_records(raw: DataFrame) -> DataFrame:
    """Return each distinct record with its `anomaly_rank`, `score` in bits and `reasons`.

    Equal scores share a rank. A record repeated across loads is scored once, and its `row_count`,
    `first_seen` and `last_seen` summarize its occurrences.
    """
    records = materialize(
        raw.groupBy(*TEXT_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .withColumn("record", digest(*TEXT_COLUMNS))
        .transform(_with_features)
    )
    features = records.select("record", inline("traits")).dropna()
    rare_features = join_lookup(
        features,
        materialize(_compute_surprisals(features)),
        ["trait", "context", "value"],
    )
    sorted_features = sort_array(
        collect_list(struct("surprise", "trait", "value")), asc=False
    )
    reasons = transform(
        sorted_features, lambda feature: concat_ws(": ", feature.trait, feature.value)
    )
    scored, anomaly_count = materialize_counting(
        rare_features.groupBy("record").agg(
            (-F.sum("surprise")).alias("position"),
            array_join(reasons, "; ").alias("reasons"),
        )
    )
    tie_counts = group_count(scored, ["position"], "tied")
    rank_offsets = with_exclusive_running_sum(
        tie_counts, [], "position", "tied", "ahead"
    )
    return records.join(
        join_lookup(scored, rank_offsets, ["position"]), "record", "left"
    ).selectExpr(
        f"coalesce(ahead, {anomaly_count}) + 1 AS anomaly_rank",
        f"coalesce(-position, 0) / {_UNITS_PER_BIT} AS score",
        "reasons",
        *records.drop("record", "traits").columns,
    )


def _compute_surprisals(features: DataFrame) -> DataFrame:
    """Return surprisals for rare feature values only, so frequent values drop out of the join."""
    counts = group_count(features, ["trait", "context", "value"])
    mode_counts = counts.groupBy("trait", "context").agg(
        F.max("row_count").alias("commonest")
    )
    surprisal_bits = log2(col("commonest") / col("row_count"))
    return (
        join_lookup(counts, mode_counts, ["trait", "context"])
        .filter(surprisal_bits >= MIN_SURPRISAL_BITS)
        .select(
            "trait",
            "context",
            "value",
            floor(surprisal_bits * _UNITS_PER_BIT).alias("surprise"),
        )
    )
