"""Geospatial analysis of breweries: coordinate quality and spatial density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    regexp_substr,
    when,
)

from lauter.functions.geo import (
    is_null_island,
    distance_km,
    is_in_coordinate_range,
    is_valid_point,
)
from lauter.functions.text import text_key, trim_whitespace
from lauter.operators.columns import drop_nulls
from lauter.operators.joins import join_lookup
from lauter.operators.medians import exact_median
from lauter.operators.ranking import first_per_key
from lauter.operators.summaries import (
    category_counts,
    commonest,
    coverage_percent,
    group_count,
)
from lauter.plans.layers import filter_non_null_state
from lauter.sources.scratch import materialize

AXES = ("latitude", "longitude")
CENTRE_COLUMNS = ("median_latitude", "median_longitude")

# Common data entry errors, mapped to SQL expressions for the corrected latitude and longitude.
COORDINATE_CORRECTIONS = {
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
    "both_signs": ("-latitude", "-longitude"),
    "swapped": ("longitude", "latitude"),
}


def summarize_coordinate_quality(cleaned: DataFrame) -> DataFrame:
    """Count missing, out-of-range, (0, 0) and usable coordinates per state."""
    grade = (
        when(~col("has_coordinates"), "missing")
        .when(~is_in_coordinate_range(), "invalid")
        .when(is_null_island(), "origin")
        .otherwise("usable")
    )
    return (
        filter_non_null_state(cleaned)
        .withColumn("grade", grade)
        .groupBy("state")
        .agg(
            count("*").alias("total_breweries"),
            *category_counts(
                "grade", ["missing", "invalid", "origin", "usable"], "_count"
            ),
            coverage_percent("has_coordinates").alias("pct_with_coordinates"),
            coverage_percent(col("grade") == "usable").alias("pct_usable"),
        )
    )


def find_coordinate_outliers(
    cleaned: DataFrame, threshold_km: float = 800
) -> DataFrame:
    """Return breweries over `threshold_km` from their state's median point, e.g. sign errors."""
    return (
        _with_state_centre(cleaned.filter(is_valid_point()))
        .withColumn("distance_km", distance_km(*AXES, *CENTRE_COLUMNS))
        .filter(col("distance_km") > threshold_km)
    )


def repair_coordinates(cleaned: DataFrame, threshold_km: float = 800) -> DataFrame:
    """Correct coordinates that are out of range or over `threshold_km` from their state's centre.

    Tries each of `COORDINATE_CORRECTIONS` and returns the candidate closest to the centre.
    Breweries with no valid candidate within the threshold are omitted.
    """
    is_plausible = is_in_coordinate_range() & (
        distance_km(*AXES, *CENTRE_COLUMNS) <= threshold_km
    )
    stack_args = ", ".join(
        f"'{error_type}', {lat}, {lon}"
        for error_type, (lat, lon) in COORDINATE_CORRECTIONS.items()
    )
    repaired_cols = [f"repaired_{axis}" for axis in AXES]
    candidates = (
        _with_state_centre(drop_nulls(cleaned, *AXES))
        .filter(~is_plausible)
        .select(
            "*",
            expr(f"stack({len(COORDINATE_CORRECTIONS)}, {stack_args})").alias(
                "slip", *repaired_cols
            ),
        )
        .withColumn("distance_km", distance_km(*repaired_cols, *CENTRE_COLUMNS))
        .filter(is_valid_point(*repaired_cols) & (col("distance_km") <= threshold_km))
    )
    return first_per_key(
        candidates.drop(*CENTRE_COLUMNS), ["brewery_id"], ["distance_km", "slip"]
    )


def impute_coordinates(cleaned: DataFrame, threshold_km: float = 800) -> DataFrame:
    """Impute missing or invalid coordinates from the postal area median, or else the city median.

    Medians use valid points in the same state, excluding those from `find_coordinate_outliers`.
    """
    postal_area = regexp_substr(
        trim_whitespace("postal_code"), lit(r"\A(?!00000)[0-9]{5}")
    )
    key_exprs = [
        text_key("state_province").alias("state_key"),
        postal_area.alias("postal_code"),
        text_key("city").alias("city"),
    ]
    breweries = materialize(
        cleaned.select("brewery_id", "state_province", *AXES, *key_exprs)
    )
    area_keys = ["state_key", "basis", "area"]

    def unpivot_areas(df: DataFrame) -> DataFrame:
        id_cols = ["brewery_id", "state_key", *AXES]
        return df.unpivot(id_cols, ["postal_code", "city"], "basis", "area")

    to_impute = unpivot_areas(breweries.filter(~is_valid_point().eqNullSafe(True)))
    outliers = find_coordinate_outliers(breweries, threshold_km)
    donors = join_lookup(
        breweries.filter(is_valid_point()), outliers, ["brewery_id"], "left_anti"
    )
    donors = materialize(
        unpivot_areas(donors).join(
            to_impute.select(*area_keys).distinct(), area_keys, "left_semi"
        )
    )
    medians = _compute_median_points(donors, area_keys).join(
        group_count(donors, area_keys), area_keys
    )
    order_by = [isnull("row_count"), col("basis") == "city"]
    estimates = first_per_key(
        join_lookup(to_impute, medians, area_keys, "left"), ["brewery_id"], order_by
    )
    return estimates.selectExpr(
        "brewery_id",
        "if(row_count IS NULL, 'none', basis) AS basis",
        "coalesce(row_count, 0) AS donor_count",
        *(f"median_{axis} AS estimated_{axis}" for axis in AXES),
    )


def _compute_median_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median latitude and longitude (`CENTRE_COLUMNS`) per key."""
    unpivoted = points.unpivot(list(keys), list(AXES), "axis", "degrees")
    return (
        exact_median(unpivoted, [*keys, "axis"], "degrees")
        .groupBy(*keys)
        .agg(
            *(
                expr(f"max(if(axis = '{axis}', median, NULL)) AS median_{axis}")
                for axis in AXES
            )
        )
    )


def _with_state_centre(cleaned: DataFrame) -> DataFrame:
    """Join each brewery's ID, state and coordinates to the median of its state's valid points."""
    points = materialize(
        filter_non_null_state(cleaned).select("brewery_id", "state", *AXES)
    )
    return join_lookup(
        points,
        _compute_median_points(points.filter(is_valid_point()), ["state"]),
        ["state"],
    )


def build_density_grid(
    cleaned: DataFrame, zoom_levels: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute the count, centroid and top category of each non-empty grid cell.

    Each zoom level is a grid resolution in cells per degree.
    """
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    brewery_count = F.sum("breweries")
    return (
        cleaned.filter(is_valid_point())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .selectExpr(
            "*",
            "int(floor(latitude * cells_per_degree)) AS cell_y",
            "int(floor(longitude * cells_per_degree)) AS cell_x",
        )
        .groupBy(*cell_keys, "brewery_type")
        .agg(count("*").alias("breweries"), *(F.sum(axis).alias(axis) for axis in AXES))
        .groupBy(*cell_keys)
        .agg(
            brewery_count.alias("brewery_count"),
            *((F.sum(axis) / brewery_count).alias(f"mean_{axis}") for axis in AXES),
            commonest("brewery_type", "breweries").alias("top_type"),
        )
    )
