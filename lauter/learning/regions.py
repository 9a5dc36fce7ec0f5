"""Cluster breweries into market regions using k-means on 3D Cartesian coordinates."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    lit,
)

from lauter.functions.geo import distance_km, to_cartesian_km, is_valid_point
from lauter.sources.scratch import cached, materialize

# K-means stops early once no centroid moves farther than this.
_CONVERGENCE_TOLERANCE_KM = 0.01


def fit_centroids(
    points: DataFrame, k: int, seed: int = 0
) -> list[tuple[float, float]]:
    """Return the latitude and longitude of up to `k` centroids, sorted from west to east.

    K-means runs on the distinct locations, each weighted by its row count.
    """
    features = array_to_vector(array(*to_cartesian_km().values())).alias("features")
    locations = (
        points.groupBy("latitude", "longitude").count().select(features, "count")
    )
    with cached(locations):
        if not locations.count():
            return []
        k_means = KMeans(
            k=k, weightCol="count", seed=seed, maxIter=20, tol=_CONVERGENCE_TOLERANCE_KM
        )
        model = k_means.fit(locations)
    centroids_rad = {
        (math.atan2(y, x), math.atan2(z, math.hypot(x, y)))
        for x, y, z in model.clusterCenters()
    }
    return [
        (math.degrees(lat), math.degrees(lon)) for lon, lat in sorted(centroids_rad)
    ]


def assign_regions(
    cleaned: DataFrame, num_regions: int = 20, seed: int = 0
) -> DataFrame:
    """Return the nearest centroid and the distance to it for each brewery with valid coordinates."""
    coordinate_columns = ["latitude", "longitude"]
    points = materialize(
        cleaned.filter(is_valid_point()).select("brewery_id", *coordinate_columns)
    )
    centroids = fit_centroids(points, num_regions, seed) or [(0.0, 0.0)]
    latitudes, longitudes = (
        lit(list(angles)) for angles in zip(*centroids, strict=True)
    )
    nearest_index = array_position("closeness", array_max("closeness")).cast("int")
    return (
        points.withColumns(to_cartesian_km())
        .withColumn(
            "closeness",
            array(*(_centroid_dot_product(*centroid) for centroid in centroids)),
        )
        .select(*points.columns, nearest_index.alias("region_no"))
        .withColumn("centre_latitude", element_at(latitudes, col("region_no")))
        .withColumn("centre_longitude", element_at(longitudes, col("region_no")))
        .withColumn(
            "distance_km",
            distance_km(*coordinate_columns, "centre_latitude", "centre_longitude"),
        )
    )


def _centroid_dot_product(latitude: float, longitude: float) -> Column:
    """Return the dot product of a row's position and a centroid's unit vector; higher is nearer."""
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    x = math.cos(lat) * math.cos(lon)
    y = math.cos(lat) * math.sin(lon)
    z = math.sin(lat)
    return expr(f"x * {x!r}D + y * {y!r}D + z * {z!r}D")
