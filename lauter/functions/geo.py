"""Geographic coordinate validation and distance calculations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from lauter.functions import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0


def is_in_coordinate_range(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range. NaN fails, as Spark orders it above any number."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def is_null_island(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true for (0, 0), which geocoders emit when a lookup fails."""
    return (to_column(latitude) == 0) & (to_column(longitude) == 0)


def is_valid_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true if the coordinates are in range and not (0, 0)."""
    return is_in_coordinate_range(latitude, longitude) & ~is_null_island(
        latitude, longitude
    )


def distance_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(to_column(latitude_b) - to_column(latitude_a)) / 2)
    sin_half_dlon = sin(radians(to_column(longitude_b) - to_column(longitude_a)) / 2)
    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat
        + cos_lat_product * (sin_half_dlon * sin_half_dlon)
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian_km(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z`, which are continuous at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": axis_distance * cos(lon_rad),
        "y": axis_distance * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
