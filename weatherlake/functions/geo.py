"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_default_position() -> Column:
    """Check whether the coordinates are (0, 0), the ingest default when the feed provides none."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def has_valid_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range and not the (0, 0) default."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return in_range & ~is_default_position()


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which are continuous at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_KM * sin(radians(latitude)),
    }


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return chord_to_arc_km(2 * EARTH_RADIUS_KM * sqrt(haversine))
