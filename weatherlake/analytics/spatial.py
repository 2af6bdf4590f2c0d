"""Spatial analysis of current temperatures. Cities without valid coordinates are excluded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from weatherlake.functions.coercion import clamp
from weatherlake.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    great_circle_km,
    has_valid_position,
    to_cartesian_km,
    chord_to_arc_km,
)
from weatherlake.functions.readings import hottest_first
from weatherlake.operators.components import connected_components
from weatherlake.operators.linkage import find_linked_cubes, grid_cube_id
from weatherlake.operators.nearest import nearest_neighbours
from weatherlake.operators.skew import salted_join
from weatherlake.reports.snapshot import latest_per_city
from weatherlake.session import materialize

AXES = ("x", "y", "z")
METRE_KM = 0.001

# The map grid has a node every half degree, except at the poles.
NODES_PER_DEGREE = 2
LAST_LAT_IDX = 90 * NODES_PER_DEGREE - 1
NODES_PER_PARALLEL = 360 * NODES_PER_DEGREE


def get_geolocated_cities(current: DataFrame) -> DataFrame:
    """Return the cities whose latest observation has valid coordinates, adding Cartesian ``x``, ``y`` and ``z``."""
    snapshot = latest_per_city(current, ["latitude", "longitude", "temp_c"])
    return snapshot.filter(has_valid_position()).withColumns(
        to_cartesian_km(col("latitude"), col("longitude"))
    )


def nearest_cities(current: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, with no distance limit, as fallbacks when its feed is down.

    Distances are rounded to the nearest metre for ranking, and ties are broken by ascending city name.
    """
    cities = materialize(get_geolocated_cities(current).select("city", "temp_c", *AXES))
    neighbours = nearest_neighbours(
        cities,
        "city",
        AXES,
        (-EARTH_RADIUS_KM, EARTH_RADIUS_KM),
        k,
        rank_by=lambda chord: floor(chord_to_arc_km(chord) / METRE_KM + 0.5),
        tie_margin=METRE_KM,
    )
    return neighbours.select(
        "city",
        "neighbour_rank",
        col("neighbour.city").alias("neighbour"),
        chord_to_arc_km(col("distance")).alias("distance_km"),
        col("neighbour.temp_c").alias("neighbour_temp_c"),
    )


def temperature_grid(current: DataFrame, radius_km: float = 75.0) -> DataFrame:
    """Interpolate current temperatures onto a half-degree grid using inverse squared distance weighting.

    Each location is exploded to the grid nodes within ``radius_km``. This avoids a join and lets
    each node's contributions be partially aggregated before the shuffle.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    locations = (
        get_geolocated_cities(current)
        .groupBy(latitude, longitude)
        .agg(
            count("*").alias("cities"),
            F.sum("temp_c").alias("temp_sum"),
            F.min("temp_c").alias("low"),
            F.max("temp_c").alias("high"),
        )
    )
    lat_indices, lon_indices = _grid_indices_within_radius(
        latitude, longitude, radius_km
    )
    antimeridian_idx = NODES_PER_PARALLEL // 2
    node_coords = (col("lat_idx") / NODES_PER_DEGREE, col("lon_idx") / NODES_PER_DEGREE)
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    weighted_mean = F.sum(weight * col("temp_sum")) / F.sum(weight * col("cities"))
    return (
        locations.withColumn("lat_idx", explode(lat_indices))
        .withColumn("lon_idx", explode(lon_indices))
        .withColumn(
            "lon_idx",
            pmod(col("lon_idx") + antimeridian_idx, NODES_PER_PARALLEL)
            - antimeridian_idx,
        )
        .withColumn("distance_km", great_circle_km(latitude, longitude, *node_coords))
        .filter(col("distance_km") <= radius_km)
        .groupBy("lat_idx", "lon_idx")
        .agg(
            F.sum("cities").alias("cities"),
            clamp(weighted_mean, F.min("low"), F.max("high")).alias("temp_c"),
        )
    )


def _grid_indices_within_radius(
    latitude: Column, longitude: Column, radius_km: float
) -> tuple[Column, Column]:
    """Return the latitude and longitude grid indices covering a circle's bounding box.

    Longitude indices are not yet wrapped at the antimeridian, but wrapping them produces no duplicates.
    """
    angular_radius = min(radius_km / EARTH_RADIUS_KM, math.pi)
    covers_pole = F.abs(latitude) + math.degrees(angular_radius) >= 90
    max_lon_offset = degrees(
        asin(least(math.sin(angular_radius) / cos(radians(latitude)), lit(1.0)))
    )
    lon_half_width = when(covers_pole, 180.0).otherwise(max_lon_offset)

    def get_index_bounds(
        centre: Column, half_width: Column | float
    ) -> tuple[Column, Column]:
        first = floor((centre - half_width) * NODES_PER_DEGREE)
        last = ceil((centre + half_width) * NODES_PER_DEGREE)
        return first.cast("int"), last.cast("int")

    south, north = get_index_bounds(latitude, math.degrees(angular_radius))
    west, east = get_index_bounds(longitude, lon_half_width)
    return (
        sequence(greatest(south, lit(-LAST_LAT_IDX)), least(north, lit(LAST_LAT_IDX))),
        sequence(west, least(east, west + NODES_PER_PARALLEL - 1)),
    )


def hot_regions(
    current: DataFrame, hot_c: float = 30.0, link_km: float = 50.0
) -> DataFrame:
    """Group currently hot cities into regions by single-linkage clustering with a ``link_km`` distance threshold.

    Cities in a grid cube whose diagonal equals the threshold always share a region. The graph therefore
    uses cubes as nodes, so its size is bounded by the earth's surface area rather than the number of cities.
    """
    link_chord_km = arc_to_chord_km(link_km)
    hot_cities = get_geolocated_cities(current).filter(col("temp_c") >= hot_c)
    cities = materialize(
        hot_cities.withColumn("node", grid_cube_id(AXES, link_chord_km))
    )
    components = connected_components(find_linked_cubes(cities, AXES, link_chord_km))
    members = materialize(
        salted_join(cities, components, ["node"], "left").select(
            "city",
            "temp_c",
            "fetched_at",
            "fetch_id",
            coalesce("component", "node").alias("region"),
        )
    )
    regions = members.groupBy("region").agg(
        min_by("city", struct(*hottest_first())).alias("region_city"),
        count("*").alias("region_size"),
        avg("temp_c").alias("region_mean_c"),
    )
    return salted_join(
        members.select("city", "temp_c", "region"), regions, ["region"]
    ).drop("region")
