"""Test how spatial jobs scale as city density increases."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.building import hour
from tests.comparing import count_operator_output_rows, collect_tuples
from weatherlake.analytics.spatial import hot_regions, nearest_cities
from weatherlake.operators.linkage import find_linked_cubes, grid_cube_id
from weatherlake.quality.readings import neighbour_temperature_check


def make_cities_in_one_cell(spark, city_count):
    def uniform(salt):
        return pmod(xxhash64("id", lit(salt)), 10**9) / 10**9

    coordinate_columns = {
        "latitude": 30 + 2 * uniform("north"),
        "longitude": 50 + 2 * uniform("east"),
    }
    reading_columns = {
        "fetch_id": col("id"),
        "fetched_at": lit(hour(0)),
        "temp_c": 30 + 9 * uniform("heat"),
    }
    return spark.range(city_count).withColumns(
        {"city": col("id").cast("string"), **coordinate_columns, **reading_columns}
    )


@pytest.mark.parametrize("job", [hot_regions, neighbour_temperature_check])
def test_join_output_scales_roughly_linearly_with_city_count(
    spark, stored_frames, record_property, job
):
    join_row_counts = []
    for city_count in (8000, 32000):
        stored_frames.clear()
        result_df = job(make_cities_in_one_cell(spark, city_count))
        join_row_counts.append(
            sum(
                count_operator_output_rows(df, "Join")
                for df in [*stored_frames, result_df]
            )
        )
    record_property("joined_rows", join_row_counts)
    assert (
        join_row_counts[1] <= 5 * join_row_counts[0]
        and join_row_counts[1] <= 60 * 32000
    )


def test_neighbour_medians_in_dense_area_match_brute_force(spark):
    current_df = make_cities_in_one_cell(spark, 9000)
    cities_pdf = current_df.toPandas()
    actual_pdf = (
        neighbour_temperature_check(current_df).toPandas().set_index("fetch_id")
    )
    lat_rad = np.radians(cities_pdf.latitude)
    lon_rad = np.radians(cities_pdf.longitude)
    for n in range(0, len(cities_pdf), 20):
        lon_term = (
            np.cos(lat_rad)
            * np.cos(lat_rad[n])
            * np.sin((lon_rad - lon_rad[n]) / 2) ** 2
        )
        haversine = np.sin((lat_rad - lat_rad[n]) / 2) ** 2 + lon_term
        neighbour_temps = cities_pdf.temp_c[
            (2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 50) & (cities_pdf.id != n)
        ]
        assert (actual_pdf.neighbours[n], actual_pdf.median_temp_c[n]) == (
            len(neighbour_temps),
            neighbour_temps.median(),
        )


def test_nearest_neighbour_search_bounds_row_replication_across_densities(
    spark, stored_frames
):
    scale = F.pow(4.0, 2 - col("id") % 6)
    scaled_coordinates = {
        axis: 20 + (col(axis) - origin) * scale
        for axis, origin in {"latitude": 30, "longitude": 50}.items()
    }
    result_df = nearest_cities(
        make_cities_in_one_cell(spark, 20000).withColumns(scaled_coordinates), k=1
    )
    # Each city generates one row as a candidate, slightly more than one as a query point, and one output row.
    assert (
        sum(
            count_operator_output_rows(df, "Generate")
            for df in [*stored_frames, result_df]
        )
        <= 4 * 20000
    )


def test_linked_cubes_match_brute_force(build):
    rng = np.random.default_rng(3)
    # Two diagonal lines, just out of range except for one point, force several bounding box splits.
    line_points = [
        (x, x + offset) for x in np.linspace(0, 2, 150) for offset in (0, 1.42)
    ] + [(1.0, 1.006)]
    points = [*line_points, *map(tuple, rng.uniform(4, 12, (150, 2)))]
    points_df = build.frame(points, x="double", y="double")
    cube_by_point = {
        (x, y): cube_id
        for x, y, cube_id in collect_tuples(
            points_df.withColumn("cube", grid_cube_id(["x", "y"], 1.0))
        )
    }
    expected_links = {
        tuple(sorted({cube_by_point[a], cube_by_point[b]}))
        for a, b in combinations(points, 2)
        if math.dist(a, b) <= 1
    }
    assert sorted(
        collect_tuples(find_linked_cubes(points_df, ["x", "y"], 1.0))
    ) == sorted(pair for pair in expected_links if len(pair) == 2)
