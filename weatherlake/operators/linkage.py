"""Find groups of points within a given distance of each other, without comparing all pairs of points."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    xxhash64,
)

from weatherlake.operators.grid import cell_columns, length, explode_overlapping_cells
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize_table

# Each box in an unresolved pair is split into this many parts along each axis.
SUBDIVISIONS_PER_AXIS = 4


def grid_cube_id(axes: Sequence[str], radius: float) -> Column:
    """Return the ID of the cube containing a point, in a grid whose cubes have a diagonal of ``radius``."""
    return _cell_id(axes, radius / math.sqrt(len(axes)))


def find_linked_cubes(
    points: DataFrame, axes: Sequence[str], radius: float
) -> DataFrame:
    """Return the ``grid_cube_id`` pairs ``a``, ``b`` where a point in one is within ``radius`` of a point in the other.

    Each pair of cubes only needs an existence check: the bounding boxes of their points can rule
    out a link, and one representative point from each box can confirm it. Only unresolved pairs are
    subdivided and checked again, down to single points if necessary. Dense cubes resolve earliest.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    cell_size = radius / math.sqrt(len(axes))
    sites = points.select(*axes, grid_cube_id(axes, radius).alias("box"))
    pairs = _join_neighbouring_cubes(
        materialize_table(_compute_bounding_boxes(sites, axes)), axes, radius, cell_size
    )
    links = []
    while True:
        pairs = materialize_table(_prune_distant_pairs(pairs, axes, radius))
        links.append(pairs.filter("witnessed").select("a", "b").distinct())
        unresolved_pairs = materialize_table(pairs.join(links[-1], ["a", "b"], "anti"))
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, links)

        cell_size /= SUBDIVISIONS_PER_AXIS
        boxes_to_split = unresolved_pairs.select(
            explode(array("left.box", "right.box")).alias("box")
        ).distinct()
        subcube_columns = {
            "parent": col("box"),
            "box": concat_ws("/", "box", _cell_id(axes, cell_size)),
        }
        sites = materialize_table(
            salted_join(sites, boxes_to_split, ["box"]).withColumns(subcube_columns)
        )
        pairs = _expand_to_subcube_pairs(
            unresolved_pairs, _compute_bounding_boxes(sites, axes, "parent")
        )


def _cell_id(axes: Sequence[str], cell_size: float) -> Column:
    return concat_ws(" ", *[floor(col(axis) / cell_size) for axis in axes])


def _compute_bounding_boxes(
    sites: DataFrame, axes: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Compute each ``box``'s ``extent``: its ID, min and max corners, and a representative point (``witness``)."""
    corner_aggs = {"low": F.min, "high": F.max}
    extent = struct(
        "box",
        *[
            struct(*[agg(axis).alias(axis) for axis in axes]).alias(name)
            for name, agg in corner_aggs.items()
        ],
        min_by(struct(*axes), xxhash64(*axes)).alias("witness"),
    )
    return sites.groupBy("box", *extra_keys).agg(extent.alias("extent"))


def _join_neighbouring_cubes(
    cubes: DataFrame, axes: Sequence[str], radius: float, cell_size: float
) -> DataFrame:
    padding = radius * (1 + 1e-6)
    bounds = {
        axis: (col(f"left.low.{axis}") - padding, col(f"left.high.{axis}") + padding)
        for axis in axes
    }
    candidates = explode_overlapping_cells(cubes.toDF("a", "left"), bounds, cell_size)
    candidates = candidates.withColumn("b", concat_ws(" ", *cell_columns(axes))).filter(
        col("a") < col("b")
    )
    return candidates.join(cubes.toDF("b", "right"), "b")


def _expand_to_subcube_pairs(pairs: DataFrame, subcubes: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        joined = pairs.withColumn("parent", col(f"{side}.box")).join(subcubes, "parent")
        pairs = joined.withColumn(side, col("extent")).select("a", "b", "left", "right")
    return pairs


def _prune_distant_pairs(
    pairs: DataFrame, axes: Sequence[str], radius: float
) -> DataFrame:
    def gap(first: str, second: str, axis: str) -> Column:
        return col(f"{first}.low.{axis}") - col(f"{second}.high.{axis}")

    min_dist = length(
        greatest(gap("left", "right", axis), gap("right", "left", axis), lit(0.0))
        for axis in axes
    )
    is_linked = (
        length(
            col(f"left.witness.{axis}") - col(f"right.witness.{axis}") for axis in axes
        )
        <= radius
    )
    return pairs.filter(min_dist <= radius).select(
        "a", "b", "left", "right", is_linked.alias("witnessed")
    )
