"""Cubic grid indexing, which turns distance searches into equi-joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, sqrt


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, [component * component for component in components]))


def cell_columns(axes: Sequence[str]) -> list[str]:
    return [f"cell_{axis}" for axis in axes]


def with_grid_cell(
    df: DataFrame, axes: Sequence[str], cell_size: Column | float
) -> DataFrame:
    """Add each point's grid cell index, with one column per axis."""
    return df.withColumns(
        {
            cell: floor(col(axis) / cell_size)
            for axis, cell in zip(axes, cell_columns(axes))
        }
    )


def explode_overlapping_cells(
    df: DataFrame, box: dict[str, tuple[Column, Column]], cell_size: Column | float
) -> DataFrame:
    """Explode each row into one row per grid cell overlapping its ``box``, given as (low, high) bounds per axis."""
    for cell, (low, high) in zip(cell_columns(list(box)), box.values()):
        df = df.withColumn(
            cell, explode(sequence(floor(low / cell_size), floor(high / cell_size)))
        )
    return df


def radius_bounding_box(
    axes: Sequence[str], radius: Column | float
) -> dict[str, tuple[Column, Column]]:
    """Return the bounding box covering ``radius`` around each row's point, padded for floating-point error."""
    padded_radius = radius * (1 + 1e-6)
    return {
        axis: (col(axis) - padded_radius, col(axis) + padded_radius) for axis in axes
    }
