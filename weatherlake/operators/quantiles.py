"""Exact order statistics from value counts, without holding a group's values in memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from weatherlake.operators.series import Series, sum_of


def with_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    most_values: float = math.inf,
) -> DataFrame:
    """Add cumulative counts to a frequency table with one ``count`` per key and distinct ``value_col``.

    Adds ``below``, the number of smaller values for the key, and ``total``, the key's total count.
    ``most_values`` is an upper bound on the number of distinct values per key, if known.
    """
    count = col("count")
    series = Series.of(counts, keys, [value_col], most_values).with_running(
        up_to=sum_of(count)
    )
    return (
        series.with_totals(total=sum_of(count))
        .rows.withColumn("below", col("up_to") - count)
        .drop("up_to")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the key's value at a zero-based integer ``position``."""
    return F.max(when(col("below") <= position, col(value_col)))


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the exact percentile, using linear interpolation."""
    position = (col("total") - 1) * fraction
    lower = value_at(value_col, floor(position))
    upper = value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
