"""Per-city temperature mean and standard deviation, for tighter validation bounds than the global range."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize, materialize_table

# Keep values exactly on the limit, even if floating-point error puts them slightly beyond it.
LIMIT_TOLERANCE = 1 + 1e-12


def clipped_city_normals(current: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the mean and sample standard deviation of each city's temperatures after sigma clipping.

    Values more than ``num_stddevs`` standard deviations from the mean are removed iteratively until
    none remain, and are never reconsidered. Each iteration uses counts per distinct temperature and
    only processes cities that have not converged, so its input is much smaller than the previous one's.
    """
    if num_stddevs < 1:
        raise ValueError(
            "clipping at under one standard deviation could drop every value"
        )

    def is_outlier(column: str) -> Column:
        limit = num_stddevs * LIMIT_TOLERANCE * col("stddev_temp_c")
        return (col("low") < col("high")) & (
            F.abs(col(column) - col("mean_temp_c")) > limit
        )

    has_outliers = is_outlier("low") | is_outlier("high")
    counts = materialize_table(current.groupBy("city", "temp_c").count())
    iteration_stats = [materialize(_compute_unclipped_stats(current))]
    while not iteration_stats[-1].filter(has_outliers).isEmpty():
        counts_with_stats = salted_join(
            counts, iteration_stats[-1].filter(has_outliers), ["city"]
        )
        inliers = materialize_table(counts_with_stats.filter(~is_outlier("temp_c")))
        iteration_stats.append(materialize(_recompute_stats(inliers)))
        counts = inliers.select(counts.columns)

    is_constant = col("low") == col("high")
    return reduce(
        DataFrame.unionByName,
        [stats.filter(~has_outliers) for stats in iteration_stats],
    ).select(
        "city",
        "readings",
        "kept",
        when(is_constant, col("low"))
        .otherwise(col("mean_temp_c"))
        .alias("mean_temp_c"),
        when(is_constant & (col("kept") > 1), 0.0)
        .otherwise(col("stddev_temp_c"))
        .alias("stddev_temp_c"),
    )


def _compute_unclipped_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("city").agg(
        F.count("*").alias("readings"),
        F.count("*").alias("kept"),
        avg("temp_c").alias("mean_temp_c"),
        stddev_samp("temp_c").alias("stddev_temp_c"),
        F.min("temp_c").alias("low"),
        F.max("temp_c").alias("high"),
    )


def _recompute_stats(inliers: DataFrame) -> DataFrame:
    """Recompute statistics from the inlier counts, centring sums on the previous mean for numerical stability."""
    count = col("count")
    offset = col("temp_c") - col("mean_temp_c")
    num_inliers = F.sum(count)
    mean_shift = F.sum(count * offset) / F.sum(count)
    sum_of_squares = greatest(
        F.sum(count * offset * offset) - num_inliers * mean_shift * mean_shift, lit(0.0)
    )
    return inliers.groupBy("city", "readings").agg(
        num_inliers.alias("kept"),
        (F.max("mean_temp_c") + mean_shift).alias("mean_temp_c"),
        sqrt(try_divide(sum_of_squares, num_inliers - 1)).alias("stddev_temp_c"),
        F.min("temp_c").alias("low"),
        F.max("temp_c").alias("high"),
    )
