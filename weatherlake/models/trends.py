"""Least-squares fits of temperature over time: per-city linear trends and daily levels shared by all cities."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    date_from_unix_date,
    explode,
    from_json,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from weatherlake.analytics.daily import daily_means
from weatherlake.functions.arrays import array_sum
from weatherlake.functions.times import DAY, to_micros, micros_between
from weatherlake.operators.scaling import global_aggregate
from weatherlake.session import materialize

# The joint fit has converged once the mean residual of every date is below this many degrees.
TOLERANCE_C = 1e-12

# Allows for rounding error; in exact arithmetic the joint fit needs at most one iteration per date.
ITERATIONS_PER_DATE = 20


def city_temperature_trends(current: DataFrame) -> DataFrame:
    """Fit a least-squares temperature trend per city, using a single pass of mergeable moments.

    A fit requires two distinct timestamps. A constant temperature gives slope 0 and a null ``r_squared``.
    """
    # Measure time from the earliest reading to avoid losing precision in the moments.
    readings = current.withColumn(
        "time",
        micros_between(global_aggregate(current, F.min("fetched_at")), "fetched_at"),
    )
    time = col("time").cast("double")
    temp = col("temp_c")
    time_varies = F.min("time") < F.max("time")
    temp_varies = F.min(temp) < F.max(temp)
    covariance = covar_pop(time, temp)
    slope = when(time_varies & temp_varies, try_divide(covariance, var_pop(time))).when(
        time_varies, 0.0
    )
    r_squared = least(try_divide(slope * covariance, var_pop(temp)), lit(1.0))
    return readings.groupBy("city").agg(
        count("*").alias("readings"),
        (avg(temp) - slope * (avg(time) - F.min(time))).alias("start_temp_c"),
        (slope * to_micros(DAY)).alias("slope_c_per_day"),
        when(time_varies & temp_varies, r_squared).alias("r_squared"),
    )


def coverage_adjusted_daily_mean(current: DataFrame) -> DataFrame:
    """Compute the daily mean temperature, adjusted for cities that start reporting, stop or miss days.

    Fits a two-way fixed effects model: a city's daily mean is the date's level plus the city's offset.
    Each offset is the city's mean minus the mean level of its dates, leaving one unknown per date
    regardless of the number of cities. Each solver iteration runs one aggregation over the distinct
    sets of dates on which cities reported.
    """
    days = col("cells.day")
    temps = col("cells.mean_temp_c")
    temp = col("mean_temp_c")
    cell = struct(unix_date("obs_date").alias("day"), temp)
    # Each city's collected array is bounded: at most one element per date.
    cities = materialize(
        daily_means(current)
        .groupBy("city")
        .agg(sort_array(collect_list(cell)).alias("cells"))
    )
    daily_stats = materialize(
        cities.select(
            "cells",
            size(days).alias("dates"),
            (array_sum(temps) / size(days)).alias("city_mean"),
        )
        .select("dates", "city_mean", inline("cells"))
        .groupBy("day")
        .agg(
            count("*").alias("cities"),
            avg(temp).alias("raw_mean_c"),
            F.sum(temp - col("city_mean")).alias("excess"),
            F.sum(1 / col("dates")).alias("weight"),
            F.sum(temp / col("dates")).alias("weighted_sum"),
        )
    )
    level = _fitted_level(daily_stats, cities.groupBy(days.alias("days")).count())
    return daily_stats.select(
        date_from_unix_date("day").alias("obs_date"),
        "cities",
        "raw_mean_c",
        level.alias("adjusted_mean_c"),
    )


def _fitted_level(daily_stats: DataFrame, date_sets: DataFrame) -> Column:
    """Return the fitted level for each row's ``day``. ``date_sets`` holds the city ``count`` per set of ``days``.

    Within a connected component of cities, the offsets sum to 0 if and only if the sum of levels times
    ``weight`` equals the total ``weighted_sum``. The initial guess satisfies this constraint, and
    preconditioning by ``weight`` preserves it.
    """
    stats_table = daily_stats.toArrow()
    if stats_table.num_rows == 0:
        return lit(None).cast("double")
    days, city_counts, excess, weight, weighted_sum = (
        stats_table[name].to_numpy()
        for name in ("day", "cities", "excess", "weight", "weighted_sum")
    )
    date_sets, first_day = materialize(date_sets), int(days.min())

    def build_day_lookup(values: np.ndarray) -> Callable[[Column], Column]:
        lookup = from_json(
            lit(json.dumps(np.bincount(days - first_day, values).tolist())),
            "array<double>",
        )
        return lambda day: lookup[day - first_day]

    def compute_excess(levels: np.ndarray) -> np.ndarray:
        get_level = build_day_lookup(levels)
        sums = dict(
            date_sets.withColumn(
                "mean_level", array_sum(transform("days", get_level)) / size("days")
            )
            .select("count", "mean_level", explode("days").alias("day"))
            .groupBy("day")
            .agg(F.sum(col("count") * (get_level(col("day")) - col("mean_level"))))
            .collect()
        )
        return np.array([sums[day] for day in days])

    levels = _solve_conjugate_gradient(
        compute_excess, excess, weighted_sum / weight, weight, TOLERANCE_C * city_counts
    )
    return build_day_lookup(levels)(col("day"))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a symmetric positive semi-definite operator, with a diagonal preconditioner."""
    solution = initial_guess
    residual = rhs - matvec(initial_guess)
    direction = residual / preconditioner
    for _ in range(ITERATIONS_PER_DATE * len(initial_guess)):
        if (np.abs(residual) <= tolerance).all():
            return solution
        residual_norm_sq = residual @ (residual / preconditioner)
        matvec_direction = matvec(direction)
        step_size = residual_norm_sq / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        direction = (
            residual / preconditioner
            + direction * (residual @ (residual / preconditioner)) / residual_norm_sq
        )
    raise ArithmeticError("the fit of daily levels did not converge")
