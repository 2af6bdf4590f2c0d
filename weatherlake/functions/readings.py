"""Shared column expressions for the history tables, keeping definitions consistent across jobs.

Tables are unordered, so "first" and "latest" are always defined by one of these sort orders.
Each is a list of columns sorted ascending.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, unix_micros, when

from weatherlake.functions.coercion import or_default
from weatherlake.functions.times import utc_date

TIME_ORDER = ("fetched_at", "fetch_id")
FORECAST_ORDER = ("fetched_at", "fetch_id", "day_idx")


def snapshot_order() -> list[Column]:
    """Return sort keys that put the latest observation first, breaking ties by earliest arrival."""
    return [-unix_micros("fetched_at"), col("fetch_id")]


def hottest_first() -> list[Column]:
    return [-col("temp_c"), *snapshot_order()]


def coolest_first() -> list[Column]:
    return [col("temp_c"), *snapshot_order()]


def obs_date() -> Column:
    return utc_date("fetched_at").alias("obs_date")


def country_or_blank() -> Column:
    return or_default(col("country"), "").alias("country")


def reports_rain() -> Column:
    return or_default(col("weather_desc").rlike("(?i)rain"), False)


def lead_days() -> Column:
    """Return the days from the UTC fetch date to the forecast date, negative if the forecast date is earlier."""
    return datediff("forecast_date", utc_date("fetched_at")).alias("lead_days")


def in_band(value: Column, low: Column, high: Column) -> Column:
    """Check whether ``low <= value <= high``, returning null if either bound is null."""
    return when(low.isNotNull() & high.isNotNull(), value.between(low, high))
