"""Mixed feeds of flat records, where ``item_type`` distinguishes observations from forecasts.

The validation and routing functions only filter and project, so they also work on streams. They
keep redelivered items; use ``deduplicate_items`` to remove them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, posexplode, when

from weatherlake.functions.coercion import nan_as_null, real_date
from weatherlake.ingest.payloads import answered
from weatherlake.ingest.validation import (
    PLAUSIBLE_LIMITS,
    Limits,
    validate_forecast_dates,
    has_required,
)
from weatherlake.operators.ranking import deduplicate_by_key
from weatherlake.schemas import OBSERVATION_FIELDS, WEATHER_CURRENT, WEATHER_FORECAST

CURRENT = "current"
FORECAST = "forecast"


class RoutedItems(NamedTuple):
    """Feed items split by destination. Each item appears in exactly one DataFrame."""

    observations: DataFrame
    forecasts: DataFrame
    refused: DataFrame


def to_tagged_items(fetches: DataFrame) -> DataFrame:
    """Convert ``flatten_payloads`` output to one unvalidated feed of both item types in a single pass.

    ``item_idx`` is 0 for a fetch's observation; its forecast days are numbered from 1.
    """
    is_observation = col("item_idx") == 0
    padded_days = concat(array(lit(None)), coalesce("days", array()))
    return (
        answered(fetches)
        .select("*", posexplode(padded_days).alias("item_idx", "day"))
        .select(
            "fetch_id",
            "item_idx",
            when(is_observation, CURRENT).otherwise(FORECAST).alias("item_type"),
            "city",
            "fetched_at",
            *[
                when(is_observation, col(column)).alias(column)
                for column in OBSERVATION_FIELDS
            ],
            "day.*",
        )
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    return deduplicate_by_key(items, ["item_id"])


def replace_nan_with_null(items: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Collectors use NaN for missing values; history tables use null."""
    double_columns = [column for column, dtype in items.dtypes if dtype == "double"]
    return items.withColumns({column: nan_as_null(column) for column in double_columns})


def has_item_type(item_type: str) -> Column:
    return col("item_type") == item_type


def is_valid_observation(limits: Limits = PLAUSIBLE_LIMITS) -> Column:
    return has_item_type(CURRENT) & has_required("city", "fetched_at") & limits.passes()


def valid_observations(
    items: DataFrame, limits: Limits = PLAUSIBLE_LIMITS
) -> DataFrame:
    """Return valid observations with the observation history's columns plus ``item_id``."""
    return replace_nan_with_null(
        items.filter(is_valid_observation(limits)).select(
            "item_id", *WEATHER_CURRENT.columns
        )
    )


def valid_forecasts(items: DataFrame) -> DataFrame:
    """Return valid forecasts with the forecast history's columns plus ``item_id``."""
    forecasts = items.filter(
        has_item_type(FORECAST) & has_required("city", "fetched_at")
    )
    return replace_nan_with_null(
        validate_forecast_dates(forecasts).accepted.select(
            "item_id", *WEATHER_FORECAST.columns
        )
    )


def rejected_items(items: DataFrame, limits: Limits = PLAUSIBLE_LIMITS) -> DataFrame:
    """Return the items that fail validation, unchanged, with the first applicable rejection ``reason``."""
    missing_required = ~has_required("city", "fetched_at")
    invalid_date = real_date(col("forecast_date")).isNull()
    reason = (
        when(
            has_item_type(CURRENT),
            coalesce(
                limits.first_failed_rule(), when(missing_required, "missing_required")
            ),
        )
        .when(
            has_item_type(FORECAST),
            when(missing_required | invalid_date, "missing_required"),
        )
        .otherwise("unknown_type")
    )
    return items.withColumn("reason", reason).filter(col("reason").isNotNull())


def route_items(items: DataFrame, limits: Limits = PLAUSIBLE_LIMITS) -> RoutedItems:
    """Split a mixed feed by destination. Each item is routed independently."""
    return RoutedItems(
        valid_observations(items, limits),
        valid_forecasts(items),
        rejected_items(items, limits),
    )
