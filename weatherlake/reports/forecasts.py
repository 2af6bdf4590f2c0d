"""Deduplicate and filter the forecast history, which holds multiple forecasts per city and date."""

from typing import Literal

from pyspark.sql import DataFrame

from weatherlake.functions.readings import FORECAST_ORDER, TIME_ORDER
from weatherlake.operators.ranking import first_per_key, last_per_key
from weatherlake.session import materialize_table


def dedup_forecast(
    forecast: DataFrame, keep: Literal["first", "last"] = "first"
) -> DataFrame:
    """Deduplicate by city and date, keeping the entire earliest row (used by the charts) or the latest."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    dedup_fn = first_per_key if keep == "first" else last_per_key
    return dedup_fn(forecast, ["city", "forecast_date"], FORECAST_ORDER)


def forecast_for_cities(forecast: DataFrame, cities: DataFrame) -> DataFrame:
    """Filter ``forecast`` to ``cities`` by exact name match. Duplicates in ``cities`` do not duplicate rows."""
    return forecast.join(cities.select("city").distinct(), "city", "left_semi")


def get_latest_outlook(forecast: DataFrame, cities: DataFrame) -> DataFrame:
    """Return all forecast days from the latest fetch for each city in ``cities``."""
    latest_fetches_df = last_per_key(
        forecast.select("city", *TIME_ORDER), ["city"], TIME_ORDER
    )
    selected_fetches_df = materialize_table(
        forecast_for_cities(latest_fetches_df, cities)
    )
    return forecast.join(selected_fetches_df, ["city", "fetch_id"], "left_semi")
