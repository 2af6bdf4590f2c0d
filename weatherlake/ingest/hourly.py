"""Hourly forecast data from raw responses, which the forecast history stores only at daily grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    posexplode,
    transform,
    when,
)

from weatherlake.functions.arrays import array_sum
from weatherlake.functions.coercion import number, or_default, real_date, whole_number
from weatherlake.functions.readings import FORECAST_ORDER
from weatherlake.ingest.payloads import (
    answered,
    first_slot_rain,
    deduplicate_fetches,
    parse_payloads,
    explode_forecast_days,
)
from weatherlake.ingest.validation import validate_forecast_dates
from weatherlake.operators.ranking import last_per_key


def hourly_forecast_slots(payloads: DataFrame) -> DataFrame:
    """Explode deduplicated fetches into one typed row per day and slot, without defaults or range checks."""
    parsed = parse_payloads(payloads, ["date", "tempC", "humidity", "precipMM"])
    fetches = deduplicate_fetches(
        answered(parsed).select("fetch_id", "city", "doc.weather")
    )
    days = fetches.select(
        "fetch_id", "city", posexplode("weather").alias("day_idx", "day")
    )
    days_with_date = days.withColumn("forecast_date", real_date(col("day.date")))
    return days_with_date.select(
        "*", posexplode("day.hourly").alias("slot_idx", "slot")
    ).select(
        "fetch_id",
        "day_idx",
        "slot_idx",
        "city",
        "forecast_date",
        number(col("slot.tempC")).alias("temp_c"),
        whole_number(col("slot.humidity")).alias("humidity"),
        number(col("slot.precipMM")).alias("rain_mm"),
    )


def daily_rain_totals(payloads: DataFrame) -> DataFrame:
    """Return total rainfall per city and date from the latest forecast, alongside the stored first-slot value."""
    slots = col("day.hourly")
    rainfall = validate_forecast_dates(
        explode_forecast_days(parse_payloads(payloads, ["date", "precipMM"]))
    ).accepted.select(
        "city",
        "forecast_date",
        *FORECAST_ORDER,
        array_compact(transform(slots["precipMM"], number)).alias("amounts"),
        first_slot_rain(slots).alias("first_slot_mm"),
    )
    valid_slot_count = or_default(array_size("amounts"), 0)
    return last_per_key(rainfall, ["city", "forecast_date"], FORECAST_ORDER).select(
        "city",
        "forecast_date",
        "fetch_id",
        valid_slot_count.alias("slots"),
        or_default(array_size(F.filter("amounts", lambda mm: mm > 0)), 0).alias(
            "wet_slots"
        ),
        when(valid_slot_count > 0, array_sum(col("amounts"))).alias("day_rain_mm"),
        "first_slot_mm",
    )
