"""Forecast revision analysis and verification against observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from weatherlake.analytics.daily import daily_means
from weatherlake.functions.coercion import clock_minutes
from weatherlake.functions.readings import (
    FORECAST_ORDER,
    TIME_ORDER,
    in_band,
    lead_days,
    reports_rain,
)
from weatherlake.functions.times import utc_date
from weatherlake.ingest.validation import PLAUSIBLE_LIMITS
from weatherlake.operators.series import Series, max_of
from weatherlake.operators.skew import salted_join
from weatherlake.reports.forecasts import dedup_forecast

CITY_DATE = ("city", "forecast_date")
MINUTES_PER_DAY = 24 * 60


def join_observed_means(
    forecast: DataFrame, current: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join plausible forecast daily means to the observed means (``observed_c``) and add ``lead_days``.

    ``extra_cols`` lists additional ``forecast`` columns to keep.
    """
    forecast_means = forecast.select(
        *CITY_DATE, *FORECAST_ORDER, "avg_temp_c", *extra_cols
    )
    plausible = forecast_means.filter(
        col("avg_temp_c").between(*PLAUSIBLE_LIMITS.temp_c)
    )
    observed = daily_means(current).select(
        "city",
        col("obs_date").alias("forecast_date"),
        col("mean_temp_c").alias("observed_c"),
    )
    joined = salted_join(plausible, observed, CITY_DATE, "left")
    return joined.withColumn("lead_days", lead_days())


def forecast_accuracy(forecast: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of forecast daily means by lead time, including every revision."""
    error = col("avg_temp_c") - col("observed_c")
    return (
        join_observed_means(forecast, current)
        .filter(col("observed_c").isNotNull())
        .groupBy("lead_days")
        .agg(
            count("*").alias("forecasts"),
            count_distinct("city").alias("cities"),
            avg(error).alias("bias_c"),
            avg(F.abs(error)).alias("mae_c"),
            sqrt(avg(error * error)).alias("rmse_c"),
        )
    )


def forecast_skill(forecast: DataFrame, current: DataFrame) -> DataFrame:
    """Score forecasts by lead time against a persistence baseline: the mean observed the day before the fetch.

    ``skill`` is ``1 - MAE / baseline MAE``: 1 is perfect, and negative values are worse than the baseline.
    Only forecasts with observations on both the target date and the baseline date are included.
    """
    observed = col("observed_c")
    forecast_count = col("forecasts")
    errors = (
        join_observed_means(forecast, current)
        .filter(observed.isNotNull() & (col("lead_days") >= 0))
        .groupBy(*CITY_DATE, "lead_days", observed)
        .agg(
            count("*").alias("forecasts"),
            F.sum(F.abs(col("avg_temp_c") - observed)).alias("missed_by"),
        )
        .withColumn("obs_date", date_sub("forecast_date", col("lead_days") + 1))
    )
    return (
        errors.join(daily_means(current), ["city", "obs_date"])
        .groupBy("lead_days")
        .agg(
            F.sum(forecast_count).alias("forecasts"),
            (F.sum("missed_by") / F.sum(forecast_count)).alias("mae_c"),
            (
                F.sum(forecast_count * F.abs(col("mean_temp_c") - observed))
                / F.sum(forecast_count)
            ).alias("persistence_mae_c"),
        )
        .withColumn("skill", 1 - try_divide("mae_c", "persistence_mae_c"))
    )


def rain_forecast_verification(
    forecast: DataFrame, current: DataFrame, threshold_mm: float = 0.0
) -> DataFrame:
    """Build a contingency table of forecast versus observed rain by lead time, matching on city and UTC date.

    Includes every revision with a rain amount and observations for its date. ``detection_rate`` is
    ``hits / (hits + misses)``, and ``false_alarm_ratio`` is ``false_alarms / (hits + false_alarms)``.
    """
    observed = current.groupBy("city", utc_date("fetched_at").alias("forecast_date"))
    predictions = forecast.select(
        *CITY_DATE, lead_days(), (col("total_rain_mm") > threshold_mm).alias("warned")
    )
    rain_predicted, rain_observed, hits, false_alarms = map(
        col, ("warned", "wet", "hits", "false_alarms")
    )
    return (
        salted_join(
            predictions.filter(rain_predicted.isNotNull()),
            observed.agg(bool_or(reports_rain()).alias("wet")),
            CITY_DATE,
        )
        .groupBy("lead_days")
        .agg(
            count_if(rain_predicted & rain_observed).alias("hits"),
            count_if(rain_predicted & ~rain_observed).alias("false_alarms"),
            count_if(~rain_predicted & rain_observed).alias("misses"),
            count_if(~rain_predicted & ~rain_observed).alias("correct_dry"),
        )
        .withColumn("detection_rate", try_divide(hits, hits + col("misses")))
        .withColumn("false_alarm_ratio", try_divide(false_alarms, hits + false_alarms))
    )


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Summarise how the forecast daily mean changed across revisions for each city and date."""
    temp = col("avg_temp_c")
    versions = forecast.filter(temp.isNotNull()).select(
        *CITY_DATE, *FORECAST_ORDER, temp
    )
    abs_change = F.abs(temp - col("previous.avg_temp_c"))
    return (
        Series.of(versions, CITY_DATE, FORECAST_ORDER)
        .with_neighbours("avg_temp_c")
        .rows.groupBy(*CITY_DATE)
        .agg(
            count("*").alias("versions"),
            F.max(when(col("previous").isNull(), temp)).alias("first_temp_c"),
            F.max(when(col("next").isNull(), temp)).alias("last_temp_c"),
            count_if(abs_change > 0).alias("changes"),
            F.max(abs_change).alias("largest_step_c"),
        )
    )


def forecast_in_force(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Join each observation to the latest forecast for its date that was fetched strictly before it.

    This as-of join unions both sides into one series per city and date and forward-fills the latest
    forecast, which avoids joining each observation to every earlier version.
    """
    observations = current.select(
        "city",
        utc_date("fetched_at").alias("forecast_date"),
        *TIME_ORDER,
        lit(False).alias("is_forecast"),
        "temp_c"
    )
    range_cols = ["min_temp_c", "max_temp_c"]
    version = struct(*FORECAST_ORDER, *range_cols)
    versions = forecast.select(
        *CITY_DATE, *FORECAST_ORDER, lit(True).alias("is_forecast"), *range_cols
    )
    # Observations sort first on ties, so they never match a forecast with the same timestamp.
    order_cols = ["fetched_at", "is_forecast", "fetch_id", "day_idx"]
    return (
        Series.of(
            observations.unionByName(versions, allowMissingColumns=True),
            CITY_DATE,
            order_cols,
        )
        .with_running(known=max_of(when(col("is_forecast"), version)))
        .rows.filter(~col("is_forecast"))
        .select(
            "fetch_id",
            "city",
            "temp_c",
            col("known.fetch_id").alias("forecast_fetch_id"),
            "known.min_temp_c",
            "known.max_temp_c",
            in_band(
                col("temp_c"), col("known.min_temp_c"), col("known.max_temp_c")
            ).alias("in_band"),
        )
    )


def daylight_minutes(forecast: DataFrame) -> DataFrame:
    """Compute daylight minutes per city and date from the earliest forecast, handling sunsets after midnight."""
    sunrise = clock_minutes(col("sunrise"))
    sunset = clock_minutes(col("sunset"))
    return (
        dedup_forecast(
            forecast.select(*CITY_DATE, *FORECAST_ORDER, "sunrise", "sunset")
        )
        .select(
            *CITY_DATE, sunrise.alias("sunrise_minute"), sunset.alias("sunset_minute")
        )
        .withColumn(
            "daylight_minutes",
            pmod(col("sunset_minute") - col("sunrise_minute"), MINUTES_PER_DAY),
        )
    )
