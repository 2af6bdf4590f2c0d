"""Named analytical queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from weatherlake.analytics import (
    daily,
    estimates,
    forecasts,
    run_kpis,
    spatial,
    summaries,
    timelines,
)
from weatherlake.schemas import CRAWL_RUNS, WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.session import new_work_dir
from weatherlake.sources.store import Store
from weatherlake.sources.tables import read_table


def area_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's reported location history. A location change can explain a jump in its readings."""
    return timelines.area_change_history(read_table(spark, tables_dir, WEATHER_CURRENT))


def condition_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the hours per city and weather condition, since reading counts would misrepresent duration."""
    return timelines.condition_hours(read_table(spark, tables_dir, WEATHER_CURRENT))


def rolling_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each observation with its city's trailing three-day mean, minimum and maximum temperature."""
    return timelines.rolling_temperature(read_table(spark, tables_dir, WEATHER_CURRENT))


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each city's streaks of three or more consecutive hot days."""
    return daily.heat_waves(read_table(spark, tables_dir, WEATHER_CURRENT))


def daily_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a gap-free daily temperature series per city, interpolating missing days."""
    return daily.daily_gap_fill(read_table(spark, tables_dir, WEATHER_CURRENT))


def smoothed_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's exponentially smoothed daily temperature, which also serves as a next-day forecast."""
    return daily.smoothed_temperature(read_table(spark, tables_dir, WEATHER_CURRENT))


def degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and month, a standard proxy for energy demand."""
    return daily.degree_days(read_table(spark, tables_dir, WEATHER_CURRENT))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute forecast error metrics against observations, by lead time."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return forecasts.forecast_accuracy(forecast, current)


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score forecasts against a persistence baseline, by lead time."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return forecasts.forecast_skill(forecast, current)


def rain_forecast_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the detection rate and false alarm ratio of rain forecasts, by lead time."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return forecasts.rain_forecast_verification(forecast, current)


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise changes between revisions per city and date to measure forecast stability."""
    return forecasts.forecast_revisions(read_table(spark, tables_dir, WEATHER_FORECAST))


def forecast_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each observation to the latest prior forecast and flag whether it is within the forecast range."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return forecasts.forecast_in_force(current, forecast)


def daylight_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daylight minutes per city and date from the stored sunrise and sunset strings."""
    return forecasts.daylight_minutes(read_table(spark, tables_dir, WEATHER_FORECAST))


def kpis_after_each_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dashboard KPIs as of each scheduled run, to track them over time."""
    runs = read_table(spark, tables_dir, CRAWL_RUNS)
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    return run_kpis.kpis_after_each_run(runs, current)


def hottest_per_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five hottest cities per country and day."""
    return summaries.hottest_per_country_day(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate temperatures by country and week, with subtotals and a grand total."""
    return summaries.country_rollup(read_table(spark, tables_dir, WEATHER_CURRENT))


def diurnal_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's temperature profile by local time of day."""
    return summaries.diurnal_cycle(read_table(spark, tables_dir, WEATHER_CURRENT))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's wind frequency and speed by compass point."""
    return summaries.wind_rose(read_table(spark, tables_dir, WEATHER_CURRENT))


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations between the four reported metrics per country."""
    return summaries.metric_correlations(read_table(spark, tables_dir, WEATHER_CURRENT))


def city_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's temperature percentiles and the percentile rank of its current reading."""
    return summaries.city_temperature_percentiles(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def temp_humidity_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a 2D histogram of temperature and humidity, since there are too many readings to plot individually."""
    return summaries.temp_humidity_density(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles of the four reported metrics per country, for ranges that exclude outliers."""
    return estimates.approx_metric_quantiles(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def approx_cities_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch per day and use the sketches to estimate daily and weekly distinct city counts."""
    sketches = estimates.daily_city_sketches(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )
    store = Store(spark, new_work_dir(spark, "sketches"))
    store.replace({estimates.DAILY_CITY_SKETCHES: sketches})
    return estimates.approx_cities_reporting(store.read(estimates.DAILY_CITY_SKETCHES))


def approx_most_polled_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the cities that account for at least 0.1% of forecast rows and may be polled too often."""
    return estimates.approx_most_polled_cities(
        read_table(spark, tables_dir, WEATHER_FORECAST)
    )


def bubble_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 observations per country for a scatter plot."""
    return estimates.bubble_sample(read_table(spark, tables_dir, WEATHER_CURRENT))


def nearest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours and their current temperatures, as fallbacks during an outage."""
    return spatial.nearest_cities(read_table(spark, tables_dir, WEATHER_CURRENT))


def temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate current temperatures onto a half-degree map grid."""
    return spatial.temperature_grid(read_table(spark, tables_dir, WEATHER_CURRENT))


def hot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster currently hot cities into contiguous regions."""
    return spatial.hot_regions(read_table(spark, tables_dir, WEATHER_CURRENT))
