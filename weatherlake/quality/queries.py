"""Named data quality queries on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from weatherlake.quality import coverage, feed, normals, readings
from weatherlake.schemas import CRAWL_RUNS, LOCATIONS, WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.sources.tables import read_payloads, read_table


def city_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each city as fresh, stale or never observed. The reports do not make this distinction."""
    return coverage.city_freshness(
        read_table(spark, tables_dir, LOCATIONS),
        read_table(spark, tables_dir, WEATHER_CURRENT),
    )


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cities in each history table per scheduled run to detect incomplete runs."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return coverage.run_coverage(
        read_table(spark, tables_dir, CRAWL_RUNS), current, forecast
    )


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find spelling variants that split a city's history and return the canonical name for each."""
    return coverage.city_name_variants(
        read_table(spark, tables_dir, LOCATIONS),
        read_table(spark, tables_dir, WEATHER_CURRENT),
    )


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find consecutive fetch failures per city, ignoring isolated failures."""
    return feed.fetch_outages(read_payloads(spark, tables_dir))


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing and unparseable values per numeric feed field, which ingestion does not report."""
    return feed.field_quality_profile(read_payloads(spark, tables_dir))


def payload_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequency and first and last seen times of each JSON key in the feed, to detect schema drift."""
    return feed.payload_key_census(read_payloads(spark, tables_dir))


def forecast_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored forecasts with impossible or inconsistent values, which ingestion does not check for."""
    return readings.forecast_audit(read_table(spark, tables_dir, WEATHER_FORECAST))


def temperature_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find isolated readings that differ sharply from the preceding and following ones and are likely errors."""
    return readings.temperature_spikes(read_table(spark, tables_dir, WEATHER_CURRENT))


def stuck_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find consecutive identical readings per city, which suggest a stuck sensor or stale cache."""
    return readings.stuck_readings(read_table(spark, tables_dir, WEATHER_CURRENT))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each reading with the median of nearby cities in the same run to detect incorrect values or locations."""
    return readings.neighbour_temperature_check(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def clipped_city_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's temperature mean and standard deviation, excluding outliers, for setting per-city bounds."""
    return normals.clipped_city_normals(read_table(spark, tables_dir, WEATHER_CURRENT))
