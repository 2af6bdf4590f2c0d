"""Named queries that fit models to the tables in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weatherlake.models import climate, predictions, structure, trends
from weatherlake.schemas import WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.session import new_work_dir
from weatherlake.sources.store import Store
from weatherlake.sources.tables import read_table

TRAINING_CUTOFF = date(2024, 6, 12)


def feels_like_model(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the feels-like temperature from temperature, humidity and wind, for imputing missing values."""
    return predictions.feels_like_model(
        read_table(spark, tables_dir, WEATHER_CURRENT), cutoff
    )


def forecast_bias_correction(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Correct forecast daily means for each city's historical bias."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return predictions.forecast_bias_correction(forecast, current, cutoff)


def next_day_rain_model(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a city reports rain the next day."""
    return predictions.next_day_rain_model(
        read_table(spark, tables_dir, WEATHER_CURRENT), cutoff
    )


def city_temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear temperature trend per city to estimate its warming or cooling rate."""
    return trends.city_temperature_trends(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def coverage_adjusted_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily mean temperature across cities, adjusted for which cities reported."""
    return trends.coverage_adjusted_daily_mean(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def similar_climate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours by climate profile."""
    return climate.similar_climate_cities(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the cities into six climate types and store the cluster centres."""
    clustered = climate.climate_clusters(read_table(spark, tables_dir, WEATHER_CURRENT))
    store = Store(spark, new_work_dir(spark, "clusters"))
    store.replace({climate.CLUSTER_CENTRES: climate.cluster_centres(clustered)})
    return clustered


def metric_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three principal components of the measurements."""
    return structure.metric_principal_components(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )


def unusual_observation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each observation's multivariate anomaly score relative to its city; higher is more anomalous."""
    return structure.unusual_observation_scores(
        read_table(spark, tables_dir, WEATHER_CURRENT)
    )
