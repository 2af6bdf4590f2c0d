"""Reconcile the history tables against the expected cities and scheduled runs."""

import unicodedata
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    when,
)

from weatherlake.functions.coercion import or_default
from weatherlake.functions.times import HOUR, to_micros, micros_between
from weatherlake.operators.scaling import global_aggregate
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize


def city_freshness(
    locations: DataFrame,
    current: DataFrame,
    stale_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return the age of each listed or observed city's latest reading, relative to the latest reading overall.

    Reports show a city's latest reading as current regardless of its age; this check flags the stale ones.
    """
    listed = locations.select("city", lit(True).alias("listed"))
    observed = current.select("city", lit(False).alias("listed"), "fetched_at")
    cities = (
        listed.unionByName(observed, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            F.max("listed").alias("listed"),
            F.max("fetched_at").alias("last_observed_at"),
        )
    )
    age = micros_between("last_observed_at", "newest")
    status = (
        when(age.isNull(), "never")
        .when(age > to_micros(stale_after), "stale")
        .otherwise("fresh")
    )
    return cities.withColumn(
        "newest", global_aggregate(current, F.max("fetched_at"))
    ).select(
        *cities.columns,
        (age / to_micros(HOUR)).alias("age_hours"),
        status.alias("status"),
    )


def run_coverage(
    crawl_runs: DataFrame, current: DataFrame, forecast: DataFrame
) -> DataFrame:
    """For each scheduled run, count the cities in each history table and those present in only one of the two."""
    has_observation = col("observed")
    has_forecast = col("predicted")
    count_conditions = {
        "cities_observed": has_observation,
        "cities_forecast": has_forecast,
        "forecast_only": ~has_observation,
        "observed_only": ~has_forecast,
    }
    counts = (
        current.select("fetched_at", "city", lit(True).alias("is_observation"))
        .union(forecast.select("fetched_at", "city", lit(False)))
        .join(crawl_runs, "fetched_at", "left_semi")
        .groupBy("fetched_at", "city")
        .agg(
            F.max("is_observation").alias("observed"),
            (~F.min("is_observation")).alias("predicted"),
        )
        .groupBy("fetched_at")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return crawl_runs.join(counts, "fetched_at", "left").select(
        "run_seq",
        "fetched_at",
        col("closed_at").isNotNull().alias("closed"),
        *[or_default(col(name), 0).alias(name) for name in count_conditions],
    )


def normalise_name(name: Column) -> Column:
    """Trim and collapse spaces, convert to lower case and apply NFC normalisation. Accents are preserved."""

    # Spark has no function for Unicode normalisation.
    @pandas_udf("string")
    def lower_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text.lower()), na_action="ignore"
        )

    return lower_nfc(regexp_replace(trim(name), " {2,}", " "))


def city_name_variants(locations: DataFrame, current: DataFrame) -> DataFrame:
    """Return city names that normalise to the same value, with the most observed spelling as ``canonical``."""
    name_counts = materialize(
        current.select("city", lit(1).alias("readings"))
        .union(locations.select("city", lit(0)))
        .groupBy("city")
        .agg(F.sum("readings").alias("readings"))
        .withColumn("folded", normalise_name(col("city")))
    )
    most_observed = min_by("city", struct(-col("readings"), "city"))
    variant_groups = (
        name_counts.groupBy("folded")
        .agg(count("*").alias("spellings"), most_observed.alias("canonical"))
        .where(col("spellings") > 1)
    )
    return salted_join(name_counts, variant_groups, ["folded"]).select(
        "city", "folded", "readings", "canonical"
    )
