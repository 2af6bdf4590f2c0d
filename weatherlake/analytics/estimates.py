"""Approximate analytics using fixed-size sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from weatherlake.functions.readings import country_or_blank, obs_date
from weatherlake.operators.ranking import top_per_group
from weatherlake.schemas import METRICS, Table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^14 registers: 8 KB per sketch and a standard error under 1 %.
SKETCH_LOG_REGISTERS = 14

DAILY_CITY_SKETCHES = Table(
    "daily_city_sketches",
    {"obs_date": "date", "readings": "bigint", "cities": "binary"},
)


def approx_metric_quantiles(
    current: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each metric per country, for colour scales that are robust to outliers."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("readings"),
            percentile_approx(
                col(metric).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimate"),
            lit(list(percentiles)).alias("pct"),
        )
        for metric in METRICS
    ]
    return (
        current.groupBy(country_or_blank())
        .agg(array(*summaries).alias("summaries"))
        .select("country", inline("summaries"))
        .select("country", "metric", "readings", inline(arrays_zip("pct", "estimate")))
        .select("country", "metric", "pct", "readings", "estimate")
    )


def daily_city_sketches(current: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the reporting cities for each date."""
    city_sketch = hll_sketch_agg(xxhash64("city"), SKETCH_LOG_REGISTERS)
    return current.groupBy(obs_date()).agg(
        count("*").alias("readings"), city_sketch.alias("cities")
    )


def approx_cities_reporting(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct city counts from the daily sketches."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("obs_date", col("days_later")).alias("obs_date"))
        .agg(
            F.sum(when(is_same_day, col("readings"))).alias("readings"),
            hll_sketch_estimate(hll_union_agg(when(is_same_day, col("cities")))).alias(
                "cities_day"
            ),
            hll_sketch_estimate(hll_union_agg("cities")).alias("cities_week"),
        )
        .filter(col("readings").isNotNull())
    )


def approx_most_polled_cities(forecast: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the cities with at least ``1 / one_in`` of all forecast rows, without counting every city.

    A frequent-items sketch with ``2 * one_in`` counters has no false negatives but may return false
    positives. A second scan counts only the candidates to filter those out.
    """
    # Per-task sketches are merged in a single task, so coalesce to build one per core instead of one per file.
    cities = forecast.select("city").coalesce(
        forecast.sparkSession.sparkContext.defaultParallelism
    )
    candidates = cities.freqItems(["city"], 0.5 / one_in).select(
        explode("city_freqItems").alias("city")
    )
    total_rows = forecast.count()
    return (
        forecast.join(broadcast(candidates), "city", "left_semi")
        .groupBy("city")
        .agg(
            count("*").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") * one_in >= total_rows)
    )


def bubble_sample(current: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` readings with non-null humidity per country, adding a sampling ``weight``.

    Selects the rows with the lowest ``fetch_id`` hashes, so the sample does not depend on row order.
    """
    eligible = current.filter(col("humidity").isNotNull()).select(
        "fetch_id", country_or_blank(), "city", "temp_c", "humidity", "wind_speed_kmh"
    )
    sampled = top_per_group(
        eligible,
        ["country"],
        [xxhash64(lit(seed), "fetch_id"), "fetch_id"],
        size,
        "draw",
    )
    weights = eligible.groupBy("country").agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "country").select(*eligible.columns, "weight")
