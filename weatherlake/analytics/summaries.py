"""Exact summaries of the observation history by country, city and value."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    date_sub,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
)

from weatherlake.functions.coercion import clamp, or_default
from weatherlake.functions.compass import COMPASS_POINTS
from weatherlake.functions.geo import has_valid_position
from weatherlake.functions.readings import (
    TIME_ORDER,
    country_or_blank,
    hottest_first,
    obs_date,
    snapshot_order,
)
from weatherlake.functions.times import solar_hour, utc_date
from weatherlake.ingest.validation import has_required
from weatherlake.operators.quantiles import percentile, with_cumulative_counts
from weatherlake.operators.ranking import first_per_key, top_per_group
from weatherlake.reports.charts import DEFAULT_BUBBLE_SCALE
from weatherlake.schemas import METRICS
from weatherlake.session import materialize


def hottest_per_country_day(current: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities per country and date, ranked by each city's hottest reading."""
    readings = current.select(
        country_or_blank(), obs_date(), "city", "temp_c", *TIME_ORDER
    )
    daily_highs = first_per_key(
        readings, ["country", "obs_date", "city"], hottest_first()
    )
    ranked = top_per_group(
        daily_highs, ["country", "obs_date"], hottest_first(), k, "city_rank"
    )
    return ranked.select(
        "country", "obs_date", "city_rank", "city", "temp_c", "fetch_id"
    )


def country_rollup(current: DataFrame) -> DataFrame:
    """Aggregate temperatures by country and week, with subtotals for each and a grand total.

    The mean weights cities equally, so frequently polled cities do not dominate it.
    """
    day = utc_date("fetched_at")
    min_max_aggs = [
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
    ]
    weekly = current.groupBy(
        "city", country_or_blank(), date_sub(day, weekday(day)).alias("week_start")
    ).agg(
        count("*").alias("readings"),
        F.sum("temp_c").alias("temp_sum"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )
    grouping_sets = [
        ["city", "country", "week_start"],
        ["city", "country"],
        ["city", "week_start"],
        ["city"],
    ]
    city_stats = weekly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("readings").alias("readings"),
        (F.sum("temp_sum") / F.sum("readings")).alias("city_mean"),
        *min_max_aggs,
    )
    grain = (
        when(has_required("country", "week_start"), "country_week")
        .when(has_required("country"), "country")
        .when(has_required("week_start"), "week")
        .otherwise("all")
    )
    return city_stats.groupBy(grain.alias("grain"), "country", "week_start").agg(
        F.sum("readings").alias("readings"),
        count("*").alias("cities"),
        *min_max_aggs,
        avg("city_mean").alias("mean_temp_c"),
    )


def diurnal_cycle(current: DataFrame) -> DataFrame:
    """Compute the average deviation from each city's mean temperature, by country and local solar hour.

    A run samples all cities at the same instant but at different local times; this shows how much of
    the difference between them is due to time of day. Cities are weighted equally. Those without valid
    coordinates, or observed in only one solar hour, give no information on the cycle and are excluded.
    """
    readings = col("readings")
    temp_sum = col("temp_sum")
    hourly = (
        current.filter(has_valid_position())
        .groupBy(
            country_or_blank(),
            "city",
            solar_hour("fetched_at", col("longitude")).alias("solar_hour"),
        )
        .agg(count("*").alias("readings"), F.sum("temp_c").alias("temp_sum"))
    )
    city_window = Window.partitionBy("country", "city")
    city_mean = F.sum(temp_sum).over(city_window) / F.sum(readings).over(city_window)
    return (
        hourly.withColumns(
            {
                "departure": temp_sum / readings - city_mean,
                "hours": count("*").over(city_window),
            }
        )
        .filter(col("hours") > 1)
        .groupBy("country", "solar_hour")
        .agg(
            count("*").alias("cities"),
            F.sum(readings).alias("readings"),
            avg("departure").alias("departure_c"),
        )
    )


def wind_rose(current: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per city for each of the 16 compass points."""
    points = lit(list(COMPASS_POINTS))
    wind_stats = struct(
        count("*").alias("readings"),
        avg("wind_speed_kmh").alias("mean_wind_kmh"),
        F.max("wind_speed_kmh").alias("max_wind_kmh"),
    )
    city_stats = (
        current.filter(col("wind_direction").isin(*COMPASS_POINTS))
        .groupBy(
            "city",
            (array_position(points, col("wind_direction")) - 1).alias("seen_idx"),
        )
        .agg(wind_stats.alias("petal"))
        .groupBy("city")
        .agg(
            map_from_entries(collect_list(struct("seen_idx", "petal"))).alias("petals"),
            F.sum("petal.readings").alias("total"),
            min_by("seen_idx", struct(-col("petal.readings"), "seen_idx")).alias(
                "prevailing_idx"
            ),
        )
    )
    point_stats = col("petals")[col("point_idx")]
    readings = or_default(point_stats["readings"], 0)
    return city_stats.select(
        "*", posexplode(points).alias("point_idx", "wind_direction")
    ).select(
        "city",
        "point_idx",
        "wind_direction",
        readings.alias("readings"),
        (readings / col("total")).alias("share"),
        point_stats["mean_wind_kmh"].alias("mean_wind_kmh"),
        point_stats["max_wind_kmh"].alias("max_wind_kmh"),
        (col("point_idx") == col("prevailing_idx")).alias("prevailing"),
    )


def metric_correlations(current: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per country and metric pair, using rows where both are present.

    The correlation is null if either metric is constant.
    """

    def build_correlation(a: str, b: str) -> Column:
        x, y = (
            when(has_required(a, b), col(metric).cast("double")) for metric in (a, b)
        )
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            count(x).alias("pairs"),
            when(both_vary, clamp(coefficient, -1.0, 1.0)).alias("correlation"),
        )

    correlations = array(
        *[build_correlation(a, b) for a, b in combinations(METRICS, 2)]
    )
    return (
        current.groupBy(country_or_blank())
        .agg(correlations.alias("correlations"))
        .select("country", inline("correlations"))
    )


def city_temperature_percentiles(current: DataFrame) -> DataFrame:
    """Compute exact temperature percentiles per city and the share of readings at or below its latest one."""
    counts = materialize(
        current.groupBy("city", "temp_c").agg(
            count("*").alias("count"), F.min(struct(*snapshot_order())).alias("newest")
        )
    )
    cumulative_share = (col("below") + col("count")) / col("total")
    return (
        with_cumulative_counts(counts, ["city"], "temp_c")
        .groupBy("city")
        .agg(
            F.sum("count").alias("readings"),
            percentile("temp_c", 0.05).alias("p05_c"),
            percentile("temp_c", 0.5).alias("median_c"),
            percentile("temp_c", 0.95).alias("p95_c"),
            min_by("temp_c", "newest").alias("current_temp_c"),
            min_by(cumulative_share, "newest").alias("share_at_or_below"),
        )
    )


def temp_humidity_density(
    current: DataFrame, temp_step: int = 2, humidity_step: int = 5
) -> DataFrame:
    """Build a 2D histogram of temperature and humidity. 100% humidity is counted in the same bin as 99%."""
    temp_from = floor(col("temp_c") / temp_step) * temp_step
    humidity_from = floor(least("humidity", lit(99)) / humidity_step) * humidity_step
    return (
        current.filter(has_required("humidity"))
        .groupBy(
            temp_from.cast("int").alias("temp_from"),
            humidity_from.cast("int").alias("humidity_from"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("city").alias("cities"),
            avg(DEFAULT_BUBBLE_SCALE.filled_wind()).alias("mean_wind_kmh"),
        )
    )
