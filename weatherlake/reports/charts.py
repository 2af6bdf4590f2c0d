"""Build the dataset for each chart. Rendering is left to a plotting or BI tool.

Most functions scan the snapshot twice, once for its rows and once for a global aggregate, so
pass in a materialized snapshot.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    create_map,
    explode,
    inline,
    lit,
    struct,
)

from weatherlake.functions.coercion import or_default
from weatherlake.functions.labels import celsius, no_decimals, one_decimal
from weatherlake.functions.readings import FORECAST_ORDER
from weatherlake.operators.scaling import minmax_normalise, global_aggregate
from weatherlake.reports.forecasts import dedup_forecast
from weatherlake.reports.snapshot import hottest_cities, mean_temp, sort_by_metric

# The heatmap's column headings, in display order.
METRIC_HEADINGS = {
    "temp_c": "Temp (°C)",
    "humidity": "Humidity (%)",
    "wind_speed_kmh": "Wind (km/h)",
    "feels_like_c": "Feels Like (°C)",
}


@dataclass(frozen=True)
class BubbleScale:
    """Map wind speed to bubble area. If all speeds are equal, ``epsilon`` gives every bubble the minimum size."""

    smallest: float = 100.0
    span: float = 1400.0
    epsilon: float = 1e-9
    unknown_wind_kmh: float = 10.0

    def filled_wind(self) -> Column:
        return or_default(col("wind_speed_kmh"), self.unknown_wind_kmh)

    def bounds(self) -> Column:
        """Return the min/max aggregate for ``size``. Missing speeds are filled first, so the default can be a bound."""
        return struct(
            F.min(self.filled_wind()).alias("low"),
            F.max(self.filled_wind()).alias("high"),
        )

    def size(self, wind: Column, bounds: Column) -> Column:
        return self.smallest + self.span * (
            (wind - bounds["low"]) / (bounds["high"] - bounds["low"] + self.epsilon)
        )


DEFAULT_BUBBLE_SCALE = BubbleScale()


def report_temp_comparison(snapshot: DataFrame) -> DataFrame:
    """Rank cities by ascending temperature for the bar chart, with the overall mean as a reference."""
    ranked_df = sort_by_metric(snapshot, "temp_c")
    return ranked_df.select(
        "city_rank",
        "city",
        "temp_c",
        celsius(col("temp_c")).alias("label"),
        mean_temp(ranked_df).alias("mean_temp_c"),
    )


def forecast_lines(
    top_cities: DataFrame, forecast: DataFrame, *value_cols: str
) -> DataFrame:
    """Return ``value_cols`` from the earliest forecast per top-k city and stored date, including past dates.

    Rows are sorted by ``city_rank`` and date for plotting. Cities without forecasts are omitted
    without re-ranking the rest. The small city list is collected to the driver and applied as a
    filter, so predicate pushdown can skip data for other cities.
    """
    cities_arrow = top_cities.toArrow()
    filtered_df = forecast.filter(col("city").isin(cities_arrow["city"].to_pylist()))
    deduped_df = dedup_forecast(
        filtered_df.select("city", "forecast_date", *FORECAST_ORDER, *value_cols)
    )
    ranks_df = broadcast(forecast.sparkSession.createDataFrame(cities_arrow))
    ranked_df = deduped_df.join(ranks_df, "city").select(
        *top_cities.columns, "forecast_date", *value_cols
    )
    # The result is small enough to sort in one partition, which avoids a sampling pass and a shuffle.
    return ranked_df.coalesce(1).sortWithinPartitions("city_rank", "forecast_date")


def report_hot_trend(snapshot: DataFrame, forecast: DataFrame, k: int = 5) -> DataFrame:
    """Return the daily forecast min, mean and max for the ``k`` hottest cities, with their current ``temp_c``."""
    top_cities = hottest_cities(snapshot, k).select("city_rank", "city", "temp_c")
    return forecast_lines(
        top_cities, forecast, "avg_temp_c", "min_temp_c", "max_temp_c"
    )


def report_heatmap(snapshot: DataFrame) -> DataFrame:
    """Return one heatmap cell per city and metric, min-max normalised per metric for the colour scale."""
    scaled_df = minmax_normalise(
        snapshot, {metric: f"{metric}_scaled" for metric in METRIC_HEADINGS}
    )
    cells = [
        struct(
            lit(heading).alias("metric"),
            lit(position).alias("metric_ord"),
            col(metric).cast("double").alias("value"),
            col(f"{metric}_scaled").alias("normalised"),
        )
        for position, (metric, heading) in enumerate(METRIC_HEADINGS.items(), start=1)
    ]
    return scaled_df.select("city", inline(array(*cells))).withColumn(
        "label", one_decimal(col("value"))
    )


def report_humidity_ranking(snapshot: DataFrame) -> DataFrame:
    """Rank all cities by ascending humidity for the heatmap's side panel."""
    return sort_by_metric(snapshot, "humidity").select(
        "city_rank",
        "city",
        "humidity",
        no_decimals(col("humidity"), "%").alias("label"),
    )


def report_bubble(
    snapshot: DataFrame, scale: BubbleScale = DEFAULT_BUBBLE_SCALE
) -> DataFrame:
    """Return each city's temperature and humidity, with a bubble size scaled by wind speed."""
    return snapshot.withColumn(
        "bounds", global_aggregate(snapshot, scale.bounds())
    ).select(
        "city",
        "temp_c",
        "humidity",
        scale.filled_wind().alias("wind_filled"),
        scale.size(scale.filled_wind(), col("bounds")).alias("bubble_size"),
    )


def report_bubble_legend(
    snapshot: DataFrame, scale: BubbleScale = DEFAULT_BUBBLE_SCALE
) -> DataFrame:
    """Return legend entries for the minimum and maximum wind speed, or no rows if the snapshot is empty."""
    bounds, wind = col("bounds"), col("wind_kmh")
    entries = create_map(
        lit("Low wind"), bounds["low"], lit("High wind"), bounds["high"]
    )
    return (
        snapshot.agg(scale.bounds().alias("bounds"))
        .select("bounds", explode(entries).alias("entry", "wind_kmh"))
        .filter(wind.isNotNull())
        .select(
            "entry",
            "wind_kmh",
            scale.size(wind, bounds).alias("bubble_size"),
            concat("entry", lit(" ("), no_decimals(wind, " km/h"), lit(")")).alias(
                "label"
            ),
        )
    )
