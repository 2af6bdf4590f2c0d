"""Build the four dashboard panels, individually or as a single long-format table."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from weatherlake.functions.readings import snapshot_order
from weatherlake.functions.times import as_utc
from weatherlake.operators.ranking import global_rank
from weatherlake.reports.charts import forecast_lines
from weatherlake.reports.snapshot import find_extremes, first_cities, sort_by_metric
from weatherlake.session import run_concurrently

KPI_CARDS = ("Hottest", "Coolest", "Moistest")

# Display format of the dashboard's generation timestamp.
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M UTC"


def report_kpis(snapshot: DataFrame) -> DataFrame:
    """Return the KPI cards for the hottest, coolest and most humid city."""
    return find_extremes(snapshot).filter(col("kpi").isin(*KPI_CARDS))


def report_wind_ranking(snapshot: DataFrame) -> DataFrame:
    """Rank all cities by ascending wind speed. Nulls rank last and are not filled."""
    return sort_by_metric(snapshot, "wind_speed_kmh").select(
        "city_rank", "city", "wind_speed_kmh"
    )


def actual_vs_feels(snapshot: DataFrame) -> DataFrame:
    """Return each city's actual and feels-like temperature, ranked by most recent observation."""
    ranked_df = global_rank(snapshot, snapshot_order(), "city_rank")
    return ranked_df.select("city_rank", "city", "temp_c", "feels_like_c")


def report_dashboard_forecast(
    snapshot: DataFrame, forecast: DataFrame, k: int = 5
) -> DataFrame:
    """Return the forecast daily means for the ``k`` most recently observed cities, regardless of temperature."""
    return forecast_lines(
        first_cities(snapshot, k).select("city_rank", "city"), forecast, "avg_temp_c"
    )


def report_dashboard(
    snapshot: DataFrame, forecast: DataFrame, at: datetime
) -> DataFrame:
    """Return all dashboard values by ``panel`` and ``series``, with ``at`` as the generation timestamp."""
    kpis_df = report_kpis(snapshot).withColumn("city_rank", lit(1))
    panel_builders = [
        partial(report_wind_ranking, snapshot),
        partial(actual_vs_feels, snapshot),
        partial(report_dashboard_forecast, snapshot, forecast),
    ]
    wind_df, feels_like_df, outlook_df = run_concurrently(
        snapshot.sparkSession, panel_builders
    )
    panels = [
        _to_panel_series(kpis_df, "kpi", col("kpi"), "value"),
        _to_panel_series(wind_df, "wind", lit("Wind"), "wind_speed_kmh"),
        _to_panel_series(feels_like_df, "feels", lit("Actual"), "temp_c"),
        _to_panel_series(feels_like_df, "feels", lit("Feels Like"), "feels_like_c"),
        _to_panel_series(outlook_df, "forecast", lit("Mean"), "avg_temp_c"),
    ]
    return reduce(DataFrame.unionByName, panels).withColumn(
        "generated_at", lit(as_utc(at).strftime(TIMESTAMP_FORMAT))
    )


def _to_panel_series(
    df: DataFrame, panel: str, series: Column, value_col: str
) -> DataFrame:
    forecast_date = col("forecast_date") if "forecast_date" in df.columns else lit(None)
    return df.select(
        lit(panel).alias("panel"),
        series.alias("series"),
        col("city_rank").cast("bigint"),
        "city",
        forecast_date.cast("date").alias("forecast_date"),
        col(value_col).alias("value"),
    )
