"""Named queries that build the snapshot and each report from a directory of tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weatherlake.functions.readings import FORECAST_ORDER, snapshot_order
from weatherlake.reports import charts, dashboard, snapshot
from weatherlake.reports.forecasts import dedup_forecast, get_latest_outlook
from weatherlake.schemas import LOCATIONS, METRICS, WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.session import materialize
from weatherlake.sources.tables import read_table

GENERATED_AT = datetime(2024, 7, 3, 6, 30, tzinfo=timezone.utc)

FORECAST_VALUES = (
    "max_temp_c",
    "min_temp_c",
    "avg_temp_c",
    "avg_humidity",
    "total_rain_mm",
)


def scan_current(
    spark: SparkSession, tables_dir: str, ordered: bool = False
) -> DataFrame:
    """Read the reporting columns from the full observation history.

    Set ``ordered`` to return the newest rows first for display. This requires a global sort.
    """
    df = read_table(spark, tables_dir, WEATHER_CURRENT).select(
        "city", "fetch_id", *snapshot.CONDITION_COLUMNS, "fetched_at"
    )
    return df.orderBy(snapshot_order()) if ordered else df


def scan_forecast(
    spark: SparkSession, tables_dir: str, ordered: bool = False
) -> DataFrame:
    """Read the reporting columns from the full forecast history.

    Set ``ordered`` to order the rows by city and date for display. This requires a global sort.
    """
    df = _read_forecast(spark, tables_dir)
    return df.orderBy("city", "forecast_date", *FORECAST_ORDER) if ordered else df


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest observation for each city."""
    return snapshot.latest_per_city(read_table(spark, tables_dir, WEATHER_CURRENT))


def hottest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five cities by current temperature."""
    return snapshot.hottest_cities(_read_snapshot(spark, tables_dir, "temp_c")).select(
        "city_rank", "city", "temp_c"
    )


def snapshot_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hottest, coolest, most humid and windiest city in the snapshot."""
    return snapshot.find_extremes(
        _read_snapshot(spark, tables_dir, "temp_c", "humidity", "wind_speed_kmh")
    )


def snapshot_metric_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each snapshot metric's coverage, range and mean, for setting axes and detecting all-null metrics."""
    return snapshot.metric_bounds(_read_snapshot(spark, tables_dir, *METRICS))


def first_forecast_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest forecast for each city and date, as shown in the charts."""
    return dedup_forecast(_read_forecast(spark, tables_dir), keep="first")


def last_forecast_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest forecast for each city and date, for consumers that need the best estimate."""
    return dedup_forecast(_read_forecast(spark, tables_dir), keep="last")


def forecast_for_listed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all days of the latest forecast for each city in the locations table."""
    outlook_df = get_latest_outlook(
        _read_forecast(spark, tables_dir), read_table(spark, tables_dir, LOCATIONS)
    )
    value_cols = [
        "min_temp_c",
        "avg_temp_c",
        "max_temp_c",
        "avg_humidity",
        "total_rain_mm",
    ]
    return outlook_df.select(
        "city", "fetch_id", "day_idx", "fetched_at", "forecast_date", *value_cols
    )


def report_temp_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all cities by ascending current temperature, with the overall mean as a reference."""
    return charts.report_temp_comparison(_read_snapshot(spark, tables_dir, "temp_c"))


def report_hot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily forecast min, mean and max for the top five cities by current temperature."""
    return charts.report_hot_trend(
        _read_snapshot(spark, tables_dir, "temp_c"), _read_forecast(spark, tables_dir)
    ).drop("temp_c")


def report_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return four current metrics per city, normalised to [0, 1] so they share a colour scale."""
    return charts.report_heatmap(
        materialize(_read_snapshot(spark, tables_dir, *METRICS))
    )


def report_humidity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all cities by ascending humidity for the heatmap's side panel."""
    return charts.report_humidity_ranking(_read_snapshot(spark, tables_dir, "humidity"))


def report_bubble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's temperature and humidity, with a bubble size scaled by wind speed."""
    return charts.report_bubble(
        materialize(
            _read_snapshot(spark, tables_dir, "temp_c", "humidity", "wind_speed_kmh")
        )
    )


def report_bubble_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the two entries of the bubble size legend."""
    return charts.report_bubble_legend(
        _read_snapshot(spark, tables_dir, "wind_speed_kmh")
    )


def report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dashboard's three KPI cards."""
    return dashboard.report_kpis(
        _read_snapshot(spark, tables_dir, "temp_c", "humidity", "wind_speed_kmh")
    )


def report_wind_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all cities by ascending wind speed for the dashboard."""
    return dashboard.report_wind_ranking(
        _read_snapshot(spark, tables_dir, "wind_speed_kmh")
    )


def actual_vs_feels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's actual and feels-like temperature for the dashboard."""
    return dashboard.actual_vs_feels(
        _read_snapshot(spark, tables_dir, "temp_c", "feels_like_c")
    )


def report_dashboard_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the forecast daily mean temperatures for the five most recently observed cities."""
    return dashboard.report_dashboard_forecast(
        _read_snapshot(spark, tables_dir), _read_forecast(spark, tables_dir)
    )


def report_dashboard(
    spark: SparkSession, tables_dir: str, at: datetime = GENERATED_AT
) -> DataFrame:
    """Return all four dashboard panels as a single long-format table."""
    return dashboard.report_dashboard(
        materialize(_read_snapshot(spark, tables_dir, *METRICS)),
        _read_forecast(spark, tables_dir),
        at,
    )


def _read_snapshot(spark: SparkSession, tables_dir: str, *metrics: str) -> DataFrame:
    return snapshot.latest_per_city(
        read_table(spark, tables_dir, WEATHER_CURRENT), metrics
    )


def _read_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return forecast.select(
        "city", "forecast_date", "fetch_id", "day_idx", "fetched_at", *FORECAST_VALUES
    )
