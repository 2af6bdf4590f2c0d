"""Publish all reports from a consistent view of the history tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from weatherlake.plans.histories import (
    load_payloads,
    open_histories,
    scan_current,
    scan_forecast,
)
from weatherlake.reports import charts
from weatherlake.reports.dashboard import report_dashboard
from weatherlake.reports.snapshot import latest_per_city
from weatherlake.schemas import METRICS, Table
from weatherlake.session import run_concurrently, materialize
from weatherlake.sources.store import Batch, Store

TEMP_COMPARISON = Table(
    "report_temp_comparison",
    {
        "city_rank": "bigint",
        "city": "string",
        "temp_c": "double",
        "label": "string",
        "mean_temp_c": "double",
    },
)
HOT_TREND = Table(
    "report_hot_trend",
    {
        "city_rank": "int",
        "city": "string",
        "temp_c": "double",
        "forecast_date": "date",
        "avg_temp_c": "double",
        "min_temp_c": "double",
        "max_temp_c": "double",
    },
)
HEATMAP = Table(
    "report_heatmap",
    {
        "city": "string",
        "metric": "string",
        "metric_ord": "int",
        "value": "double",
        "normalised": "double",
        "label": "string",
    },
)
HUMIDITY_RANKING = Table(
    "report_humidity_ranking",
    {"city_rank": "bigint", "city": "string", "humidity": "bigint", "label": "string"},
)
BUBBLE = Table(
    "report_bubble",
    {
        "city": "string",
        "temp_c": "double",
        "humidity": "bigint",
        "wind_filled": "double",
        "bubble_size": "double",
    },
)
BUBBLE_LEGEND = Table(
    "report_bubble_legend",
    {
        "entry": "string",
        "wind_kmh": "double",
        "bubble_size": "double",
        "label": "string",
    },
)
DASHBOARD = Table(
    "report_dashboard",
    {
        "panel": "string",
        "series": "string",
        "city_rank": "bigint",
        "city": "string",
        "forecast_date": "date",
        "value": "double",
        "generated_at": "string",
    },
)

REPORT_TABLES = (
    TEMP_COMPARISON,
    HOT_TREND,
    HEATMAP,
    HUMIDITY_RANKING,
    BUBBLE,
    BUBBLE_LEGEND,
    DASHBOARD,
)

# Maps each of the five charts to its plotted column. The other two tables are side panels.
PLOTTED_COLUMNS = {
    TEMP_COMPARISON: "temp_c",
    HOT_TREND: "avg_temp_c",
    HEATMAP: "normalised",
    BUBBLE: "bubble_size",
    DASHBOARD: "value",
}


class NoObservationsError(ValueError):
    """Raised when building reports from an empty observation history."""


def build_reports(
    current: DataFrame,
    forecast: DataFrame,
    output_dir: str,
    generated_at: datetime,
    batch: Batch | None = None,
) -> Store:
    """Atomically replace all reports and record ``batch`` in the store at ``output_dir``, then return that store.

    If there are no observations, raise ``NoObservationsError`` before writing, leaving existing reports unchanged.
    """
    snapshot = materialize(latest_per_city(current, METRICS))
    if snapshot.isEmpty():
        raise NoObservationsError(
            "the observation history is empty; ingest some payloads first"
        )
    builders = {
        TEMP_COMPARISON: partial(charts.report_temp_comparison, snapshot),
        HOT_TREND: partial(charts.report_hot_trend, snapshot, forecast),
        HEATMAP: partial(charts.report_heatmap, snapshot),
        HUMIDITY_RANKING: partial(charts.report_humidity_ranking, snapshot),
        BUBBLE: partial(charts.report_bubble, snapshot),
        BUBBLE_LEGEND: partial(charts.report_bubble_legend, snapshot),
        DASHBOARD: partial(report_dashboard, snapshot, forecast, generated_at),
    }
    reports = Store(current.sparkSession, output_dir)
    reports.replace(
        dict(zip(builders, run_concurrently(reports.spark, list(builders.values())))),
        batch,
    )
    return reports


def ingest_and_report(
    spark: SparkSession,
    payloads: DataFrame,
    root: str,
    output_dir: str,
    generated_at: datetime,
) -> Store:
    """Load ``payloads`` into the history tables at ``root``, then publish all reports to ``output_dir``.

    If all of a city's new payloads fail, the reports use its previous reading.
    """
    store = open_histories(spark, root)
    load_payloads(store, payloads)
    return build_reports(
        scan_current(store), scan_forecast(store), output_dir, generated_at
    )


def report_totals(reports: Store) -> DataFrame:
    """Return control totals for each published chart: row count, distinct cities and sum of the plotted column."""
    totals = [
        reports.read(table).agg(
            lit(table.name).alias("report"),
            count("*").alias("row_count"),
            count_distinct("city").alias("city_count"),
            F.sum(value_column).alias("value_sum"),
        )
        for table, value_column in PLOTTED_COLUMNS.items()
    ]
    return reduce(DataFrame.union, totals)
