"""Registry of the library's named queries, streaming jobs and stored tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from weatherlake.plans import histories, legacy, maintenance, reporting, retries
from weatherlake.plans.incremental import get_archive_table
from weatherlake.schemas import FEED_ITEMS, PAYLOADS, WEATHER_CURRENT
from weatherlake.sources.store import Store
from weatherlake.streaming import ingest, items, observations

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "ingest", "reports", "quality", "analytics", "models", "streaming")

# Maps each streaming job name to its input schema and job function.
STREAMS = {
    "ingest": (PAYLOADS, ingest.stream_ingest),
    "feed-health": (PAYLOADS, ingest.stream_feed_health),
    "latest": (WEATHER_CURRENT, observations.stream_latest),
    "hottest-cities": (WEATHER_CURRENT, observations.stream_hottest_cities),
    "reporting-sessions": (WEATHER_CURRENT, observations.stream_reporting_sessions),
    "first-forecast": (FEED_ITEMS, items.stream_first_forecast),
    "country-windows": (FEED_ITEMS, items.stream_country_windows),
    "observation-vs-forecast": (FEED_ITEMS, items.stream_observation_vs_forecast),
    "record-alerts": (FEED_ITEMS, items.stream_record_alerts),
}

# Tables published for downstream consumers. Excludes the jobs' internal tables.
STORED_TABLES = {
    table.name: table
    for table in (
        *histories.HISTORY_TABLES,
        histories.STAGED_PAYLOADS,
        get_archive_table(histories.CURRENT_HISTORY),
        get_archive_table(histories.FORECAST_HISTORY),
        legacy.DUMP_QUARANTINE,
        retries.RETRIES,
        *reporting.REPORT_TABLES,
        maintenance.SNAPSHOT,
        maintenance.LATEST_FORECAST,
        maintenance.DAILY_SUMMARY,
        maintenance.OBSERVATIONS_BY_DAY,
        ingest.HOURLY_HEALTH,
        observations.LIVE_CONDITIONS,
        observations.HOTTEST_BOARD,
        observations.REPORTING_SESSIONS,
        items.FIRST_FORECASTS,
        items.COUNTRY_WINDOWS,
        items.OBSERVED_VS_FORECAST,
        items.RECORD_ALERTS,
    )
}


def named_queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module. Each takes a session and an input table directory."""
    modules = [import_module(f"weatherlake.{package}.queries") for package in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def register_views(store: Store) -> None:
    """Register the current snapshot of each published table in ``store`` as a temp view of the same name."""
    for table in filter(store.has_table, STORED_TABLES.values()):
        store.read(table).createOrReplaceTempView(table.name)
