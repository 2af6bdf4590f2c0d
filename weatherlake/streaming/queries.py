"""Named queries that replay a table through a streaming job, with a restart, and return its final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weatherlake.plans.accounting import fetch_outcomes
from weatherlake.schemas import FEED_ITEMS, PAYLOADS, WEATHER_CURRENT, Table
from weatherlake.session import new_work_dir
from weatherlake.sources.store import Store
from weatherlake.sources.tables import read_payloads, read_table
from weatherlake.streaming import ingest, items, observations
from weatherlake.streaming.replay import StreamingJob, replay


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payloads into both history tables and return the outcome of each fetch."""
    return fetch_outcomes(
        _replay_table(spark, tables_dir, PAYLOADS, ingest.stream_ingest)
    )


def stream_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly counts of failed requests and malformed responses in the payload stream."""
    return ingest.feed_health(
        _replay_table(spark, tables_dir, PAYLOADS, ingest.stream_feed_health)
    )


def stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's latest conditions from a stream of out-of-order observations."""
    return _replay_table(
        spark, tables_dir, WEATHER_CURRENT, observations.stream_latest
    ).read(observations.LIVE_CONDITIONS)


def stream_hottest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard of each country's five hottest cities."""
    store = _replay_table(
        spark, tables_dir, WEATHER_CURRENT, observations.stream_hottest_cities
    )
    return store.read(observations.HOTTEST_BOARD)


def stream_reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's reporting sessions, separated by inactivity gaps in the observation stream."""
    store = _replay_table(
        spark, tables_dir, WEATHER_CURRENT, observations.stream_reporting_sessions
    )
    return store.read(observations.REPORTING_SESSIONS)


def stream_first_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest forecast for each city and date in the item stream."""
    return _replay_table(
        spark, tables_dir, FEED_ITEMS, items.stream_first_forecast
    ).read(items.FIRST_FORECASTS)


def stream_country_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sliding 24-hour temperature statistics per country from the item stream."""
    return items.country_windows(
        _replay_table(spark, tables_dir, FEED_ITEMS, items.stream_country_windows)
    )


def stream_observation_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each streamed observation joined to the same fetch's forecast for that day."""
    return _replay_table(
        spark, tables_dir, FEED_ITEMS, items.stream_observation_vs_forecast
    ).read(items.OBSERVED_VS_FORECAST)


def stream_record_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for streamed observations that break their city's stored record high or low."""
    job = partial(
        items.stream_record_alerts,
        current=read_table(spark, tables_dir, WEATHER_CURRENT),
    )
    return _replay_table(spark, tables_dir, FEED_ITEMS, job).read(items.RECORD_ALERTS)


def _replay_table(
    spark: SparkSession, tables_dir: str, table: Table, job: StreamingJob
) -> Store:
    df = (
        read_payloads(spark, tables_dir)
        if table == PAYLOADS
        else read_table(spark, tables_dir, table)
    )
    return replay(df, table, job, new_work_dir(spark, "replay"))
