"""Named queries over the city list and the raw responses in a directory of tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weatherlake.ingest import hourly, items, manifests, payloads
from weatherlake.ingest.payloads import (
    flatten_payloads,
    parse_observations,
    deduplicate_fetches,
    parse_payloads,
    explode_forecast_days,
)
from weatherlake.ingest.validation import validate_forecast_dates, validate_observations
from weatherlake.schemas import LOCATIONS, PAYLOADS
from weatherlake.session import new_work_dir
from weatherlake.sources.landing import write_landed
from weatherlake.sources.tables import read_payloads, read_table

URL_TEMPLATE = "https://example.invalid/{city}?format=j1"
RUN_START = datetime(2024, 7, 3, tzinfo=timezone.utc)


def request_manifest(
    spark: SparkSession,
    tables_dir: str,
    template: str = URL_TEMPLATE,
    at: datetime = RUN_START,
) -> DataFrame:
    """Write one run's request manifest for the fetcher, with a URL for every listed city."""
    requests = manifests.request_manifest(
        read_table(spark, tables_dir, LOCATIONS), template, at
    )
    return write_landed(requests, new_work_dir(spark, "requests"))


def refetch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the retry manifest for cities whose latest request failed with a retryable error."""
    retries = manifests.refetch_manifest(read_table(spark, tables_dir, PAYLOADS))
    return write_landed(retries, new_work_dir(spark, "retries"))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the requests that produced no data, distinguishing failed requests from malformed responses."""
    return deduplicate_fetches(
        payloads.fetch_failures(
            parse_payloads(read_payloads(spark, tables_dir), leaves=[])
        )
    )


def rejected_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return observations that fail validation, with the first failed rule, for tracing gaps in the history."""
    rejected = validate_observations(
        parse_observations(read_payloads(spark, tables_dir))
    ).refused
    return deduplicate_fetches(
        rejected.select(
            "fetch_id", "city", "fetched_at", "reason", "temp_c", "humidity"
        )
    )


def undated_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast days that cannot be stored because their date is missing or invalid."""
    rejected = validate_forecast_dates(
        explode_forecast_days(
            parse_payloads(read_payloads(spark, tables_dir), leaves=["date"])
        )
    ).refused
    return deduplicate_fetches(
        rejected.select(
            "fetch_id", "day_idx", "city", "fetched_at", "date_text", "reason"
        ),
        "day_idx",
    )


def tagged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all responses as flat, unvalidated tagged records, for consumers that apply their own validation."""
    return items.to_tagged_items(
        deduplicate_fetches(flatten_payloads(read_payloads(spark, tables_dir)))
    )


def hourly_forecast_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typed hourly slots of every forecast day, for analysis at a finer grain than daily means."""
    return hourly.hourly_forecast_slots(read_payloads(spark, tables_dir))


def daily_rain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total forecast rainfall per city and date, showing how much the stored first-slot value understates it."""
    return hourly.daily_rain_totals(read_payloads(spark, tables_dir))
