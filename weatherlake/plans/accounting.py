"""Audit and reconcile loads using only the committed data visible to readers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    struct,
    unix_date,
    when,
)

from weatherlake.functions.readings import FORECAST_ORDER, snapshot_order
from weatherlake.ingest.payloads import BAD_JSON, REQUEST_FAILED
from weatherlake.plans.histories import (
    CURRENT_HISTORY,
    FETCH,
    FORECAST_DAY,
    FORECAST_HISTORY,
    ITEM_QUARANTINE,
    OBSERVATION,
    PAYLOAD_QUARANTINE,
    get_unfinished_runs,
)
from weatherlake.sources.store import Store


def stored_parts(store: Store) -> DataFrame:
    """Union the audit columns of both history tables, with a null rejection ``reason``."""
    common_cols = [
        "fetch_id",
        "city",
        "fetched_at",
        "item_id",
        lit(None).cast("string").alias("reason"),
    ]
    observations = store.read(CURRENT_HISTORY).select(
        *common_cols, lit(OBSERVATION).alias("part"), "temp_c"
    )
    forecasts = store.read(FORECAST_HISTORY).select(
        *common_cols, lit(FORECAST_DAY).alias("part")
    )
    return observations.unionByName(forecasts, allowMissingColumns=True)


def payload_parts(store: Store) -> DataFrame:
    """Return one row per stored or quarantined payload part."""
    stored = stored_parts(store).filter(col("item_id").isNull())
    return stored.unionByName(store.read(PAYLOAD_QUARANTINE), allowMissingColumns=True)


def run_accounts(store: Store) -> DataFrame:
    """Count load outcomes per run. Each payload falls into exactly one of the first four outcomes."""
    return (
        payload_parts(store)
        .groupBy("fetched_at")
        .agg(
            count_if(col("part") != FORECAST_DAY).alias("payloads"),
            count_if(col("reason") == REQUEST_FAILED).alias("request_failed"),
            count_if(col("reason") == BAD_JSON).alias("bad_json"),
            count_if(_is_stored(OBSERVATION)).alias("observations_stored"),
            count_if(_is_quarantined(OBSERVATION)).alias("observations_rejected"),
            count_if(_is_stored(FORECAST_DAY)).alias("forecasts_stored"),
            count_if(_is_quarantined(FORECAST_DAY)).alias("forecasts_set_aside"),
        )
    )


def fetch_outcomes(store: Store) -> DataFrame:
    """Return each payload's load outcome and its row counts in the history tables."""
    outcome = (
        when(_is_quarantined(FETCH), col("reason"))
        .when(_is_quarantined(OBSERVATION), "rejected")
        .when(_is_stored(OBSERVATION), "stored")
    )
    return (
        payload_parts(store)
        .groupBy("fetch_id", "city")
        .agg(
            F.max(outcome).alias("outcome"),
            count_if(_is_stored(OBSERVATION)).alias("observations"),
            count_if(_is_stored(FORECAST_DAY)).alias("forecasts"),
            F.max("temp_c").alias("temp_c"),
        )
    )


def city_holdings(store: Store) -> DataFrame:
    """Return each city's row counts, fetch count and latest fetch time in the history tables."""
    per_fetch = (
        stored_parts(store)
        .groupBy("city", "fetch_id")
        .agg(
            count_if(_is_stored(OBSERVATION)).alias("observations"),
            count_if(_is_stored(FORECAST_DAY)).alias("forecasts"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    return per_fetch.groupBy("city").agg(
        F.sum("observations").alias("observations"),
        F.sum("forecasts").alias("forecasts"),
        count("*").alias("fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def city_control_totals(store: Store) -> DataFrame:
    """Compute per-city counts, text lengths and reported values for reconciling two copies of the history tables."""
    current = store.read(CURRENT_HISTORY)
    forecast = store.read(FORECAST_HISTORY)
    observation_totals = current.groupBy("city").agg(
        count("*").alias("observations"),
        count_if(col("weather_desc").isNull()).alias("null_descriptions"),
        F.sum(octet_length("weather_desc")).alias("description_bytes"),
        min_by(struct("fetched_at", "temp_c"), struct(*snapshot_order())).alias(
            "newest"
        ),
    )
    forecast_point = struct(
        col("forecast_date").alias("last_forecast_date"), "avg_temp_c"
    )
    forecast_totals = forecast.groupBy("city").agg(
        count("*").alias("forecasts"),
        min_by(
            forecast_point, struct(-unix_date("forecast_date"), *FORECAST_ORDER)
        ).alias("last"),
    )
    count_cols = ("observations", "forecasts", "null_descriptions", "description_bytes")
    return (
        observation_totals.join(forecast_totals, "city", "full")
        .select("city", *count_cols, "newest.*", "last.*")
        .fillna(0, count_cols)
    )


def item_contributions(store: Store) -> DataFrame:
    """Count each city's history rows, both in total and from feed items."""
    is_from_item = col("item_id").isNotNull()
    return (
        stored_parts(store)
        .groupBy("city")
        .agg(
            count_if(_is_stored(OBSERVATION)).alias("observations"),
            count_if(_is_stored(OBSERVATION) & is_from_item).alias(
                "observations_added"
            ),
            count_if(_is_stored(FORECAST_DAY)).alias("forecasts"),
            count_if(_is_stored(FORECAST_DAY) & is_from_item).alias("forecasts_added"),
        )
    )


def item_destinations(store: Store) -> DataFrame:
    """Return each feed item's destination table, with the rejection reason if it was quarantined."""
    history_name = when(col("part") == OBSERVATION, CURRENT_HISTORY.name).otherwise(
        FORECAST_HISTORY.name
    )
    stored = (
        stored_parts(store)
        .filter(col("item_id").isNotNull())
        .withColumn("destination", history_name)
    )
    quarantined = store.read(ITEM_QUARANTINE).withColumn(
        "destination", lit("quarantine")
    )
    columns = ["item_id", "fetch_id", "city", "destination", "reason"]
    return stored.select(columns).union(quarantined.select(columns))


def run_visibility(
    store: Store, payloads: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Return the publication status and visible row counts for each run in ``payloads``."""
    landed = (
        payloads.select("fetch_id", "fetched_at")
        .distinct()
        .withColumn("part", lit(FETCH))
    )
    counts = (
        landed.unionByName(stored_parts(store), allowMissingColumns=True)
        .groupBy("fetched_at")
        .agg(
            count_if(col("part") == FETCH).alias("payloads"),
            count_if(_is_stored(OBSERVATION)).alias("visible_observations"),
            count_if(_is_stored(FORECAST_DAY)).alias("visible_forecasts"),
        )
        .filter(col("payloads") > 0)
    )
    return counts.join(
        get_unfinished_runs(crawl_runs).withColumn("unfinished", lit(True)),
        "fetched_at",
        "left",
    ).select(
        "fetched_at",
        col("unfinished").isNull().alias("published"),
        "payloads",
        "visible_observations",
        "visible_forecasts",
    )


def _is_stored(part: str) -> Column:
    return (col("part") == part) & col("reason").isNull()


def _is_quarantined(part: str) -> Column:
    return (col("part") == part) & col("reason").isNotNull()
