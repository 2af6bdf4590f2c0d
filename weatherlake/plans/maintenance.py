"""Derived tables that are updated incrementally from batches instead of being rebuilt from the history tables.

Every merge is idempotent and gives the same result however the batches are split or ordered.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from weatherlake.functions.readings import obs_date, snapshot_order
from weatherlake.ingest.items import (
    deduplicate_items,
    rejected_items,
    valid_forecasts,
    valid_observations,
)
from weatherlake.operators.ranking import SortOrder, first_per_key
from weatherlake.plans.histories import ITEM_QUARANTINE
from weatherlake.plans.incremental import (
    merge_partial_aggregates,
    near_ids,
    filter_new_rows,
    select_rows_to_upsert,
)
from weatherlake.schemas import WEATHER_CURRENT, WEATHER_FORECAST, Table
from weatherlake.session import materialize
from weatherlake.sources.store import Store

# In both tables item_id is the final tie-breaker. It is null for history rows, so they take precedence.
SNAPSHOT = Table(
    "snapshot",
    WEATHER_CURRENT.types_of(
        "city",
        "fetch_id",
        "fetched_at",
        "temp_c",
        "feels_like_c",
        "humidity",
        "wind_speed_kmh",
        "weather_desc",
    ),
    key=("city",),
).with_columns(item_id="bigint")

LATEST_FORECAST = Table(
    "latest_forecast",
    WEATHER_FORECAST.types_of(
        "city", "forecast_date", "fetch_id", "day_idx", "fetched_at"
    )
    | WEATHER_FORECAST.types_of(
        "min_temp_c", "avg_temp_c", "max_temp_c", "avg_humidity", "total_rain_mm"
    ),
    key=("city", "forecast_date"),
).with_columns(item_id="bigint")

# Means are stored as sums and counts so that late-arriving readings can be merged exactly.
DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "city": "string",
        "obs_date": "date",
        "readings": "bigint",
        "min_temp_c": "double",
        "max_temp_c": "double",
        "temp_sum": "double",
        "humidity_sum": "bigint",
        "humidity_readings": "bigint",
        "max_wind_kmh": "double",
    },
    key=("city", "obs_date"),
    partition_by=("obs_date",),
)
SUMMARISED_ITEMS = Table("summarised_items", {"item_id": "bigint"})

OBSERVATIONS_BY_DAY = replace(
    WEATHER_CURRENT.with_columns(obs_date="date"),
    name="observations_by_day",
    partition_by=("obs_date",),
)


def init_snapshot(store: Store, current: DataFrame) -> None:
    """Initialise the snapshot table with the latest observation per city from the history."""
    _init_table(store, SNAPSHOT, current, snapshot_order())


def merge_snapshot(store: Store, items: DataFrame) -> None:
    """Upsert a batch's valid observations into the snapshot. Late-arriving rows never overwrite newer ones."""
    _upsert_items(store, SNAPSHOT, items, valid_observations(items), snapshot_order())


def init_latest_forecast(store: Store, forecast: DataFrame) -> None:
    """Initialise the table of latest forecasts per city and date from the history."""
    _init_table(store, LATEST_FORECAST, forecast, _newest_forecast_first())


def merge_latest_forecast(store: Store, items: DataFrame) -> None:
    """Upsert a batch's valid forecasts, keeping the latest per city and date."""
    _upsert_items(
        store, LATEST_FORECAST, items, valid_forecasts(items), _newest_forecast_first()
    )


def with_change_type(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``change`` column to ``after``: ``inserted``, ``updated`` or ``kept``, relative to ``before``."""
    previous = before.select(*table.key, struct("item_id").alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier.item_id").eqNullSafe(col("item_id")), "kept")
        .otherwise("updated")
    )
    return after.join(previous, list(table.key), "left").select(
        *after.columns, change_type.alias("change")
    )


def init_daily_summary(store: Store, current: DataFrame) -> None:
    """Initialise the daily summary by aggregating the history by city and UTC date."""
    empty_items = store.read(SUMMARISED_ITEMS).filter(lit(False))
    store.replace(
        {
            DAILY_SUMMARY: _combine_daily_partials(_to_daily_partials(current)),
            SUMMARISED_ITEMS: empty_items,
        }
    )


def refresh_daily_summary(store: Store, items: DataFrame, current: DataFrame) -> None:
    """Merge a batch's valid observations into the daily summary, writing only the affected days.

    To avoid double counting, this skips fetches in ``current`` (the history the summary was
    initialised from) and items processed by earlier refreshes.
    """
    observations = valid_observations(items).select(
        "item_id",
        "fetch_id",
        "city",
        "fetched_at",
        "temp_c",
        "humidity",
        "wind_speed_kmh",
    )
    history_fetch_ids = current.filter(near_ids(items, "fetch_id")).select("fetch_id")
    candidates = deduplicate_items(observations).join(
        history_fetch_ids, "fetch_id", "left_anti"
    )
    new_items = materialize(
        filter_new_rows(store, {SUMMARISED_ITEMS: candidates}, items, "item_id")[
            SUMMARISED_ITEMS
        ]
    )
    updates = merge_partial_aggregates(
        store, DAILY_SUMMARY, _to_daily_partials(new_items), _combine_daily_partials
    )
    store.append({DAILY_SUMMARY: updates, SUMMARISED_ITEMS: new_items})


def daily_summary(store: Store) -> DataFrame:
    """Read the daily summary, computing means from the stored sums and counts."""
    return store.read(DAILY_SUMMARY).select(
        "city",
        "obs_date",
        "readings",
        "min_temp_c",
        "max_temp_c",
        (col("temp_sum") / col("readings")).alias("mean_temp_c"),
        try_divide("humidity_sum", "humidity_readings").alias("mean_humidity"),
        "max_wind_kmh",
    )


def merge_into_derived_tables(
    store: Store, items: DataFrame, current: DataFrame, forecast: DataFrame
) -> None:
    """Merge a batch into all three derived tables, initialising any missing table from the history tables.

    Pass the same history tables on every call: the summary assumes the fetches in ``current`` are already counted.
    """
    if not store.has_table(SNAPSHOT):
        init_snapshot(store, current)
    if not store.has_table(LATEST_FORECAST):
        init_latest_forecast(store, forecast)
    if not store.has_table(DAILY_SUMMARY):
        init_daily_summary(store, current)
    merge_snapshot(store, items)
    merge_latest_forecast(store, items)
    refresh_daily_summary(store, items, current)


def compact_observations(store: Store, current: DataFrame) -> None:
    """Write a copy of the history partitioned by UTC date, keeping only the first observation per city and run."""
    deduplicated = first_per_key(
        current, ["city", "fetched_at"], ["fetch_id"]
    ).withColumn("obs_date", obs_date())
    store.replace({OBSERVATIONS_BY_DAY: deduplicated})


def compaction_totals(store: Store, current: DataFrame) -> DataFrame:
    """Return the original row count and the compacted table's control totals for each date."""
    before = current.groupBy(obs_date()).agg(count("*").alias("rows_before"))
    after = (
        store.read(OBSERVATIONS_BY_DAY)
        .groupBy("obs_date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("city").alias("cities"),
            F.sum("temp_c").alias("temp_sum"),
        )
    )
    return before.join(after, "obs_date", "full")


def _newest_forecast_first() -> list[Column]:
    """Return sort keys that put the latest forecast first. Bitwise NOT is used because negation can overflow."""
    day_idx = col("day_idx")
    return [
        -unix_micros("fetched_at"),
        bitwise_not("fetch_id"),
        day_idx.isNull(),
        bitwise_not(day_idx),
    ]


def _init_table(
    store: Store, table: Table, history: DataFrame, order: SortOrder
) -> None:
    rows = history.withColumn("item_id", lit(None).cast("bigint")).select(table.columns)
    store.replace({table: first_per_key(rows, table.key, order)})


def _upsert_items(
    store: Store,
    table: Table,
    items: DataFrame,
    valid_items: DataFrame,
    order: SortOrder,
) -> None:
    """Upsert ``valid_items`` into ``table`` and quarantine the ``items`` that neither history table accepts."""
    order = [*order, "item_id"]
    candidates = first_per_key(valid_items.select(table.columns), table.key, order)
    quarantined = filter_new_rows(
        store,
        {ITEM_QUARANTINE: deduplicate_items(rejected_items(items))},
        items,
        "item_id",
    )
    store.append(
        {table: select_rows_to_upsert(store, table, candidates, order), **quarantined}
    )


def _to_daily_partials(observations: DataFrame) -> DataFrame:
    return observations.select(
        "city",
        obs_date(),
        lit(1).alias("readings"),
        col("temp_c").alias("min_temp_c"),
        col("temp_c").alias("max_temp_c"),
        col("temp_c").alias("temp_sum"),
        col("humidity").alias("humidity_sum"),
        col("humidity").isNotNull().cast("int").alias("humidity_readings"),
        col("wind_speed_kmh").alias("max_wind_kmh"),
    )


def _combine_daily_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*DAILY_SUMMARY.key).agg(
        *[
            F.sum(column).alias(column)
            for column in ("readings", "temp_sum", "humidity_sum", "humidity_readings")
        ],
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
    )
