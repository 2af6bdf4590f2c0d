"""Streaming jobs over tagged feed items, which are unvalidated and may contain duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from weatherlake.functions.readings import FORECAST_ORDER, country_or_blank, in_band
from weatherlake.functions.times import to_micros
from weatherlake.ingest.items import (
    CURRENT,
    FORECAST,
    has_item_type,
    is_valid_observation,
    deduplicate_items,
    valid_forecasts,
    valid_observations,
    replace_nan_with_null,
)
from weatherlake.operators.ranking import first_per_key
from weatherlake.operators.skew import (
    SkewedKeys,
    detect_skewed_keys,
    salted_join,
    two_sided_skew_join,
)
from weatherlake.plans.histories import scan_current
from weatherlake.plans.incremental import (
    first_seen,
    merge_partial_aggregates,
    near_ids,
    filter_new_rows,
)
from weatherlake.schemas import FEED_ITEMS, Table
from weatherlake.session import materialize_table
from weatherlake.sources.store import Batch, Store
from weatherlake.streaming.sink import idempotent_batch_writer

FIRST_FORECASTS = Table(
    "first_forecasts",
    {
        "city": "string",
        "forecast_date": "date",
        **FEED_ITEMS.types_of(
            "item_id", "fetched_at", "min_temp_c", "avg_temp_c", "max_temp_c"
        ),
    },
    key=("city", "forecast_date"),
)

COUNTRY_WINDOWS = Table(
    "country_windows",
    {
        "country": "string",
        "window_start": "timestamp",
        "readings": "bigint",
        "min_temp_c": "double",
        "max_temp_c": "double",
        "temp_sum": "double",
    },
    key=("country", "window_start"),
)
WINDOWED_ITEMS = Table("windowed_items", {"item_id": "bigint"})

PAIRABLE_ITEMS = Table(
    "pairable_items",
    FEED_ITEMS.types_of(
        "item_id", "item_type", "fetch_id", "city", "temp_c", "min_temp_c", "max_temp_c"
    ),
)
OBSERVED_VS_FORECAST = Table(
    "observed_vs_forecast",
    {
        "item_id": "bigint",
        "forecast_item_id": "bigint",
        **FEED_ITEMS.types_of("city", "temp_c", "min_temp_c", "max_temp_c"),
        "in_band": "boolean",
    },
)

RECORD_ALERTS = Table(
    "record_alerts",
    {
        **FEED_ITEMS.types_of("item_id", "city", "fetched_at"),
        "kind": "string",
        "temp_c": "double",
        "record_c": "double",
    },
)


def stream_first_forecast(items: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the earliest forecast per city and date. A late-arriving earlier forecast replaces the stored one."""
    forecasts = valid_forecasts(items).select(
        *FIRST_FORECASTS.columns, "fetch_id", "day_idx"
    )
    first_forecasts = first_per_key(
        forecasts, FIRST_FORECASTS.key, [*FORECAST_ORDER, "item_id"]
    )
    return idempotent_batch_writer(
        first_forecasts,
        store,
        lambda df, batch: store.append({FIRST_FORECASTS: df}, batch),
    )


def stream_country_windows(
    items: DataFrame,
    store: Store,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
) -> DataStreamWriter:
    """Maintain temperature statistics for valid observations per country and sliding window."""
    window = F.window(
        "fetched_at",
        f"{to_micros(length)} microseconds",
        f"{to_micros(slide)} microseconds",
    )

    def combine_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*COUNTRY_WINDOWS.key).agg(
            F.sum("readings").alias("readings"),
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
            F.sum("temp_sum").alias("temp_sum"),
        )

    def update_windows(observations: DataFrame, batch: Batch) -> None:
        new_observations = first_seen(store, WINDOWED_ITEMS, observations, "item_id")
        partials = new_observations.select(
            "country",
            window["start"].alias("window_start"),
            lit(1).alias("readings"),
            *[
                col("temp_c").alias(column)
                for column in ("min_temp_c", "max_temp_c", "temp_sum")
            ],
        )
        windows = merge_partial_aggregates(
            store, COUNTRY_WINDOWS, partials, combine_partials
        )
        store.append(
            {COUNTRY_WINDOWS: windows, WINDOWED_ITEMS: new_observations}, batch
        )

    observations = valid_observations(items).select(
        "item_id", country_or_blank(), "fetched_at", "temp_c"
    )
    return idempotent_batch_writer(observations, store, update_windows)


def country_windows(store: Store) -> DataFrame:
    """Return the stored window aggregates with their mean temperature, including incomplete windows."""
    return (
        store.read(COUNTRY_WINDOWS)
        .withColumn("mean_temp_c", col("temp_sum") / col("readings"))
        .drop("temp_sum")
    )


def stream_observation_vs_forecast(items: DataFrame, store: Store) -> DataStreamWriter:
    """Join each valid observation to the first-day forecast from the same fetch, regardless of arrival order.

    Each pair is written exactly once, by the first batch in which both sides are available.
    """

    def join_forecasts(
        observations: DataFrame, forecasts: DataFrame, skewed_keys: SkewedKeys
    ) -> DataFrame:
        observed = observations.filter(has_item_type(CURRENT)).select(
            "fetch_id", "item_id", "city", "temp_c"
        )
        bands = forecasts.filter(has_item_type(FORECAST)).select(
            "fetch_id",
            col("item_id").alias("forecast_item_id"),
            "min_temp_c",
            "max_temp_c",
        )
        is_in_band = in_band(col("temp_c"), col("min_temp_c"), col("max_temp_c"))
        return two_sided_skew_join(
            observed, bands, ["fetch_id"], skewed_keys
        ).withColumn("in_band", is_in_band)

    def append_pairs(batch_df: DataFrame, batch: Batch) -> None:
        new_items = first_seen(store, PAIRABLE_ITEMS, batch_df, "item_id")
        stored_items = store.read(PAIRABLE_ITEMS).filter(
            near_ids(new_items, "fetch_id")
        )
        all_items = new_items.unionByName(stored_items)
        skewed_keys = detect_skewed_keys(all_items, ["fetch_id"])
        pairs = join_forecasts(new_items, all_items, skewed_keys).unionByName(
            join_forecasts(stored_items, new_items, skewed_keys)
        )
        store.append({OBSERVED_VS_FORECAST: pairs, PAIRABLE_ITEMS: new_items}, batch)

    pairable_items = items.filter(
        is_valid_observation() | (has_item_type(FORECAST) & (col("day_idx") == 0))
    )
    return idempotent_batch_writer(
        replace_nan_with_null(pairable_items.select(PAIRABLE_ITEMS.columns)),
        store,
        append_pairs,
    )


def stream_record_alerts(
    items: DataFrame, store: Store, current: DataFrame | None = None
) -> DataStreamWriter:
    """Append an alert for each valid observation that breaks its city's record high or low in ``current``.

    ``current`` defaults to the store's observation history. Record temperatures are computed once,
    when the stream is set up, and are not updated by streamed readings.
    """
    history = scan_current(store) if current is None else current
    temp = col("temp_c")
    city_extremes = materialize_table(
        history.groupBy("city").agg(F.min(temp).alias("low"), F.max(temp).alias("high"))
    )
    alert_kind = when(temp > col("high"), "high").when(temp < col("low"), "low")
    record_temp = when(temp > col("high"), col("high")).otherwise(col("low"))

    def append_alerts(observations: DataFrame, batch: Batch) -> None:
        out_of_range_df = salted_join(observations, city_extremes, ["city"]).filter(
            alert_kind.isNotNull()
        )
        alerts = deduplicate_items(
            out_of_range_df.withColumns({"kind": alert_kind, "record_c": record_temp})
        )
        store.append(
            filter_new_rows(store, {RECORD_ALERTS: alerts}, observations, "item_id"),
            batch,
        )

    return idempotent_batch_writer(
        valid_observations(items).select("item_id", "city", "fetched_at", temp),
        store,
        append_alerts,
    )
