"""Load the two append-only history tables.

Every load is idempotent, deduplicates fetches, writes rejected records to a quarantine
table, and commits atomically across all of its tables.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, to_json, when

from weatherlake.ingest.items import RoutedItems, deduplicate_items, route_items
from weatherlake.ingest.payloads import (
    extract_current,
    extract_forecast,
    fetch_failures,
    flatten_payloads,
    deduplicate_fetches,
)
from weatherlake.ingest.validation import (
    PLAUSIBLE_LIMITS,
    Limits,
    validate_forecast_dates,
    validate_observations,
)
from weatherlake.operators.skew import detect_skewed_keys, salted_join
from weatherlake.plans.incremental import near_ids, filter_new_rows, read_with_archive
from weatherlake.schemas import (
    FEED_ITEMS,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
    Table,
)
from weatherlake.session import materialize
from weatherlake.sources.store import Batch, Store
from weatherlake.sources.tables import table_path

# item_id tracks lineage to the source feed item. It is null for rows loaded from payloads.
CURRENT_HISTORY = WEATHER_CURRENT.with_columns(item_id="bigint")
FORECAST_HISTORY = WEATHER_FORECAST.with_columns(item_id="bigint")

# The payload part that was rejected: the whole fetch, its observation or a single forecast day.
FETCH = "fetch"
OBSERVATION = "observation"
FORECAST_DAY = "forecast_day"

PAYLOAD_QUARANTINE = Table(
    "payload_quarantine",
    {
        "fetch_id": "bigint",
        "city": "string",
        "fetched_at": "timestamp",
        "reason": "string",
        "part": "string",
        "content_json": "string",
    },
    sort_by=("fetch_id",),
)

ITEM_QUARANTINE = replace(
    FEED_ITEMS.with_columns(reason="string"), name="item_quarantine"
)

HISTORY_TABLES = (
    CURRENT_HISTORY,
    FORECAST_HISTORY,
    PAYLOAD_QUARANTINE,
    ITEM_QUARANTINE,
)

# Staging table for payloads from open runs, needed because a stream reads each file only once.
STAGED_PAYLOADS = replace(PAYLOADS, name="held_payloads")


def open_histories(spark: SparkSession, root: str) -> Store:
    """Open the store at ``root``, creating any missing history and quarantine tables."""
    store = Store(spark, root)
    store.ensure_tables(*HISTORY_TABLES)
    return store


def scan_current(store: Store) -> DataFrame:
    """Read the published observations from all runs."""
    return store.read(CURRENT_HISTORY).select(WEATHER_CURRENT.columns)


def scan_forecast(store: Store) -> DataFrame:
    """Read the published forecasts from all runs."""
    return store.read(FORECAST_HISTORY).select(WEATHER_FORECAST.columns)


def bootstrap_histories(store: Store, source_dir: str) -> None:
    """Bootstrap both history tables from the validated tables in ``source_dir``, leaving the source unchanged."""
    store.adopt(
        {
            history: table_path(source_dir, history)
            for history in (CURRENT_HISTORY, FORECAST_HISTORY)
        }
    )


def load_payloads(
    store: Store,
    payloads: DataFrame,
    batch: Batch | None = None,
    limits: Limits = PLAUSIBLE_LIMITS,
) -> None:
    """Parse a batch of responses once and append its observations and forecasts.

    A response's forecasts are still loaded if its observation is rejected.
    """
    store.append(_get_new_rows(store, payloads, limits), batch)


def _get_new_rows(
    store: Store, payloads: DataFrame, limits: Limits = PLAUSIBLE_LIMITS
) -> dict[Table, DataFrame]:
    fetches = materialize(deduplicate_fetches(flatten_payloads(payloads)))
    observations = validate_observations(extract_current(fetches), limits)
    forecasts = validate_forecast_dates(extract_forecast(fetches))
    rejected = (
        _to_quarantine_rows(fetch_failures(fetches), FETCH)
        .union(_to_quarantine_rows(observations.refused, OBSERVATION))
        .union(_to_quarantine_rows(forecasts.refused, FORECAST_DAY))
    )
    rows_by_table = {
        CURRENT_HISTORY: observations.accepted.withColumn("item_id", lit(None)),
        FORECAST_HISTORY: forecasts.accepted.withColumn("item_id", lit(None)),
        PAYLOAD_QUARANTINE: rejected.hint("rebalance"),
    }
    return filter_new_rows(store, rows_by_table, fetches, "fetch_id", ids_first=True)


def load_items(
    store: Store,
    items: DataFrame,
    batch: Batch | None = None,
    limits: Limits = PLAUSIBLE_LIMITS,
) -> None:
    """Route a batch of tagged feed items to the history tables.

    Observations are deduplicated against stored rows by fetch, and forecasts by fetch and day, so
    the forecast days of one fetch may arrive in different batches.
    """
    routed = route_items(items, limits)
    new_items = _get_new_items(store, routed, items)
    rejected = filter_new_rows(
        store, {ITEM_QUARANTINE: deduplicate_items(routed.refused)}, items, "item_id"
    )
    store.append(
        {table: deduplicate_items(df) for table, df in new_items.items()} | rejected,
        batch,
    )


def _get_new_items(
    store: Store, routed: RoutedItems, items: DataFrame
) -> dict[Table, DataFrame]:
    """Return accepted items not yet stored. Forecasts match on fetch and day index, or on fetch and date if the index is null."""
    if not (store.loads(CURRENT_HISTORY) or store.loads(FORECAST_HISTORY)):
        return {
            CURRENT_HISTORY: routed.observations,
            FORECAST_HISTORY: routed.forecasts,
        }
    index_key = struct(
        "fetch_id", "day_idx", lit(None).cast("date").alias("forecast_date")
    )
    date_key = struct(
        "fetch_id", lit(None).cast("int").alias("day_idx"), "forecast_date"
    )
    keyed_forecasts = routed.forecasts.withColumn(
        "day", when(col("day_idx").isNull(), date_key).otherwise(index_key)
    )

    in_range = near_ids(items, "fetch_id")
    current, forecast = (
        read_with_archive(store, table).filter(in_range)
        for table in (CURRENT_HISTORY, FORECAST_HISTORY)
    )
    existing_day_keys = forecast.select(
        explode(array(index_key, date_key)).alias("day")
    )
    join_fn = salted_join if detect_skewed_keys(items, ["fetch_id"]) else DataFrame.join
    return {
        CURRENT_HISTORY: join_fn(
            routed.observations,
            current.select("fetch_id").distinct(),
            ["fetch_id"],
            "left_anti",
        ),
        FORECAST_HISTORY: join_fn(
            keyed_forecasts, existing_day_keys.distinct(), ["day"], "left_anti"
        ).drop("day"),
    }


def load_closed_runs(store: Store, payloads: DataFrame, crawl_runs: DataFrame) -> None:
    """Load all payloads except those from unfinished runs. Once a run closes, the next call loads it in full."""
    load_payloads(store, exclude_open_runs(payloads, crawl_runs))


def exclude_open_runs(payloads: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    return payloads.join(get_unfinished_runs(crawl_runs), "fetched_at", "left_anti")


def load_or_stage_payloads(
    store: Store,
    payloads: DataFrame,
    runs_to_stage: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Stage payloads from ``runs_to_stage`` and load the rest, for a batch that will not be redelivered."""
    rows_by_table = _get_new_rows(
        store, payloads.join(runs_to_stage, "fetched_at", "left_anti")
    )
    store.append(
        rows_by_table
        | {STAGED_PAYLOADS: payloads.join(runs_to_stage, "fetched_at", "left_semi")},
        batch,
    )


def publish_staged_payloads(store: Store, open_runs: DataFrame) -> None:
    """Atomically move staged payloads to the history tables, except those from ``open_runs``."""
    staged = store.read(STAGED_PAYLOADS)
    to_publish = staged.join(open_runs, "fetched_at", "left_anti")
    if not to_publish.isEmpty():
        still_staged = staged.join(open_runs, "fetched_at", "left_semi")
        store.append(
            _get_new_rows(store, to_publish), replacing={STAGED_PAYLOADS: still_staged}
        )


def get_unfinished_runs(crawl_runs: DataFrame) -> DataFrame:
    """Return the ``fetched_at`` of scheduled runs that were interrupted or are still in progress."""
    return crawl_runs.filter(col("closed_at").isNull()).select("fetched_at").distinct()


def backfill(store: Store, job: str, payload_batches: Sequence[DataFrame]) -> None:
    """Load payload batches sequentially. Rerunning with the same list skips completed batches."""
    for batch_id, payloads in enumerate(payload_batches):
        batch = Batch(job, batch_id)
        if not store.has_finished(batch):
            load_payloads(store, payloads, batch)


def _to_quarantine_rows(rejected: DataFrame, part: str) -> DataFrame:
    metadata_cols = ["fetch_id", "city", "fetched_at", "reason"]
    content = to_json(
        struct(*[column for column in rejected.columns if column not in metadata_cols])
    )
    return rejected.select(
        *metadata_cols, lit(part).alias("part"), content.alias("content_json")
    )
