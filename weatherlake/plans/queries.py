"""Named queries that run a write job on a directory of tables and return its output.

Each job writes to a new subdirectory of the shared work directory, so the input tables are never modified.
"""

from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weatherlake.plans import (
    accounting,
    archive,
    documents,
    histories,
    maintenance,
    reporting,
)
from weatherlake.plans.incremental import split_into_batches
from weatherlake.plans.maintenance import LATEST_FORECAST, SNAPSHOT
from weatherlake.reports.queries import GENERATED_AT
from weatherlake.schemas import (
    CRAWL_RUNS,
    FEED_ITEMS,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
    Table,
)
from weatherlake.session import new_work_dir
from weatherlake.sources.landing import read_landed, write_landed
from weatherlake.sources.store import Store
from weatherlake.sources.tables import repartition_if_small, read_payloads, read_table

NUM_BATCHES = 3

ARCHIVE_CUTOFF = datetime(2024, 6, 12, tzinfo=timezone.utc)


def ingest_and_report(
    spark: SparkSession, tables_dir: str, generated_at: datetime = GENERATED_AT
) -> DataFrame:
    """Load the payloads into both history tables, publish all reports, and return the trend report."""
    store = _create_seeded_histories(spark, tables_dir)
    output_dir = new_work_dir(spark, "reports")
    reports = reporting.ingest_and_report(
        spark, read_payloads(spark, tables_dir), store.root, output_dir, generated_at
    )
    return reports.read(reporting.HOT_TREND)


def build_all_reports(
    spark: SparkSession, tables_dir: str, generated_at: datetime = GENERATED_AT
) -> DataFrame:
    """Publish all reports from the history tables and return each chart's control totals."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    return reporting.report_totals(
        reporting.build_reports(
            current, forecast, new_work_dir(spark, "reports"), generated_at
        )
    )


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payloads to a landing directory as JSON Lines, load them, and reconcile payload counts per run."""
    landing_dir = new_work_dir(spark, "landing")
    write_landed(read_payloads(spark, tables_dir), landing_dir)
    store = _create_empty_histories(spark)
    histories.load_payloads(store, read_landed(spark, landing_dir, PAYLOADS))
    return accounting.run_accounts(store)


def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payloads and return the observation history."""
    store = _create_empty_histories(spark)
    histories.load_payloads(store, read_payloads(spark, tables_dir))
    return histories.scan_current(store)


def ingest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payloads and return the forecast history."""
    store = _create_empty_histories(spark)
    histories.load_payloads(store, read_payloads(spark, tables_dir))
    return histories.scan_forecast(store)


def publish_closed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payloads, excluding unfinished runs, and count the rows visible to readers for each run."""
    runs = read_table(spark, tables_dir, CRAWL_RUNS)
    store = _create_empty_histories(spark)
    histories.load_closed_runs(store, read_payloads(spark, tables_dir), runs)
    return accounting.run_visibility(
        Store(spark, store.root), read_table(spark, tables_dir, PAYLOADS), runs
    )


def resume_stopped_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a backfill between two table writes, resume it, and count rows per city."""
    batches = [
        repartition_if_small(batch)
        for batch in split_into_batches(
            read_table(spark, tables_dir, PAYLOADS), "fetch_id", NUM_BATCHES
        )
    ]
    root = _create_empty_histories(spark).root
    with suppress(InterruptedError):
        histories.backfill(_FaultInjectingStore(spark, root), "backfill", batches)
    histories.backfill(histories.open_histories(spark, root), "backfill", batches)
    return accounting.city_holdings(Store(spark, root))


def store_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the feed items to the history or quarantine tables and return each item's destination."""
    store = _create_empty_histories(spark)
    histories.load_items(store, read_table(spark, tables_dir, FEED_ITEMS))
    return accounting.item_destinations(store)


def append_to_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed items into both history tables twice to exercise idempotency, and count rows added per city."""
    root = _create_seeded_histories(spark, tables_dir).root
    for _ in range(2):
        histories.load_items(
            histories.open_histories(spark, root),
            read_table(spark, tables_dir, FEED_ITEMS),
        )
    return accounting.item_contributions(Store(spark, root))


def upsert_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialise the snapshot table, upsert the feed items in batches, and return its rows with change types."""
    store = Store(spark, new_work_dir(spark, "snapshot"))
    maintenance.init_snapshot(store, read_table(spark, tables_dir, WEATHER_CURRENT))
    before = store.read(SNAPSHOT)
    for items in split_into_batches(
        read_table(spark, tables_dir, FEED_ITEMS), "item_id", NUM_BATCHES
    ):
        maintenance.merge_snapshot(store, items)
    return maintenance.with_change_type(SNAPSHOT, before, store.read(SNAPSHOT)).drop(
        "item_id"
    )


def upsert_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialise the latest forecast table, upsert the feed items in batches, and return its rows with change types."""
    store = Store(spark, new_work_dir(spark, "latest-forecast"))
    maintenance.init_latest_forecast(
        store, read_table(spark, tables_dir, WEATHER_FORECAST)
    )
    before = store.read(LATEST_FORECAST)
    for items in split_into_batches(
        read_table(spark, tables_dir, FEED_ITEMS), "item_id", NUM_BATCHES
    ):
        maintenance.merge_latest_forecast(store, items)
    return maintenance.with_change_type(
        LATEST_FORECAST, before, store.read(LATEST_FORECAST)
    ).drop("day_idx", "item_id")


def refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialise the daily summary per city, merge the feed items into the affected days, and return the table."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    store = Store(spark, new_work_dir(spark, "daily-summary"))
    maintenance.init_daily_summary(store, current)
    maintenance.refresh_daily_summary(
        store, read_table(spark, tables_dir, FEED_ITEMS), current
    )
    return maintenance.daily_summary(store)


def compact_observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the observations by city and run, write them partitioned by date, and return daily totals."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    store = Store(spark, new_work_dir(spark, "compacted"))
    maintenance.compact_observations(store, current)
    return maintenance.compaction_totals(store, current)


def archive_old_history(
    spark: SparkSession, tables_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old rows that no report needs and return daily counts of retained and archived rows."""
    store = _create_seeded_histories(spark, tables_dir)
    archive.archive_histories(store, cutoff)
    return archive.archive_totals(Store(spark, store.root))


def export_city_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a JSON document per city with its conditions and forecast series, then read back the data points."""
    current = read_table(spark, tables_dir, WEATHER_CURRENT)
    forecast = read_table(spark, tables_dir, WEATHER_FORECAST)
    output_dir = new_work_dir(spark, "documents")
    documents.export_documents(documents.city_documents(current, forecast), output_dir)
    return documents.explode_document_points(
        documents.read_documents(spark, output_dir)
    )


class _FaultInjectingStore(Store):
    """Store that fails forecast writes after the first load, while observation writes still succeed."""

    def write_load(self, table: Table, rows: DataFrame) -> list[str]:
        if table == histories.FORECAST_HISTORY and self.loads(table):
            raise InterruptedError(f"stopped before writing {table.name}")
        return super().write_load(table, rows)


def _create_empty_histories(spark: SparkSession) -> Store:
    return histories.open_histories(spark, new_work_dir(spark, "histories"))


def _create_seeded_histories(spark: SparkSession, tables_dir: str) -> Store:
    store = _create_empty_histories(spark)
    histories.bootstrap_histories(store, tables_dir)
    return store
