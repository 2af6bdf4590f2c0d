"""Keep history tables and reports up to date without exposing data from unfinished crawl runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from weatherlake.plans import histories
from weatherlake.plans.accounting import fetch_outcomes
from weatherlake.plans.reporting import TEMP_COMPARISON, build_reports
from weatherlake.schemas import CRAWL_RUNS, PAYLOADS
from weatherlake.session import materialize_table
from weatherlake.sources.landing import read_landed, stream_landed
from weatherlake.sources.store import Batch, Store
from weatherlake.streaming.replay import process_available
from weatherlake.streaming.sink import idempotent_batch_writer


def catch_up_closed_runs(
    payloads: DataFrame, crawl_runs: DataFrame, store: Store, checkpoint: str
) -> None:
    """Stream new payloads into the history tables, publishing each scheduled run atomically.

    A run's payloads may span several batches, so they are staged in the store until the stream has
    caught up. Runs that had closed before this call are then published, even if no new data has arrived.
    """
    store.ensure_tables(*histories.HISTORY_TABLES, histories.STAGED_PAYLOADS)
    # Snapshot the runs before listing files: the listing may miss the last files of a run that closes later.
    crawl_runs = materialize_table(crawl_runs)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        histories.load_or_stage_payloads(store, batch_df, crawl_runs, batch)

    process_available(idempotent_batch_writer(payloads, store, load_batch), checkpoint)
    histories.publish_staged_payloads(store, histories.get_unfinished_runs(crawl_runs))


def commit_and_report(
    spark: SparkSession,
    *,
    landing: str,
    runs: str,
    root: str,
    reports: str,
    checkpoint: str,
    at: datetime,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> None:
    """Run one iteration of the live job: ingest new payloads, publish closed runs and refresh the reports.

    Reports are rebuilt only if the store at ``root`` has changed since the last build and contains observations.
    """
    store = Store(spark, root)
    payloads = stream_landed(spark, landing, PAYLOADS, file_format, files_per_batch)
    catch_up_closed_runs(
        payloads, read_landed(spark, runs, CRAWL_RUNS, file_format), store, checkpoint
    )

    report_batch = Batch(store.root, store.version)
    current = histories.scan_current(store)
    if not Store(spark, reports).has_finished(report_batch) and not current.isEmpty():
        build_reports(
            current, histories.scan_forecast(store), reports, at, report_batch
        )


def city_visibility(store: Store, reports: Store) -> DataFrame:
    """Return each city's staged fetch count (``held``), visible row counts, and published rank and temperature."""
    staged = (
        store.read(histories.STAGED_PAYLOADS)
        .select("city", "fetch_id", lit(1).alias("held"))
        .distinct()
    )
    counts = [
        zeroifnull(F.sum(column)).alias(column)
        for column in ("held", "observations", "forecasts")
    ]
    city_counts = (
        fetch_outcomes(store)
        .unionByName(staged, allowMissingColumns=True)
        .groupBy("city")
        .agg(*counts)
    )
    return city_counts.join(
        reports.read(TEMP_COMPARISON).select("city", "city_rank", "temp_c"),
        "city",
        "left",
    )
