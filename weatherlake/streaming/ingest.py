"""Streaming jobs over raw response payloads in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from weatherlake.functions.times import HOUR, period_start
from weatherlake.ingest.payloads import BAD_JSON, REQUEST_FAILED, parse_payloads
from weatherlake.plans.histories import HISTORY_TABLES, load_payloads
from weatherlake.plans.incremental import first_seen, merge_partial_aggregates
from weatherlake.schemas import Table
from weatherlake.sources.store import Batch, Store
from weatherlake.streaming.sink import idempotent_batch_writer

COUNT_COLUMNS = ("payloads", REQUEST_FAILED, BAD_JSON)

HOURLY_HEALTH = Table(
    "hourly_health",
    {"window_start": "timestamp", **dict.fromkeys(COUNT_COLUMNS, "bigint")},
    key=("window_start",),
)
COUNTED_FETCHES = Table("counted_fetches", {"fetch_id": "bigint"})


def stream_ingest(payloads: DataFrame, store: Store) -> DataStreamWriter:
    """Load new payloads into both history tables using the same logic as the batch load."""
    store.ensure_tables(*HISTORY_TABLES)
    return idempotent_batch_writer(
        payloads, store, lambda df, batch: load_payloads(store, df, batch)
    )


def stream_feed_health(payloads: DataFrame, store: Store) -> DataStreamWriter:
    """Count distinct payloads and their failures by fetch hour."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *[F.sum(column).alias(column) for column in COUNT_COLUMNS]
        )

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        outcomes = parse_payloads(batch_df, leaves=[]).select(
            "fetch_id", "fetched_at", "failure"
        )
        new_fetches = first_seen(store, COUNTED_FETCHES, outcomes, "fetch_id", batch_df)
        counts = new_fetches.select(
            period_start("fetched_at", HOUR).alias("window_start"),
            lit(1).alias("payloads"),
            *[
                col("failure").eqNullSafe(kind).cast("int").alias(kind)
                for kind in (REQUEST_FAILED, BAD_JSON)
            ],
        )
        store.append(
            {
                HOURLY_HEALTH: merge_partial_aggregates(
                    store, HOURLY_HEALTH, counts, sum_counts
                ),
                COUNTED_FETCHES: new_fetches,
            },
            batch,
        )

    return idempotent_batch_writer(
        payloads.select("fetch_id", "fetched_at", "body", "error"), store, update_counts
    )


def feed_health(store: Store) -> DataFrame:
    """Return the stored hourly counts with their ``failure_rate``."""
    failures = col(REQUEST_FAILED) + col(BAD_JSON)
    return store.read(HOURLY_HEALTH).withColumn(
        "failure_rate", failures / col("payloads")
    )
