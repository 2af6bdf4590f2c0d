"""Retry failed requests a limited number of times and link each attempt to its original request.

Loads deduplicate payloads by ``fetch_id``, so every attempt gets a unique id.
The ids are persisted in the store, which makes issuing retries idempotent.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from weatherlake.functions.coercion import or_default
from weatherlake.ingest.manifests import first_retry_id, is_retryable
from weatherlake.ingest.payloads import deduplicate_fetches
from weatherlake.operators.ranking import global_rank, last_per_key
from weatherlake.plans.accounting import fetch_outcomes
from weatherlake.plans.histories import load_payloads
from weatherlake.plans.incremental import near_ids
from weatherlake.schemas import PAYLOADS, Table
from weatherlake.session import materialize_table
from weatherlake.sources.landing import read_landed, write_landed
from weatherlake.sources.store import Store

REQUEST_COLUMNS = ("fetch_id", "city", "url", "fetched_at")

# One row per attempt. ``request_id`` is the original request's fetch id; ``retry`` is the 1-based retry number.
RETRIES = Table("retries", PAYLOADS.types_of(*REQUEST_COLUMNS)).with_columns(
    request_id="bigint", retry="int"
)

GAVE_UP, PENDING = "gave_up", "pending"


def issue_retries(
    store: Store, payloads: DataFrame, max_retries: int = 3, max_id: int | None = None
) -> DataFrame:
    """Record a retry for each request whose last attempt had a transient error, and return the pending retries.

    ``payloads`` holds all landed payloads, including earlier attempts. A recorded retry is pending until
    it appears there. Each retry keeps the original request's city, URL and ``fetched_at``.

    If ``payloads`` is already filtered to failures and retry attempts and materialised, pass the maximum
    ``fetch_id`` before filtering as ``max_id``. New ids will also be greater than this value.
    """
    if max_id is None:
        payloads, max_id = _scan_failures_and_attempts(store, payloads)
    issued = store.read(RETRIES)
    failed = deduplicate_fetches(payloads.filter(is_retryable(col("error"))))
    metrics = Observation()
    to_retry = materialize_table(
        failed.join(
            issued.select("fetch_id", "request_id", "retry"), "fetch_id", "left"
        )
        .withColumns(
            {
                "request_id": coalesce("request_id", "fetch_id"),
                "retry": or_default(col("retry"), 0) + 1,
            }
        )
        .filter(col("retry") <= max_retries)
        .join(issued, ["request_id", "retry"], "anti")
        .observe(metrics, count("*").alias("attempts"))
    )
    if num_attempts := metrics.get["attempts"]:
        used_ids = payloads.select("fetch_id").union(issued.select("fetch_id"))
        (max_id,) = used_ids.agg(greatest(F.max("fetch_id"), lit(max_id))).first()
        new_id = col("rank") + (first_retry_id(max_id, num_attempts) - 1)
        store.append(
            {
                RETRIES: global_rank(
                    to_retry, ["request_id", "retry"], "rank"
                ).withColumn("fetch_id", new_id)
            }
        )
    return store.read(RETRIES).join(payloads, "fetch_id", "anti")


def _scan_failures_and_attempts(
    store: Store, payloads: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return retryable failures and possible retry attempts (without bodies) and the overall max id, in one scan."""
    metrics = Observation()
    rows = payloads.select(*REQUEST_COLUMNS, "error").observe(
        metrics, F.max("fetch_id").alias("highest_id")
    )
    filtered = materialize_table(
        rows.filter(
            is_retryable(col("error")) | near_ids(store.read(RETRIES), "fetch_id")
        )
    )
    return filtered, metrics.get["highest_id"]


def ingest_with_retries(
    store: Store,
    landing_dir: str,
    requests_dir: str,
    fetch: Callable[[DataFrame], DataFrame],
    max_retries: int = 3,
) -> DataFrame:
    """Load the JSON Lines files in ``landing_dir``, retry until nothing is pending, and return ``retry_outcomes``.

    Use this when the fetcher can be called directly: ``fetch`` adds ``body`` and ``error`` to a request manifest.
    Each manifest is saved under ``requests_dir``, and its responses are written under ``landing_dir``.
    """
    load_payloads(store, read_landed(store.spark, landing_dir, PAYLOADS))
    landed, max_id = _scan_failures_and_attempts(
        store, read_landed(store.spark, landing_dir, PAYLOADS)
    )
    while not (
        manifest := materialize_table(issue_retries(store, landed, max_retries, max_id))
    ).isEmpty():
        batch_name = f"retries-{uuid.uuid4().hex}"
        responses = fetch(write_landed(manifest, f"{requests_dir}/{batch_name}"))
        attempts = write_landed(
            responses.select(PAYLOADS.columns), f"{landing_dir}/{batch_name}"
        )
        if attempts.isEmpty():
            raise RuntimeError(
                f"the fetcher returned nothing for {requests_dir}/{batch_name}"
            )
        load_payloads(store, attempts)
        landed = landed.unionByName(materialize_table(attempts.drop("body")))
    return retry_outcomes(store, landed)


def retry_outcomes(store: Store, payloads: DataFrame) -> DataFrame:
    """Return the outcome of the latest attempt for each retried request.

    The ``outcome`` is ``pending`` until that attempt is loaded, and ``gave_up`` if it also had a transient error.
    """
    latest_attempts = materialize_table(
        last_per_key(store.read(RETRIES), ["request_id"], ["retry"])
    )
    id_filter = near_ids(latest_attempts, "fetch_id")
    errors = deduplicate_fetches(payloads.filter(id_filter).select("fetch_id", "error"))
    loaded = fetch_outcomes(store).filter(id_filter).drop("city")
    outcome = when(col("outcome").isNull(), PENDING).when(
        is_retryable(col("error")), GAVE_UP
    )
    return (
        latest_attempts.join(errors, "fetch_id", "left")
        .join(loaded, "fetch_id", "left")
        .select(
            col("request_id").alias("fetch_id"),
            "city",
            "fetched_at",
            col("retry").alias("retries"),
            outcome.otherwise(col("outcome")).alias("outcome"),
            "temp_c",
            or_default(col("forecasts"), 0).alias("forecasts"),
        )
    )
