"""Request manifests for the fetcher, which runs outside Spark within the feed's rate limit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, raise_error, replace, struct, when

from weatherlake.functions.readings import TIME_ORDER
from weatherlake.functions.times import as_utc
from weatherlake.operators.ranking import global_rank

CITY_PLACEHOLDER = "{city}"

# A run's fetch ids start at its epoch second times this value, so later runs get higher ids.
FETCH_IDS_PER_SECOND = 10**9

# Number of ids available to a run within its second. The rest are reserved for retries.
MAX_REQUESTS_PER_RUN = FETCH_IDS_PER_SECOND // 2

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


def with_run_timestamp(df: DataFrame, run_start: datetime) -> DataFrame:
    """Set ``fetched_at`` to ``run_start`` on every row. This timestamp identifies the run downstream."""
    return df.withColumn("fetched_at", lit(as_utc(run_start)))


def assign_to_run(
    requests: DataFrame, order_col: str, run_start: datetime
) -> DataFrame:
    """Add the run timestamp and a sequential ``fetch_id``, ordered by ``order_col``, to ``requests``.

    ``run_start`` must be a whole second. Two runs within the same second would share ids, and a load
    would treat the later run as a duplicate of the earlier one.
    """
    if as_utc(run_start).microsecond:
        raise ValueError("a run must start on a whole second")
    limit_error = raise_error(f"a run may have at most {MAX_REQUESTS_PER_RUN} requests")
    offset = when(col("_rank") <= MAX_REQUESTS_PER_RUN, col("_rank") - 1).otherwise(
        limit_error
    )
    fetch_id = offset + int(as_utc(run_start).timestamp()) * FETCH_IDS_PER_SECOND
    return (
        with_run_timestamp(global_rank(requests, [order_col], "_rank"), run_start)
        .withColumn("fetch_id", fetch_id)
        .drop("_rank")
    )


def first_retry_id(highest_id: int, attempts: int) -> int:
    """Return the first of ``attempts`` consecutive ids above ``highest_id`` in a range reserved for retries."""
    epoch_second, offset = divmod(highest_id + 1, FETCH_IDS_PER_SECOND)
    offset = max(offset, MAX_REQUESTS_PER_RUN)
    if offset + attempts > FETCH_IDS_PER_SECOND:
        epoch_second = epoch_second + 1
        offset = MAX_REQUESTS_PER_RUN
    first_id = epoch_second * FETCH_IDS_PER_SECOND + offset
    if offset + attempts > FETCH_IDS_PER_SECOND or first_id + attempts > 2**63:
        raise ValueError(f"there is no room for {attempts} more fetch ids")
    return first_id


def request_manifest(
    locations: DataFrame, template: str, run_start: datetime
) -> DataFrame:
    """Build one request per location for the run starting at ``run_start``. Fetch ids are deterministic.

    The city name is inserted into the URL verbatim; URL encoding is left to the HTTP client.
    """
    if CITY_PLACEHOLDER not in template:
        raise ValueError(f"the URL template must contain {CITY_PLACEHOLDER}")
    url = replace(lit(template), lit(CITY_PLACEHOLDER), col("city"))
    return assign_to_run(
        locations.select("city_ord", "city", url.alias("url")), "city_ord", run_start
    )


def is_retryable(error: Column) -> Column:
    """Return true for transient HTTP statuses and for any error that is not an HTTP status."""
    is_transient = error.isin([f"HTTP {status}" for status in RETRYABLE_STATUSES])
    return error.isNotNull() & (is_transient | ~error.rlike(r"^HTTP [0-9]{3}\z"))


def refetch_manifest(payloads: DataFrame) -> DataFrame:
    """Return each city's latest request if it failed with a retryable error. Bodies are not read.

    The rows keep their original fetch ids. Pass them through ``assign_to_run`` before fetching, or
    the new responses will land under the ids of the failed requests.
    """
    per_city = payloads.groupBy("city").agg(
        max_by(
            struct("fetch_id", "url", "fetched_at", "error"), struct(*TIME_ORDER)
        ).alias("newest"),
        F.max(when(col("error").isNull(), col("fetched_at"))).alias("last_answered_at"),
    )
    return per_city.select("city", "newest.*", "last_answered_at").filter(
        is_retryable(col("error"))
    )
