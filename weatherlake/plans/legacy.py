"""Import a CSV dump from a single-node weather database with auto-increment IDs and string timestamps.

A dump is a directory containing ``weather_current`` and ``weather_forecast``, each a file or a directory of
files with headers. Fields may be quoted, with quotes escaped by doubling. Empty fields are null unless quoted.
Files in a directory may be gzipped. Multiline fields make each file unsplittable regardless of compression.
"""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from weatherlake.functions.coercion import real_date
from weatherlake.ingest.validation import has_required
from weatherlake.operators.series import Series, max_of
from weatherlake.plans.histories import (
    CURRENT_HISTORY,
    FORECAST_HISTORY,
    open_histories,
)
from weatherlake.plans.incremental import IdRange, filter_new_rows
from weatherlake.schemas import FORECAST_FIELDS, OBSERVATION_FIELDS, Table
from weatherlake.session import materialize_table
from weatherlake.sources.store import Store

DUMPED_CURRENT = Table(
    CURRENT_HISTORY.name,
    {"id": "bigint", "city": "string", **OBSERVATION_FIELDS, "fetched_at": "string"},
)
DUMPED_FORECAST = Table(
    FORECAST_HISTORY.name,
    {
        "id": "bigint",
        "city": "string",
        "forecast_date": "string",
        **FORECAST_FIELDS,
        "fetched_at": "string",
    },
)
DUMP_QUARANTINE = Table(
    "dump_quarantine",
    {
        "fetch_id": "bigint",
        "history": "string",
        "id": "bigint",
        "reason": "string",
        "content_json": "string",
    },
    required=("id",),
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Set explicitly because auto-detection would alter line endings inside fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\s*\z"

# Imported IDs start here, far below those of any crawl run: even for observations, odd for forecasts.
FIRST_IMPORTED_ID = -(2**62)


def import_dump(spark: SparkSession, dump_dir: str, root: str) -> Store:
    """Atomically append the dump in ``dump_dir`` to the history tables at ``root`` and return the store.

    New IDs preserve the legacy ID order, so report results are unchanged. Rows with an unparseable timestamp
    or date, or a missing required value, are quarantined. Rows are identified by legacy ID, so imports
    are idempotent, but a store can only accept dumps from a single source database.
    """
    store = open_histories(spark, root)
    current, current_id_stats = _parse_dump_table(
        spark, dump_dir, DUMPED_CURRENT, CURRENT_HISTORY
    )
    forecast, forecast_id_stats = _parse_dump_table(
        spark, dump_dir, DUMPED_FORECAST, FORECAST_HISTORY
    )
    all_rows = current.unionByName(forecast, allowMissingColumns=True)
    is_valid = col("reason").isNull()
    rows_by_table = {
        CURRENT_HISTORY: current.filter(is_valid),
        FORECAST_HISTORY: _group_into_fetches(forecast.filter(is_valid)),
        DUMP_QUARANTINE: all_rows.filter(~is_valid),
    }
    id_ranges = _get_dense_id_ranges(current_id_stats, forecast_id_stats)
    store.append(
        filter_new_rows(
            store, rows_by_table, all_rows, "fetch_id", ids_first=True, spans=id_ranges
        )
    )
    return store


def _parse_dump_table(
    spark: SparkSession, dump_dir: str, dump_table: Table, history: Table
) -> tuple[DataFrame, dict[str, int]]:
    """Parse and materialize one dump table, adding the columns for its ``history`` table and the quarantine.

    Also return statistics on the new IDs (``count``, ``lowest`` and ``highest``), collected in the same pass.
    """
    # Use a random nullValue that matches no field; otherwise Spark also reads quoted empty strings as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    df = reader.schema(dump_table.ddl).csv(f"{dump_dir}/{dump_table.name}")
    typed_cols = {"fetched_at": _parse_timestamp(col("fetched_at"))}
    reason = when(typed_cols["fetched_at"].isNull(), "bad_time")
    if "forecast_date" in dump_table.types:
        typed_cols["forecast_date"] = real_date(col("forecast_date"))
        reason = reason.when(typed_cols["forecast_date"].isNull(), "bad_date")
    reason = reason.when(
        ~has_required(*[name for name in history.required if name in dump_table.types]),
        "missing_value",
    )
    quarantine_cols = {
        "reason": reason,
        "content_json": when(reason.isNotNull(), to_json(struct(*dump_table.columns))),
    }
    new_ids = _derive_new_ids(history, col("id"))
    id_stats = Observation()
    fetch_id = new_ids["fetch_id"]
    metrics = (
        count(fetch_id).alias("count"),
        F.min(fetch_id).alias("lowest"),
        F.max(fetch_id).alias("highest"),
    )
    parsed = materialize_table(
        df.withColumns(quarantine_cols)
        .withColumns(typed_cols)
        .observe(id_stats, *metrics),
        compression="zstd",
    )
    return parsed.withColumns(new_ids | {"history": lit(history.name)}), id_stats.get


def _get_dense_id_ranges(*id_stats: dict[str, int]) -> list[IdRange]:
    """Return each table's range of new IDs, or an empty list if any is sparse enough to justify a search for gaps.

    Each table uses every other ID, so a density of one ID in four means its range is half full.
    """
    non_empty_stats = [stats for stats in id_stats if stats["count"]]
    if any(
        stats["highest"] - stats["lowest"] > 4 * stats["count"]
        for stats in non_empty_stats
    ):
        return []
    return [(stats["lowest"], stats["highest"]) for stats in non_empty_stats]


def _derive_new_ids(history: Table, legacy_id: Column) -> dict[str, Column]:
    """Derive the new ID columns from ``legacy_id``. They are added last to avoid storing or shuffling redundant data."""
    parity = int(history == FORECAST_HISTORY)
    return {
        "fetch_id": FIRST_IMPORTED_ID + 2 * legacy_id + parity,
        "item_id": lit(None).cast("bigint"),
    }


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def _group_into_fetches(forecasts: DataFrame) -> DataFrame:
    """Group forecasts with the same city and run and consecutive IDs into a fetch, deriving ``fetch_id`` from the first ID."""
    is_fetch_start = ~col("previous.id").eqNullSafe(col("id") - 1)
    series = Series.of(forecasts, ["city", "fetched_at"], ["id"]).with_neighbours("id")
    with_first_id = series.with_running(
        first=max_of(when(is_fetch_start, col("id")))
    ).rows
    return with_first_id.withColumns(
        _derive_new_ids(FORECAST_HISTORY, col("first"))
        | {"day_idx": col("id") - col("first")}
    )
