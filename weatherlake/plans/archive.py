"""Keep the live history tables small by moving old rows to archive tables in the same store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from weatherlake.functions.readings import FORECAST_ORDER
from weatherlake.functions.times import as_utc, utc_date
from weatherlake.plans.histories import CURRENT_HISTORY, FORECAST_HISTORY
from weatherlake.plans.incremental import get_archive_table
from weatherlake.reports.forecasts import dedup_forecast
from weatherlake.reports.snapshot import latest_per_city
from weatherlake.session import materialize_table
from weatherlake.sources.store import Store


def archive_histories(store: Store, cutoff: datetime) -> None:
    """Archive rows fetched before ``cutoff``, except those still needed by reports.

    The latest observation per city and the first forecast per city and date are retained. All four
    tables are updated atomically, and later loads still deduplicate against archived fetches.
    """
    is_old = col("fetched_at") < as_utc(cutoff)
    old_forecasts = (
        store.read(FORECAST_HISTORY)
        .filter(is_old)
        .select("city", "forecast_date", *FORECAST_ORDER)
    )
    report_keys_by_table = {
        CURRENT_HISTORY: latest_per_city(store.read(CURRENT_HISTORY), [])
        .filter(is_old)
        .select("fetch_id"),
        FORECAST_HISTORY: dedup_forecast(old_forecasts).select("fetch_id", "day_idx"),
    }
    to_archive, to_retain = {}, {}
    for table, report_keys in report_keys_by_table.items():
        df = store.read(table)
        row_key = struct(*report_keys.columns).alias("identity")
        retained_keys = report_keys.select(
            row_key, lit(True).alias("needed")
        ).distinct()
        old_rows = materialize_table(
            df.filter(is_old)
            .select("*", row_key)
            .join(retained_keys, "identity", "left")
        )
        archivable = old_rows.filter(col("needed").isNull())
        if not archivable.isEmpty():
            to_archive[get_archive_table(table)] = archivable.sort(*table.sort_by)
            to_retain[table] = df.filter(~is_old).union(
                old_rows.filter("needed").select(df.columns)
            )
    if to_archive:
        store.append(to_archive, replacing=to_retain)


def archive_totals(store: Store) -> DataFrame:
    """Count live and archived rows per history table and UTC fetch date, with control totals for the live rows."""
    dfs = [
        store.read(table if is_live else get_archive_table(table)).select(
            lit(table.name).alias("history"),
            utc_date("fetched_at").alias("fetch_date"),
            lit(is_live).alias("live"),
            when(lit(is_live), col("city")).alias("city"),
            when(lit(is_live), col(temperature_col)).alias("temperature"),
        )
        for table, temperature_col in {
            CURRENT_HISTORY: "temp_c",
            FORECAST_HISTORY: "avg_temp_c",
        }.items()
        for is_live in (True, False)
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("history", "fetch_date")
        .agg(
            count_if("live").alias("live_rows"),
            count_if(~col("live")).alias("archived_rows"),
            count_distinct("city").alias("live_cities"),
            F.sum("temperature").alias("live_temp_sum"),
        )
    )
