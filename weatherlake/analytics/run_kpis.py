"""Point-in-time dashboard KPIs for each scheduled run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from weatherlake.functions.coercion import or_default
from weatherlake.functions.readings import (
    TIME_ORDER,
    coolest_first,
    hottest_first,
    snapshot_order,
)
from weatherlake.functions.times import DAY, period_index
from weatherlake.operators.ranking import first_per_key, global_rank
from weatherlake.operators.scaling import global_aggregate
from weatherlake.operators.skew import broadcast_if_small


def kpis_after_each_run(crawl_runs: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the city count, mean temperature, and hottest and coolest cities as of each run.

    Avoids building a snapshot per run. Each reading is its city's latest for an interval of runs. Readings
    with the same interval are pre-aggregated, and only those aggregates are exploded to one row per run.
    """
    run_steps = global_rank(
        crawl_runs.select("fetched_at").distinct(), ["fetched_at"], "step"
    )
    readings = _with_first_run_step(
        current.select("city", *TIME_ORDER, "temp_c"), run_steps
    )
    # Deduplicating to at most one row per city and run keeps the window partitions by city small.
    latest_readings = first_per_key(readings, ["city", "step"], snapshot_order())
    next_step = lead("step").over(Window.partitionBy("city").orderBy("step"))

    def build_ranking_struct(order_cols: list[Column]) -> Column:
        return struct(struct(*order_cols).alias("order"), "city", "temp_c")

    intervals = latest_readings.select(
        col("step").alias("first_step"),
        (next_step - 1).alias("last_step"),
        lit(1).alias("cities"),
        col("temp_c").alias("temp_sum"),
        build_ranking_struct(hottest_first()).alias("hottest"),
        build_ranking_struct(coolest_first()).alias("coolest"),
    )
    exploded = (
        _aggregate_kpis(intervals, "first_step", "last_step")
        .withColumn(
            "last_step",
            coalesce("last_step", global_aggregate(run_steps, F.max("step"))),
        )
        .withColumn("step", explode(sequence("first_step", "last_step")))
    )
    runs = crawl_runs.join(run_steps, "fetched_at").join(
        _aggregate_kpis(exploded, "step"), "step", "left"
    )
    return runs.select(
        "run_seq",
        or_default(col("cities"), 0).alias("cities"),
        (col("temp_sum") / col("cities")).alias("mean_temp_c"),
        col("hottest.city").alias("hottest_city"),
        col("hottest.temp_c").alias("hottest_temp_c"),
        col("coolest.city").alias("coolest_city"),
        col("coolest.temp_c").alias("coolest_temp_c"),
    )


def _with_first_run_step(readings: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Add the ``step`` of the first run at or after each reading, dropping readings after the last run.

    The range join is binned by day, so a reading is only compared with the run intervals that overlap its day.
    """
    start = col("after")
    end = col("until")
    fetched_at = col("fetched_at")
    previous_runs = run_steps.select(
        (col("step") + 1).alias("step"), fetched_at.alias("after")
    )
    days = sequence(period_index(coalesce(start, end), DAY), period_index(end, DAY))
    run_intervals = (
        run_steps.select("step", fetched_at.alias("until"))
        .join(previous_runs, "step", "left")
        .withColumn("day", explode(days))
    )
    return (
        readings.withColumn(
            "day",
            period_index(
                greatest(fetched_at, global_aggregate(run_steps, F.min(fetched_at))),
                DAY,
            ),
        )
        .join(broadcast_if_small(run_intervals), "day")
        .filter((start.isNull() | (fetched_at > start)) & (fetched_at <= end))
        .select(*readings.columns, "step")
    )


def _aggregate_kpis(partial_kpis: DataFrame, *keys: str) -> DataFrame:
    return partial_kpis.groupBy(*keys).agg(
        F.sum("cities").alias("cities"),
        F.sum("temp_sum").alias("temp_sum"),
        F.min("hottest").alias("hottest"),
        F.min("coolest").alias("coolest"),
    )
