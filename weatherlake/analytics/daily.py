"""Daily temperature series per city.

Readings are first aggregated to one row per city and UTC date. This bounds each city's row count by
the number of days, regardless of polling frequency, so windows partitioned by city need no skew handling.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from weatherlake.functions.coercion import or_default
from weatherlake.functions.readings import obs_date


def daily_means(current: DataFrame) -> DataFrame:
    """Return the ``readings`` count and ``mean_temp_c`` for each city and date with observations."""
    return current.groupBy("city", obs_date()).agg(
        count("*").alias("readings"), avg("temp_c").alias("mean_temp_c")
    )


def city_date_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy("obs_date")


def heat_waves(current: DataFrame, hot_c: float = 32.0, min_days: int = 3) -> DataFrame:
    """Find each city's streaks of at least ``min_days`` days reaching ``hot_c``. A missing date ends a streak."""
    hot_days = (
        current.filter(col("temp_c") >= hot_c)
        .groupBy("city", obs_date())
        .agg(F.max("temp_c").alias("high"))
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("obs_date") - row_number().over(city_date_window())
    return (
        hot_days.withColumn("spell", streak_id)
        .groupBy("city", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("hot_days"),
            F.max("high").alias("peak_temp_c"),
            min_by("obs_date", struct(-col("high"), "obs_date")).alias("peak_date"),
        )
        .filter(col("hot_days") >= min_days)
        .drop("spell")
    )


def daily_gap_fill(current: DataFrame) -> DataFrame:
    """Return daily mean temperatures per city, filling missing dates by linear interpolation."""
    mean = col("mean_temp_c")
    day_offset = col("step")
    days_to_next = col("days_to_next")
    intervals = daily_means(current).withColumns(
        {
            "days_to_next": or_default(
                datediff(lead("obs_date").over(city_date_window()), "obs_date"), 1
            ),
            "rise": or_default(lead(mean).over(city_date_window()) - mean, 0.0),
        }
    )
    return intervals.withColumn(
        "step", explode(sequence(lit(0), days_to_next - 1))
    ).select(
        "city",
        date_add("obs_date", day_offset).alias("obs_date"),
        when(day_offset == 0, col("readings")).otherwise(0).alias("readings"),
        (mean + col("rise") * day_offset / days_to_next).alias("mean_temp_c"),
        (day_offset > 0).alias("filled"),
    )


def smoothed_temperature(current: DataFrame, weight: float = 0.3) -> DataFrame:
    """Exponentially smooth each city's daily means. Each smoothed value is also the one-step-ahead forecast.

    Uses recursive doubling: once each row holds the weighted sum of the last ``n`` means, adding the
    decayed value at lag ``n`` extends it to ``2n``. The loop stops when the decay underflows to zero or
    ``n`` exceeds the number of possible dates, so no history is truncated. All iterations share one sort.
    """
    if not 0 < weight <= 1:
        raise ValueError("the weight must lie above 0 and at most at 1")
    mean = col("mean_temp_c")
    smoothed = col("smoothed_c")
    window = city_date_window()
    initial_term = when(row_number().over(window) == 1, mean).otherwise(weight * mean)
    daily = daily_means(current).withColumn("smoothed_c", initial_term)
    lag_offset, decay = 1, 1 - weight
    while decay > 0 and lag_offset < date.max.toordinal():
        daily = daily.withColumn(
            "smoothed_c", smoothed + decay * lag(smoothed, lag_offset, 0.0).over(window)
        )
        lag_offset, decay = 2 * lag_offset, decay * decay
    return daily.select(
        "city",
        "obs_date",
        mean,
        lag(smoothed).over(window).alias("expected_c"),
        smoothed,
    )


def degree_days(current: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per city and month, relative to ``base_c``.

    These are standard measures of heating and cooling demand. Only days with readings are included.
    """
    deviation = col("mean_temp_c") - base_c
    return (
        daily_means(current)
        .groupBy("city", trunc("obs_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days"),
            F.sum(greatest(-deviation, lit(0.0))).alias("heating_degree_days"),
            F.sum(greatest(deviation, lit(0.0))).alias("cooling_degree_days"),
        )
    )
