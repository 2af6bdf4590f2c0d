"""Data quality checks for stored values that pass range validation but are still wrong."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from weatherlake.functions.geo import (
    arc_to_chord_km,
    has_valid_position,
    to_cartesian_km,
)
from weatherlake.functions.readings import TIME_ORDER
from weatherlake.ingest.validation import PLAUSIBLE_LIMITS, Limits
from weatherlake.operators.proximity import SMALL_PROBE_COUNT, count_within_radius
from weatherlake.operators.quantiles import value_at, with_cumulative_counts
from weatherlake.operators.ranking import first_per_key
from weatherlake.operators.series import Series
from weatherlake.operators.skew import BROADCAST_ROWS, salted_join
from weatherlake.operators.stretches import find_consecutive_runs
from weatherlake.session import materialize, materialize_table

# A reading counts as a repeat when all of these columns match the previous reading.
STUCK_COLUMNS = ("temp_c", "humidity", "wind_speed_kmh", "pressure_mb")


def forecast_audit(forecast: DataFrame, limits: Limits = PLAUSIBLE_LIMITS) -> DataFrame:
    """Return one row per stored forecast and violated ``rule``. Null values are not violations."""
    min_temp = col("min_temp_c")
    avg_temp = col("avg_temp_c")
    max_temp = col("max_temp_c")
    rules = {
        "temp_range": reduce(
            or_,
            [~temp.between(*limits.temp_c) for temp in (min_temp, avg_temp, max_temp)],
        ),
        "humidity_range": ~col("avg_humidity").between(*limits.humidity),
        "min_above_max": min_temp > max_temp,
        "mean_outside": (avg_temp < min_temp) | (avg_temp > max_temp),
    }
    violations = array_compact(
        array(*[when(violated, rule) for rule, violated in rules.items()])
    ).alias("broken")
    candidates_df = _find_duplicate_date_candidates(forecast)
    if candidates_df.count() <= BROADCAST_ROWS:
        flagged_df = forecast.join(broadcast(candidates_df), "fetch_id", "left")
    else:
        flagged_df = salted_join(forecast, candidates_df, ["fetch_id"], "left")
    suspect_df = flagged_df.filter(reduce(or_, rules.values()) | col("may_repeat"))
    suspect_df = materialize(
        suspect_df.select(
            "fetch_id", "day_idx", "city", "forecast_date", "may_repeat", violations
        )
    )

    invalid_df = suspect_df.withColumn("rule", explode("broken"))
    date_series = Series.of(
        suspect_df.filter("may_repeat"), ["fetch_id", "forecast_date"], ["day_idx"]
    )
    duplicates_df = date_series.with_neighbours("day_idx").rows.filter(
        col("previous").isNotNull()
    )
    columns = ["fetch_id", "day_idx", "rule", "city", "forecast_date"]
    return invalid_df.select(columns).union(
        duplicates_df.withColumn("rule", lit("repeated_date")).select(columns)
    )


def _find_duplicate_date_candidates(forecast: DataFrame) -> DataFrame:
    """Return the fetches that may contain duplicate forecast dates.

    Each date sets one bit in a 64-bit mask. A fetch with as many set bits as rows has no
    duplicates, which leaves only a few candidates.
    """
    date_bitmask = bit_or(expr("shiftleft(1L, pmod(unix_date(forecast_date), 64))"))
    fetches_df = forecast.groupBy("fetch_id").agg(
        (bit_count(date_bitmask) < count("*")).alias("may_repeat")
    )
    return materialize_table(fetches_df.filter("may_repeat"))


def temperature_spikes(current: DataFrame, threshold_c: float = 20.0) -> DataFrame:
    """Return readings at least ``threshold_c`` above both, or below both, the city's previous and next readings."""
    readings_df = current.select("fetch_id", "city", "fetched_at", "temp_c")
    prev_delta = col("temp_c") - col("previous.temp_c")
    next_delta = col("temp_c") - col("next.temp_c")
    is_peak = (prev_delta >= threshold_c) & (next_delta >= threshold_c)
    is_dip = (prev_delta <= -threshold_c) & (next_delta <= -threshold_c)
    return (
        Series.of(readings_df, ["city"], TIME_ORDER)
        .with_neighbours("temp_c")
        .rows.filter(is_peak | is_dip)
        .select(
            *readings_df.columns,
            col("previous.temp_c").alias("previous_temp_c"),
            col("next.temp_c").alias("next_temp_c"),
        )
    )


def stuck_readings(current: DataFrame, min_readings: int = 3) -> DataFrame:
    """Return each sequence of at least ``min_readings`` consecutive identical readings for a city."""
    return find_consecutive_runs(
        current, ["city"], TIME_ORDER, STUCK_COLUMNS, min_readings
    ).select(
        col("first.fetch_id").alias("first_fetch_id"),
        "city",
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("ended_at"),
        col("length").alias("readings"),
        "temp_c",
    )


def neighbour_temperature_check(
    current: DataFrame,
    radius_km: float = 50.0,
    min_neighbours: int = 2,
    tolerance_c: float = 10.0,
) -> DataFrame:
    """Compare each reading with the median temperature of other nearby cities in the same crawl run.

    Only the first reading with valid coordinates per city and run is used. The median is computed
    from temperature counts per site, so cities with the same coordinates share the computation.
    """
    is_eligible = has_valid_position() & col("fetched_at").isNotNull()
    eligible_df = current.filter(is_eligible).select(
        "city", *TIME_ORDER, "latitude", "longitude", "temp_c"
    )
    coords = to_cartesian_km(col("latitude"), col("longitude"))
    readings_df = materialize(
        first_per_key(eligible_df, ["city", "fetched_at"], ["fetch_id"])
        .withColumns(coords)
        .drop("latitude", "longitude")
    )
    counts_df = count_within_radius(
        readings_df,
        ["fetched_at"],
        list(coords),
        "temp_c",
        arc_to_chord_km(radius_km),
        middle_only=True,
    )

    # Use a struct join key so sparse and dense cell counts reuse one shuffle. Joining on the individual
    # columns would push the null filter down to the sparse cells only, forcing a separate shuffle for each.
    site_key = struct("fetched_at", *coords).alias("site")
    # The windows and the join also share a shuffle. Grouping by coordinates in between would add two more.
    site_window = Window.partitionBy("site")

    # The counts include the reading itself. To exclude it, use the value at a given sorted index
    # if that is below the reading's own temperature, and the value at the next index otherwise.
    def get_value_pair(index: Column) -> Column:
        value, next_value = (
            value_at("temp_c", i).over(site_window) for i in (index, index + 1)
        )
        return struct(value.alias("there"), next_value.alias("after"))

    def pick_excluding_self(pair: Column) -> Column:
        return when(pair["there"] < col("temp_c"), pair["there"]).otherwise(
            pair["after"]
        )

    neighbour_count = col("total") - 1
    median_candidates_df = (
        with_cumulative_counts(
            counts_df.select(site_key, "temp_c", "count"),
            ["site"],
            "temp_c",
            most_values=SMALL_PROBE_COUNT,
        )
        .filter(neighbour_count >= max(min_neighbours, 1))
        .select(
            "site",
            "below",
            neighbour_count.alias("neighbours"),
            get_value_pair(floor((neighbour_count - 1) / 2)).alias("lower"),
            get_value_pair(floor(neighbour_count / 2)).alias("upper"),
        )
        .filter(col("below") == 0)
    )
    median = (pick_excluding_self(col("lower")) + pick_excluding_self(col("upper"))) / 2
    return salted_join(
        readings_df.select(site_key, "fetch_id", "city", "temp_c"),
        median_candidates_df,
        ["site"],
    ).select(
        "fetch_id",
        "city",
        "temp_c",
        "neighbours",
        median.alias("median_temp_c"),
        (F.abs(col("temp_c") - median) > tolerance_c).alias("suspect"),
    )
