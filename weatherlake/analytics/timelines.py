"""Time series calculations over each city's readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    trim,
    unix_micros,
    when,
)

from weatherlake.functions.coercion import or_default
from weatherlake.functions.geo import is_default_position
from weatherlake.functions.readings import TIME_ORDER
from weatherlake.functions.times import HOUR, to_micros, micros_between, period_index
from weatherlake.ingest.validation import has_required
from weatherlake.operators.series import (
    MergeableAggregate,
    Series,
    max_of,
    min_of,
    sum_of,
)
from weatherlake.operators.stretches import find_consecutive_runs

LOCATION_COLUMNS = ("country", "latitude", "longitude")

# rolling_temperature copies each reading once per role. The values break ties at equal offsets.
IN_OWN_BLOCK, ASKING, IN_NEXT_BLOCK = 0, 1, 2


def area_change_history(current: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's location, with version numbers and validity intervals.

    Readings with an incomplete or default location neither open nor close a version.
    """
    located = current.filter(has_required(*LOCATION_COLUMNS) & ~is_default_position())
    return find_consecutive_runs(
        located, ["city"], TIME_ORDER, LOCATION_COLUMNS
    ).select(
        "city",
        col("number").cast("int").alias("version"),
        *LOCATION_COLUMNS,
        col("first.fetched_at").alias("valid_from"),
        col("following.fetched_at").alias("valid_to"),
        col("length").alias("readings"),
    )


def condition_hours(
    current: DataFrame, max_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the total hours per city and weather description, independent of polling rate.

    A reading lasts until the next one, capped at ``max_duration``. The last reading has zero duration.
    """
    series = Series.of(
        current.select("city", *TIME_ORDER, "weather_desc"), ["city"], TIME_ORDER
    )
    duration = least(
        or_default(micros_between("fetched_at", "next.fetched_at"), 0),
        lit(to_micros(max_duration)),
    )
    description = or_default(nullif(lower(trim("weather_desc")), lit("")), "unknown")
    return (
        series.with_neighbours("fetched_at")
        .rows.groupBy("city", description.alias("description"))
        .agg(
            count("*").alias("readings"),
            (F.sum(duration) / to_micros(HOUR)).alias("duration_hours"),
        )
    )


def rolling_temperature(
    current: DataFrame, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compute per-city temperature statistics over each reading's ``lookback`` window, both bounds inclusive.

    A sliding window frame would recompute every window, which is quadratic for frequently polled
    cities. Instead, time is split into blocks of the window length. Each window combines the head
    of the reading's block, up to its offset, with the tail of the previous block, from that same
    offset. Heads and tails are both computed as running aggregates.
    """
    if lookback <= timedelta(0):
        raise ValueError("the trailing time must be positive")
    role = col("role")
    exploded = current.select(
        "fetch_id",
        "city",
        "fetched_at",
        "temp_c",
        pmod(unix_micros("fetched_at"), to_micros(lookback)).alias("offset"),
        explode(lit([IN_OWN_BLOCK, ASKING, IN_NEXT_BLOCK])).alias("role"),
    ).withColumn(
        "block",
        period_index("fetched_at", lookback) + (role == IN_NEXT_BLOCK).cast("int"),
    )

    def build_aggregates(
        prefix: str, target_role: int
    ) -> dict[str, MergeableAggregate]:
        temp = when(role == target_role, col("temp_c"))
        return {
            f"{prefix}_count": sum_of(temp.isNotNull().cast("int")),
            f"{prefix}_sum": sum_of(or_default(temp, 0.0)),
            f"{prefix}_min": min_of(temp),
            f"{prefix}_max": max_of(temp),
        }

    def get_partials(stat: str) -> tuple[Column, Column]:
        return col(f"head_{stat}"), col(f"tail_{stat}")

    return (
        Series.of(exploded, ["city", "block"], ["offset", "role", "fetch_id"])
        .with_running(**build_aggregates("head", IN_OWN_BLOCK))
        .with_remaining(**build_aggregates("tail", IN_NEXT_BLOCK))
        .rows.filter(role == ASKING)
        .select(
            "fetch_id",
            "city",
            "fetched_at",
            sum(get_partials("count")).alias("readings"),
            (sum(get_partials("sum")) / sum(get_partials("count"))).alias(
                "mean_temp_c"
            ),
            least(*get_partials("min")).alias("min_temp_c"),
            greatest(*get_partials("max")).alias("max_temp_c"),
        )
    )
