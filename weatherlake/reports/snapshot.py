"""Build the snapshot (the latest observation per city) and derive rankings and aggregates from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from weatherlake.functions.labels import celsius, no_decimals
from weatherlake.functions.readings import hottest_first, snapshot_order
from weatherlake.operators.ranking import first_per_key, global_rank, top_ranked
from weatherlake.operators.scaling import global_aggregate
from weatherlake.schemas import METRICS

CONDITION_COLUMNS = (
    "temp_c",
    "feels_like_c",
    "humidity",
    "wind_speed_kmh",
    "weather_desc",
    "latitude",
    "longitude",
)


def latest_per_city(
    current: DataFrame, columns: Sequence[str] = CONDITION_COLUMNS
) -> DataFrame:
    """Return ``columns`` from each city's latest observation, regardless of age. Supports streaming input.

    All values come from the same row: nulls are not forward-filled from older readings.
    """
    return first_per_key(
        current.select("city", "fetch_id", *columns, "fetched_at"),
        ["city"],
        snapshot_order(),
    )


def hottest_cities(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by current temperature, with their ``city_rank``. Ties never add extra rows."""
    return top_ranked(snapshot, hottest_first(), k, "city_rank")


def first_cities(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most recently observed cities, with their ``city_rank``."""
    return top_ranked(snapshot, snapshot_order(), k, "city_rank")


def sort_by_metric(snapshot: DataFrame, metric: str) -> DataFrame:
    """Add ``city_rank`` by ascending ``metric``, with nulls last and ties broken by snapshot order."""
    return global_rank(
        snapshot, [asc_nulls_last(metric), *snapshot_order()], "city_rank"
    )


def mean_temp(snapshot: DataFrame) -> Column:
    """Return the unweighted mean temperature across all cities as a scalar column expression."""
    return global_aggregate(snapshot, avg("temp_c"))


def metric_bounds(snapshot: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return one row per metric with the city count, non-null count, min, max and mean."""
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count("*").alias("cities"),
            count(metric).alias("filled"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
            avg(metric).alias("mean_value"),
        )
        for metric in metrics
    ]
    return snapshot.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def find_extremes(snapshot: DataFrame) -> DataFrame:
    """Find the hottest, coolest, most humid and windiest city in a single pass over the snapshot.

    Null values are ignored, and an all-null metric yields a row with a null city and value. The
    windiest city has no dashboard card, so its label is null.
    """

    def build_extreme_agg(kpi: str, metric: str, sign: int) -> Column:
        value = col(metric).cast("double")
        sort_key = when(value.isNotNull(), struct(sign * value, *snapshot_order()))
        top_city = min_by(struct("city", value.alias("value")), sort_key)
        return struct(lit(kpi).alias("kpi"), top_city.alias("holder"))

    extremes = array(
        build_extreme_agg("Hottest", "temp_c", -1),
        build_extreme_agg("Coolest", "temp_c", 1),
        build_extreme_agg("Moistest", "humidity", -1),
        build_extreme_agg("Windiest", "wind_speed_kmh", -1),
    )
    kpi, value = col("kpi"), col("holder.value")
    label = when(kpi.isin("Hottest", "Coolest"), celsius(value)).when(
        kpi == "Moistest", no_decimals(value, " %")
    )
    return (
        snapshot.agg(extremes.alias("records"))
        .select(inline("records"))
        .select("kpi", "holder.*", label.alias("label"))
    )
