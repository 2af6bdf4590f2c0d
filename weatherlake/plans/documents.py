"""Publish one JSON document per city for downstream tools that chart or serve individual cities."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from weatherlake.functions.readings import FORECAST_ORDER
from weatherlake.reports.forecasts import dedup_forecast
from weatherlake.reports.snapshot import latest_per_city
from weatherlake.schemas import (
    FORECAST_FIELDS,
    OBSERVATION_FIELDS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
    Table,
)
from weatherlake.sources.folders import Folder
from weatherlake.sources.landing import read_landed, write_landed

CONDITIONS = Table(
    "current", WEATHER_CURRENT.types_of("fetch_id", "fetched_at", *OBSERVATION_FIELDS)
)

# forecast_date is the first field so that the structs sort by date.
POINT = Table(
    "point",
    WEATHER_FORECAST.types_of("forecast_date", *FORECAST_ORDER, *FORECAST_FIELDS),
)

CITY_DOCUMENTS = Table(
    "city_documents",
    {
        "city": "string",
        "current": f"struct<{CONDITIONS.ddl}>",
        "forecast": f"array<struct<{POINT.ddl}>>",
    },
)

EXPORT_PREFIX = "export-"


def city_documents(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a document per city in either input: its latest observation, if any, and first forecasts sorted by date."""
    latest = latest_per_city(current, OBSERVATION_FIELDS).select(
        "city", struct(*CONDITIONS.columns).alias("current")
    )
    # Each city's array is bounded to one point per date, regardless of polling frequency.
    sorted_points = sort_array(collect_list(struct(*POINT.columns))).alias("forecast")
    city_forecasts = dedup_forecast(forecast).groupBy("city").agg(sorted_points)
    return latest.join(city_forecasts, "city", "full").withColumn(
        "forecast", coalesce("forecast", array())
    )


def export_documents(documents: DataFrame, output_dir: str) -> None:
    """Atomically write ``documents`` as JSON Lines to the next numbered directory in ``output_dir``.

    The highest-numbered directory is the current export. Earlier ones are retained for readers still using them.
    """
    exports = Folder(documents.sparkSession, output_dir)
    staging_path = f"{exports.path}/draft-{uuid.uuid4().hex}"
    write_landed(documents, staging_path)
    exports.move_in(staging_path, _export_name(_latest_export_number(exports) + 1))


def read_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the documents from the latest export in ``output_dir``."""
    exports = Folder(spark, output_dir)
    return read_landed(
        spark,
        f"{exports.path}/{_export_name(_latest_export_number(exports))}",
        CITY_DOCUMENTS,
    )


def explode_document_points(documents: DataFrame) -> DataFrame:
    """Explode each forecast array into rows indexed from 1 in array order. An empty array yields one row with index 0."""
    return documents.select(
        "city", "current", posexplode_outer("forecast").alias("place", "point")
    ).select(
        "city",
        coalesce(col("place") + 1, lit(0)).alias("point_idx"),
        col("current.fetched_at").alias("observed_at"),
        "current.temp_c",
        "current.weather_desc",
        *[
            f"point.{column}"
            for column in ("forecast_date", "min_temp_c", "avg_temp_c", "max_temp_c")
        ],
    )


def _export_name(number: int) -> str:
    return f"{EXPORT_PREFIX}{number:06d}"


def _latest_export_number(exports: Folder) -> int:
    return max(
        (
            int(name.removeprefix(EXPORT_PREFIX))
            for name in exports.names()
            if name.startswith(EXPORT_PREFIX)
        ),
        default=0,
    )
