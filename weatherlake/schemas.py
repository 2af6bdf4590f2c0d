"""Schemas for the input tables and the feed's JSON responses."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """Definition of a named Parquet table.

    ``types`` maps each column to its Spark SQL type. In a store, a table with a ``key`` is
    upserted: new rows replace all existing rows with the same key. A table without a key is
    append-only. ``partition_by`` lists the partition columns. A load fails if a ``required``
    column contains a null. Compaction sorts the table by ``sort_by``, so that filters on those
    columns can use file statistics for data skipping.
    """

    name: str
    types: dict[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def types_of(self, *columns: str) -> dict[str, str]:
        return {column: self.types[column] for column in columns}

    def with_columns(self, **types: str) -> "Table":
        return replace(self, types={**self.types, **types})


OBSERVATION_FIELDS = {
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "temp_c": "double",
    "feels_like_c": "double",
    "humidity": "bigint",
    "wind_speed_kmh": "double",
    "wind_direction": "string",
    "weather_desc": "string",
    "visibility_km": "double",
    "pressure_mb": "double",
    "uv_index": "bigint",
}

FORECAST_FIELDS = {
    "max_temp_c": "double",
    "min_temp_c": "double",
    "avg_temp_c": "double",
    "avg_humidity": "bigint",
    "total_rain_mm": "double",
    "sunrise": "string",
    "sunset": "string",
}

# The four metrics shown in reports, in display order.
METRICS = ("temp_c", "humidity", "wind_speed_kmh", "feels_like_c")

LOCATIONS = Table("locations", {"city_ord": "bigint", "city": "string"})

CRAWL_RUNS = Table(
    "crawl_runs",
    {"run_seq": "bigint", "fetched_at": "timestamp", "closed_at": "timestamp"},
)

PAYLOADS = Table(
    "payloads",
    {
        "fetch_id": "bigint",
        "city": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "body": "string",
        "error": "string",
    },
)

WEATHER_CURRENT = Table(
    "weather_current",
    {
        "fetch_id": "bigint",
        "city": "string",
        **OBSERVATION_FIELDS,
        "fetched_at": "timestamp",
    },
    required=("fetch_id", "city", "temp_c", "fetched_at"),
    sort_by=("fetch_id",),
)

WEATHER_FORECAST = Table(
    "weather_forecast",
    {
        "fetch_id": "bigint",
        "day_idx": "int",
        "city": "string",
        "forecast_date": "date",
        **FORECAST_FIELDS,
        "fetched_at": "timestamp",
    },
    required=("fetch_id", "city", "forecast_date", "fetched_at"),
    sort_by=("fetch_id", "day_idx"),
)

FEED_ITEMS = Table(
    "feed_items",
    {
        "item_id": "bigint",
        "item_type": "string",
        "fetch_id": "bigint",
        "city": "string",
        "fetched_at": "timestamp",
        **OBSERVATION_FIELDS,
        "day_idx": "int",
        "forecast_date": "string",
        **FORECAST_FIELDS,
    },
    sort_by=("item_id",),
)

INPUT_TABLES = (
    LOCATIONS,
    CRAWL_RUNS,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
    FEED_ITEMS,
)

# JSON keys for the current measurements and coordinates in a response.
MEASUREMENT_KEYS = (
    "temp_C",
    "FeelsLikeC",
    "humidity",
    "windspeedKmph",
    "winddirDegree",
    "visibility",
    "pressure",
    "uvIndex",
)
POSITION_KEYS = ("latitude", "longitude")

# JSON keys for a forecast day, its sunrise and sunset times, and an hourly slot.
DAY_KEYS = ("date", "maxtempC", "mintempC")
SUN_KEYS = ("sunrise", "sunset")
SLOT_KEYS = ("tempC", "humidity", "precipMM")

LEAF_KEYS = tuple(
    dict.fromkeys(
        (*MEASUREMENT_KEYS, *POSITION_KEYS, *DAY_KEYS, *SUN_KEYS, *SLOT_KEYS, "value")
    )
)

# Leaf fields that are not parsed as numbers.
TEXT_KEYS = ("date", *SUN_KEYS, "value")


def build_responses_schema(
    leaf_keys: Collection[str] | None = None,
    leaf_type: str = "string",
    seal: str | None = None,
) -> str:
    """Build the DDL schema for an array of responses, keeping all nesting but pruning leaf fields to ``leaf_keys``.

    By default, leaf fields are read as strings and cast later, so a malformed value affects only
    its own field rather than the whole response. ``seal`` names an extra top-level boolean field.
    """

    def build_array_type(*names: str, **nested_fields: str) -> str:
        fields = {
            name: leaf_type for name in names if leaf_keys is None or name in leaf_keys
        } | nested_fields
        return (
            "array<struct<"
            + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
            + ">>"
        )

    return build_array_type(
        current_condition=build_array_type(
            *MEASUREMENT_KEYS, weatherDesc=build_array_type("value")
        ),
        nearest_area=build_array_type(
            *POSITION_KEYS, country=build_array_type("value")
        ),
        weather=build_array_type(
            *DAY_KEYS,
            astronomy=build_array_type(*SUN_KEYS),
            hourly=build_array_type(*SLOT_KEYS),
        ),
        **({seal: "boolean"} if seal else {}),
    )
