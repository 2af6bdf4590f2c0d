"""Build small input tables for tests, filling in defaults for unspecified columns."""

import copy
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from weatherlake.schemas import (
    CRAWL_RUNS,
    FEED_ITEMS,
    INPUT_TABLES,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

ABSENT = object()

# Synthetic API response for the tests.
RESPONSE = {
    "current_condition": [
        {
            "temp_C": "31",
            "FeelsLikeC": "29",
            "humidity": "18",
            "windspeedKmph": "12",
            "winddirDegree": "192",
            "visibility": "10",
            "pressure": "1009",
            "uvIndex": "8",
            "weatherDesc": [{"value": "Sunny"}],
        }
    ],
    "nearest_area": [
        {"latitude": "35.5", "longitude": "51.25", "country": [{"value": "Testland"}]}
    ],
    "weather": [
        {
            "date": "2024-06-01",
            "maxtempC": "33",
            "mintempC": "19",
            "astronomy": [{"sunrise": "05:10 AM", "sunset": "07:20 PM"}],
            "hourly": [
                {"tempC": "19", "humidity": "50", "precipMM": "0.2"},
                {"tempC": "20", "humidity": "51", "precipMM": "1.0"},
                {"tempC": "21", "humidity": "50", "precipMM": "3.0"},
                {"tempC": "21", "humidity": "51", "precipMM": "0.0"},
            ],
        }
    ],
}


def hour(hours: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-06-01 00:00 UTC."""
    return datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=microseconds
    )


def june(day: int) -> date:
    return date(2024, 5, 31) + timedelta(days=day)


def body(overrides: dict[str, object] | None = None) -> str:
    """Serialize ``RESPONSE`` to JSON with overrides applied by dotted path. ``ABSENT`` removes a field."""
    response = copy.deepcopy(RESPONSE)
    for path, value in (overrides or {}).items():
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in path.split(".")
        )
        node = response
        for key in parent_keys:
            node = node[key]
        if value is ABSENT:
            del node[leaf_key]
        else:
            node[leaf_key] = value
    return json.dumps(response)


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= table.types.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def write_tables(output_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


class TableBuilder:
    """Build test DataFrames from one dict per row, with defaults for required columns. Ids start at 1."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, table: Table, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(arrow_table(table, rows))

    def frame(self, rows: list[tuple], **types: str) -> DataFrame:
        return self.table(
            Table("frame", types), [dict(zip(types, row)) for row in rows]
        )

    def current(self, *rows: dict) -> DataFrame:
        return self._filled(
            WEATHER_CURRENT,
            rows,
            ["fetch_id"],
            city="A",
            fetched_at=hour(0),
            temp_c=20.0,
        )

    def forecast(self, *rows: dict) -> DataFrame:
        defaults = {
            "city": "A",
            "fetched_at": hour(0),
            "day_idx": 0,
            "forecast_date": june(1),
        }
        return self._filled(WEATHER_FORECAST, rows, ["fetch_id"], **defaults)

    def payloads(self, *rows: dict) -> DataFrame:
        defaults = {
            "city": "A",
            "url": "https://example.invalid/A",
            "fetched_at": hour(0),
            "body": body(),
        }
        return self._filled(PAYLOADS, rows, ["fetch_id"], **defaults)

    def items(self, *rows: dict) -> DataFrame:
        defaults = {
            "item_type": "current",
            "city": "A",
            "fetched_at": hour(0),
            "temp_c": 20.0,
        }
        return self._filled(FEED_ITEMS, rows, ["item_id", "fetch_id"], **defaults)

    def runs(self, *rows: dict) -> DataFrame:
        return self._filled(CRAWL_RUNS, rows, ["run_seq"])

    def _filled(self, table: Table, rows, ids: list[str], **defaults) -> DataFrame:
        return self.table(
            table,
            [
                dict.fromkeys(ids, n) | defaults | row
                for n, row in enumerate(rows, start=1)
            ],
        )
