"""Generate small, seeded input tables with a high density of edge cases.

All data, including the malformed response bodies, is synthetic. One skewed city accounts for over
a third of the rows, timestamps and values tie frequently, and cities cluster around a pole and the
antimeridian.
"""

import math
import random
from pathlib import Path

from tests.building import ABSENT, body, hour, june, write_tables
from weatherlake.schemas import (
    CRAWL_RUNS,
    FEED_ITEMS,
    LOCATIONS,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
)

SKEWED_CITY = "Hotspot"
CITY_NAME_VARIANTS = [
    "Café Vert",
    "Café Vert",
    " CAFÉ  VERT ",
    "Cafe Vert",
    "",
    " ",
    "Тверь",
    "тверь",
    'a "b", c/d',
    "𝒜",
]
CITIES = [SKEWED_CITY, *CITY_NAME_VARIANTS, *(f"Town {number}" for number in range(45))]
CLUSTERS = [(89.9, 10.0), (-17.0, 179.9), (35.0, 51.0), (35.6, 51.0)]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{'a': 1}",
    "<html></html>",
    body()[:-20],
    body() + " trailing",
]
NUMERIC_INPUTS = [
    "7",
    " 12 ",
    "+3",
    "-0.5",
    "1e1",
    "60.0",
    ".5",
    "5.",
    "",
    "nan",
    "1,013",
    "1e999",
    21,
    2.5,
    None,
    ABSENT,
]
DATES = [
    "2024-06-01",
    "2024-06-02",
    "2024-06-02",
    "2024-06-03",
    "2024-06-31",
    "2024-6-1",
    "",
    None,
]
TIME_STRINGS = [
    "05:10 AM",
    "12:05 AM",
    "12:05 PM",
    "11:59 PM",
    "00:10 AM",
    "5:10 AM",
    "05:10 am",
    "No sunset",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    payloads = [generator.payload(fetch_id) for fetch_id in range(880, 1100)]
    items = [generator.item(item_id) for item_id in range(700)]
    rows_by_table = {
        LOCATIONS: [
            {"city_ord": 3 * n, "city": city}
            for n, city in enumerate([*CITIES[:40], SKEWED_CITY, "Unheard"])
        ],
        CRAWL_RUNS: [
            {
                "run_seq": n,
                "fetched_at": hour(start_hour),
                "closed_at": generator.or_none(hour(start_hour + 1)),
            }
            for n, start_hour in enumerate([-48, 12, 12, *range(24, 150, 6), 240])
        ],
        WEATHER_CURRENT: [generator.observation(fetch_id) for fetch_id in range(900)],
        WEATHER_FORECAST: [
            day
            for fetch_id in range(500, 900)
            for day in generator.forecast_days(fetch_id)
        ],
        PAYLOADS: payloads + generator.choices(payloads, k=30) + [payloads[-1]] * 100,
        FEED_ITEMS: items + generator.choices(items, k=100) + [items[-1]] * 300,
    }
    return write_tables(output_dir, rows_by_table)


class _RowGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        coordinates = [self.position() for _ in range(40)]
        self.homes = {city: self.choice(coordinates) for city in CITIES}

    def or_none(self, value):
        return None if self.random() < 0.12 else value

    def position(self) -> tuple[float, float]:
        latitude, longitude = self.choice(CLUSTERS)
        return (
            min(90.0, latitude + self.uniform(-0.4, 0.4)),
            (longitude + self.uniform(-0.4, 0.4) + 180) % 360 - 180,
        )

    def envelope(self, fetch_id: int) -> dict:
        city = SKEWED_CITY if self.random() < 0.36 else self.choice(CITIES)
        fetched_at = hour(
            6 * self.randrange(self.choice([3, 48, 48])),
            self.choice([0, 0, 0, 0, 1, -1]),
        )
        return {"fetch_id": fetch_id, "city": city, "fetched_at": fetched_at}

    def observation(self, fetch_id: int) -> dict:
        row = self.envelope(fetch_id)
        latitude, longitude = self.choice(
            [self.homes[row["city"]]] * 12 + [(0.0, 0.0), (None, 5.0), (95.0, 5.0)]
        )
        row |= {
            "country": self.choice(["Big"] * 8 + ["Small", "", None]),
            "latitude": latitude,
            "longitude": longitude,
            "temp_c": self.choice(
                [
                    -60.0,
                    -0.5,
                    0.0,
                    10.0,
                    12.0,
                    20.25,
                    30.0,
                    30.0,
                    32.0,
                    32.0,
                    35.75,
                    65.0,
                ]
            ),
            "feels_like_c": self.or_none(self.randrange(-20, 180) / 4),
            "humidity": self.or_none(self.choice([0, 4, 5, 45, 95, 100])),
            "wind_speed_kmh": self.or_none(self.choice([12.5, 14.0, 14.0, 31.5])),
            "wind_direction": self.or_none(
                self.choice(["N", "NNW", "SE", "n", "calm"])
            ),
            "weather_desc": self.or_none(
                self.choice(
                    ["Sunny", " SUNNY ", "Light Rain", "", "  ", "Fog\n", "Дождь"]
                )
            ),
            "visibility_km": self.or_none(10.0),
            "pressure_mb": self.or_none(self.choice([0.0, 1000.0, 1013.0])),
            "uv_index": self.or_none(self.randrange(12)),
        }
        if row["city"] == SKEWED_CITY and self.random() < 0.7:
            row |= {
                "temp_c": 32.0,
                "humidity": None,
                "wind_speed_kmh": 14.0,
                "pressure_mb": 1000.0,
            }
        return row

    def forecast_days(self, fetch_id: int) -> list[dict]:
        fetch_metadata = self.envelope(fetch_id)
        return [
            {
                **fetch_metadata,
                "day_idx": day_idx,
                "forecast_date": june(
                    fetch_metadata["fetched_at"].day + self.randrange(-1, 3)
                ),
                "max_temp_c": self.or_none(self.choice([12.0, 32.0, 65.0, 999.0])),
                "min_temp_c": self.or_none(self.choice([-99.0, -60.0, 10.0, 30.0])),
                "avg_temp_c": self.or_none(
                    self.choice([10.0, 20.1, 20.1, 33.3, 158.2])
                ),
                "avg_humidity": self.or_none(self.choice([-1, 0, 100, 101])),
                "total_rain_mm": self.or_none(0.1),
                "sunrise": self.choice(TIME_STRINGS),
                "sunset": self.choice(TIME_STRINGS),
            }
            for day_idx in range(self.randrange(1, 4))
        ]

    def payload(self, fetch_id: int) -> dict:
        def drop_absent_fields(**values) -> dict:
            return {key: value for key, value in values.items() if value is not ABSENT}

        def make_hourly_forecast() -> dict:
            return drop_absent_fields(
                **{
                    key: self.choice(NUMERIC_INPUTS)
                    for key in ("tempC", "humidity", "precipMM")
                }
            )

        def make_daily_forecast() -> dict:
            return drop_absent_fields(
                date=self.choice([*DATES, ABSENT]),
                maxtempC=self.choice(NUMERIC_INPUTS),
                mintempC=self.choice(NUMERIC_INPUTS),
                astronomy=self.choice([[{"sunrise": "05:10 AM"}], [], None]),
                hourly=self.choice(
                    [[make_hourly_forecast() for _ in range(self.randrange(6))]] * 4
                    + [None, ABSENT]
                ),
            )

        fields = [
            "temp_C",
            "FeelsLikeC",
            "humidity",
            "windspeedKmph",
            "winddirDegree",
            "pressure",
            "uvIndex",
        ]
        overrides = {
            f"current_condition.0.{field}": self.choice([*NUMERIC_INPUTS, "101", "-30"])
            for field in fields
        }
        overrides |= {
            "nearest_area.0.latitude": self.choice(NUMERIC_INPUTS),
            "weather": [make_daily_forecast() for _ in range(self.randrange(4))],
            "extra": self.choice(
                [None, [], {"a": {'b"': 'c": 1'}}, [[{"deep": 1}], 2, {"Deep": None}]]
            ),
        }
        if self.random() < 0.2:
            overrides[self.choice(["current_condition", "nearest_area", "weather"])] = (
                self.choice([ABSENT, None, []])
            )
        text = self.choice(MALFORMED_BODIES) if self.random() < 0.2 else body(overrides)
        errors = ["timeout", "HTTP 503", "HTTP 404", "HTTP 404\n", "HTTP 4040", ""]
        error = self.choice(errors) if self.random() < 0.25 else None
        return {
            **self.envelope(fetch_id),
            "url": f"https://example.invalid/{fetch_id}",
            "body": text,
            "error": error,
        }

    def item(self, item_id: int) -> dict:
        fetch_id = self.randrange(860, 1000)
        if self.random() < 0.5:
            row = self.observation(fetch_id) | {"item_type": "current"}
            invalid_values = {
                "temp_c": [None, math.nan, 65.5],
                "humidity": [-1, 101],
                "wind_speed_kmh": [math.nan],
            }
        else:
            row = self.forecast_days(fetch_id)[-1] | {
                "item_type": "forecast",
                "forecast_date": self.choice(DATES),
            }
            invalid_values = {
                "day_idx": [None],
                "min_temp_c": [math.nan],
                "max_temp_c": [math.nan],
            }
        invalid_values |= {
            "item_type": [None, "Current", "forecast "],
            "city": [None, "Newcomer"],
            "fetched_at": [None],
        }
        injected_faults = {
            key: self.choice(values)
            for key, values in invalid_values.items()
            if self.random() < 0.1
        }
        return row | {"item_id": item_id} | injected_faults
