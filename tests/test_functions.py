import math
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import collect_tuples
from weatherlake.functions.coercion import (
    clock_minutes,
    number,
    real_date,
    whole_number,
)
from weatherlake.functions.compass import COMPASS_POINTS, compass_point
from weatherlake.functions.geo import great_circle_km
from weatherlake.functions.labels import celsius, no_decimals, one_decimal
from weatherlake.functions.times import HOUR, as_utc, period_start, utc_date


def evaluate(build, column_fn, values, data_type="string"):
    df = build.frame([(value,) for value in values], value=data_type)
    return dict(
        collect_tuples(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_number_parsing(build):
    valid = {
        "7": 7.0,
        " -3.5 ": -3.5,
        "+2": 2.0,
        "1e2": 100.0,
        "25E-1": 2.5,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "1,013",
        "1_000",
        "1d",
        "0x10",
        "۱۲",
        "1 2",
        "7\n",
        "\t7",
        None,
    ]
    assert evaluate(build, number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_integer_parsing(build):
    valid = {
        "60": 60,
        " -1 ": -1,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["60.0", "1e2", "", "-", str(2**63), "7\n", None]
    assert evaluate(build, whole_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=30))
def test_number_parsing_matches_python_float(build, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(build, number, texts) == {
        text: parse_finite_float(text) for text in texts
    }


def test_date_parsing(build):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = ["2023-02-29", "2024-06-31", "2024-6-1", "2024-06", "28/06/2024"]
    invalid += [" 2024-06-01", "2024-06-01T00", "0000-01-01"]
    assert evaluate(build, real_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_date_parsing_accepts_only_valid_calendar_dates(build):
    valid_dates = [date(2023, 1, 1) + timedelta(days) for days in range(365 + 366)]
    texts = [
        f"{year}-{month:02}-{day:02}"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    assert evaluate(build, real_date, texts) == dict.fromkeys(texts) | {
        day.isoformat(): day for day in valid_dates
    }


def test_clock_minutes(build):
    valid = {"05:10 AM": 310, "12:05 AM": 5, "12:05 PM": 725, "11:59 PM": 1439}
    invalid = [
        "5:10 AM",
        "00:10 AM",
        "13:00 PM",
        "05:60 AM",
        "05:10 am",
        "05:10 AM\n",
        "No sunset",
        "",
        None,
    ]
    assert evaluate(build, clock_minutes, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_compass_sector_boundaries(build):
    expected = {
        0: "N",
        11: "N",
        12: "NNE",
        191: "S",
        192: "SSW",
        348: "NNW",
        349: "N",
        -30: "NNW",
        None: None,
    }
    assert evaluate(build, compass_point, expected, "bigint") == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=30))
def test_bearing_maps_to_nearest_compass_point_with_wraparound(build, bearings):
    for degrees, point in evaluate(build, compass_point, bearings, "bigint").items():
        assert (
            abs((degrees % 360 - 22.5 * COMPASS_POINTS.index(point) + 180) % 360 - 180)
            < 11.25
        )


def test_labels_round_half_to_even(build):
    expected = {20.25: "20.2 °C", 20.75: "20.8 °C", -3.0: "-3.0 °C", None: None}
    assert evaluate(build, celsius, expected, "double") == expected
    assert evaluate(build, one_decimal, [12345.0], "double") == {12345.0: "12345.0"}
    assert evaluate(build, no_decimals, [2.5, 3.5], "double") == {2.5: "2", 3.5: "4"}


@pytest.mark.usefixtures("unusual_session")
def test_date_functions_use_utc_regardless_of_session_timezone(build):
    timestamps = [
        datetime(2024, 6, 1, 23, 59, 59, 999999, timezone.utc),
        datetime(2024, 6, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
    ]
    assert evaluate(build, utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    period_starts = evaluate(
        build, lambda ts: period_start(ts, HOUR), timestamps, "timestamp"
    )
    assert period_starts == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def test_as_utc_normalizes_naive_and_aware_datetimes():
    noon = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
    for ts in (
        noon.replace(tzinfo=None),
        noon.astimezone(timezone(timedelta(hours=3))),
    ):
        assert re.fullmatch(r"2024-06-01T12:00:00\+00:00", as_utc(ts).isoformat())


def test_great_circle_distances(build):
    km_per_degree = math.pi * 6371 / 180
    cases = [
        (10, 20, 10, 20, 0),
        (0, 179.5, 0, -179.5, km_per_degree),
        (89, 0, 89, 180, 2 * km_per_degree),
        (0, 0, 0, 180, 180 * km_per_degree),
    ]
    df = build.frame(cases, **dict.fromkeys(["a", "b", "c", "d", "km"], "double"))
    for actual, expected in df.select(
        great_circle_km(*map(col, "abcd")), "km"
    ).collect():
        assert actual == pytest.approx(expected, rel=1e-12, abs=0)
