from datetime import timedelta

import pytest

from tests.building import ABSENT, body, hour, june
from tests.comparing import records, collect_tuples
from weatherlake.ingest.items import route_items, to_tagged_items
from weatherlake.ingest.manifests import (
    first_retry_id,
    refetch_manifest,
    request_manifest,
)
from weatherlake.ingest.payloads import (
    extract_current,
    extract_forecast,
    flatten_payloads,
    parse_payloads,
)
from weatherlake.ingest.validation import (
    Limits,
    validate_forecast_dates,
    validate_observations,
)
from weatherlake.schemas import FEED_ITEMS, LOCATIONS
from weatherlake.sources.tables import read_table

NOW = "current_condition.0"
AREA = "nearest_area.0"
DAY = "weather.0"

# Each case pairs overrides to the test response with the expected values of the affected columns.
OBSERVATION_CASES = [
    ({"nearest_area": ABSENT}, {"country": "IR", "latitude": 0.0, "longitude": 0.0}),
    ({"nearest_area": []}, {"country": "IR", "latitude": 0.0, "longitude": 0.0}),
    ({f"{AREA}.latitude": "north"}, {"latitude": None}),
    ({f"{AREA}.latitude": None}, {"latitude": 0.0}),
    ({f"{AREA}.country": [{"value": ""}, {"value": "Second"}]}, {"country": ""}),
    ({f"{NOW}.winddirDegree": ABSENT}, {"wind_direction": "N"}),
    ({f"{NOW}.winddirDegree": "variable"}, {"wind_direction": None}),
    ({f"{NOW}.humidity": "45.5"}, {"humidity": None}),
    ({f"{NOW}.humidity": 45, f"{NOW}.temp_C": 21.5}, {"humidity": 45, "temp_c": 21.5}),
    ({f"{NOW}.temp_C": ABSENT, f"{NOW}.temp_c": "31"}, {"temp_c": None}),
    ({f"{NOW}.weatherDesc": None}, {"weather_desc": ""}),
    ({f"{NOW}.weatherDesc.0.value": " Fog\n"}, {"weather_desc": " Fog\n"}),
    ({"corrupt": "a key like any other", "complete": False}, {}),
]
FORECAST_CASES = [
    (
        {f"{DAY}.hourly": ABSENT},
        {"avg_temp_c": None, "avg_humidity": None, "total_rain_mm": 0.0},
    ),
    (
        {f"{DAY}.hourly": []},
        {"avg_temp_c": None, "avg_humidity": None, "total_rain_mm": 0.0},
    ),
    ({f"{DAY}.hourly.0.tempC": "x"}, {"avg_temp_c": 20.7}),
    ({f"{DAY}.hourly.0.tempC": "21"}, {"avg_temp_c": 20.8}),
    ({f"{DAY}.hourly.0.humidity": "54"}, {"avg_humidity": 52}),
    ({f"{DAY}.hourly.0.precipMM": "trace"}, {"total_rain_mm": None}),
    (
        {f"{DAY}.hourly.0": None},
        {"avg_temp_c": 20.7, "avg_humidity": 51, "total_rain_mm": 0.0},
    ),
    ({f"{DAY}.maxtempC": "5"}, {"max_temp_c": 5.0}),
    ({f"{DAY}.astronomy": None}, {"sunrise": "", "sunset": ""}),
    ({f"{NOW}.temp_C": "999"}, {}),
]


def flatten_with_overrides(build, overrides):
    return flatten_payloads(
        build.payloads(*[{"body": body(override)} for override in overrides])
    )


def test_observation_fields_and_defaults(build):
    baseline = {
        "city": "A",
        "country": "Testland",
        "latitude": 35.5,
        "longitude": 51.25,
        "temp_c": 31.0,
        "feels_like_c": 29.0,
        "humidity": 18,
        "wind_speed_kmh": 12.0,
        "wind_direction": "SSW",
        "weather_desc": "Sunny",
        "visibility_km": 10.0,
        "pressure_mb": 1009.0,
        "uv_index": 8,
        "fetched_at": hour(0),
    }
    df = extract_current(
        flatten_with_overrides(build, [override for override, _ in OBSERVATION_CASES])
    )
    assert records(df.orderBy("fetch_id").drop("fetch_id")) == [
        baseline | expected for _, expected in OBSERVATION_CASES
    ]


def test_forecast_fields_and_defaults(build):
    baseline = {
        "day_idx": 0,
        "city": "A",
        "forecast_date": "2024-06-01",
        "max_temp_c": 33.0,
        "min_temp_c": 19.0,
        "avg_temp_c": 20.2,
        "avg_humidity": 50,
        "total_rain_mm": 0.2,
        "sunrise": "05:10 AM",
        "sunset": "07:20 PM",
        "fetched_at": hour(0),
    }
    df = extract_forecast(
        flatten_with_overrides(build, [override for override, _ in FORECAST_CASES])
    )
    assert records(df.orderBy("fetch_id").drop("fetch_id")) == [
        baseline | expected for _, expected in FORECAST_CASES
    ]


def test_unquoted_number_in_string_field_preserves_formatting(build):
    cases = {
        '"value": 1.50': "1.50",
        '"value":-0': "-0",
        '"value"\n :\t1E+3 ': "1E+3",
        r'"valu\u0065": 2.0e0': "2.0e0",
        r'"value": "a \"value\": 1.50, b : 2}"': 'a "value": 1.50, b : 2}',
    }
    payloads_df = build.payloads(
        *[{"body": body().replace('"value": "Sunny"', member)} for member in cases]
    )
    df = extract_current(flatten_payloads(payloads_df)).orderBy("fetch_id")
    assert collect_tuples(df, "weather_desc", "temp_c") == [
        (text, 31.0) for text in cases.values()
    ]


@pytest.mark.parametrize("leaves", [None, ["date"], []])
def test_parse_requires_single_json_object_matching_schema(build, leaves):
    valid = [
        "{}",
        " {\n} \n",
        '{"weather": null}',
        '{"weather": [null]}',
        '{"other": [1, {"a": "]}"}]}',
    ]
    # Synthetic malformed response bodies.
    malformed = [
        None,
        "",
        "null",
        "3",
        "[{}]",
        "{'a': 1}",
        '{"a": 1',
        '{"a": NaN}',
        '{"a": 1,}',
        "<html>",
    ]
    trailing_data = ["{} x", "{}{}", "{},{}", "{}]}", "{},"]
    wrong_schema = [
        '{"weather": {}}',
        '{"weather": [1]}',
        '{"current_condition": [{"weatherDesc": "Sunny"}]}',
    ]
    bad_literals = [
        body().replace('"Sunny"', literal)
        for literal in ('"a\nb"', r'"\x"', "01", "'a'", "NaN")
    ]
    invalid = malformed + trailing_data + wrong_schema + bad_literals
    parsed_df = parse_payloads(
        build.payloads(*[{"body": text} for text in valid + invalid]), leaves
    )
    assert dict(collect_tuples(parsed_df, "body", "failure")) == dict.fromkeys(
        valid
    ) | dict.fromkeys(invalid, "bad_json")


@pytest.mark.parametrize("leaves", [None, ["date"], []])
def test_parse_rejects_wrapper_injection_and_nested_values_in_scalar_fields(
    build, leaves
):
    # Synthetic malicious response bodies.
    injections = ['{}],"complete":true}', body() + '],"complete":true} <html>']
    injections += ['{}],"docs":[{}', '{}],"corrupt":null,"x":[1']
    nested = [
        body({f"{NOW}.weatherDesc.0.value": {"a": 1}}),
        body({f"{DAY}.hourly.3.tempC": []}),
    ]
    obfuscated = [
        '{"weather": [{"date"\n:\t[1]}]}',
        r'{"weather": [{"d\u0061te": {"a": 1, "a": 2}}]}',
    ]
    valid = [
        body({f"{NOW}.weatherDesc.0.value": '{"value":{"a":1},"corrupt":1}'}),
        body({"value": {"date": []}, f"{DAY}.hourly.0.date": {}, "corrupt": 1}),
        '{"weather" : [{"date" : "[]", "maxtempC": 1e400}]}',
    ]
    invalid = injections + nested + obfuscated
    parsed_df = parse_payloads(
        build.payloads(*[{"body": text} for text in valid + invalid]), leaves
    )
    assert dict(collect_tuples(parsed_df, "body", "failure")) == dict.fromkeys(
        valid
    ) | dict.fromkeys(invalid, "bad_json")


def test_failed_request_yields_no_rows_regardless_of_body(build):
    fetches_df = flatten_payloads(build.payloads({"error": "timeout"}))
    assert collect_tuples(fetches_df, "failure") == [("request_failed",)]
    assert (
        extract_current(fetches_df).isEmpty() and extract_forecast(fetches_df).isEmpty()
    )


def test_observation_bounds_are_inclusive_and_temperature_is_checked_first(build):
    cases = [
        (-60, 0),
        (65, 100),
        (20, None),
        (-60.1, 50),
        (65.1, 101),
        (None, 50),
        (20, -1),
        (20, 101),
    ]
    result = validate_observations(
        build.current(
            *[{"temp_c": temp, "humidity": humidity} for temp, humidity in cases]
        )
    )
    assert sorted(collect_tuples(result.accepted, "fetch_id")) == [(1,), (2,), (3,)]
    reasons = {4: "temp_c", 5: "temp_c", 6: "temp_c", 7: "humidity", 8: "humidity"}
    assert dict(collect_tuples(result.refused, "fetch_id", "reason")) == reasons


def test_validation_applies_custom_limits(build):
    result = validate_observations(
        build.current({"temp_c": 40}, {"temp_c": 41}), Limits(temp_c=(0, 40))
    )
    assert collect_tuples(result.refused, "temp_c") == [(41.0,)]


def test_rejects_only_forecast_days_with_missing_or_invalid_dates(build):
    days = [{"date": "2024-02-30"}, {}, {"date": "2024-06-02"}, {"date": ""}, None]
    result = validate_forecast_dates(
        extract_forecast(flatten_with_overrides(build, [{"weather": days}]))
    )
    assert collect_tuples(result.accepted, "day_idx", "forecast_date") == [(2, june(2))]
    assert sorted(collect_tuples(result.refused, "day_idx", "date_text", "reason")) == [
        (0, "2024-02-30", "invalid_date"),
        (1, None, "missing_date"),
        (3, "", "invalid_date"),
        (4, None, "missing_date"),
    ]


def test_tagged_items_populate_only_columns_for_their_type(build):
    items_df = to_tagged_items(flatten_with_overrides(build, [{}, {"weather": ABSENT}]))
    assert sorted(
        collect_tuples(
            items_df, "fetch_id", "item_idx", "item_type", "country", "sunrise"
        )
    ) == [
        (1, 0, "current", "Testland", None),
        (1, 1, "forecast", None, "05:10 AM"),
        (2, 0, "current", "Testland", None),
    ]


def test_items_are_rejected_with_first_matching_reason(build):
    cases = [
        ({"item_type": None, "city": None}, "unknown_type"),
        ({"item_type": "Current"}, "unknown_type"),
        ({"temp_c": float("nan"), "humidity": 101}, "temp_c"),
        ({"humidity": 101, "city": None}, "humidity"),
        ({"fetched_at": None}, "missing_required"),
        ({"item_type": "forecast", "forecast_date": "today"}, "missing_required"),
    ]
    rejected_df = route_items(
        build.items(*[item for item, _ in cases])
    ).refused.orderBy("item_id")
    assert collect_tuples(rejected_df, "reason") == [(reason,) for _, reason in cases]


def test_every_item_is_routed_to_exactly_one_output(spark, awkward_tables):
    items_df = read_table(spark, awkward_tables, FEED_ITEMS)
    routed_ids = [
        item_id
        for output_df in route_items(items_df)
        for item_id in collect_tuples(output_df, "item_id")
    ]
    assert sorted(routed_ids) == sorted(collect_tuples(items_df, "item_id"))


def test_request_ids_increase_within_and_across_runs(build):
    locations_df = build.table(
        LOCATIONS,
        [{"city_ord": 9, "city": " a/{city}$1"}, {"city_ord": 2, "city": "B"}],
    )
    first, second = (
        collect_tuples(
            request_manifest(locations_df, "x/{city}?j", ts).orderBy("city_ord"),
            "fetch_id",
            "url",
            "fetched_at",
        )
        for ts in (hour(0), hour(0) + timedelta(seconds=1))
    )
    assert [row[1:] for row in first] == [
        ("x/B?j", hour(0)),
        ("x/ a/{city}$1?j", hour(0)),
    ]
    assert first[0][0] < first[1][0] < second[0][0] < second[1][0]
    with pytest.raises(ValueError, match="template"):
        request_manifest(locations_df, "https://example.invalid/", hour(0))


def test_request_and_retry_ids_do_not_collide(build):
    locations_df = build.table(
        LOCATIONS, [{"city_ord": -5, "city": "A"}, {"city_ord": 10**15, "city": "B"}]
    )
    start_times = [hour(0), hour(0) + timedelta(seconds=1)]
    first, second = (
        sorted(collect_tuples(request_manifest(locations_df, "{city}", ts), "fetch_id"))
        for ts in start_times
    )
    assert (
        first[1][0] + 10**6 < first_retry_id(first[0][0], 10**6) < second[0][0] - 10**6
    )
    with pytest.raises(ValueError, match="whole second"):
        request_manifest(locations_df, "{city}", hour(0, 500_000))


def test_retries_only_when_latest_request_has_transient_error(build):
    payloads_df = build.payloads(
        {"city": "busy"},
        {"city": "busy", "fetched_at": hour(6), "error": "HTTP 429"},
        {"city": "slow", "error": "timeout"},
        {"city": "gone", "error": "HTTP 404"},
        {"city": "recovered", "error": "timeout"},
        {"city": "recovered", "body": ""},
    )
    assert sorted(
        collect_tuples(refetch_manifest(payloads_df), "city", "last_answered_at")
    ) == [("busy", hour(0)), ("slow", None)]
