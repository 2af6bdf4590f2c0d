"""Test the named queries on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.building import body, hour, june, write_tables
from tests.comparing import assert_same_rows, records, collect_tuples
from weatherlake.catalog import named_queries
from weatherlake.schemas import INPUT_TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes each DataFrame to the input table with matching columns and runs a named query."""

    def run_query(name, *dfs, **options):
        table_records = {
            table: records(df)
            for df in dfs
            for table in INPUT_TABLES
            if table.columns == df.columns
        }
        return named_queries()[name](
            spark, write_tables(tmp_path, table_records), **options
        )

    return run_query


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def test_hourly_slots_are_cast_without_defaults(run, build):
    slots = [
        {"tempC": "1e1", "humidity": "60.0"},
        {"tempC": "999", "humidity": 7, "precipMM": "trace"},
    ]
    days = [{"date": "2024-06-01"}, {"date": "2024-02-30", "hourly": slots}]
    duplicate = {"fetch_id": 5, "body": body({"weather": days})}
    result = run(
        "hourly_forecast_slots",
        build.payloads(duplicate, duplicate, {"error": "timeout"}),
    )
    assert sorted(collect_tuples(result)) == [
        (5, 1, 0, "A", None, 10, None, None),
        (5, 1, 1, "A", None, 999, 7, None),
    ]


def test_rain_totals_use_latest_forecast_per_date(run, build):
    def make_day(date_str, *amounts):
        return {
            "date": date_str,
            "hourly": [{"precipMM": amount} for amount in amounts],
        }

    newer = [
        make_day("2024-06-01", "9"),
        make_day("2024-06-01", "trace", "0", "1.5", "2"),
        make_day("2024-06-02"),
        make_day("soon", "1"),
    ]
    result = run(
        "daily_rain_totals",
        build.payloads({"fetched_at": hour(1), "body": body({"weather": newer})}, {}),
    )
    assert sorted(collect_tuples(result)) == [
        ("A", june(1), 1, 3, 2, 3.5, None),
        ("A", june(2), 1, 0, 0, None, 0),
    ]


def test_run_coverage_requires_exact_timestamp_match(run, build):
    runs = build.runs(
        {"fetched_at": hour(0), "closed_at": hour(1)}, {"fetched_at": hour(6)}
    )
    current = build.current({}, {}, {"city": "a"}, {"fetched_at": hour(6, 1)})
    result = run(
        "run_coverage", runs, current, build.forecast({}, {"city": "B"}, {"city": "C"})
    )
    assert sorted(collect_tuples(result)) == [
        (1, hour(0), True, 2, 3, 2, 1),
        (2, hour(6), False, 0, 0, 0, 0),
    ]


def test_field_quality_distinguishes_missing_from_unparseable(run, build):
    prefix = "current_condition.0"
    overrides = {
        f"{prefix}.humidity": "60.0",
        f"{prefix}.temp_C": -99,
        "weather.0.hourly.0.tempC": None,
    }
    duplicate = {"fetch_id": 9, "body": body(overrides)}
    result = run(
        "field_quality_profile",
        build.payloads({}, {"body": "{}"}, {"body": "{"}, duplicate, duplicate),
    )
    fields = {field: tuple(stats) for field, *stats in collect_tuples(result)}
    assert len(fields) == 15
    assert fields["humidity"] == (1, 1, 1, 18, 18) and fields["temp_C"] == (
        1,
        0,
        2,
        -99,
        31,
    )
    assert fields["tempC"] == (1, 0, 7, 19, 21) and fields["maxtempC"] == (
        0,
        0,
        2,
        33,
        33,
    )


def test_condition_duration_is_capped_at_one_day_and_zero_for_last_reading(run, build):
    readings = [
        (hour(0), " Rain "),
        (hour(1.5), "RAIN"),
        (hour(50), None),
        (hour(74), " "),
        (hour(75), "Été"),
    ]
    result = run(
        "condition_hours",
        build.current(*make_rows("fetched_at weather_desc", *readings)),
    )
    assert sorted(collect_tuples(result)) == [
        ("A", "rain", 2, 25.5),
        ("A", "unknown", 2, 25),
        ("A", "été", 1, 0),
    ]


def test_missing_days_are_linearly_interpolated(run, build):
    current = build.current(
        *make_rows(
            "fetched_at temp_c", (hour(0), 8), (hour(24, -1), 12), (hour(72), 19)
        )
    )
    expected = [
        (1, 2, 10, False),
        (2, 0, 13, True),
        (3, 0, 16, True),
        (4, 1, 19, False),
    ]
    assert_same_rows(
        collect_tuples(run("daily_gap_fill", current)),
        [("A", june(day), *rest) for day, *rest in expected],
    )


def test_accuracy_scores_every_plausible_revision_of_an_observed_day(run, build):
    unscored = [{"avg_temp_c": 999}, {}, {"avg_temp_c": 5, "city": "B"}]
    scored = [
        {"avg_temp_c": 23},
        {"avg_temp_c": 16},
        {"avg_temp_c": 65, "fetched_at": hour(24)},
    ]
    result = run(
        "forecast_accuracy",
        build.current({"temp_c": 18}, {"temp_c": 22}),
        build.forecast(*scored, *unscored),
    )
    assert_same_rows(
        collect_tuples(result),
        [(0, 2, 1, -0.5, 3.5, math.sqrt(12.5)), (-1, 1, 1, 45, 45, 45)],
    )


def test_rain_forecasts_are_verified_against_any_rain_observed_that_day(run, build):
    current = build.current(
        {"weather_desc": "Light RAIN"}, {}, {"fetched_at": hour(24)}
    )
    amounts = [
        (june(1), 0.1),
        (june(1), 0),
        (june(1), 0),
        (june(1), None),
        (june(2), 2),
        (june(2), 0),
        (june(3), 5),
    ]
    forecast = build.forecast(*make_rows("forecast_date total_rain_mm", *amounts))
    result = run("rain_forecast_verification", current, forecast)
    assert_same_rows(
        collect_tuples(result), [(0, 1, 0, 2, 0, 1 / 3, 0), (1, 0, 1, 0, 1, None, 1)]
    )


def test_revisions_are_ordered_by_timestamp_fetch_id_and_day_idx(run, build):
    versions = [
        (9, 0, hour(0), 10),
        (2, 0, hour(6), 10),
        (2, 1, hour(6), 17),
        (3, 0, hour(6), 15),
    ]
    others = [{"fetched_at": hour(9)}, {"city": "B", "avg_temp_c": 999}]
    forecast = build.forecast(
        *make_rows("fetch_id day_idx fetched_at avg_temp_c", *versions), *others
    )
    expected = [("A", june(1), 4, 10, 15, 2, 7), ("B", june(1), 1, 999, 999, 0, None)]
    assert sorted(collect_tuples(run("forecast_revisions", forecast))) == expected


def test_hottest_per_country_returns_five_distinct_cities_despite_ties(run, build):
    tied = [{"city": city, "country": "X"} for city in "GFEDCB"]
    others = [
        ("B", "X", hour(1), 20),
        ("A", "X", hour(0), 30),
        ("A", "X", hour(1), 29),
        ("A", None, hour(2), 1),
    ]
    result = run(
        "hottest_per_country_day",
        build.current(*tied, *make_rows("city country fetched_at temp_c", *others)),
    )
    ranked = [
        ("X", rank, *row)
        for rank, row in enumerate(zip("ABGFE", [8, 7, 1, 2, 3]), start=1)
    ]
    assert sorted(
        collect_tuples(result, "country", "city_rank", "city", "fetch_id")
    ) == [("", 1, "A", 10), *ranked]


def test_rollup_weights_cities_equally_and_starts_weeks_on_monday(run, build):
    readings = [
        ("A", "X", hour(0), 10),
        ("A", "X", hour(48, -1), 20),
        ("B", "X", hour(0), 30),
    ]
    readings += [("A", None, hour(48), 0)]
    result = run(
        "country_rollup",
        build.current(*make_rows("city country fetched_at temp_c", *readings)),
    )
    first_week = (3, 2, 10, 30, 22.5)
    second_week = (1, 1, 0, 0, 0)
    expected = [
        ("country_week", "X", date(2024, 5, 27), *first_week),
        ("country_week", "", june(3), *second_week),
        ("country", "X", None, *first_week),
        ("country", "", None, *second_week),
        ("week", None, date(2024, 5, 27), *first_week),
        ("week", None, june(3), *second_week),
        ("all", None, None, 4, 2, 0, 30, 20),
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_wind_rose_has_all_compass_points_and_one_prevailing_direction(run, build):
    winds = [
        ("S", 10),
        ("S", 30),
        ("E", None),
        ("E", None),
        ("N", 4),
        ("n", 99),
        (None, 99),
    ]
    rows = sorted(
        collect_tuples(
            run(
                "wind_rose",
                build.current(*make_rows("wind_direction wind_speed_kmh", *winds)),
            )
        )
    )
    assert len(rows) == 16 and rows[1] == ("A", 1, "NNE", 0, 0, None, None, False)
    assert (rows[4], rows[8]) == (
        ("A", 4, "E", 2, 0.4, None, None, True),
        ("A", 8, "S", 2, 0.4, 20, 30, False),
    )


def test_correlations_use_pairwise_complete_rows(run, build):
    readings = [(1, 10, 5, 7), (2, 30, 5, 3), (3, 20, 5, None), (9, None, 5, None)]
    current = build.current(
        *make_rows("temp_c humidity wind_speed_kmh feels_like_c", *readings)
    )
    result = run("metric_correlations", current)
    expected = [
        ("temp_c", "humidity", 3, 0.5),
        ("temp_c", "wind_speed_kmh", 4, None),
        ("temp_c", "feels_like_c", 2, -1),
        ("humidity", "wind_speed_kmh", 3, None),
        ("humidity", "feels_like_c", 2, -1),
        ("wind_speed_kmh", "feels_like_c", 2, None),
    ]
    assert_same_rows(collect_tuples(result), [("", *pair) for pair in expected])


def test_density_bins_round_down_and_last_bin_includes_100_percent_humidity(run, build):
    readings = [(-0.5, 100, None), (-2, 95, 20), (0, 94, 3), (0, None, 3)]
    result = run(
        "temp_humidity_density",
        build.current(*make_rows("temp_c humidity wind_speed_kmh", *readings)),
    )
    assert sorted(collect_tuples(result)) == [(-2, 95, 2, 1, 15), (0, 90, 1, 1, 3)]


def test_upsert_keeps_existing_forecast_on_tie_and_ranks_null_day_idx_lowest(
    run, build
):
    existing = build.forecast(
        *make_rows(
            "day_idx city fetch_id avg_temp_c",
            *[(*day, 5, 0) for day in enumerate("ABC")],
        )
    )
    updates = make_rows(
        "city day_idx avg_temp_c",
        ("A", 0, 1),
        ("B", None, 2),
        ("C", 3, None),
        ("D", 0, 4),
        ("D", 0, 5),
    )
    common = {"item_type": "forecast", "fetch_id": 5, "forecast_date": "2024-06-01"}
    items = build.items(
        *[common | update for update in updates],
        common | {"city": "E", "forecast_date": "2024-6-1"},
    )
    result = sorted(
        collect_tuples(
            run("upsert_latest_forecast", existing, items),
            "city",
            "avg_temp_c",
            "change",
        )
    )
    assert result == [
        ("A", 0, "kept"),
        ("B", 0, "kept"),
        ("C", None, "updated"),
        ("D", 4, "inserted"),
    ]


def test_daylight_handles_sunset_after_midnight(run, build):
    times = [
        ("A", "02:30 AM", "12:05 AM"),
        ("A", "06:00 AM", "06:00 PM"),
        ("B", "12:05 PM", "No sunset"),
    ]
    result = run(
        "daylight_minutes", build.forecast(*make_rows("city sunrise sunset", *times))
    )
    assert sorted(collect_tuples(result)) == [
        ("A", june(1), 150, 5, 1295),
        ("B", june(1), 725, None, None),
    ]


def test_percentiles_interpolate_and_rank_includes_current_reading(run, build):
    current = build.current(
        *make_rows(
            "fetched_at temp_c",
            (hour(0), 10),
            (hour(6), 20),
            (hour(6), 40),
            (hour(3), 20),
        )
    )
    assert_same_rows(
        collect_tuples(run("city_temperature_percentiles", current)),
        [("A", 4, 11.5, 20, 37, 20, 0.75)],
    )


def test_nearest_cities_handles_antimeridian_and_breaks_ties_by_name(run, build):
    locations = [
        ("A", 0, 179.5),
        ("West", 0, 178.5),
        ("East", 0, -179.5),
        ("Twin", 0, 179.5),
        ("Unplaced", 0, 0),
    ]
    result = run(
        "nearest_cities",
        build.current(*make_rows("city latitude longitude", *locations)),
    )
    km_per_degree = 6371 * math.pi / 180
    expected = [
        ("A", 1, "Twin", 0, 20),
        ("A", 2, "East", km_per_degree, 20),
        ("A", 3, "West", km_per_degree, 20),
    ]
    assert_same_rows(
        collect_tuples(result.filter("city IN ('A', 'Unplaced')")), expected
    )


def test_forecast_audit_value_rules_and_boundaries(run, build):
    values = [
        (-60, 65, 65, 100),
        (None, 66, None, 0),
        (5, 5, 5, 101),
        (9, None, 8, None),
        (None, 9, 8, -1),
    ]
    result = run(
        "forecast_audit",
        build.forecast(
            *make_rows("min_temp_c avg_temp_c max_temp_c avg_humidity", *values)
        ),
    )
    expected = [(2, "temp_range"), (3, "humidity_range"), (4, "min_above_max")]
    expected += [(5, "humidity_range"), (5, "mean_outside")]
    assert sorted(collect_tuples(result, "fetch_id", "rule")) == expected


def test_rain_labels_use_only_next_calendar_date(run, build):
    days = [(12, "Rain"), (13, None), (14, "Fog"), (14, "Light rAIN"), (16, "Rain")]
    current = build.current(
        *[
            {"fetched_at": hour(24 * (day - 1)), "weather_desc": text}
            for day, text in days
        ]
    )
    labels = dict(
        collect_tuples(
            run("next_day_rain_model", current), "obs_date", "rained_next_day"
        )
    )
    assert labels == {june(12): False, june(13): True, june(14): None, june(16): None}


def test_ordered_scan_sorts_observations_newest_first(run, build):
    current = build.current(
        {"humidity": 7},
        *[{"fetched_at": hour(6, microseconds)} for microseconds in (0, 1, 0)],
    )
    rows = collect_tuples(run("scan_current", current, ordered=True))
    assert [row[1] for row in rows] == [3, 2, 4, 1]
    assert rows[-1] == ("A", 1, 20, None, 7, None, None, None, None, hour(0))


def test_ordered_scan_sorts_forecasts_by_city_and_date(run, build):
    forecast = build.forecast(
        {"city": "a"},
        {"forecast_date": june(2)},
        {"fetched_at": hour(6)},
        {"avg_temp_c": 7},
    )
    rows = collect_tuples(run("scan_forecast", forecast, ordered=True))
    assert [row[2] for row in rows] == [4, 3, 2, 1]
    assert rows[0] == ("A", june(1), 4, 0, hour(0), None, None, 7, None, None)


@pytest.mark.parametrize("name", ["report_hot_trend", "report_dashboard_forecast"])
def test_forecast_reports_are_sorted_for_plotting(run, build, name):
    forecast = build.forecast(
        *[
            {"city": city, "forecast_date": june(day)}
            for day in (3, 1, 2)
            for city in "AB"
        ]
    )
    result = run(name, build.current({"city": "B", "temp_c": 30}, {}), forecast)
    assert collect_tuples(result, "city", "forecast_date") == [
        (city, june(day)) for city in "BA" for day in (1, 2, 3)
    ]
