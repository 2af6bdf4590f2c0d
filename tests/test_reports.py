"""Tests for the reports, using a seven-city history with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import col

from tests.building import hour, june
from tests.comparing import assert_same_rows, collect_tuples
from weatherlake.ingest.validation import validate_observations
from weatherlake.reports import charts, dashboard
from weatherlake.reports.forecasts import dedup_forecast, get_latest_outlook
from weatherlake.reports.snapshot import (
    find_extremes,
    first_cities,
    hottest_cities,
    latest_per_city,
    metric_bounds,
)
from weatherlake.session import materialize

COLUMNS = (
    "fetch_id",
    "city",
    "fetched_at",
    "temp_c",
    "feels_like_c",
    "humidity",
    "wind_speed_kmh",
)
OBSERVATIONS = [
    (1, "A", hour(6), 30, 29, 20, 10),
    (2, "B", hour(6), 41, 44, 15, 22),
    (11, "A", hour(30), 32, 31, 18, 12),
    (12, "B", hour(30), 70, 70, 10, 5),
    (13, "C", hour(30), 32, 35, 60, None),
    (14, "D", hour(30), 18, 17, 90, 4),
    (15, "E", hour(30), 25, 25, None, 24),
    (16, "F", hour(30), 21, 20, 45, 8),
    (17, "G", hour(30), 18, 16, 90, 14),
]


@pytest.fixture(scope="module")
def snapshot(build):
    observations = build.current(*[dict(zip(COLUMNS, row)) for row in OBSERVATIONS])
    return materialize(latest_per_city(validate_observations(observations).accepted))


@pytest.fixture(scope="module")
def forecast(build):
    fetches = [(1, hour(6), 1, 20.0), (11, hour(30), 2, 25.0)]
    return build.forecast(
        *[
            {
                "fetch_id": fetch_id,
                "fetched_at": fetched_at,
                "day_idx": n,
                "forecast_date": june(first_day + n),
                "avg_temp_c": mean,
            }
            for fetch_id, fetched_at, first_day, mean in fetches
            for n in range(3)
        ]
    )


def only(snapshot, cities):
    return snapshot.filter(col("city").isin(*cities))


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (dashboard.actual_vs_feels, "ACDEFGB"),
        (charts.report_temp_comparison, "DGFEACB"),
        (charts.report_humidity_ranking, "BAFCDGE"),
        (dashboard.report_wind_ranking, "DFAGBEC"),
        (hottest_cities, "BACEF"),
        (first_cities, "ACDEF"),
    ],
)
def test_rankings_are_sorted_by_rank(snapshot, report, order):
    assert collect_tuples(report(snapshot), "city_rank", "city") == list(
        enumerate(order, start=1)
    )


def test_snapshot_falls_back_to_previous_reading_when_latest_is_rejected(snapshot):
    assert collect_tuples(only(snapshot, "B"), "fetch_id", "temp_c") == [(2, 41.0)]


def test_latest_per_city_breaks_ties_by_lowest_id_and_preserves_nulls(build):
    current = build.current(
        {"fetched_at": hour(6)}, {"fetched_at": hour(6), "humidity": 2}, {"humidity": 3}
    )
    assert collect_tuples(latest_per_city(current), "fetch_id", "humidity") == [
        (1, None)
    ]


def test_means_are_computed_over_snapshot(snapshot):
    assert_same_rows(
        collect_tuples(charts.report_temp_comparison(snapshot), "mean_temp_c"),
        [(187 / 7,)] * 7,
    )
    assert ("humidity", 7, 6, 15.0, 90.0, 53.0) in collect_tuples(
        metric_bounds(snapshot)
    )


def test_extremes_break_ties_by_first_city(snapshot):
    assert collect_tuples(find_extremes(snapshot)) == [
        ("Hottest", "B", 41.0, "41.0 °C"),
        ("Coolest", "D", 18.0, "18.0 °C"),
        ("Moistest", "D", 90.0, "90 %"),
        ("Windiest", "E", 24.0, None),
    ]


def test_all_null_metric_produces_empty_kpi_card(snapshot):
    assert ("Moistest", None, None, None) in collect_tuples(
        dashboard.report_kpis(only(snapshot, "E"))
    )


def test_heatmap_normalises_each_metric_independently(snapshot):
    cells = charts.report_heatmap(snapshot).filter(col("metric") == "Humidity (%)")
    assert_same_rows(
        collect_tuples(cells, "city", "normalised"),
        zip("ABCDEFG", [0.04, 0, 0.6, 1, None, 0.4, 1]),
    )


def test_bubble_sizes(snapshot):
    sizes = dict(collect_tuples(charts.report_bubble(snapshot), "city", "bubble_size"))
    assert sizes == pytest.approx(
        dict(zip("ABCDEFG", [660, 1360, 520, 100, 1500, 380, 800]))
    )


def test_imputed_wind_speed_can_be_legend_bound(snapshot):
    legend = charts.report_bubble_legend(only(snapshot, "BC"))
    expected = [("Low wind (10 km/h)", 100), ("High wind (22 km/h)", 1500)]
    assert_same_rows(collect_tuples(legend, "label", "bubble_size"), expected)


def test_single_city_has_null_normalised_values_and_minimum_bubble_size(snapshot):
    assert (
        collect_tuples(charts.report_heatmap(only(snapshot, "A")), "normalised")
        == [(None,)] * 4
    )
    assert collect_tuples(charts.report_bubble(only(snapshot, "A")), "bubble_size") == [
        (100.0,)
    ]


def test_trend_keeps_first_forecasts_and_original_city_ranks(snapshot, forecast):
    trend = collect_tuples(
        charts.report_hot_trend(snapshot, forecast),
        "city_rank",
        "city",
        "forecast_date",
        "avg_temp_c",
    )
    assert sorted(trend) == [
        (2, "A", june(day), mean) for day, mean in [(1, 20), (2, 20), (3, 20), (4, 25)]
    ]


def test_dedup_forecast_supports_keep_last_and_rejects_invalid_option(forecast):
    means = dict(
        collect_tuples(
            dedup_forecast(forecast, keep="last"), "forecast_date", "avg_temp_c"
        )
    )
    assert means == {june(1): 20, june(2): 25, june(3): 25, june(4): 25}
    with pytest.raises(ValueError, match="keep"):
        dedup_forecast(forecast, keep="any")


def test_outlook_matches_exact_city_names_without_duplicating_rows(build, forecast):
    assert (
        collect_tuples(
            get_latest_outlook(forecast, build.frame([("A",), ("A",)], city="string")),
            "fetch_id",
        )
        == [(11,)] * 3
    )
    assert get_latest_outlook(
        forecast, build.frame([("a",), ("A ",)], city="string")
    ).isEmpty()


def test_dashboard_has_all_panels_with_same_timestamp(snapshot, forecast):
    panels = (
        dashboard.report_dashboard(snapshot, forecast, hour(30.5))
        .groupBy("panel", "generated_at")
        .count()
    )
    row_counts = {"feels": 14, "forecast": 4, "kpi": 3, "wind": 7}
    assert sorted(collect_tuples(panels)) == [
        (panel, "2024-06-02 06:30 UTC", count) for panel, count in row_counts.items()
    ]
