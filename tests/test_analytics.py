import random
from datetime import date
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.building import hour, june
from tests.comparing import assert_same_rows, collect_tuples
from weatherlake.analytics import (
    daily,
    estimates,
    forecasts,
    queries,
    run_kpis,
    spatial,
    summaries,
    timelines,
)
from weatherlake.schemas import METRICS, WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.sources.tables import read_table


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(tables):
    pdf = pd.read_parquet(f"{tables}/{WEATHER_CURRENT.name}.parquet")
    return pdf.assign(country=pdf.country.fillna(""), obs_date=pdf.fetched_at.dt.date)


def test_reverting_to_previous_location_creates_new_version(build):
    latitudes = [1, 0, 1, 2, 1]
    rows = [
        {"fetched_at": hour(n), "country": "X", "latitude": lat, "longitude": 0}
        for n, lat in enumerate(latitudes)
    ]
    history_df = timelines.area_change_history(build.current(*rows))
    versions = collect_tuples(history_df, "version", "latitude", "valid_to", "readings")
    assert sorted(versions) == [(1, 1, hour(3), 2), (2, 2, hour(4), 1), (3, 1, None, 1)]


def test_rolling_window_includes_both_bounds_and_tied_timestamps(build):
    timestamps = [hour(5, -1), hour(5), hour(77), hour(77)]
    current_df = build.current(
        *[{"fetched_at": ts, "temp_c": 3 * n} for n, ts in enumerate(timestamps)]
    )
    windows = collect_tuples(
        timelines.rolling_temperature(current_df).drop("city", "fetched_at")
    )
    assert sorted(windows) == [
        (1, 1, 0, 0, 0),
        (2, 2, 1.5, 0, 3),
        (3, 3, 6, 3, 9),
        (4, 3, 6, 3, 9),
    ]


def test_day_without_readings_ends_heat_wave(build):
    highs = {1: 32, 2: 35, 3: 35, 5: 40, 6: 40, 7: 31.9}
    current_df = build.current(
        *[
            {"fetched_at": hour(24 * day - 1), "temp_c": high}
            for day, high in highs.items()
        ]
    )
    assert collect_tuples(daily.heat_waves(current_df)) == [
        ("A", june(1), june(3), 3, 35, june(2))
    ]


@pytest.mark.parametrize("weight", [0.0001, 0.3, 1.0])
def test_exponential_smoothing_matches_recurrence_over_long_series(build, weight):
    rng = random.Random(4)
    means = [rng.uniform(-10, 40) for _ in range(5000)]
    current_df = build.current(
        *[{"fetched_at": hour(24 * n), "temp_c": mean} for n, mean in enumerate(means)]
    )
    smoothed_df = daily.smoothed_temperature(current_df, weight).orderBy("obs_date")
    actual = [value for (value,) in collect_tuples(smoothed_df, "smoothed_c")]
    expected = accumulate(means, lambda acc, mean: weight * mean + (1 - weight) * acc)
    assert actual == pytest.approx(list(expected), abs=1e-9)


def test_as_of_join_uses_latest_strictly_earlier_forecast_even_with_null_values(build):
    forecast_df = build.forecast(
        {"min_temp_c": 20, "max_temp_c": 20}, {"fetched_at": hour(6), "min_temp_c": 30}
    )
    current_df = build.current({}, {"fetched_at": hour(6)}, {"fetched_at": hour(6, 1)})
    joined_rows = collect_tuples(
        forecasts.forecast_in_force(current_df, forecast_df),
        "fetch_id",
        "forecast_fetch_id",
        "in_band",
    )
    assert sorted(joined_rows) == [(1, None, None), (2, 1, True), (3, 2, None)]


def test_degree_days_use_daily_means_and_aggregate_by_month(build):
    readings = [
        (hour(0, -1), 10),
        (hour(0), 14),
        (hour(6), 26),
        (hour(24), 17),
        (hour(72), 18),
    ]
    monthly_df = daily.degree_days(
        build.current(*[{"fetched_at": ts, "temp_c": temp} for ts, temp in readings])
    )
    assert sorted(collect_tuples(monthly_df)) == [
        ("A", date(2024, 5, 1), 1, 8, 0),
        ("A", june(1), 3, 1, 2),
    ]


def test_forecast_skill_uses_day_before_issue_as_persistence_baseline(build):
    current_df = build.current(
        *[
            {"fetched_at": hour(24 * day), "temp_c": temp}
            for day, temp in enumerate([10, 10, 18])
        ]
    )
    forecast_rows = [
        (24, 2, 11),
        (24, 3, 17),
        (30, 3, 21),
        (24, 3, 999),
        (24, 4, 18),
        (0, 3, 18),
        (48, 2, 10),
    ]
    forecast_df = build.forecast(
        *[
            {
                "fetched_at": hour(issue_hour),
                "forecast_date": june(day),
                "avg_temp_c": temp,
            }
            for issue_hour, day, temp in forecast_rows
        ]
    )
    assert sorted(
        collect_tuples(forecasts.forecast_skill(forecast_df, current_df))
    ) == [(0, 1, 1, 0, None), (1, 2, 2, 8, 0.75)]


def test_diurnal_cycle_aligns_opposite_longitudes_by_local_solar_time(build):
    readings = [
        ("A", 0, 0, 10),
        ("A", 0, 12, 20),
        ("B", -180, 0, 32),
        ("B", -180, 12, 30),
        ("noon only", 0, 12, 50),
    ]
    current_df = build.current(
        *[
            {
                "city": city,
                "latitude": 5,
                "longitude": lon,
                "fetched_at": hour(utc_hour),
                "temp_c": temp,
            }
            for city, lon, utc_hour, temp in readings
        ]
    )
    assert sorted(collect_tuples(summaries.diurnal_cycle(current_df))) == [
        ("", 0, 2, 2, -3),
        ("", 12, 2, 2, 3),
    ]


def test_run_kpis_forward_fill_latest_reading_per_city(build):
    runs_df = build.runs(
        *[{"fetched_at": hour(run_hour)} for run_hour in (-1, 0, 100, 200)]
    )
    current_df = build.current(
        {"temp_c": 30}, {"city": "B"}, {"fetched_at": hour(150), "temp_c": 10}
    )
    kpis = collect_tuples(
        run_kpis.kpis_after_each_run(runs_df, current_df),
        "run_seq",
        "cities",
        "mean_temp_c",
        "hottest_city",
    )
    assert sorted(kpis) == [
        (1, 0, None, None),
        (2, 2, 25, "A"),
        (3, 2, 25, "A"),
        (4, 2, 15, "B"),
    ]


def test_hot_regions_connect_transitively_and_split_at_city_below_threshold(build):
    longitudes = [(172 + 0.44 * n + 180) % 360 - 180 for n in range(40)]
    temps = [30] * 25 + [29.9] + [30] * 13 + [44]
    current_df = build.current(
        *[
            {"city": f"c{n}", "latitude": 1, "longitude": longitudes[n], "temp_c": temp}
            for n, temp in enumerate(temps)
        ]
    )
    regions_df = spatial.hot_regions(current_df).drop("city", "temp_c").distinct()
    assert sorted(collect_tuples(regions_df)) == [("c0", 25, 30), ("c39", 14, 31)]


def test_city_at_pole_contributes_to_all_northernmost_grid_nodes(build):
    grid_df = spatial.temperature_grid(
        build.current({"latitude": 90, "longitude": 12.3})
    )
    assert sorted(collect_tuples(grid_df)) == [
        (179, lon_idx, 1, 20) for lon_idx in range(-360, 360)
    ]


def test_approx_quantile_rank_error_is_within_half_percent(spark, tables, readings):
    actual_pdf = queries.approx_metric_quantiles(spark, tables).toPandas()
    grouped_values = (
        readings.melt("country", list(METRICS), "metric")
        .dropna()
        .groupby(["country", "metric"])
        .value
    )
    assert len(actual_pdf) == len(estimates.PERCENTS) * grouped_values.ngroups
    for key, group_pdf in actual_pdf.sort_values("pct").groupby(["country", "metric"]):
        sorted_values = np.sort(grouped_values.get_group(key))
        assert (
            group_pdf.readings == len(sorted_values)
        ).all() and group_pdf.estimate.is_monotonic_increasing
        assert (
            sorted_values.searchsorted(group_pdf.estimate, "left")
            <= (group_pdf.pct / 100 + 0.005) * len(sorted_values) + 1
        ).all()
        assert (
            sorted_values.searchsorted(group_pdf.estimate, "right")
            >= (group_pdf.pct / 100 - 0.005) * len(sorted_values) - 1
        ).all()


def test_approx_distinct_city_counts_are_close_to_exact_counts(spark, tables, readings):
    actual = collect_tuples(queries.approx_cities_reporting(spark, tables))
    assert sorted(row[0] for row in actual) == sorted(set(readings.obs_date))
    for day, row_count, cities_day, cities_week in actual:
        day_pdf = readings[readings.obs_date == day]
        week_pdf = readings[readings.obs_date.between(day - pd.Timedelta(days=6), day)]
        assert row_count == len(day_pdf)
        assert [cities_day, cities_week] == pytest.approx(
            [day_pdf.city.nunique(), week_pdf.city.nunique()], 0.05, 2
        )


def test_city_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    current_df = spark.range(300_000).select(
        col("id").cast("string").alias("city"), lit(hour(0)).alias("fetched_at")
    )
    sketches_df = estimates.daily_city_sketches(current_df)
    assert len(sketches_df.first()["cities"]) < 20_000
    assert estimates.approx_cities_reporting(sketches_df).first()[
        "cities_week"
    ] == pytest.approx(300_000, rel=0.03)


def test_most_polled_cities_match_exact_counts(spark, tables):
    counts = pd.read_parquet(
        f"{tables}/{WEATHER_FORECAST.name}.parquet"
    ).city.value_counts()
    expected = [
        (city, row_count, counts.sum())
        for city, row_count in counts.items()
        if row_count * 1000 >= counts.sum()
    ]
    assert_same_rows(
        collect_tuples(queries.approx_most_polled_cities(spark, tables)), expected
    )


def test_most_polled_cities_are_found_when_cardinality_exceeds_counter_limit(build):
    cities = (
        ["big"] * 1000
        + ["on the limit"] * 300
        + ["just under"] * 299
        + [f"c{n}" for n in range(1401)]
    )
    random.Random(6).shuffle(cities)
    heavy_hitters_df = estimates.approx_most_polled_cities(
        build.forecast(*[{"city": city} for city in cities]), one_in=10
    )
    assert sorted(collect_tuples(heavy_hitters_df)) == [
        ("big", 1000, 3000),
        ("on the limit", 300, 3000),
    ]


def test_stratified_sample_is_representative_weighted_and_independent_of_row_order(
    spark, tables, readings
):
    sample_df = queries.bubble_sample(spark, tables)
    shuffled_df = (
        read_table(spark, tables, WEATHER_CURRENT)
        .repartition(5)
        .sortWithinPartitions("city")
    )
    assert_same_rows(
        collect_tuples(estimates.bubble_sample(shuffled_df)), collect_tuples(sample_df)
    )
    samples_by_country = sample_df.toPandas().groupby("country")
    for country, eligible_pdf in readings[readings.humidity.notna()].groupby("country"):
        sampled_pdf = samples_by_country.get_group(country)
        assert (
            len(sampled_pdf)
            == len(set(sampled_pdf.fetch_id) & set(eligible_pdf.fetch_id))
            == min(200, len(eligible_pdf))
        )
        assert sampled_pdf.weight.sum() == pytest.approx(len(eligible_pdf))
        for column in ("temp_c", "fetch_id"):
            sorted_values = np.sort(eligible_pdf[column])
            ecdfs = [
                np.sort(pdf[column]).searchsorted(sorted_values, "right") / len(pdf)
                for pdf in (sampled_pdf, eligible_pdf)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2
