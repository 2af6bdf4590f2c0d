import random
import re
import statistics
from collections import defaultdict

import pytest

from tests.building import hour, june, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    count_operator_output_rows,
    collect_tuples,
)
from weatherlake.quality import queries
from weatherlake.quality.coverage import city_freshness, city_name_variants
from weatherlake.quality.feed import fetch_outages, payload_key_census
from weatherlake.quality.normals import clipped_city_normals
from weatherlake.quality.readings import (
    forecast_audit,
    neighbour_temperature_check,
    stuck_readings,
    temperature_spikes,
)
from weatherlake.schemas import LOCATIONS, WEATHER_CURRENT
from weatherlake.sources.tables import read_table


def test_reading_becomes_stale_just_after_threshold(build):
    current = build.current(
        {"fetched_at": hour(48)},
        {"city": "B"},
        {"city": "C", "fetched_at": hour(0, -1)},
    )
    freshness = city_freshness(
        build.table(LOCATIONS, [{"city": "A"}, {"city": "D"}]), current
    )
    expected = [
        ("A", True, "fresh"),
        ("B", False, "fresh"),
        ("C", False, "stale"),
        ("D", True, "never"),
    ]
    assert sorted(collect_tuples(freshness, "city", "listed", "status")) == expected


def test_name_variants_normalise_case_unicode_and_spaces_but_keep_accents(build):
    composed = "Café Noir"
    decomposed = " CAFÉ  NOIR"
    current = build.current(
        {"city": composed}, {"city": "Cafe Noir"}, {"city": "Café\tNoir"}
    )
    variants = city_name_variants(
        build.table(LOCATIONS, [{"city": decomposed}]), current
    )
    assert sorted(collect_tuples(variants)) == [
        (decomposed, "café noir", 0, composed),
        (composed, "café noir", 1, composed),
    ]


def test_outage_requires_two_distinct_consecutive_failures(build):
    errors = [None, "timeout", None, "timeout", "HTTP 500", None, "timeout", "timeout"]
    rows = [
        {"fetch_id": n, "fetched_at": hour(n), "error": error}
        for n, error in enumerate(errors)
    ]
    outages = fetch_outages(build.payloads(*rows, rows[1]))
    assert sorted(collect_tuples(outages)) == [
        ("A", 3, hour(3), hour(4), 2, hour(5)),
        ("A", 6, hour(6), hour(7), 2, None),
    ]


def test_key_census_finds_nested_keys_and_ignores_string_values(build):
    # Synthetic JSON that is unusual but valid.
    json_body = r'{"a" : [[{"b": null}], 1e5, {"B": {}}], "1": "\"no\": {\\", "a": {"c\"": []}, "é": "'
    json_body += "x" * 200_000 + '"}'
    key_counts = payload_key_census(build.payloads({"body": json_body}))
    assert dict(collect_tuples(key_counts, "key_path", "payloads")) == dict.fromkeys(
        ["a", "a.b", "a.B", 'a.c"', "1", "é"], 1
    )


def test_forecast_audit_flags_duplicate_dates_only_within_a_fetch(build):
    days = [(1, 0, 1), (1, 1, 65), (2, 0, 1), (2, 1, 2), (2, 2, 1), (2, 3, 1)]
    forecast = build.forecast(
        *[
            {"fetch_id": n, "day_idx": idx, "forecast_date": june(day)}
            for n, idx, day in days
        ]
    )
    violations = collect_tuples(forecast_audit(forecast), "fetch_id", "day_idx", "rule")
    assert sorted(violations) == [(2, 2, "repeated_date"), (2, 3, "repeated_date")]


def test_spike_detection_keeps_flagged_readings_as_neighbours(build):
    current = build.current(*[{"temp_c": temp} for temp in (50, 0, 20, 0, 19.9, 0, 50)])
    assert sorted(collect_tuples(temperature_spikes(current), "fetch_id")) == [
        (2,),
        (3,),
    ]


def test_stuck_readings_uses_null_safe_equality(build):
    current = build.current(
        *[{"humidity": humidity} for humidity in (None, None, None, 0, 0, None)]
    )
    assert collect_tuples(stuck_readings(current), "first_fetch_id", "readings") == [
        (1, 3)
    ]


def test_neighbour_median_excludes_own_reading(build):
    readings = [
        ("A", 179.9, 40),
        ("B", -179.9, 10),
        ("C", -179.9, 20),
        ("far", 178.0, 0),
    ]
    current = build.current(
        *[
            {"city": c, "latitude": 5, "longitude": lon, "temp_c": t}
            for c, lon, t in readings
        ]
    )
    actual = collect_tuples(
        neighbour_temperature_check(current),
        "city",
        "neighbours",
        "median_temp_c",
        "suspect",
    )
    assert sorted(actual) == [
        ("A", 2, 15, True),
        ("B", 2, 30, True),
        ("C", 2, 25, False),
    ]


def test_neighbour_check_handles_nulls_duplicate_ids_and_signed_zero(build):
    rows = [
        (1, "A", 0.0, 10),
        (1, "A", 0.0, 10),
        (1, "B", -0.0, 20),
        (2, None, 0.1, 30),
        (3, None, 0.1, 60),
    ]
    rows += [(4, "no temperature", 0.1, None), (5, "no place", None, 60)]
    readings = [
        dict(zip(["fetch_id", "city", "latitude", "temp_c"], row), longitude=5)
        for row in rows
    ]
    current = build.current(
        *readings, *[row | {"fetched_at": None} for row in readings]
    )
    actual = collect_tuples(
        neighbour_temperature_check(current),
        "fetch_id",
        "city",
        "neighbours",
        "median_temp_c",
    )
    assert_same_rows(
        actual,
        [
            (1, "A", 3, 20),
            (1, "B", 3, 10),
            (2, None, 3, 10),
            (4, "no temperature", 3, 20),
        ],
    )
    assert neighbour_temperature_check(current.limit(0)).isEmpty()


def test_neighbour_median_counts_equal_colocated_readings_and_sorts_nulls_first(build):
    temps = [None] * 4 + [10] * 38 + [20] * 40
    coordinates = {"latitude": 5, "longitude": 5}
    current = build.current(
        *[
            {"city": f"c{n}", "temp_c": temp, **coordinates}
            for n, temp in enumerate(temps)
        ]
    )
    assert (
        collect_tuples(
            neighbour_temperature_check(current), "neighbours", "median_temp_c"
        )
        == [(81, 10)] * 82
    )


def test_neighbour_medians_in_dense_region_match_all_pairs_sql(spark, tmp_path):
    rng = random.Random(5)
    cities = [
        {
            "fetch_id": n,
            "city": f"c{n}",
            "fetched_at": hour(0),
            "latitude": rng.gauss(35, stddev),
            "longitude": rng.gauss(51, stddev),
            "temp_c": round(rng.uniform(0, 50), rng.choice([0, 6])),
        }
        for n, stddev in enumerate([0.0] * 50 + [0.05] * 500 + [0.4] * 300)
    ]
    tables = write_tables(tmp_path, {WEATHER_CURRENT: cities})
    assert_matches_sql(
        queries.neighbour_temperature_check(spark, tables),
        "neighbour_temperature_check",
        tables,
    )


def brute_force_sigma_clip(readings):
    temps_by_city = defaultdict(list)
    for city, temp in readings:
        temps_by_city[city].append(temp)
    for city, temps in temps_by_city.items():
        inliers, previous = temps, None
        while len(inliers) > 1 and inliers != previous:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            inliers, previous = [
                temp for temp in inliers if abs(temp - mean) <= 3 * stddev
            ], inliers
        yield city, len(temps), len(inliers), statistics.mean(inliers), (
            statistics.stdev(inliers) if len(inliers) > 1 else None
        )


@pytest.mark.usefixtures("heavy_keys_split")
def test_sigma_clipping_matches_brute_force(build):
    rng = random.Random(2)
    temps_by_city = {
        "single": [7.5],
        "constant": [0.1] * 30,
        "constant once clipped": [0.1] * 30 + [60.0],
        "on the limit": [0.0] * 17 + [1.0, -1.0],
        "one more each pass": [rng.gauss(0, 1e-3) for _ in range(20)]
        + [4.0**-power * 60 for power in range(6)],
        "heavy tails": [20 + rng.gauss(0, 1) ** 3 for _ in range(300)],
    }
    readings = [(city, temp) for city, temps in temps_by_city.items() for temp in temps]
    actual = clipped_city_normals(
        build.current(*[{"city": city, "temp_c": temp} for city, temp in readings])
    )
    assert_same_rows(collect_tuples(actual), brute_force_sigma_clip(readings))


def test_sigma_clipping_matches_brute_force_on_sample_tables(spark, sample_tables):
    readings = collect_tuples(
        read_table(spark, sample_tables, WEATHER_CURRENT), "city", "temp_c"
    )
    assert_same_rows(
        collect_tuples(queries.clipped_city_normals(spark, sample_tables)),
        brute_force_sigma_clip(readings),
    )


def test_key_census_skips_malformed_bodies_and_parses_each_structure_once(build):
    # Synthetic bodies that differ only in their values, including numeric literals and strings that look like JSON.
    rows = [
        {"body": f'{{"a":{n}.5e1,"b": "é\\":{n},\\"c\\":{{","k\\":1":null}}'}
        for n in range(200)
    ]
    key_counts = payload_key_census(
        build.payloads(*rows, {"body": '{}],"complete":true}'})
    )
    assert dict(collect_tuples(key_counts, "key_path", "payloads")) == {
        "a": 200,
        "b": 200,
        'k":1': 200,
    }
    assert (
        count_operator_output_rows(
            key_counts, "ArrowEvalPython", "pythonNumRowsReceived"
        )
        == 1
    )


@pytest.mark.usefixtures("heavy_keys_split")
def test_sigma_clipping_salts_join_for_skewed_city(build, stored_frames):
    temps = [20 + n / 1000 for n in range(300)]
    normals = clipped_city_normals(
        build.current(*[{"temp_c": temp} for temp in [*temps, 60]])
    )
    assert_same_rows(
        collect_tuples(normals),
        [("A", 301, 300, statistics.mean(temps), statistics.stdev(temps))],
    )
    assert any(
        re.search(r"Join \[city#\d+, _salt", physical_plan(df)) for df in stored_frames
    )
