"""Tests for physical plan properties that keep the jobs efficient on large tables."""

import re

import pytest

from tests.comparing import assert_same_rows, physical_plan, collect_tuples
from tests.conftest import settings_changed
from weatherlake.catalog import named_queries
from weatherlake.ingest.payloads import (
    extract_current,
    flatten_payloads,
    deduplicate_fetches,
)
from weatherlake.ingest.validation import validate_observations
from weatherlake.operators import skew
from weatherlake.plans import histories, legacy, maintenance
from weatherlake.plans.incremental import filter_new_rows, union_with_stored
from weatherlake.quality.readings import neighbour_temperature_check
from weatherlake.schemas import PAYLOADS
from weatherlake.sources.store import Store
from weatherlake.sources.tables import read_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def plan_of(spark, awkward_tables):
    return lambda name: physical_plan(named_queries()[name](spark, awkward_tables))


@pytest.fixture
def tiny_broadcasts(spark, monkeypatch):
    """Limit broadcasts to three rows so that small inputs use the join strategies for large tables."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def columns_read(plan: str) -> set[str]:
    return {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_body_is_parsed_once_in_jvm_without_shuffle(spark, awkward_tables):
    fetches = flatten_payloads(read_table(spark, awkward_tables, PAYLOADS))
    plan = physical_plan(validate_observations(extract_current(fetches)).accepted)
    fallback_parses = re.findall(
        r"CASE WHEN \(NOT RLIKE\(body.*? THEN body#\d+ WHEN NOT RLIKE\(.*?from_json",
        plan,
    )
    assert (
        plan.count("from_json") - len(fallback_parses) == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_deduplication_drops_duplicates_and_body_column_before_shuffle(
    spark, awkward_tables
):
    plan = physical_plan(
        deduplicate_fetches(
            flatten_payloads(read_table(spark, awkward_tables, PAYLOADS))
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(fetch_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "body" not in plan.partition("Generate")[0]


@pytest.mark.parametrize("name", ["scan_current", "scan_forecast"])
def test_plain_scan_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["latest_per_city", "first_forecast_per_date"])
def test_first_row_per_key_uses_partial_aggregation_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "partial_min_by" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hottest_cities", {"city", "fetch_id", "fetched_at", "temp_c"}),
        ("heat_waves", {"city", "fetched_at", "temp_c"}),
        ("wind_rose", {"city", "wind_direction", "wind_speed_kmh"}),
        (
            "forecast_accuracy",
            {"city", "fetched_at", "temp_c", "forecast_date", "avg_temp_c"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert columns_read(plan_of(name)) == columns


@pytest.mark.parametrize("name", ["report_hot_trend", "report_dashboard_forecast"])
def test_city_filter_is_pushed_down_to_forecast_scan(plan_of, name):
    assert "PushedFilters: [In(city, [" in plan_of(name)


@pytest.mark.usefixtures("tiny_broadcasts")
def test_neighbour_check_shuffles_once_by_cell_and_each_join_side_once_by_site(
    build, stored_frames
):
    cities = [
        {"city": f"c{n}", "latitude": 5 + n / 1000, "longitude": 5 if n < 80 else 50}
        for n in range(90)
    ]
    result = neighbour_temperature_check(build.current(*cities))
    assert len(result.collect()) == 90
    plans = [
        physical_plan(df).partition("== Initial Plan ==")[0]
        for df in [*stored_frames, result]
    ]
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((.*)", "\n".join(plans))
    assert [
        sum(column in key for key in shuffle_keys)
        for column in ("city", "bucket", "cell_x", "site")
    ] == [1, 1, 1, 2]
    assert len(shuffle_keys) == 5


def test_incremental_load_pushes_id_range_down_to_history_scan(
    spark, awkward_tables, build, tmp_path
):
    store = Store(spark, str(tmp_path))
    table = histories.CURRENT_HISTORY
    histories.bootstrap_histories(store, awkward_tables)
    batch = build.current({"fetch_id": 890}, {"fetch_id": 910})
    plan = physical_plan(
        filter_new_rows(store, {table: batch}, batch, "fetch_id")[table]
    )
    assert "GreaterThanOrEqual(fetch_id,890), LessThanOrEqual(fetch_id,910)" in plan
    assert columns_read(plan) == {"fetch_id"}


@pytest.mark.usefixtures("tiny_broadcasts")
@pytest.mark.parametrize(
    ("held", "new", "shuffled"),
    [
        ([2], [1, 3, 5, 7, None], False),
        ([2, 4, 4, 6, 8], [], False),
        ([2, 4, 4, 6, 8], [5, 5, 9, None], False),
        ([2, 4, 4, 6, 8], [1, 3, 5, 5, 7, None], True),
    ],
)
def test_batch_is_shuffled_only_if_existing_and_new_ids_both_exceed_broadcast_limit(
    spark, build, tmp_path, held, new, shuffled
):
    store = Store(spark, str(tmp_path))
    table = histories.CURRENT_HISTORY
    store.append(
        {
            table: build.current(*[{"fetch_id": n} for n in held]).selectExpr(
                "*", "NULL AS item_id"
            )
        }
    )
    batch = build.frame(
        [("A", n) for n in held + new], city="string", fetch_id="bigint"
    )
    new_rows = filter_new_rows(
        store, {table: batch}, batch, "fetch_id", ids_first=True
    )[table]
    assert ("Exchange hashpartitioning" in physical_plan(new_rows)) == shuffled
    assert_same_rows(collect_tuples(new_rows), [(n, "A") for n in new])


@pytest.mark.usefixtures("tiny_broadcasts")
def test_reimport_does_not_shuffle_readings_and_appends_only_new_rows(
    spark, stored_frames, tmp_path
):
    def import_fetches(count: int) -> Store:
        # Synthetic dump with one observation and two forecast days per fetch.
        fetched_at = "2024-06-01T00:00:00+00:00"
        current = [f"{n},C{n},,,,20,,,,,,,,,{fetched_at}" for n in range(count)]
        forecast = [
            f"{2 * n + day},C{n},2024-06-0{day},,,,,,,,{fetched_at}"
            for n in range(count)
            for day in (1, 2)
        ]
        for table, lines in {
            legacy.DUMPED_CURRENT: current,
            legacy.DUMPED_FORECAST: forecast,
        }.items():
            (tmp_path / table.name).write_text(
                "\n".join([",".join(table.columns), *reversed(lines)])
            )
        return legacy.import_dump(spark, str(tmp_path), str(tmp_path / "store"))

    import_fetches(5)
    stored_frames.clear()
    import_fetches(5)
    shuffle_plans = [
        plan
        for plan in map(physical_plan, stored_frames)
        if "Exchange hashpartitioning" in plan
    ]
    assert columns_read("\n".join(shuffle_plans)) == {
        "id",
        "fetch_id",
        "city",
        "fetched_at",
        "reason",
    }

    store = import_fetches(6)
    assert collect_tuples(histories.scan_current(store).sort("fetch_id"), "city") == [
        (f"C{n}",) for n in range(6)
    ]
    days = collect_tuples(
        histories.scan_forecast(store).sort("fetch_id", "day_idx"), "city", "day_idx"
    )
    assert days == [(f"C{n}", day) for n in range(6) for day in (0, 1)]


@pytest.mark.usefixtures("tiny_broadcasts")
def test_fits_broadcast_stops_scanning_once_limit_is_exceeded(spark):
    fits = [
        skew.fits_broadcast(spark.range(row_count), stop_early=True)
        for row_count in (0, 3, 4)
    ]
    assert fits == [True, True, False]
    fails_on_full_scan = spark.range(0, 100, 1, 10).filter(
        "assert_true(id < 10) IS NULL"
    )
    assert not skew.fits_broadcast(fails_on_full_scan, stop_early=True)


def test_refresh_reads_only_affected_date_partitions(spark, build, tmp_path):
    store = Store(spark, str(tmp_path))
    table = maintenance.DAILY_SUMMARY
    maintenance.init_daily_summary(store, build.current({}))
    plan = physical_plan(union_with_stored(store, table, store.read(table)))
    assert re.search(r"PartitionFilters: \[[^\]]*obs_date#\d+ = 2024-06-01", plan)
