import json
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.building import body, hour, june, write_tables
from tests.comparing import records, collect_tuples
from weatherlake.plans import accounting, histories, maintenance, reporting
from weatherlake.plans.histories import (
    CURRENT_HISTORY,
    FORECAST_HISTORY,
    ITEM_QUARANTINE,
    PAYLOAD_QUARANTINE,
)
from weatherlake.schemas import WEATHER_CURRENT
from weatherlake.sources.store import Store

OUT_OF_RANGE_TEMP_BODY = body({"current_condition.0.temp_C": "70"})


@pytest.fixture
def store(spark, tmp_path):
    return histories.open_histories(spark, str(tmp_path / "store"))


def ids(store, table, column="fetch_id"):
    return sorted(
        value
        for (value,) in collect_tuples(
            Store(store.spark, store.root).read(table), column
        )
    )


def test_incremental_loads_append_without_duplicates(store, build):
    rows = [{}, {"fetch_id": 1}, {"error": "timeout"}, {"body": OUT_OF_RANGE_TEMP_BODY}]
    histories.load_payloads(store, build.payloads(*rows))
    histories.load_payloads(store, build.payloads(*rows, {"fetched_at": hour(6)}))
    assert ids(store, CURRENT_HISTORY) == [1, 5]
    assert ids(store, FORECAST_HISTORY) == [1, 4, 5]
    assert ids(store, PAYLOAD_QUARANTINE) == [3, 4]
    assert sorted(collect_tuples(accounting.run_accounts(store))) == [
        (hour(0), 3, 1, 0, 1, 1, 2, 0),
        (hour(6), 1, 0, 0, 1, 0, 1, 0),
    ]


def test_quarantine_records_reasons_and_invalid_values(store, build):
    invalid_date_body = body({"weather.0.date": "today"})
    histories.load_payloads(
        store,
        build.payloads(
            {"error": "HTTP 503"},
            {"body": OUT_OF_RANGE_TEMP_BODY},
            {"body": invalid_date_body},
        ),
    )
    quarantined_rows = collect_tuples(
        store.read(PAYLOAD_QUARANTINE), "reason", "content_json"
    )
    content_by_reason = {reason: json.loads(text) for reason, text in quarantined_rows}
    assert content_by_reason["request_failed"]["error"] == "HTTP 503"
    assert content_by_reason["temp_c"]["temp_c"] == 70
    assert content_by_reason["invalid_date"]["date_text"] == "today"


def test_payload_with_null_city_fails_entire_load(store, build):
    with pytest.raises(PySparkException, match="city must not be null"):
        histories.load_payloads(store, build.payloads({}, {"city": None}))
    assert ids(store, CURRENT_HISTORY) == ids(store, FORECAST_HISTORY) == []


def test_null_item_ids_raise_instead_of_being_deduplicated(store, build):
    with pytest.raises(Exception, match="item_id must not be null"):
        histories.load_items(store, build.items({"item_id": None}, {"item_id": None}))
    assert ids(store, CURRENT_HISTORY) == []


def test_fetches_are_deduplicated_per_history_table(store, build, tmp_path):
    histories.bootstrap_histories(
        store,
        write_tables(
            tmp_path, {WEATHER_CURRENT: records(build.current({"fetch_id": 7}))}
        ),
    )
    forecast = {
        "fetch_id": 7,
        "item_type": "forecast",
        "forecast_date": "2024-06-01",
        "max_temp_c": float("nan"),
    }
    for _ in range(2):
        histories.load_items(
            store, build.items({"fetch_id": 7}, forecast, {"item_type": "alert"})
        )
    assert collect_tuples(store.read(CURRENT_HISTORY), "fetch_id", "item_id") == [
        (7, None)
    ]
    assert collect_tuples(
        store.read(FORECAST_HISTORY), "fetch_id", "item_id", "max_temp_c"
    ) == [(7, 2, None)]
    assert ids(store, ITEM_QUARANTINE, "item_id") == [3]


@pytest.mark.parametrize("skewed", [False, True])
def test_late_arriving_forecast_day_is_appended_to_existing_fetch_once(
    store, build, request, skewed
):
    if skewed:
        request.getfixturevalue("heavy_keys_split")

    def make_item(item_id, day_idx, day_of_month, fetch_id=7):
        key_fields = {
            "fetch_id": fetch_id,
            "day_idx": day_idx,
            "forecast_date": str(june(day_of_month)),
        }
        return {"item_id": item_id, "item_type": "forecast", **key_fields}

    histories.load_items(store, build.items(make_item(1, 0, 1), make_item(2, None, 2)))
    duplicate_by_index = make_item(3, 0, 9)
    duplicates_by_date = [make_item(4, None, 1), make_item(5, None, 2)]
    late_items = [
        make_item(6, 1, 1),
        make_item(7, 2, 2),
        make_item(8, None, 3),
        make_item(9, 0, 1, fetch_id=8),
    ]
    for _ in range(2):
        histories.load_items(
            store, build.items(duplicate_by_index, *duplicates_by_date, *late_items * 4)
        )
        assert ids(store, FORECAST_HISTORY, "item_id") == [1, 2, 6, 7, 8, 9]


def test_run_is_loaded_into_both_histories_only_after_closing(store, build):
    payloads_df = build.payloads({}, {"fetched_at": hour(6)}, {"fetched_at": hour(6)})
    histories.load_closed_runs(store, payloads_df, build.runs({"fetched_at": hour(6)}))
    assert ids(store, CURRENT_HISTORY) == ids(store, FORECAST_HISTORY) == [1]
    histories.load_closed_runs(
        store, payloads_df, build.runs({"fetched_at": hour(6), "closed_at": hour(7)})
    )
    assert ids(store, CURRENT_HISTORY) == ids(store, FORECAST_HISTORY) == [1, 2, 3]


@pytest.mark.parametrize(
    ("written", "failing"), list(permutations([CURRENT_HISTORY, FORECAST_HISTORY]))
)
def test_backfill_resumes_after_partially_written_batch(
    store, build, monkeypatch, written, failing
):
    batches = [build.payloads({"fetch_id": n}, {"fetch_id": n + 1}) for n in (1, 2, 3)]
    original_write_load = store.write_load

    def fail_in_second_batch(table, df):
        if table == failing and store.loads(table):
            raise OSError("lost the file system")
        return original_write_load(table, df)

    def count_load_dirs():
        return len(list(Path(store.root, written.name).iterdir()))

    monkeypatch.setattr(store, "write_load", fail_in_second_batch)
    with pytest.raises(OSError):
        histories.backfill(store, "job", batches)
    assert count_load_dirs() == 2 and ids(store, written) == ids(store, failing) == [
        1,
        2,
    ]

    histories.backfill(Store(store.spark, store.root), "job", batches)
    assert count_load_dirs() == 4 and ids(store, written) == ids(store, failing) == [
        1,
        2,
        3,
        4,
    ]


def test_reports_are_overwritten_after_incremental_loads(spark, store, build, tmp_path):
    def run_and_count_rows(*rows):
        reports = reporting.ingest_and_report(
            spark, build.payloads(*rows), store.root, str(tmp_path / "out"), hour(9)
        )
        return [reports.read(table).count() for table in reporting.REPORT_TABLES]

    assert run_and_count_rows({}) == [1, 1, 4, 1, 1, 2, 7]
    next_batch = [{}, {"city": "B"}, {"fetched_at": hour(6), "error": "timeout"}]
    assert (
        run_and_count_rows(*next_batch)
        == run_and_count_rows(*next_batch)
        == [2, 2, 8, 2, 2, 2, 11]
    )


def test_reporting_requires_observations_but_not_forecasts(build, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(reporting.NoObservationsError):
        reporting.build_reports(
            build.current(), build.forecast({}), str(output_dir), hour(0)
        )
    assert not output_dir.exists()
    reports = reporting.build_reports(
        build.current({}), build.forecast(), str(output_dir), hour(0)
    )
    assert ("report_hot_trend", 0, 0, None) in collect_tuples(
        reporting.report_totals(reports)
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_snapshot_merges_are_commutative_and_idempotent(store, build, order):
    maintenance.init_snapshot(
        store, build.current({"fetched_at": hour(6)}, {"city": "B"}, {"city": "C"})
    )
    initial_df = store.read(maintenance.SNAPSHOT)
    batches = [
        build.items(
            {"item_id": 1},
            {"item_id": 2, "city": "B", "fetched_at": hour(6), "temp_c": 2},
        ),
        build.items(
            {"item_id": 3, "city": "B", "fetched_at": hour(3)},
            {"item_id": 4, "city": "C", "fetch_id": 3, "temp_c": 4},
            {"item_id": 5, "city": "D", "temp_c": 5},
            {"item_id": 6, "city": "D", "fetched_at": hour(9), "temp_c": 99},
        ),
    ]
    for index in order:
        maintenance.merge_snapshot(store, batches[index])
    merged_df = maintenance.with_change_type(
        maintenance.SNAPSHOT, initial_df, store.read(maintenance.SNAPSHOT)
    )
    expected = [
        ("A", 20, "kept"),
        ("B", 2, "updated"),
        ("C", 20, "kept"),
        ("D", 5, "inserted"),
    ]
    assert sorted(collect_tuples(merged_df, "city", "temp_c", "change")) == expected
    assert ids(store, ITEM_QUARANTINE, "item_id") == [6]


def test_daily_summary_refresh_writes_only_affected_partitions(spark, store, build):
    current_df = build.current({"humidity": 40}, {"fetched_at": hour(24)})
    items_df = build.items({"fetch_id": 1, "temp_c": 60}, {"fetch_id": 9, "temp_c": 30})
    maintenance.init_daily_summary(store, current_df)
    for _ in range(2):
        maintenance.refresh_daily_summary(store, items_df, current_df)
    summary = collect_tuples(
        maintenance.daily_summary(store),
        "obs_date",
        "readings",
        "mean_temp_c",
        "mean_humidity",
    )
    assert sorted(summary) == [(june(1), 2, 25, 40), (june(2), 1, 20, None)]
    written_partitions = sorted(
        path.name for path in Path(store.root).glob("daily_summary/*/obs_date=*")
    )
    assert written_partitions == [
        "obs_date=2024-06-01",
        "obs_date=2024-06-01",
        "obs_date=2024-06-02",
    ]


def test_compaction_partitions_by_day_and_is_idempotent(spark, store, build):
    maintenance.compact_observations(
        store, build.current({"uv_index": 1}, {"uv_index": 2}, {"fetched_at": hour(24)})
    )
    (partition_path,) = Path(store.root).glob(
        "observations_by_day/*/obs_date=2024-06-01"
    )
    assert collect_tuples(
        spark.read.parquet(str(partition_path)), "fetch_id", "uv_index"
    ) == [(1, 1)]
    compacted_df = store.read(maintenance.OBSERVATIONS_BY_DAY)
    maintenance.compact_observations(store, compacted_df)
    assert sorted(
        collect_tuples(store.read(maintenance.OBSERVATIONS_BY_DAY))
    ) == sorted(collect_tuples(compacted_df))
