"""Tests for retries, archiving, imports and exports."""

import json

import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import body, hour, june
from tests.comparing import (
    assert_same_rows,
    records,
    count_operator_output_rows,
    collect_tuples,
)
from weatherlake.ingest.manifests import MAX_REQUESTS_PER_RUN
from weatherlake.plans import (
    archive,
    documents,
    histories,
    incremental,
    legacy,
    retries,
)
from weatherlake.plans.histories import CURRENT_HISTORY, FORECAST_HISTORY
from weatherlake.plans.incremental import get_archive_table
from weatherlake.sources.landing import write_landed


@pytest.fixture
def store(spark, tmp_path):
    return histories.open_histories(spark, str(tmp_path / "store"))


def test_requests_are_retried_until_success_or_max_retries(store, build, tmp_path):
    errors = {"slow": "timeout", "down": "HTTP 503", "gone": "HTTP 404"}
    landing_dir = str(tmp_path / "landing")
    requests_dir = str(tmp_path / "requests")
    write_landed(
        build.payloads(
            *[{"city": city, "error": error} for city, error in errors.items()]
        ),
        f"{landing_dir}/run",
    )

    def fetch(work_list):
        error = when(col("city") == "down", "HTTP 503")
        return work_list.withColumns({"error": error, "body": lit(body())})

    expected = [
        (1, "slow", hour(0), 1, "stored", 31, 1),
        (2, "down", hour(0), 2, "gave_up", None, 0),
    ]
    for _ in range(2):
        assert (
            sorted(
                collect_tuples(
                    retries.ingest_with_retries(
                        store, landing_dir, requests_dir, fetch, max_retries=2
                    )
                )
            )
            == expected
        )
    assert (
        store.read(CURRENT_HISTORY).count() == 1
        and store.read(histories.PAYLOAD_QUARANTINE).count() == 5
    )


def test_pending_retry_is_reissued_with_same_id(store, build):
    failed = build.payloads({"error": "timeout"})
    issued, reissued = (
        collect_tuples(retries.issue_retries(store, failed), "fetch_id", "retry")
        for _ in range(2)
    )
    assert issued == reissued and len(issued) == 1 and issued[0][0] > 1
    assert collect_tuples(retries.retry_outcomes(store, failed), "outcome") == [
        ("pending",)
    ]


def answer_all(work_list):
    return work_list.withColumns(
        {"error": lit(None).cast("string"), "body": lit(body())}
    )


def test_retries_scan_successful_payloads_only_once_after_load(
    store, build, stored_frames, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    requests_dir = str(tmp_path / "requests")
    write_landed(
        build.payloads({"error": "timeout"}, *[{}] * 199), f"{landing_dir}/run"
    )
    outcomes = retries.ingest_with_retries(store, landing_dir, requests_dir, answer_all)
    assert collect_tuples(outcomes, "fetch_id", "outcome") == [(1, "stored")]
    rows_scanned = [
        count_operator_output_rows(df, "Scan json")
        + count_operator_output_rows(df, "Scan parquet")
        for df in stored_frames
    ]
    assert [count for count in rows_scanned if count > 10] == [200, 200]


def test_retry_ids_exceed_existing_ids_with_null_and_duplicate_payloads(store, build):
    assert retries.issue_retries(store, build.payloads()).isEmpty()
    max_id = MAX_REQUESTS_PER_RUN + 7
    row_with_nulls = {
        "fetch_id": 1,
        "city": None,
        "url": None,
        "fetched_at": None,
        "error": "",
    }
    conflicting_duplicates = [{"fetch_id": 2}, {"fetch_id": 2, "error": "timeout"}]
    payloads = build.payloads(
        row_with_nulls,
        row_with_nulls,
        *conflicting_duplicates,
        {"fetch_id": None},
        {"fetch_id": max_id},
    )
    work_list = collect_tuples(
        retries.issue_retries(store, payloads), "fetch_id", "request_id", "city"
    )
    assert_same_rows(work_list, [(max_id + 1, 1, None), (max_id + 2, 2, "A")])
    with_retry_response = payloads.union(build.payloads({"fetch_id": max_id + 2}))
    assert collect_tuples(
        retries.issue_retries(store, with_retry_response), "fetch_id"
    ) == [(max_id + 1,)]


def test_archiving_retains_report_rows_and_redelivery_does_not_restore_archived_rows(
    store, build
):
    payloads = build.payloads(
        {}, {"fetched_at": hour(6)}, {"fetched_at": hour(48)}, {"city": "silent since"}
    )
    for _ in range(2):
        histories.load_payloads(store, payloads)
        archive.archive_histories(store, hour(48))
    for table, live_ids, archived_ids in [
        (CURRENT_HISTORY, [3, 4], [1, 2]),
        (FORECAST_HISTORY, [1, 3, 4], [2]),
    ]:
        for target_table, expected_ids in {
            table: live_ids,
            get_archive_table(table): archived_ids,
        }.items():
            assert (
                sorted(row["fetch_id"] for row in records(store.read(target_table)))
                == expected_ids
            )


def test_import_preserves_strings_and_order_and_quarantines_invalid_rows(
    spark, tmp_path
):
    # Synthetic dump with some deliberately invalid rows.
    fetched_at = "2024-06-01T03:30:00+03:30"
    current = [
        f'1," A, ""B""\r\n",,,,20,,,,"",,,,,{fetched_at}',
        "2,C,,,,20,,,,,,,,,2024-06-01T00:00:00.000007+00:00",
        "3,C,,,,20,,,,,,,,,yesterday",
        f"4,,,,,20,,,,,,,,,{fetched_at}",
    ]
    days = [
        (1, "C", "06-01"),
        (2, "C", "06-02"),
        (3, "D", "06-01"),
        (4, "C", "06-01"),
        (5, "C", "06-31"),
    ]
    forecast = [
        f"{row_id},{city},2024-{day},,,,,,,,{fetched_at}" for row_id, city, day in days
    ]
    for table, lines in {
        legacy.DUMPED_CURRENT: current,
        legacy.DUMPED_FORECAST: forecast,
    }.items():
        (tmp_path / table.name).write_bytes(
            "\n".join([",".join(table.columns), *lines]).encode()
        )

    for _ in range(2):
        store = legacy.import_dump(spark, str(tmp_path), str(tmp_path / "store"))
    observations = collect_tuples(
        store.read(CURRENT_HISTORY).sort("fetch_id"),
        "city",
        "wind_direction",
        "fetched_at",
    )
    assert observations == [(' A, "B"\r\n', "", hour(0)), ("C", None, hour(0, 7))]
    stored_days = store.read(FORECAST_HISTORY).sort("fetch_id", "day_idx")
    assert collect_tuples(stored_days, "city", "day_idx") == [
        ("C", 0),
        ("C", 1),
        ("D", 0),
        ("C", 0),
    ]
    quarantined = collect_tuples(store.read(legacy.DUMP_QUARANTINE), "id", "reason")
    assert sorted(quarantined) == [
        (3, "bad_time"),
        (4, "missing_value"),
        (5, "bad_date"),
    ]


def import_rows(spark, dump_dir, observations, forecast_days):
    """Import a synthetic dump built from (id, city) pairs and return the current, forecast and quarantine row counts."""
    fetched_at = "2024-06-01T00:00:00+00:00"
    current = [
        f"{row_id},{city},,,,20,,,,,,,,,{fetched_at}" for row_id, city in observations
    ]
    forecast = [
        f"{row_id},{city},2024-06-01,,,,,,,,{fetched_at}"
        for row_id, city in forecast_days
    ]
    for table, lines in {
        legacy.DUMPED_CURRENT: current,
        legacy.DUMPED_FORECAST: forecast,
    }.items():
        (dump_dir / table.name).write_text("\n".join([",".join(table.columns), *lines]))
    store = legacy.import_dump(spark, str(dump_dir), str(dump_dir / "store"))
    return [
        store.read(table).count()
        for table in (CURRENT_HISTORY, FORECAST_HISTORY, legacy.DUMP_QUARANTINE)
    ]


@pytest.mark.parametrize(("last_id", "searched"), [(3, False), (10**12, True)])
def test_import_scans_for_id_ranges_only_when_ids_are_sparse(
    spark, tmp_path, monkeypatch, last_id, searched
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    near_ids = incremental.near_ids
    job_counts = []

    def near_ids_spy(*args):
        jobs_before = scheduler.numTotalJobs()
        id_filter = near_ids(*args)
        job_counts.append(scheduler.numTotalJobs() - jobs_before)
        return id_filter

    monkeypatch.setattr(incremental, "near_ids", near_ids_spy)
    for _ in range(2):
        assert import_rows(
            spark, tmp_path, [(1, "A"), (last_id, "B")], [(900, "A"), (901, "A")]
        ) == [2, 2, 0]
    assert [count > 0 for count in job_counts] == [searched]


def test_import_with_empty_dump_null_cities_and_duplicate_or_null_ids(spark, tmp_path):
    assert import_rows(spark, tmp_path, [], []) == [0, 0, 0]
    rows = [(1, "A"), (1, "A"), (2, "A"), (3, "")]
    assert import_rows(spark, tmp_path, rows, []) == [3, 0, 1]
    for _ in range(2):
        assert import_rows(spark, tmp_path, [(0, "B"), *rows], rows) == [4, 3, 2]
    with pytest.raises(Exception, match="fetch_id must not be null"):
        import_rows(spark, tmp_path, [*rows, ("", "A")], rows)


def test_new_export_supersedes_previous_and_sorts_forecast_points_by_date(
    spark, build, tmp_path
):
    dates = [june(2), june(1), june(2)]
    forecast = build.forecast(
        *[
            {"city": "B", "forecast_date": day, "avg_temp_c": n}
            for n, day in enumerate(dates)
        ]
    )
    for city in ("earlier", "A"):
        documents.export_documents(
            documents.city_documents(build.current({"city": city}), forecast),
            str(tmp_path),
        )
    lines = [
        line
        for path in (tmp_path / "export-000002").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    forecasts_by_city = {
        document["city"]: document["forecast"] for document in map(json.loads, lines)
    }
    assert forecasts_by_city["A"] == [] and [
        point["avg_temp_c"] for point in forecasts_by_city["B"]
    ] == [1, 0]
    points = documents.explode_document_points(
        documents.read_documents(spark, str(tmp_path))
    )
    assert sorted(collect_tuples(points, "city", "point_idx", "temp_c")) == [
        ("A", 0, 20),
        ("B", 1, None),
        ("B", 2, None),
    ]
