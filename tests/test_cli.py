import shlex

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.building import body, hour, june, write_tables
from tests.comparing import records, collect_tuples
from weatherlake.cli import main
from weatherlake.plans.histories import CURRENT_HISTORY, FORECAST_HISTORY
from weatherlake.plans.reporting import PLOTTED_COLUMNS
from weatherlake.schemas import LOCATIONS, PAYLOADS, WEATHER_CURRENT
from weatherlake.sources.landing import read_landed, write_landed
from weatherlake.sources.store import Store


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that resolves @-prefixed arguments to paths under tmp_path."""
    return lambda line: main(
        [str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in shlex.split(line)]
    )


@pytest.fixture
def answer(command, tmp_path_factory):
    """Return a function that runs SQL against the test store and returns the sorted rows."""

    def run_query(statement):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        assert command(f"sql '{statement}' --store @store --output {output_path}") == 0
        return sorted(pd.read_parquet(output_path).itertuples(index=False, name=None))

    return run_query


def test_run_builds_reports_from_landed_files(command, build, tmp_path):
    write_landed(
        build.payloads({}, {"city": ' B, "the other" '}), str(tmp_path / "landing")
    )
    assert (
        command(
            "run --landing @landing --store @store --reports @reports --at 2024-06-01T09:30+03:30"
        )
        == 0
    )
    assert (
        command(
            "export report_dashboard --store @reports --output @out --output-format csv"
        )
        == 0
    )
    dashboard_pdf = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert set(dashboard_pdf.city) == {"A", ' B, "the other" '} and set(
        dashboard_pdf.generated_at
    ) == {"2024-06-01 06:00 UTC"}


def test_batch_stream_and_item_loads_share_a_store(command, build, tmp_path, capsys):
    write_landed(build.payloads({}), str(tmp_path / "landing" / "first"))
    assert command("ingest --landing @landing --store @store") == 0
    write_landed(build.payloads({"fetch_id": 2}), str(tmp_path / "landing" / "second"))
    assert (
        command("stream --landing @landing --store @store --checkpoint @progress") == 0
    )
    write_landed(build.items({"fetch_id": 3}), str(tmp_path / "items"))
    assert command("ingest-items --landing @items --store @store") == 0
    assert command("compact --store @store") == 0
    assert command("export weather_current --store @store --output @out") == 0
    assert sorted(pd.read_parquet(tmp_path / "out").fetch_id) == [1, 2, 3]
    assert command("query latest_per_city --tables @store --output @latest") == 0
    assert list(pd.read_parquet(tmp_path / "latest").fetch_id) == [1]
    assert command("report --store @store --reports @reports") == 0
    assert "report_heatmap" in capsys.readouterr().out


def test_ingest_skips_open_run_and_backfill_adds_only_missing_rows(
    command, answer, build, tmp_path
):
    write_landed(build.payloads({}, {"fetched_at": hour(6)}), str(tmp_path / "landing"))
    write_landed(build.runs({"fetched_at": hour(6)}), str(tmp_path / "runs"))
    assert command("ingest --landing @landing --store @store --runs @runs") == 0
    assert answer("SELECT fetch_id FROM weather_current") == [(1,)]
    assert (
        command("backfill --landing @landing --store @store --name june --batches 2")
        == 0
    )
    assert answer(
        "SELECT fetch_id FROM weather_current JOIN weather_forecast USING (fetch_id)"
    ) == [(1,), (2,)]
    assert command("accounts --store @store --output @accounts") == 0
    assert list(pd.read_parquet(tmp_path / "accounts").fetched_at) == [hour(6), hour(0)]
    assert command("copy-by-day --store @store") == 0
    assert answer(
        "SELECT obs_date, count(*) FROM observations_by_day GROUP BY obs_date"
    ) == [(june(1), 2)]


def test_items_update_derived_tables_and_raise_alerts_on_adopted_histories(
    command, answer, build, tmp_path
):
    write_tables(tmp_path, {WEATHER_CURRENT: records(build.current({}))})
    write_landed(
        build.items({"fetch_id": 2, "fetched_at": hour(6), "temp_c": 30}),
        str(tmp_path / "items"),
    )
    assert command("adopt --tables @ --store @store") == 0
    assert command("merge-items --landing @items --store @store --tables @") == 0
    assert (
        command(
            "stream --job record-alerts --landing @items --store @store --checkpoint @progress"
        )
        == 0
    )
    assert answer(
        "SELECT temp_c, readings FROM snapshot JOIN daily_summary USING (city)"
    ) == [(30, 2)]
    assert answer("SELECT kind, record_c FROM record_alerts") == [("high", 20)]


def test_refetch_writes_requests_for_failed_cities(command, build, tmp_path):
    write_landed(
        build.payloads({}, {"city": "B", "error": "timeout"}), str(tmp_path / "landing")
    )
    assert command("refetch --landing @landing --requests @work") == 0
    assert list(
        pd.concat(
            pd.read_json(path, lines=True)
            for path in (tmp_path / "work").glob("*.json")
        ).city
    ) == ["B"]


@pytest.mark.parametrize("issue", ["refetch", "retry --store @store"])
def test_response_to_retried_request_is_ingested(
    spark, command, answer, build, tmp_path, issue
):
    write_landed(
        build.payloads({"error": "timeout", "body": None}),
        str(tmp_path / "landing" / "failed"),
    )
    assert command(f"{issue} --landing @landing --requests @work") == 0
    responses_df = read_landed(spark, str(tmp_path / "work"), PAYLOADS).withColumn(
        "body", lit(body())
    )
    write_landed(responses_df, str(tmp_path / "landing" / "answered"))
    assert command("ingest --landing @landing --store @store") == 0
    assert answer("SELECT temp_c FROM weather_current") == [(31,)]
    assert answer("SELECT fetch_id FROM payload_quarantine") == [(1,)]
    assert command(f"{issue} --landing @landing --requests @more") == 0
    assert read_landed(spark, str(tmp_path / "more"), PAYLOADS).isEmpty()


@pytest.mark.parametrize(
    "load",
    [
        "run --reports @reports",
        "backfill --name june --batches 2",
        "stream --checkpoint @progress",
        "live --checkpoint @progress --reports @reports",
    ],
)
def test_partial_run_is_hidden_until_closed_then_fully_visible(
    spark, command, build, tmp_path, load
):
    def load_and_collect_cities(runs_dir):
        assert (
            command(f"{load} --landing @landing --store @store --runs @{runs_dir}") == 0
        )
        output_tables = [("store", CURRENT_HISTORY), ("store", FORECAST_HISTORY)]
        output_tables += [
            ("reports", table) for table in PLOTTED_COLUMNS if "--reports" in load
        ]
        cities_per_table = [
            collect_tuples(Store(spark, str(tmp_path / store_dir)).read(table), "city")
            for store_dir, table in output_tables
        ]
        return {
            "".join(sorted({city for (city,) in cities})) for cities in cities_per_table
        }

    for status, closed_at in {"open": None, "closed": hour(7)}.items():
        write_landed(
            build.runs({"fetched_at": hour(6), "closed_at": closed_at}),
            str(tmp_path / status),
        )
    payloads_df = build.payloads(
        {}, *[{"city": city, "fetched_at": hour(6)} for city in "BC"]
    ).coalesce(1)
    write_landed(payloads_df.where("city < 'C'"), str(tmp_path / "landing" / "half"))
    assert load_and_collect_cities("open") == {"A"}
    write_landed(payloads_df.where("city = 'C'"), str(tmp_path / "landing" / "rest"))
    assert load_and_collect_cities("closed") == {"ABC"}


def test_histories_are_archived_and_exported_as_documents(
    command, answer, build, tmp_path
):
    write_tables(
        tmp_path, {WEATHER_CURRENT: records(build.current({}, {"fetched_at": hour(6)}))}
    )
    assert command("adopt --tables @ --store @store") == 0
    assert command("archive --store @store --before 2024-07-01") == 0
    assert answer("SELECT fetch_id FROM weather_current_archive") == [(1,)]
    assert command("export-documents --store @store --documents @documents") == 0
    assert (tmp_path / "documents" / "export-000001").is_dir()


def test_report_on_empty_store_fails_without_writing_output(command, tmp_path, capsys):
    assert command("report --store @store --reports @reports") == 1
    assert "empty" in capsys.readouterr().err and list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("export report_dashboard --store @store", "has no table report_dashboard"),
        ("ingest --landing @nowhere --store @store", "does not exist"),
        (
            "backfill --landing @ --store @store --name june --batches 0",
            "at least one batch",
        ),
    ],
)
def test_invalid_command_fails_with_error_message(command, capsys, line, complaint):
    assert command(line) == 1 and complaint in capsys.readouterr().err


def test_request_manifest_is_written_as_json_lines(command, build, tmp_path):
    write_landed(
        build.table(LOCATIONS, [{"city_ord": 1, "city": "A"}]), str(tmp_path / "cities")
    )
    assert (
        command(
            "manifest --locations @cities --template https://example.invalid/{city} --requests @work"
        )
        == 0
    )
    requests_pdf = pd.concat(
        pd.read_json(path, lines=True) for path in (tmp_path / "work").glob("*.json")
    )
    assert list(requests_pdf.url) == ["https://example.invalid/A"]


def test_named_queries_are_listed_and_run(spark, awkward_tables, capsys):
    assert main(["queries"]) == 0 and "snapshot_extremes" in capsys.readouterr().out
    assert main(["query", "snapshot_extremes", "--tables", awkward_tables]) == 0
    assert "Windiest" in capsys.readouterr().out
