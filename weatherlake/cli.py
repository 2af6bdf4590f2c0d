"""Run the weather jobs from the command line or with spark-submit."""

import argparse
import logging
import math
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, timestamp_micros, unix_micros, xxhash64

from weatherlake.catalog import (
    STORED_TABLES,
    STREAMS,
    named_queries,
    register_views,
    get_query_summary,
)
from weatherlake.ingest.manifests import (
    assign_to_run,
    refetch_manifest,
    request_manifest,
)
from weatherlake.plans import (
    accounting,
    documents,
    histories,
    legacy,
    maintenance,
    reporting,
    retries,
)
from weatherlake.plans.archive import archive_histories
from weatherlake.schemas import (
    CRAWL_RUNS,
    FEED_ITEMS,
    LOCATIONS,
    PAYLOADS,
    WEATHER_CURRENT,
    WEATHER_FORECAST,
)
from weatherlake.session import build_session, materialize_table
from weatherlake.sources.landing import (
    read_run_aligned_batches,
    read_landed,
    stream_landed,
    write_landed,
)
from weatherlake.sources.store import Store
from weatherlake.sources.tables import read_table
from weatherlake.streaming.live import catch_up_closed_runs, commit_and_report
from weatherlake.streaming.replay import process_available

OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder of landed files, searched at any depth",
    },
    "--format": {
        "default": "json",
        "choices": ["json", "parquet"],
        "help": "input format (default: JSON lines)",
    },
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--tables": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--reports": {
        "required": True,
        "help": "folder in which the reports are published",
    },
    "--requests": {"required": True, "help": "new folder for the work list"},
    "--documents": {
        "required": True,
        "help": "folder in which the documents are published",
    },
    "--dump": {
        "required": True,
        "help": "folder with weather_current and weather_forecast as CSV",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO instant before which rows are old",
    },
    "--locations": {"required": True, "help": "file or folder with the list of cities"},
    "--template": {"required": True, "help": "URL with {city} in place of the name"},
    "--runs": {
        "help": "file or folder with the scheduled runs; those not closed yet are held back"
    },
    "--name": {
        "required": True,
        "help": "name under which finished batches are recorded; new for each backfill",
    },
    "--batches": {
        "type": int,
        "required": True,
        "help": "number of batches to load one by one",
    },
    "--max-retries": {
        "type": int,
        "default": 3,
        "help": "most retries of one request (default: 3)",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--job": {
        "default": "ingest",
        "choices": list(STREAMS),
        "help": "streaming job (default: ingest)",
    },
    "--every": {
        "help": "interval between batches, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "ISO instant to stamp the output with (default: now)",
    },
    "--output": {
        "help": "new folder to write the rows to (default: print the first ones)"
    },
    "--output-format": {"default": "parquet", "choices": ["parquet", "json", "csv"]},
}


def run(args: argparse.Namespace) -> None:
    """Load landed responses into the histories, then publish all reports."""
    spark = build_session()
    reports = reporting.ingest_and_report(
        spark,
        _read_publishable_payloads(spark, args),
        args.store,
        args.reports,
        _resolve_timestamp(args),
    )
    reporting.report_totals(reports).show(truncate=False)


def manifest(args: argparse.Namespace) -> None:
    """Write one run's work list for the fetcher."""
    locations = read_landed(build_session(), args.locations, LOCATIONS, args.format)
    write_landed(
        request_manifest(locations, args.template, _resolve_run_start(args)),
        args.requests,
    )


def refetch(args: argparse.Namespace) -> None:
    """Write the work list for an extra run, over the cities whose newest request is worth retrying."""
    failures = refetch_manifest(
        read_landed(build_session(), args.landing, PAYLOADS, args.format)
    )
    write_landed(
        assign_to_run(failures.select("city", "url"), "city", _resolve_run_start(args)),
        args.requests,
    )


def retry(args: argparse.Namespace) -> None:
    """Write the work list of the failed requests that are due another attempt within their own run."""
    store = histories.open_histories(build_session(), args.store)
    payloads = read_landed(store.spark, args.landing, PAYLOADS, args.format)
    write_landed(
        retries.issue_retries(store, payloads, args.max_retries), args.requests
    )


def adopt(args: argparse.Namespace) -> None:
    """Start the histories from existing Parquet tables, without copying them."""
    histories.bootstrap_histories(
        histories.open_histories(build_session(), args.store), args.tables
    )


def import_dump(args: argparse.Namespace) -> None:
    """Add the CSV dump of a single-machine weather database to the histories."""
    legacy.import_dump(build_session(), args.dump, args.store)


def ingest(args: argparse.Namespace) -> None:
    """Load landed responses into the histories."""
    store = histories.open_histories(build_session(), args.store)
    histories.load_payloads(store, _read_publishable_payloads(store.spark, args))


def backfill(args: argparse.Namespace) -> None:
    """Load a large folder of responses in batches of whole runs. The same command resumes after a stop."""
    store = histories.open_histories(build_session(), args.store)
    crawl_runs = materialize_table(_read_runs(store.spark, args)) if args.runs else None
    deliveries = read_run_aligned_batches(
        store.spark, args.landing, PAYLOADS, args.batches, args.format
    )
    # Finished batches are skipped only while the files and the open runs are the same.
    job = f"{args.name}/{args.batches}/{sum(len(delivery.inputFiles()) for delivery in deliveries)}"
    if args.runs:
        job += f"/{histories.get_unfinished_runs(crawl_runs).agg(bit_xor(xxhash64('fetched_at'))).first()[0]}"
        deliveries = [
            histories.exclude_open_runs(delivery, crawl_runs) for delivery in deliveries
        ]
    histories.backfill(store, job, deliveries)


def ingest_items(args: argparse.Namespace) -> None:
    """Load landed feed items into the histories."""
    store = histories.open_histories(build_session(), args.store)
    histories.load_items(store, _read_items(store.spark, args))


def merge_items(args: argparse.Namespace) -> None:
    """Merge landed feed items into the snapshot, the latest forecasts and the daily summary."""
    spark = build_session()
    current, forecast = (
        read_table(spark, args.tables, table)
        for table in (WEATHER_CURRENT, WEATHER_FORECAST)
    )
    maintenance.merge_into_derived_tables(
        Store(spark, args.store), _read_items(spark, args), current, forecast
    )


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have landed since its last start."""
    spark = build_session()
    source, job = STREAMS[args.job]
    rows = stream_landed(spark, args.landing, source, args.format, args.files_per_batch)
    store = Store(spark, args.store)
    if args.runs and args.job != "ingest":
        raise ValueError("only the ingest stream can hold back open runs")
    if args.runs:
        _run_periodically(
            spark,
            lambda: catch_up_closed_runs(
                rows, _read_runs(spark, args), store, args.checkpoint
            ),
            args.every,
        )
    elif args.every:
        job(rows, store).trigger(processingTime=args.every).start(
            checkpointLocation=args.checkpoint
        ).awaitTermination()
    else:
        process_available(job(rows, store), args.checkpoint)


def live(args: argparse.Namespace) -> None:
    """Stream landed responses into the histories as their runs close, and keep the reports up to date."""
    spark = build_session()

    def turn() -> None:
        commit_and_report(
            spark,
            landing=args.landing,
            runs=args.runs,
            root=args.store,
            reports=args.reports,
            checkpoint=args.checkpoint,
            at=_resolve_timestamp(args),
            file_format=args.format,
            files_per_batch=args.files_per_batch,
        )

    _run_periodically(spark, turn, args.every)


def report(args: argparse.Namespace) -> None:
    """Publish all reports from the histories."""
    store = Store(build_session(), args.store)
    current = histories.scan_current(store)
    forecast = histories.scan_forecast(store)
    reports = reporting.build_reports(
        current, forecast, args.reports, _resolve_timestamp(args)
    )
    reporting.report_totals(reports).show(truncate=False)


def accounts(args: argparse.Namespace) -> None:
    """Show what became of each run's payloads, newest run first."""
    _write_output(
        accounting.run_accounts(Store(build_session(), args.store)).orderBy(
            "fetched_at", ascending=False
        ),
        args,
    )


def compact(args: argparse.Namespace) -> None:
    """Rewrite the histories, which gain files with every load, into few large files."""
    histories.open_histories(build_session(), args.store).compact(
        *histories.HISTORY_TABLES
    )


def archive(args: argparse.Namespace) -> None:
    """Move the old rows that no report needs from the histories to their archives."""
    archive_histories(Store(build_session(), args.store), args.before)


def export_documents(args: argparse.Namespace) -> None:
    """Publish one JSON document per city, with its current conditions and its forecast line."""
    store = Store(build_session(), args.store)
    cities = documents.city_documents(
        histories.scan_current(store), histories.scan_forecast(store)
    )
    documents.export_documents(cities, args.documents)


def copy_by_day(args: argparse.Namespace) -> None:
    """Copy the observations into a table with a folder per day and one row per city and run."""
    store = Store(build_session(), args.store)
    maintenance.compact_observations(store, histories.scan_current(store))


def export(args: argparse.Namespace) -> None:
    """Print a stored table, or copy it out for other tools."""
    store = Store(build_session(), args.store)
    table = STORED_TABLES[args.table]
    if not store.has_table(table):
        raise ValueError(f"the store at {store.root} has no table {table.name}")
    _write_output(store.read(table), args)


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables of a store."""
    store = Store(build_session(), args.store)
    register_views(store)
    _write_output(store.spark.sql(args.statement), args)


def query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, or on the histories of a store."""
    _write_output(named_queries()[args.name](build_session(), args.tables), args)


def queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in named_queries().items():
        print(f"{name:32}{get_query_summary(function)}")


def _read_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_landed(spark, args.runs, CRAWL_RUNS, args.format)


def _read_publishable_payloads(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """The landed payloads, without those of open runs if the runs are given."""
    # The runs are read first: one that closed after the files were listed could lack its last ones.
    crawl_runs = materialize_table(_read_runs(spark, args)) if args.runs else None
    payloads = read_landed(spark, args.landing, PAYLOADS, args.format)
    return histories.exclude_open_runs(payloads, crawl_runs) if args.runs else payloads


def _read_items(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The landed items. Loads scan them several times, so JSON is parsed once into a table of columns."""
    items = read_landed(spark, args.landing, FEED_ITEMS, args.format)
    return materialize_table(items) if args.format == "json" else items


def _resolve_timestamp(args: argparse.Namespace) -> datetime:
    return args.at or datetime.now(timezone.utc)


def _resolve_run_start(args: argparse.Namespace) -> datetime:
    """By default a run waits for the next whole second, which no earlier command can have taken."""
    if args.at:
        return args.at
    now = time.time()
    time.sleep(math.floor(now) + 1 - now)
    return datetime.fromtimestamp(math.floor(now) + 1, timezone.utc)


def _run_periodically(
    spark: SparkSession, turn: Callable[[], None], every: str | None
) -> None:
    """Take one ``turn``, or with an interval such as '5 minutes' go on for ever with that pause."""
    turn()
    while every:
        seconds = (
            unix_micros(timestamp_micros(lit(0)) + lit(every).cast("interval")) / 1e6
        )
        (pause,) = spark.range(1).select(seconds).first()
        if pause is None:
            raise ValueError(f"{every!r} is not an interval")
        time.sleep(pause)
        turn()


def _write_output(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        # By default the CSV writer trims text, but spaces are part of a city's name.
        csv = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        rows.write.format(args.output_format).options(**csv).save(args.output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weatherlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=command, at=None)
        return subparser

    add(run, "--landing", "--format", "--store", "--runs", "--reports", "--at")
    add(manifest, "--locations", "--format", "--template", "--requests", "--at")
    add(refetch, "--landing", "--format", "--requests", "--at")
    add(retry, "--landing", "--format", "--store", "--requests", "--max-retries")
    add(adopt, "--tables", "--store")
    add(import_dump, "--dump", "--store")
    add(ingest, "--landing", "--format", "--store", "--runs")
    add(backfill, "--landing", "--format", "--store", "--runs", "--name", "--batches")
    add(ingest_items, "--landing", "--format", "--store")
    add(merge_items, "--landing", "--format", "--store", "--tables")
    streamed = [
        "--landing",
        "--format",
        "--store",
        "--checkpoint",
        "--every",
        "--files-per-batch",
    ]
    add(stream, "--job", *streamed, "--runs")
    add(live, *streamed, "--reports", "--at").add_argument(
        "--runs", required=True, **OPTIONS["--runs"]
    )
    add(report, "--store", "--reports", "--at")
    add(accounts, "--store", "--output", "--output-format")
    add(compact, "--store")
    add(archive, "--store", "--before")
    add(export_documents, "--store", "--documents")
    add(copy_by_day, "--store")
    add(export, "--store", "--output", "--output-format").add_argument(
        "table", choices=STORED_TABLES, metavar="table"
    )
    add(sql, "--store", "--output", "--output-format").add_argument("statement")
    add(query, "--tables", "--output", "--output-format").add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    add(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("weatherlake").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, AnalysisException) as error:
        print(f"weatherlake: {error}", file=sys.stderr)
        return 1
    return 0
