from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.building import hour
from tests.comparing import collect_tuples
from weatherlake.plans.incremental import split_into_batches, near_ids
from weatherlake.schemas import PAYLOADS, Table
from weatherlake.session import get_shared_dir, new_work_dir
from weatherlake.sources.landing import (
    read_run_aligned_batches,
    read_landed,
    write_landed,
)
from weatherlake.sources.store import Batch, Store

TYPES = {"name": "string", "value": "bigint"}
LOG = Table("log", TYPES)
STATE = Table("state", TYPES, key=("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def rows(build):
    return lambda *pairs: build.frame(list(pairs), **TYPES)


def seen(store, table):
    """Reopen the store and return the table's committed rows, sorted."""
    return sorted(collect_tuples(Store(store.spark, store.root).read(table)))


def test_new_table_is_empty_with_declared_schema(store):
    store.ensure_tables(LOG)
    assert seen(store, LOG) == [] and dict(store.read(LOG).dtypes) == TYPES


def test_ensure_tables_preserves_existing_rows(store, rows):
    store.append({LOG: rows(("a", 1))})
    Store(store.spark, store.root).ensure_tables(LOG, STATE)
    assert seen(store, LOG) == [("a", 1)]


def test_append_accumulates_unkeyed_rows_and_upserts_keyed_rows(store, rows):
    for df in (rows(("a", 1), ("a", 2), ("b", 3)), rows(("a", 4))):
        store.append({LOG: df, STATE: df})
    assert seen(store, LOG) == [("a", 1), ("a", 2), ("a", 4), ("b", 3)]
    assert seen(store, STATE) == [("a", 4), ("b", 3)]


def test_failed_write_commits_neither_tables_nor_batch(store, rows):
    failing_df = rows(("b", 2)).withColumn(
        "value", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(PySparkException):
        store.append({LOG: rows(("a", 1)), STATE: failing_df}, Batch("job", 0))
    assert seen(store, LOG) == [] and not Store(store.spark, store.root).has_finished(
        Batch("job", 0)
    )


def test_committed_batches_are_tracked_per_job(store, rows):
    store.append({LOG: rows()}, Batch("job", 1))
    reopened = Store(store.spark, store.root)
    assert [reopened.has_finished(Batch("job", batch_id)) for batch_id in range(3)] == [
        True,
        True,
        False,
    ]
    assert not reopened.has_finished(Batch("other", 0))


def test_open_reader_keeps_its_snapshot_after_replace(store, rows):
    store.replace({LOG: rows(("old", 1))})
    reader = Store(store.spark, store.root)
    store.replace({LOG: rows(("new", 2))})
    assert collect_tuples(reader.read(LOG)) == [("old", 1)] and seen(store, LOG) == [
        ("new", 2)
    ]


def test_stale_writer_fails_on_commit_conflict(store, rows):
    stale_writer = Store(store.spark, store.root)
    store.append({LOG: rows(("first", 1))})
    with pytest.raises(FileExistsError):
        stale_writer.append({LOG: rows(("second", 2))})
    assert seen(store, LOG) == [("first", 1)]


def test_repeated_upserts_trigger_compaction(store, rows, monkeypatch):
    monkeypatch.setattr("weatherlake.sources.store.MOST_LOADS", 2)
    for value, name in enumerate("aba"):
        store.append({STATE: rows((name, value))})
    assert len(store.loads(STATE)) == 1 and seen(store, STATE) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize(("large_bytes", "loads_left"), [(10**6, 2), (1, 3)])
def test_append_only_table_compacts_only_recent_small_loads(
    store, rows, monkeypatch, large_bytes, loads_left
):
    monkeypatch.setattr("weatherlake.sources.store.MOST_LOADS", 2)
    monkeypatch.setattr("weatherlake.sources.store.LARGE_LOAD_BYTES", large_bytes)
    store.append({LOG: rows(("a", 0))})
    (first_load,) = store.loads(LOG)
    for value in (1, 2):
        store.append({LOG: rows(("a", value))})
    assert store.loads(LOG)[0] == first_load and len(store.loads(LOG)) == loads_left
    assert seen(store, LOG) == [("a", 0), ("a", 1), ("a", 2)]


def test_read_filters_by_keys(store, rows):
    for df in (rows(("a", 1), ("b", 2), ("c", 3)), rows(("a", 4), ("c", 5))):
        store.append({STATE: df})
    assert sorted(
        collect_tuples(
            store.read(STATE, keys=rows(("a", 0), ("a", 0), ("b", 0), ("x", 0)))
        )
    ) == [("a", 4), ("b", 2)]


def test_append_to_adopted_table_leaves_source_files_unchanged(store, rows, tmp_path):
    source = tmp_path / "existing files"
    rows(("a", 1), ("b", 2)).write.parquet(str(source))
    original_contents = {path: path.read_bytes() for path in source.iterdir()}
    store.adopt({LOG: str(source), STATE: str(source)})
    store.append({LOG: rows(("a", 3)), STATE: rows(("a", 3))})
    assert seen(store, LOG) == [("a", 1), ("a", 3), ("b", 2)] and seen(
        store, STATE
    ) == [("a", 3), ("b", 2)]
    assert {path: path.read_bytes() for path in source.iterdir()} == original_contents
    with pytest.raises(ValueError, match="only empty tables"):
        store.adopt({LOG: str(source)})


@pytest.mark.parametrize(
    "values", [[], [None], [5], [-(2**63), -1, 0, 0, 2**63 - 1], list(range(10))]
)
def test_batches_contain_every_row_once_in_id_order(rows, values):
    batches = split_into_batches(rows(*[("a", value) for value in values]), "value", 3)
    assert (
        len(batches) == 3
        and [value for batch in batches for _, value in sorted(collect_tuples(batch))]
        == values
    )


@pytest.mark.usefixtures("unusual_session")
def test_landing_round_trip_preserves_special_characters_and_microseconds(
    spark, build, tmp_path
):
    payloads = build.payloads(
        {"city": ' "𝒜" \\', "fetched_at": hour(1, 7), "body": "{\r\n}"},
        {"city": "", "body": None, "error": ""},
    )
    write_landed(payloads, str(tmp_path / "june" / "first"))
    assert sorted(
        collect_tuples(read_landed(spark, str(tmp_path), PAYLOADS))
    ) == sorted(collect_tuples(payloads))


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first = new_work_dir(spark, "test")
    second = new_work_dir(spark, "test")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///a/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///a"


def test_repeated_upserts_do_not_rewrite_unaffected_partitions(store, rows, tmp_path):
    table = replace(STATE, partition_by=("name",))
    store.append({table: rows(("quiet", 0), ("busy/day", 0))})
    for value in range(1, 41):
        store.append({table: rows(("busy/day", value))})
    assert (
        seen(store, table) == [("busy/day", 40), ("quiet", 0)]
        and len(store.loads(table)) < 12
    )
    assert len(list(tmp_path.rglob("name=quiet"))) == 1


def test_upsert_handles_manifest_listing_root_of_partitioned_load(store, rows):
    table = replace(STATE, partition_by=("name",))
    partition_path, _ = store.write_load(table, rows(("a", 1), ("b", 2)))
    store._publish({table.name: [partition_path.partition("/")[0]]})
    store.append({table: rows(("a", 3))})
    assert seen(store, table) == [("a", 3), ("b", 2)]


def test_small_upserts_are_compacted_without_rewriting_earlier_large_load(
    store, rows, monkeypatch
):
    monkeypatch.setattr("weatherlake.sources.store.MOST_LOADS", 2)
    store.append({STATE: rows(*[(str(n), n) for n in range(5000)])})
    (large_load,) = store.loads(STATE)
    for value in (-1, -2, -3):
        store.append({STATE: rows(("0", value))})
    assert store.loads(STATE)[0] == large_load and len(store.loads(STATE)) == 2
    assert seen(store, STATE)[:2] == [("0", -3), ("1", 1)]


def test_latest_version_is_found_without_directory_listing(store, monkeypatch):
    monkeypatch.delattr("weatherlake.sources.folders.Folder.names")
    for version in range(20):
        assert Store(store.spark, store.root).version == version
        store.replace({})


@pytest.mark.parametrize("step", [1, 10**5])
def test_outlier_id_does_not_widen_id_range_filter(spark, step):
    recent_ids = spark.range(10**12, 10**12 + 9000 * step, step)
    batch = recent_ids.union(spark.range(5, 6))
    id_filter = near_ids(batch, "id")
    assert (
        batch.filter(id_filter).count() == 9001
        and spark.range(6, 10**12, 10**8).filter(id_filter).isEmpty()
    )


def test_run_aligned_batches_keep_runs_intact_and_read_only_required_files(
    spark, build, tmp_path
):
    for name, hours in {
        "a [1]": [0, 0, 6],
        "b %20": [6, 12, 12],
        "c": [18, 18, 18],
    }.items():
        write_landed(
            build.payloads(
                *[{"fetched_at": hour(offset)} for offset in hours]
            ).coalesce(1),
            str(tmp_path / "next"),
        )
        (tmp_path / "next").rename(tmp_path / name)
    batches = read_run_aligned_batches(spark, str(tmp_path), PAYLOADS, 3)
    batch_hours = [
        sorted(fetched_at.hour for (fetched_at,) in collect_tuples(batch, "fetched_at"))
        for batch in batches
    ]
    assert batch_hours == [[0, 0, 6, 6], [12, 12], [18, 18, 18]]
    assert [len(batch.inputFiles()) for batch in batches] == [2, 1, 1]
