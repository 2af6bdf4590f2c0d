"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions across directories, but a reader must never see a run's observations
without its forecasts. Spark therefore writes each load to its own directory, and the load becomes
visible only once a manifest lists it::

    <root>/<table>/load=<version>-<attempt>/[<partition>/]part-*.parquet
    <root>/_manifests/<version>.json

A job that fails before committing its manifest leaves only orphaned directories and is safe to retry.
Nothing is overwritten or deleted, so readers are isolated from writes. Run one writer per store at
a time; a commit fails if another writer has already committed that version.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, rank, substring

from weatherlake.schemas import Table
from weatherlake.session import run_concurrently
from weatherlake.sources.folders import Folder

logger = logging.getLogger(__name__)

LOAD = "load"

# Versions are zero-padded to this width so that names sort in version order.
VERSION_DIGITS = 10

# Compact a table or partition once it has more than this many loads, to keep reads fast.
MOST_LOADS = 32

# In an append-only table, loads of at least this size are not worth compacting.
LARGE_LOAD_BYTES = 2**30


class Batch(NamedTuple):
    """A batch identifier: the job and its sequential batch number."""

    job: str
    number: int


class Store:
    """A snapshot of the tables under ``root``, as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._manifest = {"version": 0, "loads": {}, "finished": {}}
        if version := self._newest_version():
            self._manifest = json.loads(
                self._manifests.read_text(f"{_format_version(version)}.json")
            )

    @property
    def version(self) -> int:
        """The snapshot's manifest version, which equals the number of commits."""
        return self._manifest["version"]

    def has_table(self, table: Table) -> bool:
        return table.name in self._manifest["loads"]

    def has_finished(self, batch: Batch) -> bool:
        return batch.number <= self._manifest["finished"].get(batch.job, -1)

    def loads(self, table: Table) -> list[str]:
        """Return the loads of ``table``, oldest first, as managed directory names or external paths."""
        manifest_loads = self._manifest["loads"].get(table.name, [])
        return [
            folder
            for load in manifest_loads
            for folder in self._partitions_of(table, load)
        ]

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of ``table``. For a keyed table, return the rows from each key's latest load.

        ``keys`` filters a keyed table to the given keys before deduplicating across loads. Partitions
        with a single load skip deduplication.
        """
        direct_loads, loads_to_dedupe = [], []
        for loads in _group_by_partition(self.loads(table)).values():
            (loads_to_dedupe if table.key and len(loads) > 1 else direct_loads).extend(
                loads
            )

        def read_filtered(loads: Sequence[str]) -> DataFrame:
            df = self._rows_of(table, loads)
            return (
                df
                if keys is None
                else df.join(keys.select(*table.key), list(table.key), "left_semi")
            )

        dfs = (
            [read_filtered(direct_loads).select(table.columns)]
            if direct_loads or not loads_to_dedupe
            else []
        )
        if loads_to_dedupe:
            dfs.append(_get_latest_per_key(table, read_filtered(loads_to_dedupe)))
        return reduce(DataFrame.union, dfs)

    def read_matching(self, table: Table, filter_df: DataFrame) -> DataFrame:
        """Read the rows of a keyed table that match a row of ``filter_df`` on all of its columns.

        Only keys with a matching row in at least one load are deduplicated.
        """
        candidates = self._rows_of(table, self.loads(table)).join(
            filter_df, filter_df.columns, "left_semi"
        )
        return self.read(table, keys=candidates).join(
            filter_df, filter_df.columns, "left_semi"
        )

    def ensure_tables(self, *tables: Table) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        missing_tables = [table for table in tables if not self.has_table(table)]
        for table in missing_tables:
            Folder(self.spark, self._folder(table)).create()
        if missing_tables:
            self._publish({table.name: [] for table in missing_tables})

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Initialize empty tables from external Parquet files without copying or modifying them.

        The files must remain unchanged until the table is next compacted.
        """
        if ineligible_tables := [
            table.name for table in paths if self.loads(table) or table.partition_by
        ]:
            raise ValueError(
                f"only empty tables without partitions can adopt files, not {', '.join(ineligible_tables)}"
            )
        self._publish(
            {
                table.name: [Folder(self.spark, path).full_path()]
                for table, path in paths.items()
            }
        )

    def append(
        self,
        table_dfs: Mapping[Table, DataFrame],
        batch: Batch | None = None,
        replacing: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically append rows to several tables and mark ``batch`` as finished.

        For a keyed table this is an upsert. ``replacing`` overwrites other tables in the same commit.
        """
        new_loads = self._write_all({**table_dfs, **(replacing or {})})
        existing_loads = {table: self.loads(table) for table in table_dfs}
        self._publish(
            {
                table.name: existing_loads.get(table, []) + loads
                for table, loads in new_loads.items()
            },
            batch,
        )
        for table in table_dfs:
            self._merge_loads(table)

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], batch: Batch | None = None
    ) -> None:
        """Atomically overwrite several tables and mark ``batch`` as finished."""
        self._publish(
            {table.name: loads for table, loads in self._write_all(table_dfs).items()},
            batch,
        )

    def compact(self, *tables: Table) -> None:
        """Rewrite each table as a single load, so that reads open fewer files."""
        table_dfs = {table: self.read(table) for table in tables}
        self.replace(
            {
                table: df.sort(*table.sort_by) if table.sort_by else df
                for table, df in table_dfs.items()
            }
        )

    def write_load(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` as an uncommitted load of ``table`` and return its directory or partition directories."""
        load = f"{LOAD}={_format_version(self.version + 1)}-{uuid.uuid4().hex}"
        df = df.selectExpr(
            *[_cast_to_declared_type(table, column) for column in table.columns]
        )
        if table.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *table.partition_by)
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self._folder(table)}/{load}"
        )
        return self._partitions_of(table, load)

    def _partitions_of(self, table: Table, load: str) -> list[str]:
        """Expand ``load`` into its partition directories, if partitioned. Older manifests list only whole loads."""
        folders = [load]
        for _ in table.partition_by[load.count("/") :]:
            children = {
                folder: Folder(self.spark, f"{self._folder(table)}/{folder}").names()
                for folder in folders
            }
            folders = [
                f"{folder}/{name}"
                for folder, names in children.items()
                for name in names
            ]
        return folders

    def _write_all(
        self, table_dfs: Mapping[Table, DataFrame]
    ) -> dict[Table, list[str]]:
        writes = [
            partial(self.write_load, table, df) for table, df in table_dfs.items()
        ]
        return dict(zip(table_dfs, run_concurrently(self.spark, writes)))

    def _rows_of(self, table: Table, loads: Sequence[str]) -> DataFrame:
        if not loads:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in table.types.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        schema = f"{table.ddl}, {LOAD} string"
        dfs = [
            self.spark.read.schema(schema).parquet(path)
            for path in loads
            if not _is_managed_load(path)
        ]
        if folders := [
            f"{self._folder(table)}/{name}" for name in loads if _is_managed_load(name)
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", self._folder(table))
                .parquet(*folders)
            )
        return reduce(DataFrame.unionByName, dfs)

    def _merge_loads(self, table: Table) -> None:
        """Compact recent loads in partitions that exceed ``MOST_LOADS``, leaving other partitions unchanged."""
        over_limit = [
            loads
            for loads in _group_by_partition(self.loads(table)).values()
            if len(loads) > MOST_LOADS
        ]
        if to_compact := [
            load for loads in over_limit for load in self._worth_merging(table, loads)
        ]:
            df = self._rows_of(table, to_compact)
            compacted = self.write_load(
                table, _get_latest_per_key(table, df) if table.key else df
            )
            self._publish(
                {
                    table.name: [
                        load for load in self.loads(table) if load not in to_compact
                    ]
                    + compacted
                }
            )

    def _worth_merging(self, table: Table, loads: list[str]) -> list[str]:
        """Select the loads to compact.

        For an append-only table, select the latest ``MOST_LOADS`` loads if all are small. For a keyed
        table, select at least the latest two, extending back to the oldest load that is no larger than
        all later loads combined. This avoids rewriting a large table for small updates.
        """
        folder = Folder(self.spark, self._folder(table))
        if not table.key:
            recent_loads = loads[-MOST_LOADS:]
            return (
                recent_loads
                if all(
                    folder.bytes_in(load) < LARGE_LOAD_BYTES for load in recent_loads
                )
                else []
            )
        sizes = [folder.bytes_in(load) for load in loads]
        start_indices = (
            i for i in range(len(loads) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return loads[next(start_indices, -2) :]

    def _publish(self, loads: dict[str, list[str]], batch: Batch | None = None) -> None:
        manifest = {
            "version": self.version + 1,
            "loads": self._manifest["loads"] | loads,
            "finished": self._manifest["finished"]
            | ({batch.job: batch.number} if batch else {}),
        }
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._manifests.write_text(temp_name, json.dumps(manifest))
        self._manifests.move_in(
            f"{self._manifests.path}/{temp_name}",
            f"{_format_version(self.version + 1)}.json",
        )
        self._manifest = manifest
        logger.info(
            "published version %d of %s: %s",
            manifest["version"],
            self.root,
            ", ".join(loads),
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._manifests.holds(f"{_format_version(version)}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"


def _format_version(version: int) -> str:
    return str(version).zfill(VERSION_DIGITS)


def _is_managed_load(load: str) -> bool:
    return load.startswith(f"{LOAD}=")


def _group_by_partition(loads: Sequence[str]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for load in loads:
        groups[load.partition("/")[2] if _is_managed_load(load) else ""].append(load)
    return groups


def _get_latest_per_key(table: Table, df: DataFrame) -> DataFrame:
    version = substring(LOAD, 1, VERSION_DIGITS).cast("bigint")
    version_rank = rank().over(Window.partitionBy(*table.key).orderBy(version.desc()))
    return (
        df.withColumn("_age", version_rank)
        .filter(col("_age") == 1)
        .select(table.columns)
    )


def _cast_to_declared_type(table: Table, column: str) -> str:
    expr = f"CAST({column} AS {table.types[column]})"
    if column in table.required:
        expr = (
            f"coalesce({expr}, raise_error('{table.name}.{column} must not be null'))"
        )
    return f"{expr} AS {column}"
