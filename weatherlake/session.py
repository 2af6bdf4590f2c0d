"""Spark session defaults and helpers for storing intermediate results in a shared directory."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weatherlake.sources.folders import Folder

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("weatherlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full-table shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. In local mode, fall back to a temporary directory if unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="weatherlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/weatherlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the application exits.

    This is slower to write than ``materialize`` and loses row order, but gives Spark accurate size
    statistics for choosing a join strategy. Use it in loops: a checkpoint retains the original
    plan's estimates and constraints, which compound with each iteration. ``compression`` overrides
    the session's codec.
    """
    spark = rows.sparkSession
    path = f"{Folder(spark, get_shared_dir(spark)).make_temporary()}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. An exception is raised only after all of them have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
