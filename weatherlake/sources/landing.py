"""Read and write the landing directories for fetcher work lists and responses (JSON Lines by default)."""

import re
from bisect import bisect_left
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, rand, unix_micros

from weatherlake.schemas import Table
from weatherlake.sources.folders import Folder

# Spark writes milliseconds by default, but a crawl run is identified by its microsecond timestamp.
WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# A malformed response body is quarantined as bad data. A malformed line means a corrupt file and fails the job.
READ_OPTIONS = {"recursiveFileLookup": "true", "timeZone": "UTC", "mode": "FAILFAST"}


def write_landed(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to ``path``, which must not exist yet, and read it back."""
    df.write.options(**WRITE_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**READ_OPTIONS).json(path)


def write_deliveries(df: DataFrame, path: str, num_deliveries: int) -> list[str]:
    """Randomly split ``df`` into Parquet partitions under the new directory ``path`` and return their paths.

    As with real deliveries, rows are not in time order and duplicates may land in different partitions.
    """
    df.withColumn("delivery", floor(rand(0) * num_deliveries)).write.partitionBy(
        "delivery"
    ).parquet(path)
    return [f"{path}/{name}" for name in Folder(df.sparkSession, path).names()]


def read_landed(
    spark: SparkSession, path: str, table: Table, file_format: str = "json"
) -> DataFrame:
    """Recursively read all files under ``path`` using the declared schema of ``table``."""
    return (
        spark.read.schema(table.ddl)
        .options(**READ_OPTIONS)
        .format(file_format)
        .load(path)
    )


def read_run_aligned_batches(
    spark: SparkSession,
    path: str,
    table: Table,
    max_batches: int,
    file_format: str = "json",
) -> list[DataFrame]:
    """Read ``path`` in up to ``max_batches`` similarly sized batches, oldest first, without splitting a crawl run.

    One initial scan finds each file's ``fetched_at`` range, so a batch reads only the files that
    overlap its own range. Batch boundaries are deterministic for a given set of files.
    """
    if max_batches < 1:
        raise ValueError("there must be at least one batch")
    # Rows with a null timestamp must still be assigned to a batch, so that the load rejects them.
    run_micros = coalesce(unix_micros("fetched_at"), lit(0))
    by_file = read_landed(spark, path, table, file_format).groupBy(
        col("_metadata.file_path").alias("uri")
    )
    file_stats = by_file.agg(
        F.min(run_micros).alias("first"),
        F.max(run_micros).alias("last"),
        count("*").alias("rows"),
    ).collect()
    if not file_stats:
        return []
    file_stats.sort(key=lambda file: file.last)
    cumulative_rows = list(accumulate(file.rows for file in file_stats))
    upper_bounds = {
        file_stats[
            bisect_left(cumulative_rows, cumulative_rows[-1] * i / max_batches)
        ].last
        for i in range(1, max_batches + 1)
    }

    def read_batch(lower: int, upper: int) -> DataFrame:
        file_paths = [
            _escape_glob_path(file.uri)
            for file in file_stats
            if file.first <= upper and file.last > lower
        ]
        df = (
            spark.read.schema(table.ddl)
            .options(**READ_OPTIONS)
            .format(file_format)
            .load(file_paths)
        )
        return df.filter((run_micros > lower) & (run_micros <= upper))

    return [
        read_batch(*bounds)
        for bounds in pairwise(
            [min(file.first for file in file_stats) - 1, *sorted(upper_bounds)]
        )
    ]


def _escape_glob_path(uri: str) -> str:
    """URL-decode ``uri`` and escape glob metacharacters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def stream_landed(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``path`` as a file stream that processes each new file once."""
    reader = (
        spark.readStream.schema(table.ddl).options(**READ_OPTIONS).format(file_format)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
