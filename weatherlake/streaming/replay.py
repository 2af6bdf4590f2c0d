"""Replay an existing table through a streaming job to backfill its tables or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from weatherlake.schemas import Table
from weatherlake.sources.folders import Folder
from weatherlake.sources.landing import stream_landed, write_deliveries
from weatherlake.sources.store import Store

StreamingJob = Callable[[DataFrame, Store], DataStreamWriter]


def process_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from ``checkpoint``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    table: Table,
    job: StreamingJob,
    work_dir: str,
    num_deliveries: int = 3,
) -> Store:
    """Split ``df`` into deliveries under a new ``work_dir``, run ``job`` on them and return its store.

    The job stops after the first delivery. Once the others have landed, it is recreated and
    resumes from its checkpoint, processing about one delivery per batch.
    """
    spark = df.sparkSession
    delivery_paths = write_deliveries(df, f"{work_dir}/outgoing", num_deliveries)
    files_per_batch = max(
        (len(Folder(spark, path).names()) for path in delivery_paths), default=1
    )
    landing = Folder(spark, f"{work_dir}/landing")
    landing.create()
    for paths in (delivery_paths[:1], delivery_paths[1:]):
        for path in paths:
            landing.move_in(path, f"delivery-{delivery_paths.index(path)}")
        stream = stream_landed(spark, landing.path, table, "parquet", files_per_batch)
        process_available(
            job(stream, Store(spark, f"{work_dir}/store")), f"{work_dir}/checkpoint"
        )
    return Store(spark, f"{work_dir}/store")
