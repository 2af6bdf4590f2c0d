"""Apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from weatherlake.sources.store import Batch, Store

QUERY_ID_PROPERTY = "sql.streaming.queryId"


def idempotent_batch_writer(
    stream: DataFrame, store: Store, process_batch: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` for each micro-batch not yet marked as finished in the store.

    ``process_batch`` must pass the batch to its final store commit. Batch IDs are tracked per
    checkpoint, so a stream started with a new checkpoint is not mistaken for a replay.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY),
            batch_id,
        )
        if store.has_finished(batch):
            # Spark saves a batch's operator state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch)

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)
