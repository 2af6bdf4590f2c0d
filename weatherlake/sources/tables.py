"""Read input tables from a store or from a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from weatherlake.schemas import PAYLOADS, Table
from weatherlake.sources.store import Store


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    store = Store(spark, folder)
    if store.has_table(table):
        return store.read(table)
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, PAYLOADS))


def repartition_if_small(payloads: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions.

    Response bodies compress so well that a delivery can fit in one file split yet be expensive to parse.
    """
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    return (
        payloads.repartition(parallelism)
        if 2 * payloads.rdd.getNumPartitions() <= parallelism
        else payloads
    )
