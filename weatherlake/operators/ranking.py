"""Select, deduplicate and rank rows without moving an entire group or table into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
)

from weatherlake.session import materialize, materialize_table

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1

# Number of salt buckets per group in the first stage of top_per_group.
TOP_K_BUCKETS = 256


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the full first row for each key in ascending ``order``, nulls first. Also supports streaming.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    return _select_row_per_key(rows, keys, min_by, order)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the full last row for each key in ascending ``order``; otherwise like ``first_per_key``."""
    return _select_row_per_key(rows, keys, max_by, order)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func, order: SortOrder
) -> DataFrame:
    payload = struct(*[column for column in rows.columns if column not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, assuming rows with the same key are duplicates. Null keys raise an error.

    Spark applies the limit in every task before the shuffle, so heavily duplicated rows stay cheap.
    Unlike ``dropDuplicates``, this does not aggregate wide rows column by column.
    """
    validated = rows.withColumns(
        {key: coalesce(key, raise_error(f"{key} must not be null")) for key in keys}
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        validated.withColumn("_copy", row_number)
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def top_ranked(rows: DataFrame, order: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, ranked from 1 in the int column ``rank_col``."""
    sortable_row = struct(
        struct(*order).alias("order"), struct(*rows.columns).alias("row")
    )
    top_k = (
        rows.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(sortable_row)).alias("best"))
    )
    return top_k.select(posexplode("best.row")).select(
        (col("pos") + 1).alias(rank_col), "col.*"
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked from 1 in ``rank_col``. ``order`` must be a total ordering.

    Spark already limits each group to ``k`` rows per task before the shuffle. With very many tasks that
    can still be a lot for one group, so an intermediate top-k runs per salt bucket before the final one.
    """
    bucket_rank = F.row_number().over(
        Window.partitionBy(*keys, "_lane").orderBy(*order)
    )
    group_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_lane", spark_partition_id() % TOP_K_BUCKETS)
        .withColumn(rank_col, bucket_rank)
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, group_rank)
        .filter(col(rank_col) <= k)
        .drop("_lane")
    )


def global_rank(
    rows: DataFrame, order: SortOrder, rank_col: str, keep_sorted: bool = True
) -> DataFrame:
    """Sort all rows and rank them from 1 in ``rank_col``. ``order`` must be a total ordering.

    The sort is distributed over range partitions. A row's rank is its position in its partition plus
    the sizes of the preceding partitions, so only one count per partition is collected to the driver.

    With ``keep_sorted=False``, the ranks are the same but the row order is unspecified. The intermediate
    result can then be stored in a columnar format, which takes a fraction of a checkpoint's disk space.
    """
    indexed = rows.orderBy(*order).withColumns(
        {
            "_partition": spark_partition_id(),
            "_place": monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK),
        }
    )
    indexed = (
        materialize(indexed)
        if keep_sorted
        else materialize_table(indexed, compression="zstd")
    )
    sizes = dict(indexed.groupBy("_partition").count().collect())
    rank_offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=1,
    )
    rank_offset = lit(list(rank_offsets))[col("_partition")]
    return indexed.select((rank_offset + col("_place")).alias(rank_col), *rows.columns)
