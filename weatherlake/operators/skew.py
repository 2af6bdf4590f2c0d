"""Detect skewed keys and salt them in joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from weatherlake.session import get_shuffle_partitions

# Session config key for the row count above which a key is considered skewed.
SKEW_THRESHOLD_CONF = "spark.weatherlake.heavyKeyRows"

# Used when the config is unset. Keys with at most this many rows are not worth salting.
DEFAULT_SKEW_THRESHOLD_ROWS = 50_000

# Expected number of sampled rows for a key at the skew threshold. Determines the sampling fraction.
EXPECTED_SAMPLE_HITS = 200

SALT = "_salt"

# Maximum row count to broadcast: tens of megabytes for rows with a few numeric columns.
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SkewedKeys:
    """A table's skewed keys and the number of tasks to distribute each one across.

    Keys are identified by hash. A collision only causes a non-skewed key to be salted unnecessarily.
    """

    key_hash: Column
    tasks: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def contains_row(self) -> Column:
        return self.key_hash.isin(list(self.tasks))

    def tasks_of_row(self) -> Column:
        tasks_by_hash = map_from_arrays(
            lit(list(self.tasks)), lit(list(self.tasks.values()))
        )
        return when(self.contains_row(), tasks_by_hash[self.key_hash]).otherwise(1)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never considered skewed."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, None) or DEFAULT_SKEW_THRESHOLD_ROWS)


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find keys whose row count exceeds the skew threshold.

    Unless ``SKEW_THRESHOLD_CONF`` is set, a key must also be larger than the average shuffle partition.
    At most one key per shuffle partition is collected. Counts are estimated from a sample: they only
    choose between equivalent plans and never affect results.
    """
    spark = rows.sparkSession
    threshold = get_skew_threshold(spark)
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, EXPECTED_SAMPLE_HITS / threshold)
    key_hash = xxhash64(*keys)
    sizes = dict(
        rows.sample(fraction, seed=0)
        .rollup(key_hash)
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > threshold)
        .orderBy(desc("size"))
        .take(num_partitions + 1)
    )
    total_rows = sizes.pop(None, 0)
    cutoff = (
        threshold
        if spark.conf.get(SKEW_THRESHOLD_CONF, None)
        else total_rows / num_partitions
    )
    tasks = {
        key: min(num_partitions, math.ceil(size / threshold))
        for key, size in sizes.items()
        if size > cutoff
    }
    return SkewedKeys(key_hash, tasks)


def salted_join(
    large: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner, left or anti join against a ``lookup`` with few rows per key.

    Each skewed key in ``large`` is split across salt buckets, and only the matching ``lookup`` rows
    are replicated to every bucket. Adaptive query execution (AQE) cannot do this when ``lookup``
    is aggregated on the join key, which is the usual case here.
    """
    large, lookup, join_keys = _salt_join_inputs(large, lookup, keys)
    return large.join(lookup, join_keys, how).drop(SALT)


def fan_out_join(large: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted inner join in which each row may have dozens of matches.

    Spark sizes tasks by input bytes, which is a poor estimate of the cost of a high fan-out join.
    Both sides are therefore repartitioned across all shuffle partitions, regardless of size.
    """
    large, lookup, join_keys = _salt_join_inputs(large, lookup, keys)
    num_partitions = get_shuffle_partitions(large.sparkSession)
    return (
        large.repartition(num_partitions, *join_keys)
        .join(lookup.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .drop(SALT)
    )


def two_sided_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], skewed_keys: SkewedKeys
) -> DataFrame:
    """Perform an inner join with ``skewed_keys`` on either or both sides.

    Each skewed key gets a square grid of salt buckets. Each side is salted along one axis and replicated along the other.
    """
    if not skewed_keys:
        return left.join(right, list(keys))
    grid_size = ceil(sqrt(skewed_keys.tasks_of_row())).cast("int")

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.withColumn(salt_col, _salt_bucket(df, grid_size)).withColumn(
            replica_col, explode(sequence(lit(0), grid_size - 1))
        )

    salt_cols = ["_across", "_down"]
    return (
        add_salts(left, *salt_cols)
        .join(add_salts(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def _salt_bucket(rows: DataFrame, num_buckets: Column) -> Column:
    # Including the partition ID spreads exact duplicates across buckets. Spark cannot hash maps or variants.
    hashable_cols = [
        column
        for column, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(F.hash(spark_partition_id(), *hashable_cols), num_buckets)


def _salt_join_inputs(
    large: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs and their join keys, adding a salt column if ``large`` has skewed keys."""
    skewed_keys = detect_skewed_keys(large, keys)
    if not skewed_keys:
        return large, lookup, list(keys)
    salted = large.withColumn(SALT, _salt_bucket(large, skewed_keys.tasks_of_row()))
    replicated = lookup.withColumn(
        SALT, explode(sequence(lit(0), skewed_keys.tasks_of_row() - 1))
    )
    return salted, replicated, [*keys, SALT]


def fits_broadcast(rows: DataFrame, stop_early: bool = False) -> bool:
    """Return whether the row count is within the broadcast limit. Assumes fixed-width ``rows``.

    For potentially large inputs, pass ``stop_early`` to end the scan at the first row over the limit.
    """
    if stop_early:
        return not rows.select().offset(BROADCAST_ROWS).take(1)
    return rows.count() <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if fixed-width ``rows`` are within the row limit; otherwise the join shuffles."""
    return broadcast(rows) if fits_broadcast(rows) else rows
