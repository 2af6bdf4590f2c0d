"""Skew-tolerant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here, skewed keys are first
range-partitioned into slices of consecutive rows. Windows run within each slice, and values from
beyond the slice boundaries come from a summary with one row per slice. Non-skewed keys are not
split and cost no more than a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from weatherlake.operators.skew import detect_skewed_keys, get_skew_threshold
from weatherlake.session import materialize, get_shuffle_partitions

SLICE = "_slice"
UNSLICED = -1

MergeFunction = Callable[[Column, Column], Column]


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: MergeFunction


def sum_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Series:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique within a key."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows_per_key: float = math.inf,
    ) -> "Series":
        """Create a series from ``df``, splitting skewed keys into slices.

        ``df`` is read more than once, so materialize it if it is expensive to compute. Skew detection
        is skipped if the upper bound ``max_rows_per_key`` does not exceed the skew threshold.
        """
        skewed_keys = max_rows_per_key > get_skew_threshold(
            df.sparkSession
        ) and detect_skewed_keys(df, keys)
        if skewed_keys:
            partitioned = df.filter(skewed_keys.contains_row()).repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *keys, *order
            )
            slices = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
            df = (
                df.filter(~skewed_keys.contains_row())
                .withColumn(SLICE, lit(UNSLICED))
                .unionByName(slices)
            )
        return cls(df, tuple(keys), tuple(order), bool(skewed_keys))

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, rows=self.rows.withColumns(columns))

    def narrowed(self, condition: Column, *columns: str) -> "Series":
        """Filter the series by ``condition`` and select only its keys, its order columns and ``columns``."""
        df = self.rows.filter(condition).select(*self._slice_key, *self.order, *columns)
        # Materialize so that later slice summaries do not recompute all preceding windows.
        return replace(self, rows=materialize(df) if self.sliced else df)

    def with_neighbours(self, *columns: str) -> "Series":
        """Add ``previous`` and ``next``: lag and lead structs of ``columns``, null at key boundaries."""
        value = struct(*columns)
        sort_key = struct(*self.order)
        row_window = Window.partitionBy(*self._slice_key).orderBy(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return self._extended(
            inside={
                "previous": lag(value).over(row_window),
                "next": lead(value).over(row_window),
            },
            summary={"first": min_by(value, sort_key), "last": max_by(value, sort_key)},
            outside={
                "previous": lag("last").over(slice_window),
                "next": lead("first").over(slice_window),
            },
            merge={"previous": coalesce, "next": coalesce},
        )

    def with_running(self, **folds: MergeableAggregate) -> "Series":
        """Add running aggregates from the key's first row through the current row."""
        return self._with_folds(folds, asc)

    def with_remaining(self, **folds: MergeableAggregate) -> "Series":
        """Add aggregates over the current row and all following rows of the key."""
        return self._with_folds(folds, desc)

    def with_totals(self, **folds: MergeableAggregate) -> "Series":
        """Add aggregates over all rows of the key."""
        row_window = Window.partitionBy(*self._slice_key)
        slice_window = Window.partitionBy(*self.keys)
        return self._extended(
            inside={
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in folds.items()
            },
            summary={name: agg.aggregate(agg.value) for name, agg in folds.items()},
            outside={
                name: agg.aggregate(col(name)).over(slice_window)
                for name, agg in folds.items()
            },
            merge=dict.fromkeys(
                folds, lambda slice_total, key_total: coalesce(key_total, slice_total)
            ),
        )

    def _with_folds(
        self, folds: dict[str, MergeableAggregate], direction: Callable[[str], Column]
    ) -> "Series":
        start = Window.unboundedPreceding
        row_window = (
            Window.partitionBy(*self._slice_key)
            .orderBy(*map(direction, self.order))
            .rowsBetween(start, 0)
        )
        slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(start, -1)
        )
        return self._extended(
            inside={
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in folds.items()
            },
            summary={name: agg.aggregate(agg.value) for name, agg in folds.items()},
            outside={
                name: agg.aggregate(col(name)).over(slice_window)
                for name, agg in folds.items()
            },
            merge={name: agg.merge for name, agg in folds.items()},
        )

    def _extended(
        self,
        inside: dict[str, Column],
        summary: dict[str, Column],
        outside: dict[str, Column],
        merge: dict[str, MergeFunction],
    ) -> "Series":
        """Add columns that ``merge`` a within-slice window (``inside``) with a cross-slice window (``outside``).

        The cross-slice windows run over one ``summary`` row per slice.
        """
        if not self.sliced:
            return self.with_columns(**inside)
        slice_summaries = (
            self.rows.filter(col(SLICE) != UNSLICED)
            .groupBy(self._slice_key)
            .agg(*_alias_columns(summary))
            .select(
                *self._slice_key, struct(*_alias_columns(outside)).alias("_outside")
            )
        )
        # Safe to broadcast: at most one row per range partition and skewed key, under twice the shuffle partitions.
        df = self.rows.withColumns(inside).join(
            broadcast(slice_summaries), self._slice_key, "left"
        )
        merged = {
            name: merge[name](col(name), col("_outside")[name]) for name in inside
        }
        return replace(self, rows=df.withColumns(merged).drop("_outside"))

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, SLICE] if self.sliced else list(self.keys)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
