"""Incrementally update stored tables from an incoming batch, writing only new or changed rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain, count, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from weatherlake.operators.ranking import SortOrder, first_per_key, deduplicate_by_key
from weatherlake.operators.skew import broadcast_if_small, fits_broadcast
from weatherlake.schemas import Table
from weatherlake.session import materialize, materialize_table
from weatherlake.sources.store import Store

# A batch's IDs are grouped into buckets, which are then merged into ranges. These cap the number of each.
MAX_ID_BUCKETS = 4096
MAX_ID_RANGES = 16

# IDs that differ only in this many low-order bits are too close for file statistics to distinguish.
ID_BUCKET_BITS = 6

# Inclusive (min, max) ID bounds.
IdRange = tuple[int, int]


def near_ids(
    delivery: DataFrame, id_column: str, spans: Sequence[IdRange] = ()
) -> Column:
    """Build a predicate from a few ranges that cover all IDs in ``delivery`` and exclude the largest gaps.

    IDs increase with arrival time, so the predicate lets file-level data skipping prune most of a large
    history table, even if the batch includes some old rows. If the ranges are already known, pass them
    as ``spans`` to avoid scanning ``delivery``.
    """
    ids = col(id_column)
    if spans:
        return reduce(or_, [ids.between(*span) for span in spans])
    for bits in count(ID_BUCKET_BITS, 8):
        bucket_bounds = (
            delivery.filter(ids.isNotNull())
            .groupBy(shiftright(ids, min(bits, 63)))
            .agg(F.min(ids), F.max(ids))
        )
        buckets = sorted(bucket_bounds.limit(MAX_ID_BUCKETS + 1).collect())
        if len(buckets) <= MAX_ID_BUCKETS:
            break
    if not buckets:
        return lit(False)
    gaps = [
        (prev_max, next_min)
        for (_, _, prev_max), (_, next_min, _) in pairwise(buckets)
        if next_min - prev_max > 1 << ID_BUCKET_BITS
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    range_bounds = sorted([buckets[0][1], *chain(*largest_gaps), buckets[-1][2]])
    return reduce(or_, map(ids.between, range_bounds[::2], range_bounds[1::2]))


def split_into_batches(
    rows: DataFrame, id_column: str, batches: int
) -> list[DataFrame]:
    """Deterministically split all ``rows`` into batches of consecutive ID ranges."""
    if batches < 1:
        raise ValueError("there must be at least one batch")
    ids = col(id_column)
    min_id, max_id = (bound or 0 for bound in rows.agg(F.min(ids), F.max(ids)).first())
    upper_bounds = [
        min_id + (max_id - min_id) * i // batches for i in range(1, batches + 1)
    ]
    predicates = [
        ids.isNull() | (ids <= upper_bounds[0]),
        *((ids > start) & (ids <= end) for start, end in pairwise(upper_bounds)),
    ]
    return [rows.filter(in_range) for in_range in predicates]


def get_archive_table(table: Table) -> Table:
    """Return the archive table definition for ``table``."""
    return replace(table, name=f"{table.name}_archive")


def read_with_archive(store: Store, table: Table) -> DataFrame:
    """Read both the live and archived rows of ``table``."""
    live = store.read(table)
    return (
        live.union(store.read(get_archive_table(table)))
        if store.has_table(get_archive_table(table))
        else live
    )


def filter_new_rows(
    store: Store,
    candidates: Mapping[Table, DataFrame],
    delivery: DataFrame,
    id_column: str,
    ids_first: bool = False,
    spans: Sequence[IdRange] = (),
) -> dict[Table, DataFrame]:
    """Return each table's candidates from ``delivery`` whose ``id_column`` is not yet in the table or its archive.

    With ``ids_first``, a replayed batch is detected from its IDs alone, to avoid shuffling rows that will be
    dropped. This may scan the candidates twice, and has no benefit if they are already partitioned by ID.
    See ``near_ids`` for ``spans``.
    """
    if not any(store.loads(table) for table in candidates):
        return dict(candidates)
    in_range = near_ids(delivery, id_column, spans)

    def exclude_existing(table: Table, rows: DataFrame) -> DataFrame:
        existing_ids = (
            read_with_archive(store, table).filter(in_range).select(id_column)
        )
        return (
            _anti_join_ids(rows, existing_ids, id_column)
            if ids_first
            else rows.join(existing_ids.distinct(), id_column, "left_anti")
        )

    return {table: exclude_existing(table, rows) for table, rows in candidates.items()}


def _anti_join_ids(
    rows: DataFrame, existing_ids: DataFrame, id_column: str
) -> DataFrame:
    """Anti join on ID, shuffling full ``rows`` only if neither ``existing_ids`` nor the new IDs can be broadcast."""
    if fits_broadcast(existing_ids, stop_early=True):
        return rows.join(broadcast(existing_ids), id_column, "left_anti")
    new_ids = materialize_table(
        rows.select(id_column)
        .distinct()
        .join(existing_ids.distinct(), id_column, "left_anti")
    )
    rows = rows.select(id_column, *rows.drop(id_column).columns)
    if new_ids.isEmpty():
        return rows.limit(0)
    return rows.join(
        broadcast_if_small(new_ids),
        rows[id_column].eqNullSafe(new_ids[id_column]),
        "left_semi",
    )


def first_seen(
    store: Store,
    seen_table: Table,
    rows: DataFrame,
    id_column: str,
    delivery: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` by ID, drop IDs already in ``seen_table`` and materialize the result.

    Duplicates can arrive arbitrarily late, so IDs must be retained indefinitely. A table stores them in a
    compressed column, whereas built-in streaming deduplication would keep them all in operator state.
    If ``rows`` is expensive to compute, pass its source batch as ``delivery`` to derive the ID ranges from that.
    """
    deduplicated = {seen_table: deduplicate_by_key(rows, [id_column])}
    return materialize(
        filter_new_rows(
            store, deduplicated, rows if delivery is None else delivery, id_column
        )[seen_table]
    )


def union_with_stored(store: Store, table: Table, incoming: DataFrame) -> DataFrame:
    """Union ``incoming`` with stored rows that have matching keys, flagging incoming rows with ``is_new``.

    Partitions with no incoming rows are pruned.
    """
    new_rows = incoming.select(table.columns).withColumn("is_new", lit(True))
    if not store.loads(table):
        return new_rows
    new_rows = materialize(new_rows)
    stored = store.read(table, keys=new_rows)
    for column in table.partition_by:
        partition_values = [
            value for (value,) in new_rows.select(column).distinct().collect()
        ]
        stored = stored.filter(col(column).isin(partition_values))
    return new_rows.unionByName(stored.withColumn("is_new", lit(False)))


def merge_partial_aggregates(
    store: Store,
    table: Table,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the updated aggregates for the keys in ``partials``.

    ``combine`` aggregates rows in the table's schema to the table's grain. It must be able to
    re-aggregate its own output, as sum, min and max can.
    """
    return combine(union_with_stored(store, table, combine(partials)))


def select_rows_to_upsert(
    store: Store, table: Table, candidates: DataFrame, order: SortOrder
) -> DataFrame:
    """Return the ``candidates``, at most one per key, that have no stored row or precede it in ``order``."""
    combined = union_with_stored(store, table, candidates)
    return (
        first_per_key(combined, table.key, [*order, "is_new"])
        .filter("is_new")
        .select(table.columns)
    )
