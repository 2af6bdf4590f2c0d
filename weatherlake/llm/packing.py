"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (free space in open sequences) by
descending size. In that order, gaps push their slots onto a stack and each piece pops the top slot,
which belongs to the smallest available gap it fits. Pieces competing for a gap are assigned in sort order.

The stack is never materialized. A prefix sum gives its height at every row, and each piece is matched
to the latest slot pushed at its height. Gaps then shrink by the lengths assigned to them, and the pass repeats.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from weatherlake.session import materialize, materialize_table

# Row kinds. Gaps sort before pieces of the same size, since a piece fits a gap of exactly its length.
GAP, PIECE = 0, 1

# Pieces count as short once this many of the longest fit in one sequence. Short pieces pack easily, so the
# minimum number of sequences their tokens require is then opened up front, which saves many passes.
SHORT_PIECES_PER_SEQUENCE = 3


@dataclass(frozen=True)
class _PackingPassState:
    """State shared by all tasks in a packing pass.

    ``runs`` holds the prefix-sum offset of each run of rows with the same partition, size and kind.
    ``unseated`` counts the pieces with no available gap. The longest of those go into
    ``new_sequences`` newly opened sequences with ``new_seats`` slots each.
    """

    runs: pa.Table
    shortest: int
    unseated: int
    new_sequences: int
    new_seats: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Both are zero-based and contiguous. Existing columns with these names are replaced; all others are
    preserved. Duplicate rows are packed separately. Ties are broken by row hash, so the result does
    not depend on partitioning. Empty input returns no rows. A length that is null or outside
    1..``capacity`` raises an error; ``tokenize_into_chunks`` never produces one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    valid_length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    )
    indexed_pieces = materialize_table(
        pieces.select(
            monotonically_increasing_id().alias("id"),
            coalesce(
                valid_length, raise_error(f"length must be within 1..{capacity}")
            ).alias("size"),
            xxhash64("*").alias("lot"),
            struct("*").alias("row"),
        )
    )
    pending = indexed_pieces.select("id", "size", "lot", lit(PIECE).alias("kind"))
    gaps = pending.limit(0)
    placements, num_sequences = [], 0
    while True:
        sorted_rows = _sort_and_index(pending.unionByName(gaps))
        state = _plan_sweep(sorted_rows, capacity)
        assignments = materialize_table(
            _assign_sequences(sorted_rows, state, num_sequences)
        )
        placements.append(assignments.filter(col("sequence_id").isNotNull()))
        if state.unseated <= state.new_sequences * state.new_seats:
            break
        pending = assignments.filter(col("sequence_id").isNull()).drop("sequence_id")
        gaps = _update_remaining_capacity(
            sorted_rows, placements[-1], num_sequences, capacity
        ).filter(col("size") >= state.shortest)
        num_sequences += state.new_sequences

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "lot", "id"
    )
    offset = F.sum("size").over(sequence_window) - col("size")
    piece_offsets = reduce(DataFrame.unionByName, placements).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return indexed_pieces.join(piece_offsets, "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and the metadata of its ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def _sort_and_index(rows: DataFrame) -> DataFrame:
    sorted_rows = rows.orderBy(desc("size"), "kind", "lot", "id")
    return materialize(
        sorted_rows.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def _plan_sweep(line: DataFrame, capacity: int) -> _PackingPassState:
    """Compute prefix-sum offsets from the run lengths in ``line``, the sorted pieces and gaps.

    There are at most two runs per size, plus one per partition.
    """
    run_counts = line.groupBy("part", "size", "kind").agg(
        F.min("place").alias("first"), count("*").alias("rows")
    )
    runs = run_counts.toArrow().sort_by("first")
    size, kind, rows = (runs[column].to_numpy() for column in ("size", "kind", "rows"))
    is_gap = kind == GAP
    max_length = size[~is_gap].max(initial=1)

    slots = _slots_per_gap(size, is_gap, rows)
    height_delta = np.where(is_gap, rows * slots, -rows)
    height = np.cumsum(height_delta)
    suffix_min_height = np.minimum.accumulate(height[::-1])[::-1]
    for name, values in {
        "seats": slots,
        "height": height - height_delta,
        "lowest_ahead": suffix_min_height,
    }.items():
        runs = runs.append_column(name, pa.array(values))

    # Open new sequences for the longest pieces: those that fit as many times per sequence as the very longest.
    slots_per_sequence = capacity // max_length
    num_unassigned = -height.min(initial=0)
    num_longest_unassigned = -height[capacity // size <= slots_per_sequence].min(
        initial=0
    )
    required_sequences = math.ceil(num_longest_unassigned / slots_per_sequence)
    if slots_per_sequence >= SHORT_PIECES_PER_SEQUENCE:
        excess_tokens = np.cumsum(np.where(is_gap, -rows, rows) * size).max(initial=0)
        required_sequences = max(
            required_sequences, math.ceil(excess_tokens / capacity)
        )
    new_sequences = min(
        required_sequences, math.ceil(num_unassigned / slots_per_sequence)
    )
    min_length = size[~is_gap].min(initial=capacity)
    return _PackingPassState(
        runs,
        int(min_length),
        int(num_unassigned),
        int(new_sequences),
        int(slots_per_sequence),
    )


def _slots_per_gap(
    size: np.ndarray, is_gap: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Give each gap one slot per piece it is guaranteed to hold, so short pieces need fewer passes.

    The slot count is based on the first piece to reach the gap's run on the stack, since no later piece is longer.
    """
    slots = np.zeros_like(size)
    used_slots = np.zeros_like(size)
    stack = []
    for run, num_pending in enumerate(np.where(is_gap, 0, rows)):
        if is_gap[run]:
            stack.append(run)
        while num_pending and stack:
            top = stack[-1]
            slots[top] = slots[top] or size[top] // size[run]
            num_assigned = min(num_pending, rows[top] * slots[top] - used_slots[top])
            num_pending -= num_assigned
            used_slots[top] += num_assigned
            if used_slots[top] == rows[top] * slots[top]:
                stack.pop()
    return slots


def _assign_sequences(
    line: DataFrame, state: _PackingPassState, first_new_id: int
) -> DataFrame:
    """Return each piece in ``line`` with its assigned ``sequence_id``, or null if it is deferred to a later pass."""
    with_run_state = line.join(
        broadcast(line.sparkSession.createDataFrame(state.runs)),
        ["part", "size", "kind"],
    )
    rank = col("place") - col("first")
    is_piece = col("kind") == PIECE
    top = when(is_piece, col("height") - rank).otherwise(
        col("height") + (rank + 1) * col("seats")
    )
    # Skip slots that are never popped from the stack.
    bottom = when(is_piece, top).otherwise(
        greatest(top - col("seats"), col("lowest_ahead")) + 1
    )
    levels = with_run_state.filter(bottom <= top).withColumn(
        "level", explode(sequence(bottom, top))
    )

    # Within a level, slots and pieces alternate at most once per size. The nth unassigned piece (zero-based) is on level -n.
    matched_gap_id = lag("id").over(
        Window.partitionBy("level").orderBy(desc("size"), "kind")
    )
    new_sequence_index = expr(f"-level div {state.new_seats}")
    sequence_id = coalesce(
        matched_gap_id,
        when(
            new_sequence_index < state.new_sequences, first_new_id + new_sequence_index
        ),
    )
    return levels.select(
        "id", "size", "lot", "kind", sequence_id.alias("sequence_id")
    ).filter(is_piece)


def _update_remaining_capacity(
    line: DataFrame, placements: DataFrame, first_new_id: int, capacity: int
) -> DataFrame:
    """Return the remaining capacity of each sequence in ``line`` and each new one (ids from ``first_new_id``)."""
    previous_gaps = line.filter(col("kind") == GAP).select("id", "size")
    deltas = previous_gaps.union(placements.select("sequence_id", -col("size")))
    remaining_capacity = F.sum("size") + when(
        col("id") >= first_new_id, capacity
    ).otherwise(0)
    return (
        deltas.groupBy("id")
        .agg(remaining_capacity.alias("size"))
        .withColumns({"lot": col("id"), "kind": lit(GAP)})
    )
