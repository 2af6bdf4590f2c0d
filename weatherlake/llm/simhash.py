"""Near-duplicate detection with SimHash fingerprints, matched through a segment-popcount embedding.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping
a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance.
A grid-based range join finds candidate pairs, which are then verified against their fingerprints.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from weatherlake.llm.rows import select_retained_documents, row_key
from weatherlake.llm.texts import apply_text_udf, prepare_udf_text
from weatherlake.operators.components import (
    connected_components,
    coalesce_batches,
    union_components,
)
from weatherlake.operators.skew import broadcast_if_small, salted_join
from weatherlake.session import materialize_table

HASH_SEED = 42

# Segments are two bits wide. Popcounts of wider segments cluster around the mean and would occupy few cells.
# Each popcount is unary-encoded in place as 00, 01 or 11, so a unit step flips exactly one bit of the point.
SEGMENTS = 32
EVEN_BITS_MASK = 0x5555555555555555

# Bounds on the number of axes per grid. Below the minimum, row replication outweighs the gain from partitioning.
MAX_GRID_AXES = 16
MIN_GRID_AXES = 2

# Cells too large for one task (MAX_CELL_ROWS) are repartitioned with a shuffle. Within a task, cells
# too large for pairwise comparison (COMPARED_MEMBERS) are subdivided in the same way.
MAX_CELL_ROWS = 500_000
COMPARED_MEMBERS = 2048

SHINGLE_BATCH_SIZE = 1 << 15
MEMBERS_AT_ONCE = 200_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component. Texts with no words, including
    nulls, have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    Rows with null ids are matched too, but ``component_id`` is null only if all ids in the component are.
    Other columns are ignored, and empty input returns no rows. ``cell_rows`` limits the number of
    fingerprints that must be processed together in one task; it does not affect the result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    )
    clustered = _with_component_min(
        fingerprints, col("doc_id"), max_distance, cell_rows
    )
    return clustered.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns unchanged.

    The row with the smallest id is retained, with nulls ordered last. Ties are broken by ``row_key``.
    """
    fingerprints = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        fingerprint(docs.sparkSession, shingle_words).alias("fingerprint"),
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    clustered = _with_component_min(fingerprints, sort_key, max_distance, cell_rows)
    return select_retained_documents(
        docs,
        clustered.select(
            "row_key", (col("row_key") == col("least.row_key")).alias("kept")
        ),
    )


def fingerprint(spark: SparkSession, shingle_words: int) -> Column:
    """Compute the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased and duplicates
    counted. A shorter text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                [
                    _simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )

    return apply_text_udf(compute_fingerprints, prepare_udf_text(spark), "bigint")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Build edges ``a``, ``b`` over distinct fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance < SEGMENTS or cell_rows < 2:
        raise ValueError(
            f"max_distance must be within 0..{SEGMENTS - 1}, and a cell must hold a pair"
        )
    lower = col("fingerprint")
    upper = shiftrightunsigned("fingerprint", 1)
    either_set = lower.bitwiseOR(upper).bitwiseAND(EVEN_BITS_MASK)
    both_set = lower.bitwiseAND(upper).bitwiseAND(EVEN_BITS_MASK)
    point = shiftleft(both_set, 1).bitwiseOR(either_set)
    root_cell = fingerprints.select(
        "fingerprint",
        lit(0).alias("cell"),
        lit(False).alias("visitor"),
        point.alias("rest"),
    )
    members = _partition_into_cells(root_cell, max_distance, cell_rows).select(
        "cell", "visitor", "fingerprint"
    )
    sorted_members = (
        members.repartition("cell")
        .sortWithinPartitions("cell", "visitor")
        .withColumn("point", point)
    )
    return sorted_members.mapInArrow(
        partial(_build_cell_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, shingle_count, SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + shift : start + shift + SHINGLE_BATCH_SIZE]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _with_component_min(
    fingerprints: DataFrame, value: Column, max_distance: int, cell_rows: int
) -> DataFrame:
    """Add each component's minimum ``value`` as ``least``. Fingerprints are deduplicated before matching."""
    fingerprints = materialize_table(fingerprints)
    distinct = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, cell_rows)
    )
    matched = materialize_table(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_mins = matched.groupBy("component").agg(F.min("least").alias("least"))
    candidates = (
        salted_join(matched.drop("least"), component_mins, ["component"])
        .drop("component")
        .unionByName(distinct)
    )
    fingerprint_mins = materialize_table(
        candidates.groupBy("fingerprint").agg(F.min("least").alias("least"))
    )
    return salted_join(fingerprints, fingerprint_mins, ["fingerprint"])


def _partition_into_cells(
    root_cell: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Partition points into cells of at most roughly ``cell_rows`` rows.

    Every matching pair shares a cell in which at least one of the two is not a replica (``visitor``).
    Oversized cells are subdivided on their unused axes for as long as enough axes remain.
    """
    num_radius_one, num_radius_zero = divmod(max_distance + 1, 2)
    members, remaining_axes = _assign_grid_cells(
        root_cell, SEGMENTS, [1] * num_radius_one + [0] * num_radius_zero
    )
    finalized = []
    while True:
        oversized_cells = materialize_table(
            members.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if oversized_cells.isEmpty():
            break
        oversized_cells = broadcast_if_small(oversized_cells)
        finalized.append(members.join(oversized_cells, "cell", "anti"))
        members = materialize_table(members.join(oversized_cells, "cell"))
        if remaining_axes < MIN_GRID_AXES * (max_distance + 1):
            members = _tile_oversized_cells(members, cell_rows)
            break
        members, remaining_axes = _assign_grid_cells(
            members, remaining_axes, [0] * (max_distance + 1)
        )
    return reduce(DataFrame.unionByName, finalized, members)


def _assign_grid_cells(
    members: DataFrame, num_axes: int, radii: Sequence[int]
) -> tuple[DataFrame, int]:
    """Assign rows to one grid per search radius, each using a disjoint subset of the axes in ``rest``.

    If two points are further apart than the radius on every grid, their distance is at least the sum
    of all ``radius + 1``. With radius 1, a point is also replicated to the next cell up along each axis.
    Returns the assigned rows and the number of unused axes per row.
    """
    axes_per_grid = min(num_axes // len(radii), MAX_GRID_AXES)
    projections = []
    for grid, radius in enumerate(radii):
        bit_offset = 2 * axes_per_grid * grid
        shifted = shiftrightunsigned("rest", bit_offset)
        primary_cell = shifted.bitwiseAND((1 << 2 * axes_per_grid) - 1)
        high_bits = shiftleft(
            shiftrightunsigned(shifted, 2 * axes_per_grid), bit_offset
        )
        unused_bits = high_bits.bitwiseOR(col("rest").bitwiseAND((1 << bit_offset) - 1))
        projections.append(
            struct(
                lit(grid).alias("grid"),
                lit(radius).alias("reach"),
                primary_cell.alias("home"),
                unused_bits.alias("rest"),
            )
        )
    # Axis -1 denotes the point's primary cell.
    exploded = members.select(
        "fingerprint", "cell", "visitor", inline(array(*projections))
    ).withColumn("axis", explode(sequence(lit(-1), col("reach") * axes_per_grid - 1)))
    is_replica = col("axis") >= 0
    coordinate = expr("shiftright(home, 2 * axis) & 3")
    step = when(
        is_replica, call_function("shiftleft", coordinate + 1, 2 * col("axis"))
    ).otherwise(0)
    assigned = exploded.filter(~is_replica | (coordinate != 3)).select(
        "fingerprint",
        xxhash64("cell", "grid", col("home") + step).alias("cell"),
        (col("visitor") | is_replica).alias("visitor"),
        "rest",
    )
    return assigned, num_axes - axes_per_grid


def _tile_oversized_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Split cells that no grid can subdivide into hash buckets, and create a cell for each pair of buckets."""
    num_buckets = ceil(2 * col("count") / cell_rows)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    replicated = members.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    tile = xxhash64("cell", least(bucket, col("other")), greatest(bucket, col("other")))
    return replicated.select("fingerprint", tile.alias("cell"), "visitor", "rest")


def _build_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in coalesce_batches(batches, MEMBERS_AT_ONCE):
        members = pa.concat_batches([*pending, batch])
        cells = members["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        pending = [members[last_cell_start:]]
        yield _build_spanning_edges(members[:last_cell_start], max_distance)
    for members in pending:
        yield _build_spanning_edges(members, max_distance)


def _build_spanning_edges(members: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint in a batch of complete cells, however many pairs match."""
    cells, points, fingerprints = (
        members[name].to_numpy().view(np.uint64)
        for name in ("cell", "point", "fingerprint")
    )
    is_replica = members["visitor"].to_numpy(zero_copy_only=False)
    unique_fingerprints, nodes = np.unique(
        fingerprints.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(unique_fingerprints))
    edge_buffer = []
    buffer_size = 0
    for pairs in _range_join(
        np.arange(len(cells)), cells, points, is_replica, max_distance
    ):
        edge_buffer.append(
            nodes[
                pairs[
                    :,
                    np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                    <= max_distance,
                ]
            ]
        )
        buffer_size += edge_buffer[-1].shape[1] + 1
        if buffer_size > len(roots):
            roots = union_components(roots, np.hstack(edge_buffer))
            edge_buffer = []
            buffer_size = 0
    if edge_buffer:
        roots = union_components(roots, np.hstack(edge_buffer))
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "a": unique_fingerprints[is_non_root],
            "b": unique_fingerprints[roots[is_non_root]],
        }
    )


def _range_join(
    rows: np.ndarray,
    cells: np.ndarray,
    points: np.ndarray,
    is_replica: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield batches of pairs of ``rows`` that share a cell and are within Manhattan distance ``max_distance``.

    All four arrays must be sorted by cell, with primary rows before replicas within each cell.
    """
    ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
    sizes = np.diff(ends, prepend=0)
    remaining_in_cell = np.repeat(ends, sizes) - np.arange(len(cells)) - 1
    for end, size in zip(
        ends[sizes > COMPARED_MEMBERS], sizes[sizes > COMPARED_MEMBERS]
    ):
        for mask in _get_subgrid_masks(points[end - size : end], max_distance):
            remaining_in_cell[end - size : end] = 0
            order = (
                end - size + np.argsort(points[end - size : end] & mask, kind="stable")
            )
            yield from _range_join(
                rows[order],
                points[order] & mask,
                points[order],
                is_replica[order],
                max_distance,
            )

    # Compare every primary row with the row ``offset`` positions ahead in one vectorized step.
    primaries = np.flatnonzero(~is_replica)
    for offset in range(1, remaining_in_cell[primaries].max(initial=0) + 1):
        primaries = primaries[remaining_in_cell[primaries] >= offset]
        matches = primaries[
            np.bitwise_count(points[primaries] ^ points[primaries + offset])
            <= max_distance
        ]
        if len(matches):
            yield rows[np.stack([matches, matches + offset])]


def _get_subgrid_masks(points: np.ndarray, max_distance: int) -> list[np.uint64]:
    """Return axis masks such that points within ``max_distance`` are equal under at least one mask.

    Returns an empty list if subdividing would not halve the number of candidate pairs.
    """
    shifts = 2 * np.arange(SEGMENTS, dtype=np.uint64)
    axis_std = np.bitwise_count(
        points[:: 1 + len(points) // 256, None] >> shifts & np.uint64(3)
    ).std(axis=0)
    axes_by_std = np.uint64(3) << shifts[np.argsort(-axis_std)]
    masks = [
        np.bitwise_or.reduce(axes_by_std[grid :: max_distance + 1])
        for grid in range(max_distance + 1)
    ]
    num_pairs = sum(
        (np.unique(points & mask, return_counts=True)[1] ** 2).sum() for mask in masks
    )
    return masks if 2 * num_pairs <= len(points) ** 2 else []
