"""Exact k-nearest-neighbour search in low dimensions, at any point density and with no distance limit."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from weatherlake.operators.boxes import (
    pairwise_distances,
    distances_to_bounding_box,
    split_at_median,
)
from weatherlake.operators.grid import length
from weatherlake.operators.ranking import top_per_group
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize, get_shuffle_partitions

# Approximate number of target points, and of queries, per task.
POINTS_PER_TASK = 200_000

# Within a task, k-d tree nodes with at most this many points are searched by brute force.
POINTS_PER_LEAF = 48

# Pads the search radius to cover floating-point error.
DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    axes: Sequence[str],
    bounds: tuple[float, float],
    k: int,
    rank_by: Callable[[Column], Column] = lambda distance: distance,
    tie_margin: float = 0.0,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``id_col``, ``neighbour_rank``, ``neighbour``, ``distance``.

    ``id_col`` must be unique and all coordinates must lie within ``bounds``. ``neighbour`` is a struct
    of the other point's columns. Neighbours are ranked by ``rank_by(distance)``, then by ID;
    distances that rank equal may differ by at most ``tie_margin``. ``points`` is read twice.

    Any ``k`` other points give an upper bound on a point's search radius, and its neighbours along a
    Z-order curve give a tight one. Points are range-partitioned along the curve. Each query is sent
    to the partitions with a bounding box within its radius, usually just its own, and runs a k-d
    tree search there. Points with identical coordinates share a single query.
    """
    # Among points with identical coordinates, only the first k + 1 by ID can be selected as neighbours.
    targets = materialize(top_per_group(points, axes, [id_col], k + 1, "place"))
    partitioned = materialize(_partition_by_z_order(targets, axes, bounds, k))
    partition_targets = partitioned.select("section", *points.columns)
    queries = partitioned.filter(col("place") == 1).select(
        *axes, (col("reach") * DISTANCE_TOLERANCE_FACTOR + tie_margin).alias("reach")
    )
    probes = materialize(
        queries.withColumn(
            "section", explode_outer(_partitions_within_radius(partitioned, axes))
        )
    )
    candidates = _find_candidate_neighbours(
        partition_targets, probes, axes, k + 1, tie_margin
    )
    candidates = candidates.withColumn("distance", _distance_to(col("neighbour"), axes))

    nearest = top_per_group(
        candidates,
        axes,
        [rank_by(col("distance")), col("neighbour")[id_col]],
        k + 1,
        "place",
    )
    candidate_lists = nearest.groupBy(*axes).agg(
        sort_array(collect_list(struct("place", "neighbour", "distance"))).alias(
            "shortlist"
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["neighbour"][id_col] != col(id_col)),
        1,
        k,
    )
    return (
        salted_join(points.select(id_col, *axes), candidate_lists, axes)
        .select(id_col, posexplode(neighbours))
        .select(
            id_col,
            (col("pos") + 1).alias("neighbour_rank"),
            "col.neighbour",
            "col.distance",
        )
    )


def _distance_to(other: Column, axes: Sequence[str]) -> Column:
    return length(col(axis) - other[axis] for axis in axes)


def _partition_by_z_order(
    targets: DataFrame, axes: Sequence[str], bounds: tuple[float, float], k: int
) -> DataFrame:
    """Add each target's partition ID (``section``), ``z_cell`` and search radius (``reach``).

    The radius covers ``k`` other points, if that many exist. The Z-order curve is discontinuous, so a
    single bounding box per partition would overlap much of the others. Partitions are therefore split into
    disjoint cells, grouping targets by the first bits where their Z-value differs from the partition's min and max.
    """
    sort_keys = [*_z_order(axes, bounds), *axes]
    window = (
        Window.partitionBy("section").orderBy(*sort_keys).rowsBetween(-2 * k, 2 * k)
    )
    distances = sort_array(transform("nearby", lambda other: _distance_to(other, axes)))
    search_radius = coalesce(get(distances, k), lit(math.inf))
    num_partitions = max(
        math.ceil(targets.count() / POINTS_PER_TASK),
        targets.sparkSession.sparkContext.defaultParallelism,
    )
    # Range boundaries come from sampling, so materialize the partition IDs before shuffling by them.
    partitioned = materialize(
        targets.repartitionByRange(num_partitions, *sort_keys).withColumn(
            "section", spark_partition_id()
        )
    )
    with_nearby = partitioned.withColumn(
        "nearby", collect_list(struct(*axes)).over(window)
    )
    z_bounds = (
        agg(sort_keys[0]).over(Window.partitionBy("section")) for agg in (F.min, F.max)
    )
    z_cell = array(
        *[F.length(F.bin(sort_keys[0].bitwiseXOR(z_bound))) for z_bound in z_bounds]
    )
    return with_nearby.select(
        *partitioned.columns, z_cell.alias("z_cell"), search_radius.alias("reach")
    )


def _partitions_within_radius(partitioned: DataFrame, axes: Sequence[str]) -> Column:
    """Return the IDs of partitions with a cell whose bounding box is within a row's search radius (``reach``).

    Collects at most 120 bounding boxes per partition to the driver.
    """
    corners = array(array(*map(F.min, axes)), array(*map(F.max, axes)))
    cell_boxes = defaultdict(list)
    for partition_id, _, box in (
        partitioned.groupBy("section", "z_cell").agg(corners).collect()
    ):
        cell_boxes[partition_id].append(box)
    boxes_by_partition = {
        partition_id: np.array(boxes) for partition_id, boxes in cell_boxes.items()
    }

    @arrow_udf("array<int>")
    def find_partitions(*columns: pa.Array) -> pa.Array:
        radii = columns[0].to_numpy()
        points = np.column_stack(columns[1:])
        low = (points - 2 * radii[:, None]).min(axis=0)
        high = (points + 2 * radii[:, None]).max(axis=0)
        partition_ids = [[] for _ in radii]
        for partition_id, boxes in boxes_by_partition.items():
            overlapping = boxes[
                ((boxes[:, 0] <= high) & (boxes[:, 1] >= low)).all(axis=1)
            ]
            if len(overlapping):
                min_dist = np.min(
                    [distances_to_bounding_box(points, box)[0] for box in overlapping],
                    axis=0,
                )
                for row in np.flatnonzero(min_dist <= radii):
                    partition_ids[row].append(partition_id)
        return pa.array(partition_ids, pa.list_(pa.int32()))

    return find_partitions("reach", *axes)


def _find_candidate_neighbours(
    targets: DataFrame,
    probes: DataFrame,
    axes: Sequence[str],
    k: int,
    tie_margin: float,
) -> DataFrame:
    """For each probe, return every ``neighbour`` in its partition that may be among its ``k`` nearest.

    A partition with many probes is salted across several tasks, and its targets are replicated to each.
    """
    columns = [column for column in targets.columns if column != "section"]
    schema = targets.select(
        *[col(axis).alias(f"from_{axis}") for axis in axes], *columns
    ).schema.toNullable()

    def search_partition(target_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        target_coords, probe_coords = (
            np.column_stack([table[axis] for axis in axes])
            for table in (target_table, probe_table)
        )
        probe_idx, target_idx = _search_kd_tree(
            target_coords,
            probe_coords,
            probe_table["reach"].to_numpy().copy(),
            k,
            tie_margin,
        )
        return pa.table(
            [
                *probe_coords[probe_idx].T,
                *target_table.select(columns).take(target_idx).columns,
            ],
            names=schema.names,
        )

    probe_counts = dict(probes.groupBy("section").count().collect())
    counts_array = lit(
        [
            probe_counts.get(partition_id, 0)
            for partition_id in range(max(probe_counts, default=0) + 1)
        ]
    )
    num_salts = floor(get(counts_array, col("section")) / (2 * POINTS_PER_TASK)) + 1
    salted_dfs = (
        targets.withColumn("lane", explode(sequence(lit(0), num_salts - 1))),
        # toDF assigns new expression IDs; a cogroup loses columns whose IDs are shared by both sides.
        probes.toDF(*probes.columns).withColumn(
            "lane", pmod(xxhash64(*axes), num_salts)
        ),
    )
    num_tasks = get_shuffle_partitions(probes.sparkSession)
    target_groups, probe_groups = (
        df.repartition(num_tasks, "section", "lane").groupBy("section", "lane")
        for df in salted_dfs
    )
    matches = target_groups.cogroup(probe_groups).applyInArrow(search_partition, schema)
    return matches.select(
        *[col(f"from_{axis}").alias(axis) for axis in axes],
        struct(*columns).alias("neighbour"),
    )


def _search_kd_tree(
    target_coords: np.ndarray,
    probe_coords: np.ndarray,
    radii: np.ndarray,
    k: int,
    tie_margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe and target indices for pairs where the target may be among the probe's ``k`` nearest.

    Targets are split at the median, breadth first. A node with at least ``k`` targets caps ``radii``, in
    place, at the distance to its farthest corner. Each probe skips the nodes outside its radius.
    """
    matches = []
    queue = deque([(np.arange(len(target_coords)), np.arange(len(probe_coords)))])
    while queue:
        node_targets, node_probes = queue.popleft()
        min_dist, max_dist = distances_to_bounding_box(
            probe_coords[node_probes], target_coords[node_targets]
        )
        in_range = min_dist <= radii[node_probes]
        node_probes, upper_bound = node_probes[in_range], max_dist[in_range]
        is_leaf = len(node_targets) <= max(POINTS_PER_LEAF, 2 * k)
        if is_leaf:
            distances = pairwise_distances(
                probe_coords[node_probes], target_coords[node_targets]
            )
        if len(node_targets) >= k:
            upper_bound = (
                np.partition(distances, k - 1, axis=1)[:, k - 1]
                if is_leaf
                else upper_bound
            )
            radii[node_probes] = np.minimum(
                radii[node_probes], upper_bound * DISTANCE_TOLERANCE_FACTOR + tie_margin
            )
        if is_leaf:
            row, column = np.nonzero(distances <= radii[node_probes, None])
            matches.append(
                (node_probes[row], node_targets[column], distances[row, column])
            )
        elif len(node_probes):
            queue.extend(
                (child, node_probes)
                for child in split_at_median(target_coords, node_targets)
            )
    probe_idx, target_idx, distances = (
        np.concatenate(parts) for parts in zip(*matches, np.empty((3, 0), dtype=int))
    )
    return (
        probe_idx[distances <= radii[probe_idx]],
        target_idx[distances <= radii[probe_idx]],
    )


def _z_order(axes: Sequence[str], bounds: tuple[float, float]) -> list[Column]:
    """Return a point's Z-order (Morton) code as a high and a low word of interleaved bits."""
    bits = 60 // len(axes)
    quantized = [
        floor((col(axis) - bounds[0]) / (bounds[1] - bounds[0]) * (4**bits - 1))
        for axis in axes
    ]

    def interleave_bits(values: list[Column]) -> Column:
        # Parsing binary digits in base 2^d spaces them d bits apart.
        spread = [
            conv(F.bin(value), 2 ** len(axes), 10).cast("bigint") for value in values
        ]
        return sum(shiftleft(word, offset) for offset, word in enumerate(spread))

    return [
        interleave_bits([shiftright(coord, bits) for coord in quantized]),
        interleave_bits([coord.bitwiseAND(2**bits - 1) for coord in quantized]),
    ]
