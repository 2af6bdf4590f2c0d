"""Compute exact counts of the points within a fixed radius of every site, including in dense regions."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weatherlake.operators.boxes import (
    pairwise_distances,
    distances_to_bounding_box,
    split_at_median,
)
from weatherlake.operators.grid import (
    radius_bounding_box,
    cell_columns,
    length,
    explode_overlapping_cells,
    with_grid_cell,
)
from weatherlake.operators.series import Series, sum_of
from weatherlake.operators.skew import fan_out_join
from weatherlake.session import materialize, materialize_table, get_shuffle_partitions

# A cell is subdivided if it exceeds this many sites, or PROBES_PER_SITE times as many partially covering probes.
# This limits a packed cell to a few tens of megabytes.
SITES_PER_CELL = 32_768
PROBES_PER_SITE = 16

# Rows are first counted by hash bucket of their cell, using this many buckets per shuffle partition.
BUCKETS_PER_PARTITION = 256

# Within a task, k-d tree leaves of up to this many sites are compared with the probes that partially cover them.
SITES_PER_LEAF = 48

# A cell with at most this many distinct probes is not worth the overhead of a Python UDF.
SMALL_PROBE_COUNT = 64

# Each subdivision halves the cell size this many times, so subcells nest exactly.
BISECTION_STEPS = 2

# After this many subdivisions, the cell size approaches the precision of the coordinates.
MAX_DEPTH = 20


def count_within_radius(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    value_col: str,
    radius: float,
    sites_per_cell: int = SITES_PER_CELL,
    middle_only: bool = False,
) -> DataFrame:
    """Count the points within ``radius`` of each site by ``value_col``, including the site's own points.

    A site is a distinct combination of ``keys`` and ``axes``, and only matches points with the same keys.
    Returns ``keys``, ``axes``, ``value_col`` and ``count``.

    Each point probes the surrounding grid cells and is also a site in its own cell. A cell's sites and probes
    are packed into one row of arrays, so point pairs are never shuffled. If a cell may be too large to pack,
    duplicate points are aggregated first. If it is still too large, it is subdivided, and probes that fully cover
    a subcell are aggregated into one count per value. ``points`` is read more than once, so materialize it if
    it is expensive to compute.

    To compute a median, pass ``middle_only``. Each site's middle two or three values stay exact, but the rest
    may be counted as negative or positive infinity, leaving at most ``SMALL_PROBE_COUNT`` rows per site.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    search = _RadiusSearch(list(keys), list(axes), value_col, radius, middle_only)
    cell_size = 4.0 * radius
    probes = search.first_visits(points, cell_size)
    hot_buckets = materialize_table(
        probes.groupBy("bucket").count().filter(col("count") > sites_per_cell)
    )
    if hot_buckets.isEmpty():
        return search.compare_unmerged(probes)
    results = [search.compare_unmerged(probes.join(hot_buckets, "bucket", "left_anti"))]

    probes = probes.join(hot_buckets, "bucket", "left_semi")
    probe_counts = materialize(
        probes.groupBy(*search.cell, *axes, value_col, "is_site").count()
    )
    sites = materialize_table(
        probe_counts.filter("is_site").select(*search.cell, *axes).distinct()
    )
    probes = probe_counts.select(
        *search.cell, struct(*axes).alias("point"), value_col, "count"
    )
    for _ in range(MAX_DEPTH):
        oversized_cells = materialize_table(
            search.crowded(sites, probes, sites_per_cell)
        )
        if oversized_cells.isEmpty():
            break
        results.append(
            search.compare(
                *(
                    df.join(oversized_cells, search.cell, "left_anti")
                    for df in (sites, probes)
                )
            )
        )
        sites, probes = (
            df.join(oversized_cells, search.cell, "left_semi") for df in (sites, probes)
        )
        cell_size /= 2**BISECTION_STEPS
        sites = materialize_table(with_grid_cell(sites, axes, cell_size))
        probes = materialize_table(search.descend(sites, probes))
        if middle_only:
            probes = materialize_table(search.merge_tails(probes))
    results.append(search.compare(sites, probes))
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _RadiusSearch:
    """The steps of ``count_within_radius``. A probe with a null ``point`` covers its entire cell."""

    keys: list[str]
    axes: list[str]
    value: str
    radius: float
    middle_only: bool

    @property
    def cell(self) -> list[str]:
        return [*self.keys, *cell_columns(self.axes)]

    def first_visits(self, points: DataFrame, cell_size: float) -> DataFrame:
        """Return one probe per point and cell in range, with the cell's ``bucket`` and ``is_site`` for its own cell.

        A cell cannot have more rows than its bucket, so a few bucket counts show that most cells are not oversized.
        """
        points = points.select(*self.keys, *self.axes, self.value)
        # Add zero to normalise -0.0 to 0.0; collect_set would treat them as different sites.
        points = points.withColumns(
            {
                name: col(name) + 0.0
                for name, dtype in points.dtypes
                if dtype == "double"
            }
        )
        cell_indices = struct(*cell_columns(self.axes))
        gridded = with_grid_cell(points, self.axes, cell_size).withColumn(
            "home", cell_indices
        )
        bucket = pmod(
            xxhash64(*self.cell),
            BUCKETS_PER_PARTITION * get_shuffle_partitions(points.sparkSession),
        )
        probes = explode_overlapping_cells(
            gridded, radius_bounding_box(self.axes, self.radius), cell_size
        )
        return probes.withColumns(
            {"is_site": cell_indices == col("home"), "bucket": bucket}
        )

    def crowded(
        self, sites: DataFrame, probes: DataFrame, sites_per_cell: int
    ) -> DataFrame:
        """Return the cells that contain sites and are too large to pack into one row."""
        partial_probes = probes.filter(col("point").isNotNull()).select(
            *self.cell, lit(False).alias("is_site")
        )
        num_sites = count_if("is_site")
        num_probes = count_if(~col("is_site"))
        too_large = (num_sites > sites_per_cell) | (num_sites > 0) & (
            num_probes > PROBES_PER_SITE * sites_per_cell
        )
        cells = partial_probes.union(sites.select(*self.cell, lit(True))).groupBy(
            self.cell
        )
        return cells.agg(too_large.alias("too_large")).filter("too_large")

    def compare_unmerged(self, probes: DataFrame) -> DataFrame:
        """Compute per-site value counts directly from the ``first_visits`` output, without separate site rows."""
        site = when(col("is_site"), struct(*self.axes))
        probe = struct(self.value, lit(1).cast("bigint").alias("count"), *self.axes)
        df = self._dealt_out(
            probes.select(*self.cell, *self.axes, self.value, "is_site")
        )
        return self._tally(
            df.select(*self.cell, site.alias("site"), probe.alias("visit"))
        )

    def compare(self, sites: DataFrame, probes: DataFrame) -> DataFrame:
        """Compute value counts for ``sites`` from the probes in their cells."""
        sites = sites.select(*self.cell, struct(*self.axes).alias("site"))
        probes = probes.select(
            *self.cell, struct(self.value, "count", "point.*").alias("visit")
        )
        return self._tally(
            self._dealt_out(sites.unionByName(probes, allowMissingColumns=True))
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        # Repartition explicitly: Spark would size tasks by bytes, a poor estimate of the compute cost here.
        return df.repartition(get_shuffle_partitions(df.sparkSession), *self.cell)

    def _tally(self, df: DataFrame) -> DataFrame:
        """Pack ``df`` by cell and count values per site. Each row has a ``site``, a probe (``visit``) or both."""
        keys = self.keys
        axes = self.axes
        value_col = self.value
        radius = self.radius
        middle_only = self.middle_only

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _count_in_cells(batch, keys, axes, value_col, radius, middle_only)

        packed = (
            df.groupBy(self.cell)
            .agg(
                collect_set("site").alias("sites"),
                sort_array(collect_list("visit")).alias("visits"),
            )
            .filter(size("sites") > 0)
        )
        dtypes = dict(df.select(*keys, "visit.*").dtypes)
        schema = ", ".join(
            f"{name} {dtypes[name]}" for name in [*keys, *axes, value_col, "count"]
        )
        distinct_probes = F.filter(
            "visits", lambda probe, i: ~probe.eqNullSafe(get("visits", i - 1))
        )
        is_sparse = (size("visits") <= SMALL_PROBE_COUNT) | (
            size(distinct_probes) <= SMALL_PROBE_COUNT
        )
        return self._tally_sparse(packed.filter(is_sparse)).union(
            packed.filter(~is_sparse).mapInArrow(process_batches, schema)
        )

    def _tally_sparse(self, packed: DataFrame) -> DataFrame:
        probe = col("visit")
        distance = length(col(axis) - probe[axis] for axis in self.axes)
        return (
            packed.select(*self.cell, "visits", inline("sites"))
            .withColumn("visit", explode("visits"))
            .filter(distance.isNull() | (distance <= self.radius))
            .groupBy(*self.cell, *self.axes, probe[self.value].alias(self.value))
            .agg(F.sum(probe["count"]).alias("count"))
            .drop(*cell_columns(self.axes))
        )

    def descend(self, sites: DataFrame, probes: DataFrame) -> DataFrame:
        """Propagate ``probes`` to the subcells within their radius. ``sites`` must already be assigned to subcells."""
        index_cols = cell_columns(self.axes)
        point = col("point")
        subcells = (
            sites.groupBy(self.cell)
            .agg(
                *[
                    struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(
                        axis
                    )
                    for axis in self.axes
                ]
            )
            .withColumn("subcell", struct(*index_cols))
            .withColumns(
                {column: shiftright(column, BISECTION_STEPS) for column in index_cols}
            )
        )
        offsets = [
            (col(axis)["low"] - point[axis], point[axis] - col(axis)["high"])
            for axis in self.axes
        ]
        min_dist = length(greatest(below, above, lit(0.0)) for below, above in offsets)
        max_dist = length(least(below, above) for below, above in offsets)

        joined = fan_out_join(probes, subcells, self.cell)
        columns = [*self.keys, "subcell.*", "point", self.value, "count"]
        partial_probes = joined.filter(
            (min_dist <= self.radius) & (max_dist > self.radius)
        ).select(columns)
        covering_probes = joined.filter(
            point.isNull() | (max_dist <= self.radius)
        ).select(columns)
        covering_counts = covering_probes.groupBy(*self.cell, self.value).agg(
            F.sum("count").alias("count")
        )
        return partial_probes.unionByName(covering_counts, allowMissingColumns=True)

    def merge_tails(self, probes: DataFrame) -> DataFrame:
        """Collapse values below the median of every site in their cell to -inf, and those above it to +inf.

        A value is in the lower tail if the fully covering probes after it outnumber all probes up to and
        including it by at least two. The upper tail is symmetric.
        """
        count = col("count")
        covering_count = when(col("point").isNull(), count).otherwise(0)
        series = (
            Series.of(probes, self.cell, [self.value, "point"])
            .with_running(all_so_far=sum_of(count), sure_so_far=sum_of(covering_count))
            .with_totals(all_in_cell=sum_of(count), sure_in_cell=sum_of(covering_count))
        )
        in_lower_tail = (
            col("sure_in_cell") - col("sure_so_far") >= col("all_so_far") + 2
        )
        in_upper_tail = (
            col("sure_so_far") - covering_count
            >= col("all_in_cell") - col("all_so_far") + count + 2
        )
        value = (
            when(in_lower_tail, -math.inf)
            .when(in_upper_tail, math.inf)
            .otherwise(col(self.value))
        )
        return series.rows.groupBy(*self.cell, "point", value.alias(self.value)).agg(
            F.sum(count).alias("count")
        )


def _count_in_cells(
    cells: pa.RecordBatch,
    keys: list[str],
    axes: list[str],
    value_col: str,
    radius: float,
    middle_only: bool,
) -> pa.RecordBatch:
    """Compute per-site value counts for a batch of packed cells whose probes are sorted by value."""
    sites = cells["sites"].flatten()
    probes = cells["visits"].flatten()
    site_offsets, probe_offsets = (
        np.cumsum([0, *cells[name].value_lengths().to_pylist()])
        for name in ("sites", "visits")
    )
    site_coords, probe_coords = (
        np.column_stack(
            [rows.field(axis).to_numpy(zero_copy_only=False) for axis in axes]
        )
        for rows in (sites, probes)
    )
    values, weights = (
        probes.field(name).to_numpy(zero_copy_only=False)
        for name in (value_col, "count")
    )

    results = []
    for cell_idx in range(cells.num_rows):
        in_cell = slice(*probe_offsets[cell_idx : cell_idx + 2])
        distinct_values, codes = np.unique(values[in_cell], return_inverse=True)
        cell_sites = np.arange(*site_offsets[cell_idx : cell_idx + 2])
        for leaf, min_code, histogram in _count_in_leaves(
            site_coords,
            cell_sites,
            probe_coords[in_cell],
            codes,
            weights[in_cell],
            radius,
            middle_only,
        ):
            bin_values = distinct_values[min_code : min_code + histogram.shape[1]]
            if middle_only:
                histogram = _merge_tail_counts(histogram)
                bin_values = np.concatenate([[-math.inf], bin_values, [math.inf]])
            site_idx, bin_idx = np.nonzero(histogram)
            results.append(
                (
                    leaf[site_idx],
                    bin_values[bin_idx],
                    histogram[site_idx, bin_idx].astype(np.int64),
                )
            )
    site_idx, bin_values, counts = map(np.concatenate, zip(*results))
    site_keys = cells.select(keys).take(
        np.searchsorted(site_offsets, site_idx, side="right") - 1
    )
    columns = [
        *site_keys.columns,
        *sites.take(site_idx).flatten(),
        pa.array(bin_values, probes.field(value_col).type),
        pa.array(counts),
    ]
    return pa.record_batch(columns, names=[*keys, *axes, value_col, "count"])


def _count_in_leaves(
    site_coords: np.ndarray,
    cell_sites: np.ndarray,
    probe_coords: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    radius: float,
    middle_only: bool,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield each k-d tree leaf's site indices, first value code, and per-site counts starting at that code.

    The cell's sites are split recursively at the median. Probes that fully cover a node are added to its
    ``base_counts``; only those that partially cover it remain in ``partial`` for further checks.
    """
    covers_cell = np.isnan(probe_coords[:, 0])
    stack = [
        (
            cell_sites,
            np.flatnonzero(~covers_cell),
            np.bincount(codes, weights * covers_cell),
        )
    ]
    while stack:
        node_sites, partial, base_counts = stack.pop()
        if len(node_sites) > SITES_PER_LEAF:
            for child in split_at_median(site_coords, node_sites):
                min_dist, max_dist = distances_to_bounding_box(
                    probe_coords[partial], site_coords[child]
                )
                added_counts = np.bincount(
                    codes[partial],
                    weights[partial] * (max_dist <= radius),
                    len(base_counts),
                )
                stack.append(
                    (
                        child,
                        partial[(min_dist <= radius) & (max_dist > radius)],
                        base_counts + added_counts,
                    )
                )
            continue

        min_code, max_code = 0, len(base_counts) - 1
        if middle_only and len(base_counts) > SITES_PER_LEAF:
            # Values below or above the median of every site in the leaf need only one bin per tail.
            min_cumsum = np.cumsum(base_counts)
            max_cumsum = np.cumsum(
                base_counts
                + np.bincount(codes[partial], weights[partial], len(base_counts))
            )
            min_code = max(
                min_code,
                np.searchsorted(max_cumsum, min_cumsum[-1] // 2 - 1, side="right") - 1,
            )
            max_code = min(
                max_code,
                np.searchsorted(min_cumsum, (max_cumsum[-1] + 1) // 2, side="right")
                + 1,
            )
            base_counts = np.bincount(
                np.arange(len(base_counts)).clip(min_code, max_code) - min_code,
                base_counts,
            )
        site_idx, probe_idx = np.nonzero(
            pairwise_distances(site_coords[node_sites], probe_coords[partial]) <= radius
        )
        flat_idx = (
            site_idx * len(base_counts)
            + (codes[partial].clip(min_code, max_code) - min_code)[probe_idx]
        )
        partial_counts = np.bincount(
            flat_idx, weights[partial][probe_idx], len(node_sites) * len(base_counts)
        )
        yield node_sites, min_code, base_counts + partial_counts.reshape(
            len(node_sites), -1
        )


def _merge_tail_counts(histogram: np.ndarray) -> np.ndarray:
    """Move each site's counts that lie entirely below or above its middle values into new first and last columns."""
    cumulative = np.cumsum(histogram, axis=1)
    total = cumulative[:, -1:]
    below = histogram * (cumulative < total // 2)
    above = histogram * (cumulative - histogram > (total + 1) // 2)
    return np.column_stack(
        [below.sum(axis=1), histogram - below - above, above.sum(axis=1)]
    )
