"""Test the skew-resistant operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id, when

from tests.comparing import assert_same_rows, count_operator_output_rows, collect_tuples
from tests.conftest import settings_changed
from weatherlake.operators import skew
from weatherlake.operators.components import connected_components
from weatherlake.operators.nearest import nearest_neighbours
from weatherlake.operators.proximity import count_within_radius
from weatherlake.operators.quantiles import percentile, with_cumulative_counts
from weatherlake.operators.ranking import global_rank, top_per_group
from weatherlake.operators.series import SLICE, Series, max_of, min_of, sum_of
from weatherlake.operators.skew import (
    broadcast_if_small,
    fan_out_join,
    detect_skewed_keys,
    salted_join,
    two_sided_skew_join,
)
from weatherlake.operators.stretches import find_consecutive_runs
from weatherlake.session import get_shuffle_partitions


@pytest.fixture(scope="module")
def skewed():
    """Return (key, position, value) tuples, about half of which share a single key."""
    rng = random.Random(3)
    return [
        (rng.choice([0, rng.randrange(60)]), position, rng.choice([None, 1, 1, 1, 5]))
        for position in range(800)
    ]


@pytest.fixture
def skewed_rows(build, skewed):
    return build.frame(skewed, key="int", position="int", value="int")


def clustered_points(seed: int, dimensions: int) -> list[tuple[float, ...]]:
    """Generate points in the unit cube: uniform noise, two nested clusters and many exact duplicates."""
    rng = random.Random(seed)
    spreads = [0.5] * 40 + [0.02] * 80 + [1e-7] * 40 + [0.0] * 60
    return [
        tuple(0.5 + rng.uniform(-spread, spread) for _ in range(dimensions))
        for spread in spreads
    ]


def test_keys_below_threshold_are_not_skewed(skewed_rows):
    assert not detect_skewed_keys(skewed_rows, ["key"])


def test_detects_skewed_key_from_sample(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") < 200_000, -1).otherwise(col("id"))
    )
    skewed_keys = detect_skewed_keys(df, ["key"])
    assert collect_tuples(
        df.filter(skewed_keys.contains_row()).select("key").distinct()
    ) == [(-1,)]


def test_large_keys_below_average_partition_size_are_not_skewed(spark):
    num_keys = 2 * get_shuffle_partitions(spark)
    assert not detect_skewed_keys(
        spark.range(num_keys * 2 * skew.DEFAULT_SKEW_THRESHOLD_ROWS).withColumn(
            "key", col("id") % num_keys
        ),
        ["key"],
    )


@pytest.mark.usefixtures("heavy_keys_split")
def test_slice_size_is_bounded_relative_to_average_partition_size(
    spark, skewed_rows, skewed
):
    slice_counts_df = (
        Series.of(skewed_rows, ["key"], ["position"]).rows.groupBy("key", SLICE).count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 1.5 * len(
        skewed
    ) / get_shuffle_partitions(spark)


@pytest.mark.parametrize("threshold", ["3", "100", "50000"])
def test_series_matches_sequential_scan_per_key(spark, skewed_rows, skewed, threshold):
    expected = []
    for key in {row[0] for row in skewed}:
        _, positions, values = zip(*[row for row in skewed if row[0] == key])
        for n, position in enumerate(positions):
            prefix = [v for v in values[: n + 1] if v]
            suffix = [v for v in values[n:] if v]
            neighbours = (None, *positions)[n], (*positions, None)[n + 1]
            expected.append(
                (
                    position,
                    *neighbours,
                    sum(prefix) or None,
                    max(prefix, default=None),
                    min(suffix, default=None),
                )
            )

    value = col("value")
    with settings_changed(spark, {skew.SKEW_THRESHOLD_CONF: threshold}):
        series = Series.of(skewed_rows, ["key"], ["position"])
    series = series.with_neighbours("position", "value")
    series = series.with_running(
        total=sum_of(value), high=max_of(value)
    ).with_remaining(low=min_of(value))
    actual_df = series.rows.select(
        "position", "previous.position", "next.position", "total", "high", "low"
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("threshold", ["3", "100", "50000"])
@pytest.mark.parametrize("min_length", [1, 3])
def test_consecutive_runs_match_itertools_groupby(
    spark, build, skewed, threshold, min_length
):
    rows = skewed + [(-1, position, None) for position in range(400)]
    expected, expected_run_numbers = [], []
    for key in {row[0] for row in rows}:
        runs = [
            [row[1] for row in run]
            for _, run in groupby((r for r in rows if r[0] == key), itemgetter(2))
        ]
        for run_number, (positions, next_run) in enumerate(
            pairwise([*runs, [None]]), start=1
        ):
            expected_run_numbers.append((key, positions[0], run_number))
            if len(positions) >= min_length:
                expected.append(
                    (key, len(positions), positions[0], positions[-1], next_run[0])
                )

    df = build.frame(rows, key="int", position="int", reading="int")
    with settings_changed(spark, {skew.SKEW_THRESHOLD_CONF: threshold}):
        runs_df = find_consecutive_runs(
            df, ["key"], ["position"], ["reading"], min_length
        )
    actual_df = runs_df.select(
        "key", "length", "first.position", "last.position", "following.position"
    )
    assert_same_rows(actual_df.collect(), expected)
    if min_length == 1:
        assert_same_rows(
            collect_tuples(runs_df, "key", "first.position", "number"),
            expected_run_numbers,
        )


@pytest.mark.usefixtures("heavy_keys_split")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(build, skewed_rows, how):
    lookup_df = build.frame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d")], key="int", label="string"
    )
    joined_df = salted_join(skewed_rows, lookup_df, ["key"], how)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(skewed_rows.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("heavy_keys_split")
def test_fan_out_join_distributes_single_key_across_partitions(build, skewed_rows):
    lookup_df = build.frame([(0, label) for label in range(20)], key="int", label="int")
    joined_df = fan_out_join(skewed_rows, lookup_df, ["key"])
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(skewed_rows.join(lookup_df, "key"))
    )
    partition_sizes = Counter(
        collect_tuples(joined_df.select(spark_partition_id().alias("task")))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.usefixtures("heavy_keys_split")
def test_two_sided_skew_join_distributes_key_skewed_on_both_sides(spark, skewed_rows):
    right_df = skewed_rows.filter("position % 20 = 0").select(
        "key", col("position").alias("other")
    )
    joined_df = two_sided_skew_join(
        skewed_rows, right_df, ["key"], detect_skewed_keys(skewed_rows, ["key"])
    )
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(skewed_rows.join(right_df, "key"))
    )
    with settings_changed(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = Counter(
            collect_tuples(joined_df.select(spark_partition_id().alias("task")))
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_broadcast_if_small_respects_row_threshold(skewed_rows, monkeypatch):
    assert broadcast_if_small(skewed_rows) is not skewed_rows
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    assert broadcast_if_small(skewed_rows) is skewed_rows


def test_global_rank_is_consecutive_across_partitions(spark, skewed_rows, skewed):
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = global_rank(skewed_rows, [desc("key"), "position"], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(skewed, key=lambda row: (-row[0], row[1]))
    assert collect_tuples(ranked_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_global_rank_assigns_same_ranks_without_keep_sorted(spark, skewed_rows, skewed):
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = global_rank(
            skewed_rows, [desc("key"), "position"], "rank", keep_sorted=False
        )
    sorted_rows = sorted(skewed, key=lambda row: (-row[0], row[1]))
    assert sorted(collect_tuples(ranked_df)) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_top_per_group(skewed_rows, skewed):
    expected = [
        (*row, rank)
        for key in {row[0] for row in skewed}
        for rank, row in enumerate(
            [row for row in reversed(skewed) if row[0] == key][:3], start=1
        )
    ]
    assert_same_rows(
        collect_tuples(
            top_per_group(skewed_rows, ["key"], [desc("position")], 3, "rank")
        ),
        expected,
    )


@pytest.mark.usefixtures("heavy_keys_split")
def test_percentiles_match_numpy(build):
    rng = np.random.default_rng(5)
    groups = {
        0: rng.normal(size=500).round(2),
        1: np.array([4.0]),
        2: np.array([1.0, 2.0]),
        3: np.full(9, 7.0),
    }
    df = build.frame(
        [(key, value) for key, values in groups.items() for value in values],
        key="int",
        value="double",
    )
    fractions = [0, 0.05, 0.5, 0.999, 1]
    cumulative_df = with_cumulative_counts(
        df.groupBy("key", "value").count(), ["key"], "value"
    )
    actual_df = cumulative_df.groupBy("key").agg(
        *[percentile("value", fraction) for fraction in fractions]
    )
    assert_same_rows(
        actual_df.collect(),
        [(key, *np.quantile(values, fractions)) for key, values in groups.items()],
    )


@pytest.mark.usefixtures("heavy_keys_split")
@pytest.mark.parametrize(("radius", "sites_per_cell"), [(0.02, 4), (0.3, 1000)])
def test_count_within_radius_matches_brute_force(build, radius, sites_per_cell):
    points = [(n % 2, *point, n % 3) for n, point in enumerate(clustered_points(1, 2))]
    expected = Counter(
        (*site, value)
        for site in {point[:3] for point in points}
        for run, x, y, value in points
        if run == site[0] and math.dist(site[1:], (x, y)) <= radius
    )
    df = build.frame(points, run="int", x="double", y="double", value="int")
    actual_df = count_within_radius(
        df, ["run"], ["x", "y"], "value", radius, sites_per_cell
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_duplicate_points_are_preaggregated_even_in_cells_without_sites(build):
    df = build.frame([(0.0, 0.0, 7)] * 100, x="double", y="double", value="int")
    counts_df = count_within_radius(df, [], ["x", "y"], "value", 1.0, sites_per_cell=4)
    assert collect_tuples(counts_df) == [(0, 0, 7, 100)]
    assert count_operator_output_rows(counts_df, "Join") < 100


@pytest.mark.usefixtures("heavy_keys_split")
def test_middle_only_preserves_values_around_median_with_fewer_rows(build):
    rng = random.Random(8)
    points = [(*point, rng.random()) for point in clustered_points(2, 2)]
    df = build.frame(points, x="double", y="double", value="double")
    counts = collect_tuples(
        count_within_radius(
            df, [], ["x", "y"], "value", 0.05, sites_per_cell=45, middle_only=True
        )
    )
    num_pairs = 0
    for site in {point[:2] for point in points}:
        expected = sorted(
            value for x, y, value in points if math.dist(site, (x, y)) <= 0.05
        )
        actual = sorted(
            value
            for x, y, value, count in counts
            if (x, y) == site
            for _ in range(count)
        )
        median_slice = slice(
            max(len(expected) // 2 - 1, 0), (len(expected) + 1) // 2 + 1
        )
        assert (
            len(actual) == len(expected)
            and actual[median_slice] == expected[median_slice]
        )
        num_pairs += len(expected)
    assert len(counts) < num_pairs / 10


@pytest.mark.usefixtures("heavy_keys_split")
@pytest.mark.parametrize(
    ("dimensions", "size", "k"), [(2, 220, 1), (4, 220, 5), (3, 3, 5), (3, 1, 2)]
)
def test_nearest_neighbours_match_brute_force(
    spark, build, monkeypatch, dimensions, size, k
):
    monkeypatch.setattr("weatherlake.operators.nearest.POINTS_PER_TASK", 15)
    monkeypatch.setattr("weatherlake.operators.nearest.POINTS_PER_LEAF", 2)
    points = dict(enumerate(clustered_points(dimensions, dimensions)[:size]))
    expected = [
        (point_id, rank, other_id, distance)
        for point_id, point in points.items()
        for rank, (distance, other_id) in enumerate(
            sorted(
                (math.dist(point, other), other_id)
                for other_id, other in points.items()
                if other_id != point_id
            )[:k],
            start=1,
        )
    ]
    axes = list("wxyz"[:dimensions])
    df = build.frame(
        [(point_id, *point) for point_id, point in points.items()],
        name="int",
        **dict.fromkeys(axes, "double"),
    )
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = nearest_neighbours(df, "name", axes, (0.0, 1.0), k)
    assert_same_rows(
        collect_tuples(actual_df.withColumn("neighbour", col("neighbour.name"))),
        expected,
    )


@pytest.mark.parametrize(("rows_per_file", "edges_at_once"), [("0", 1000), ("40", 40)])
def test_connected_components_of_chain_star_and_pair_graphs(
    spark, build, rows_per_file, edges_at_once
):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000 + n, 1000) for n in range(1, 100)]
    edges_df = build.frame(
        [*chain, *star, (2000, 2001), (2001, 2000), (7000, 7000)], a="int", b="int"
    )
    # Small files spread the edges over many tasks, so that no task sees a whole component.
    with settings_changed(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        labels_df = connected_components(edges_df, edges_at_once=edges_at_once)
    components = sorted(
        sorted(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert components == [list(range(301)), list(range(1000, 1100)), [2000, 2001]]
