"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from weatherlake.session import materialize_table


def connected_components(
    edges: DataFrame, *, edges_at_once: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an undirected edge (``a``, ``b``).

    Node ids are numbers or strings, and each component is labelled with one of its node ids. Uses
    randomised contraction: each iteration assigns pseudorandom priorities and merges every node into the
    node with the lowest priority value reachable within any task. The graph shrinks by a constant factor
    each time, so even a long chain takes O(log n) iterations. Each task holds about ``edges_at_once``
    edges at a time, and the final iteration is the one that starts with at most that many.
    """
    remaining = _deduplicate_edges(edges)
    merge_history = []
    while edge_count := remaining.count():
        priorities = {
            f"lot_{endpoint}": xxhash64(lit(len(merge_history)), endpoint)
            for endpoint in ("a", "b")
        }
        num_partitions = math.ceil(edge_count / edges_at_once)
        local_labels = _find_local_components(
            remaining.withColumns(priorities).coalesce(num_partitions), edges_at_once
        )
        if num_partitions == 1:
            merge_history.append(materialize_table(local_labels.drop("lot")))
            break
        merges = materialize_table(
            local_labels.groupBy("node").agg(
                min_by("component", "lot").alias("component")
            )
        )
        remaining = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(remaining, "a", merges), "b", merges)
        )
        merge_history.append(merges)

    if not merge_history:
        return remaining.select(col("a").alias("node"), col("b").alias("component"))
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = _relabel_nodes(merges, "component", labels)
    return labels


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node, given union-find ``roots`` and new ``edges`` of shape (2, n)."""
    roots = roots.copy()
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least ``min_rows`` rows; the last may have fewer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _find_local_components(edges: DataFrame, edges_at_once: int) -> DataFrame:
    """Within each batch of edges, set a node's ``component`` to the reachable node with the lowest ``lot`` priority."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_at_once):
            node_ids = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            priorities = np.zeros(len(node_ids.dictionary), dtype=np.int64)
            priorities[node_ids.indices] = np.concatenate(
                [batch["lot_a"], batch["lot_b"]]
            )
            # From here on, nodes are identified by their priority rank.
            order = np.argsort(priorities)
            roots = union_components(
                np.arange(len(priorities)),
                np.argsort(order)[node_ids.indices].reshape(2, -1),
            )
            nodes = node_ids.dictionary.take(order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "component": nodes.take(roots),
                    "lot": priorities[order][roots],
                }
            )

    node_type = dict(edges.dtypes)["a"]
    return edges.mapInArrow(
        label_batches, f"node {node_type}, component {node_type}, lot bigint"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_table(canonical_edges.filter(col("a") != col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .select(df.columns)
    )
