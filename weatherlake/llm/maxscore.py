"""Exact top-k search by integer inner product, with MaxScore pruning on sharded inverted indexes.

A vector is a list of distinct ``terms`` with signed integer ``weights``. Query terms are ranked by
the upper bound on their score contribution. The lowest-ranked terms, whose combined bounds fall below
the top-k threshold, are non-essential. Only the posting lists of essential terms are traversed;
non-essential lists are probed for a row only while it can still reach the threshold.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from weatherlake.llm.texts import lengths_to_offsets
from weatherlake.operators.ranking import top_per_group
from weatherlake.session import materialize_table, get_shuffle_partitions

# Scores, upper bounds and their differences must all fit in int64.
SCORE_LIMIT = 2.0**62

# The threshold is seeded from the top rows after traversing terms that cover this fraction of the total upper bound.
INITIAL_PASS_FRACTION = 0.6
CANDIDATES_PER_RESULT = 8


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Convert each dense ``embedding`` to ``vec_id``, ``terms`` (positions) and ``weights`` (``floor(scale * x)``).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    return embeddings.filter(forall(vector, lambda x: F.abs(x) < math.inf)).select(
        "vec_id",
        transform(vector, lambda _, position: position).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame, vectors: DataFrame, k: int, *, block_postings: int = 1_000_000
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, ``terms`` and ``weights``. Vectors with the query's own id are
    excluded. All others are candidates regardless of score, with ties broken by the smaller id.
    Missing terms have zero weight, so vector lengths may differ. Rows are dropped if these columns
    are null or contain nulls, or if ``terms`` and ``weights`` differ in length. Duplicate candidates
    are ranked separately. Identical queries are deduplicated, and different queries with the same id
    share one ranking. Other columns are ignored, and empty input returns no rows. Scores that
    could exceed 62 bits raise an error.

    Vectors are split into shards and queries into blocks of about ``block_postings`` terms. Each
    (shard, block) pair is processed in one task, so neither input has to fit on a single machine.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    vectors, num_shards = _assign_blocks(
        _filter_valid_vectors(vectors),
        "shard",
        block_postings,
        spark.sparkContext.defaultParallelism,
    )
    queries, num_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), "block", block_postings, 1
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), dtype=np.int64)]
        if shard.num_rows and block.num_rows:
            index = InvertedIndex(shard)
            for query_id, terms, weights in zip(
                block["vec_id"].to_numpy(), block["terms"], block["weights"]
            ):
                ids, scores = index.search(
                    terms.values.to_numpy(), weights.values.to_numpy(), k, query_id
                )
                hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    def replicate_and_group(df: DataFrame, column: str, num_copies: int) -> GroupedData:
        replicated = df.withColumn(
            column, explode(sequence(lit(0), lit(num_copies - 1)))
        )
        # Pin the partition count: Spark would size partitions by bytes, a poor proxy for compute cost here.
        return replicated.repartition(
            get_shuffle_partitions(spark), "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = replicate_and_group(vectors, "block", num_blocks).cogroup(
        replicate_and_group(queries, "shard", num_shards)
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


class InvertedIndex:
    """Posting lists for one shard, sorted by term and then by row. Rows are numbered in id order.

    Lists that cover more than half the rows are also stored as dense weight columns for direct lookup.
    """

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        weights = pc.list_flatten(shard["weights"]).to_numpy()
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        self.rows = np.repeat(
            np.arange(len(self.ids)), pc.list_value_length(shard["terms"]).to_numpy()
        )[order]
        self.weights = weights[order]
        self.terms, lengths = np.unique(terms[order], return_counts=True)
        self.edges = lengths_to_offsets(lengths)
        self.highest = np.maximum.reduceat(self.weights, self.edges[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.edges[:-1])
        self.columns = {}
        for list_id in np.flatnonzero(2 * lengths > len(self.ids)):
            self.columns[list_id] = self._probe(list_id, np.arange(len(self.ids)))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the shard's top ``k`` rows, excluding ``query_id``."""
        list_ids, weights, bounds = self._ranked_lists(terms, weights)
        # Upper bound on the combined contribution of each posting list and all later ones.
        suffix_bounds = bounds.sum() - lengths_to_offsets(bounds)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        is_eligible = self.ids != query_id

        num_initial = np.count_nonzero(
            suffix_bounds > (1 - INITIAL_PASS_FRACTION) * suffix_bounds[0]
        )
        self._traverse(list_ids[:num_initial], weights[:num_initial], scores)
        seed_rows = np.flatnonzero(is_eligible)
        if len(seed_rows) > CANDIDATES_PER_RESULT * k:
            seed_rows = seed_rows[
                np.argpartition(-scores[seed_rows], CANDIDATES_PER_RESULT * k)[
                    : CANDIDATES_PER_RESULT * k
                ]
            ]
        remaining_scores = sum(
            weight * self._probe(list_id, seed_rows)
            for list_id, weight in zip(list_ids[num_initial:], weights[num_initial:])
        )
        threshold = (
            np.sort(scores[seed_rows] + remaining_scores)[-k]
            if len(seed_rows) >= k
            else -int(SCORE_LIMIT)
        )

        num_essential = max(
            num_initial, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(
            list_ids[num_initial:num_essential],
            weights[num_initial:num_essential],
            scores,
        )
        rows = np.flatnonzero(
            is_eligible & (scores >= threshold - suffix_bounds[num_essential])
        )
        scores = scores[rows]
        for i in range(num_essential, len(list_ids)):
            scores += weights[i] * self._probe(list_ids[i], rows)
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[i + 1])
            rows = rows[competitive]
            scores = scores[competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _ranked_lists(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query's posting list ids, weights and score upper bounds, sorted by descending bound."""
        list_ids = np.searchsorted(self.terms, terms)
        is_matched = (np.searchsorted(self.terms, terms, side="right") > list_ids) & (
            weights != 0
        )
        list_ids = list_ids[is_matched]
        weights = weights[is_matched]
        weight_ranges = np.stack([self.lowest[list_ids], self.highest[list_ids]])
        if (
            np.abs(weight_ranges * weights.astype(float)).max(axis=0).sum()
            >= SCORE_LIMIT
        ):
            raise OverflowError("the weights are too large for exact 64-bit scores")
        # Rows missing from a posting list score zero for that term, so bounds cannot be negative.
        bounds = (weight_ranges * weights).max(axis=0).clip(0)
        order = np.argsort(-bounds)
        return list_ids[order], weights[order], bounds[order]

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.edges[list_id], self.edges[list_id + 1])
        return self.rows[span], self.weights[span]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for list_id, weight in zip(list_ids, weights):
            if list_id in self.columns:
                scores += weight * self.columns[list_id]
            else:
                rows, row_weights = self._postings(list_id)
                np.add.at(scores, rows, weight * row_weights)

    def _probe(self, list_id: int, target_rows: np.ndarray) -> np.ndarray:
        if list_id in self.columns:
            return self.columns[list_id].take(target_rows)
        rows, weights = self._postings(list_id)
        positions = rows.searchsorted(target_rows)
        return weights.take(positions, mode="clip") * (
            rows.take(positions, mode="clip") == target_rows
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"),
        col("terms").cast("array<bigint>"),
        col("weights").cast("array<bigint>"),
    )
    has_no_nulls = forall(concat("terms", "weights"), lambda value: value.isNotNull())
    return typed.filter(
        col("vec_id").isNotNull() & has_no_nulls & (size("terms") == size("weights"))
    )


def _assign_blocks(
    vectors: DataFrame, column: str, block_postings: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Hash rows into at least ``min_blocks`` blocks, with the block id in ``column``. Duplicates are spread out too."""
    materialized = materialize_table(
        vectors.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )
    num_postings = materialized.agg(F.sum(size("terms") + 1)).first()[0] or 0
    num_blocks = max(min_blocks, math.ceil(num_postings / block_postings))
    return (
        materialized.withColumn(column, pmod("lot", num_blocks).cast("int")).drop(
            "lot"
        ),
        num_blocks,
    )
