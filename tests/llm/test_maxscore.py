import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_tuples
from tests.llm.corpus import to_arrow_table, with_clashing_columns
from weatherlake.llm.maxscore import InvertedIndex, quantize_embeddings, top_k_search

VECTOR_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "terms": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int64()),
    }
)

sparse_vector = st.dictionaries(st.integers(0, 7), st.integers(-4, 4), max_size=6)
shard_rows = st.lists(
    st.tuples(st.integers(0, 40), sparse_vector), min_size=1, max_size=40
)


def table(vectors):
    rows = [
        {"vec_id": vec_id, "terms": list(vector), "weights": list(vector.values())}
        for vec_id, vector in vectors
    ]
    return pa.Table.from_pylist(rows, VECTOR_SCHEMA)


def brute_force_top_k(vectors, query_id, query, k):
    scores = [
        (vec_id, sum(weight * vector.get(term, 0) for term, weight in query.items()))
        for vec_id, vector in vectors
    ]
    return sorted(
        (hit for hit in scores if hit[0] != query_id), key=lambda hit: (-hit[1], hit[0])
    )[:k]


def search(index, query, k, query_id):
    ids, scores = index.search(
        np.array(list(query), int), np.array(list(query.values()), int), k, query_id
    )
    return list(zip(ids, scores))


@settings(max_examples=300, deadline=None)
@given(shard_rows, sparse_vector, st.integers(1, 4))
def test_shard_search_matches_brute_force(vectors, query, k):
    assert search(InvertedIndex(table(vectors)), query, k, 0) == brute_force_top_k(
        vectors, 0, query, k
    )


def test_skips_posting_list_traversal_for_frequent_low_weight_term(monkeypatch):
    vectors = [
        (n, {0: 1 + n % 3} | ({1: 100 + n} if n % 100 == 0 else {}))
        for n in range(1000)
    ]
    index = InvertedIndex(table(vectors))
    traversed = []
    traverse = index._traverse
    monkeypatch.setattr(
        index,
        "_traverse",
        lambda list_ids, *args: traversed.extend(list_ids) or traverse(list_ids, *args),
    )
    assert search(index, {0: 1, 1: 1}, 3, -1) == brute_force_top_k(
        vectors, -1, {0: 1, 1: 1}, 3
    ) and traversed == [1]


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        search(InvertedIndex(table([(1, {0: 2**40})])), {0: 2**40}, 1, 0)


def test_top_k_across_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    random_vectors = [
        {term: rng.randint(-9, 9) for term in rng.sample(range(30), rng.randrange(12))}
        for _ in range(400)
    ]
    vectors = list(enumerate(random_vectors + [random_vectors[10]] * 200))
    queries = vectors[::10]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in queries
        for rank, hit in enumerate(
            brute_force_top_k(vectors, query_id, query, 5), start=1
        )
    ]
    queries_df, vectors_df = (
        spark.createDataFrame(table(rows)) for rows in (queries * 2, vectors)
    )
    assert (
        sorted(
            collect_tuples(top_k_search(queries_df, vectors_df, 5, block_postings=200))
        )
        == expected
    )


def test_floors_components_and_excludes_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan")]),
        (None, [1.0]),
    ]
    vectors_df = quantize_embeddings(
        with_clashing_columns(
            spark.createDataFrame(to_arrow_table("embeddings", rows))
        ),
        10,
    )
    assert sorted(collect_tuples(top_k_search(vectors_df, vectors_df, 5))) == [
        (1, 1, 2, 40),
        (2, 1, 1, 40),
    ]
