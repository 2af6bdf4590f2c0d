import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    split_words,
)
from weatherlake.llm import simhash
from weatherlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text, width=4):
    words = split_words(text)
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.fixture(scope="module")
def expected():
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    rows_with_id = [row for row in rows if row[0] is not None]
    return [
        (
            *row,
            min(
                (
                    doc_id
                    for doc_id, fingerprint in rows_with_id
                    if fingerprint in components[row[1]]
                ),
                default=None,
            ),
        )
        for row in rows
    ]


@pytest.mark.usefixtures("heavy_keys_split")
def test_components_match_brute_force(odd_docs, expected):
    assert row_multiset(find_near_duplicates(odd_docs)) == Counter(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 20
            }
        )
        > 2
    )


def test_deduplication_keeps_one_unchanged_row_per_component(odd_docs, expected):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes and row_multiset(
        deduplicated_df
    ) <= row_multiset(odd_docs)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, component_id in set(expected) if doc_id == component_id
    )


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_widths(
    spark, documents, width
):
    texts = [generate_text(word_count, word_count) for word_count in range(8)]
    fingerprints_df = documents(enumerate(texts)).select(
        "doc_id", simhash.fingerprint(spark, width).alias("bits")
    )
    assert dict(collect_tuples(fingerprints_df)) == {
        doc_id: reference_simhash(text, width) for doc_id, text in enumerate(texts)
    }


def generate_fingerprint_chains(seed, flip_counts):
    """Generate fingerprints by random walks with step sizes near the Hamming distance threshold."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts))
            )
            fingerprints.add(fingerprint)
    return {to_signed_int64(fingerprint) for fingerprint in fingerprints}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 99), (1, 99), (3, 99), (4, 99), (4, 3), (7, 6)]
)
def test_edge_connectivity_matches_brute_force(build, monkeypatch, distance, cell_rows):
    monkeypatch.setattr(simhash, "MEMBERS_AT_ONCE", 1)
    fingerprints = generate_fingerprint_chains(
        distance, [distance, distance, distance + 1]
    )
    edges_df = build_fingerprint_edges(
        build.frame(
            [(fingerprint,) for fingerprint in fingerprints], fingerprint="bigint"
        ),
        distance,
        cell_rows,
    )
    assert reference_connected_components(
        fingerprints, collect_tuples(edges_df)
    ) == reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_splitting_oversized_cell_within_task_preserves_connectivity(
    build, monkeypatch
):
    monkeypatch.setattr(simhash, "COMPARED_MEMBERS", 12)
    fingerprints = {
        fingerprint >> 40 for fingerprint in generate_fingerprint_chains(1, [9, 11, 13])
    }
    assert (
        len(
            simhash._get_subgrid_masks(
                np.array(sorted(fingerprints)).view(np.uint64), 3
            )
        )
        == 4
    )
    edges_df = build_fingerprint_edges(
        build.frame(
            [(fingerprint,) for fingerprint in fingerprints], fingerprint="bigint"
        ),
        3,
        10_000,
    )
    assert reference_connected_components(
        fingerprints, collect_tuples(edges_df)
    ) == reference_connected_components(fingerprints, find_close_pairs(fingerprints, 3))


def test_distant_fingerprints_with_equal_popcounts_produce_no_edges(build):
    fingerprints = {
        to_signed_int64(int("".join(parts) + "0" * 40, 2))
        for parts in product(["010101", "101010"], repeat=4)
    }
    assert build_fingerprint_edges(
        build.frame(
            [(fingerprint,) for fingerprint in fingerprints], fingerprint="bigint"
        ),
        4,
        99,
    ).isEmpty()


def test_dense_component_produces_far_fewer_edges_than_close_pairs(build):
    fingerprints = set(range(512))
    edges = collect_tuples(
        build_fingerprint_edges(
            build.frame(
                [(fingerprint,) for fingerprint in fingerprints], fingerprint="bigint"
            ),
            4,
            4096,
        )
    )
    assert (
        len(set(reference_connected_components(fingerprints, edges).values())) == 1
        and len(edges) < len(find_close_pairs(fingerprints, 4)) / 10
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()
