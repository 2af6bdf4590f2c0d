from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_tuples
from tests.llm.corpus import row_multiset, generate_text
from weatherlake.llm.sharding import (
    ADDED_COLUMNS,
    UNASSIGNED_SHARD,
    load_slot_map,
    read_shards,
    rebalance_slots,
    write_shards,
)


def assert_positions_are_contiguous(shards_df):
    shard_positions = sorted(collect_tuples(shards_df, "shard", "position"))
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, position)
        for shard, row_count in row_counts.items()
        for position in range(row_count)
    ]


def shard_imbalance(shards_df):
    shard_bytes = [
        total_bytes
        for _, total_bytes in shards_df.groupBy("shard").sum("size").collect()
    ]
    return np.ptp(shard_bytes) / np.mean(shard_bytes)


def test_round_trip_preserves_rows_and_colocates_duplicate_texts(
    spark, odd_docs, tmp_path
):
    write_shards(odd_docs, str(tmp_path), 2, file_bytes=100_000)
    shards_df = read_shards(spark, str(tmp_path))
    assert row_multiset(shards_df.drop(*ADDED_COLUMNS)) == row_multiset(
        odd_docs.drop(*ADDED_COLUMNS)
    )
    assert_positions_are_contiguous(shards_df)
    assignments = {
        (text or "", size, shard)
        for text, size, shard in collect_tuples(shards_df, "text", "size", "shard")
    }
    assert len(assignments) == len({text for text, *_ in assignments})
    assert all(size == len(text.encode()) + 8 for text, size, _ in assignments)


def test_shard_bytes_are_balanced_despite_skewed_texts(spark, documents, tmp_path):
    write_shards(
        documents([(n, generate_text(n % 3 and n, 40)) for n in range(3000)]),
        str(tmp_path),
        24,
    )
    shards_df = read_shards(spark, str(tmp_path))
    assert {shard for (shard,) in collect_tuples(shards_df, "shard")} == set(
        range(24)
    ) and shard_imbalance(shards_df) < 0.02
    assert_positions_are_contiguous(shards_df)


def test_adding_shard_moves_proportional_bytes_and_preserves_previous_version(
    spark, documents, tmp_path
):
    output_dir = str(tmp_path)
    docs_df = documents([(n, generate_text(n, 1 + n % 50)) for n in range(3000)])
    slot_map_v1 = write_shards(docs_df, output_dir, 4)
    slot_map_v2 = write_shards(read_shards(spark, output_dir), output_dir, 5)
    assert (slot_map_v1.version, slot_map_v2.version) == (1, 2)
    assert (load_slot_map(spark, output_dir, 1), load_slot_map(spark, output_dir)) == (
        slot_map_v1,
        slot_map_v2,
    )
    before_pdf, after_pdf = (
        read_shards(spark, output_dir, version)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for version in (1, 2)
    )
    moved_pdf = after_pdf[before_pdf.shard != after_pdf.shard]
    assert before_pdf.virtual_slot.equals(after_pdf.virtual_slot) and set(
        moved_pdf.shard
    ) == {4}
    assert moved_pdf["size"].sum() / after_pdf["size"].sum() == pytest.approx(
        0.2, abs=0.01
    )


@given(
    st.lists(st.integers(0, 1000), min_size=8, max_size=60),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_rebalance_limits_imbalance_to_one_slot_and_is_idempotent(
    weights, old_shard_count, new_shard_count
):
    slot_bytes = np.array(weights)
    old_assignments = rebalance_slots(
        [UNASSIGNED_SHARD] * len(weights), slot_bytes[::-1], old_shard_count, 0
    )
    new_assignments = rebalance_slots(old_assignments, slot_bytes, new_shard_count, 0)
    assert (
        np.ptp(np.bincount(new_assignments, slot_bytes, new_shard_count))
        <= max(weights)
        and max(new_assignments) < new_shard_count
    )
    assert (
        rebalance_slots(new_assignments, slot_bytes, new_shard_count, 0)
        == new_assignments
    )


def test_empty_input_writes_empty_version(spark, documents, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))
    write_shards(documents([]), str(tmp_path), 3)
    shards_df = read_shards(spark, str(tmp_path))
    assert shards_df.isEmpty() and set(ADDED_COLUMNS) < set(shards_df.columns)
