import bisect
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.comparing import physical_plan, records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    with_clashing_columns,
)
from weatherlake.llm import packing
from weatherlake.llm.packing import assemble_sequences, pack_pieces
from weatherlake.llm.texts import tokenizer_file
from weatherlake.llm.tokenizing import tokenize_into_chunks

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_idx, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_idx) if bin_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences have no gaps, fit within capacity and are numbered from 0, then return their count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_match_reference_tokenizer(odd_docs, name):
    chunks_df = tokenize_into_chunks(
        odd_docs, tokenizer_file(name), capacity=100, end_id=2
    )
    assert physical_plan(chunks_df).count("ArrowEvalPython") == 1
    assert row_multiset(chunks_df) == Counter(
        reference_token_pieces(EDGE_CASE_DOCUMENTS, name, 100)
    )


def test_per_word_encoding_matches_full_text_encoding(documents, monkeypatch):
    monkeypatch.setattr("weatherlake.llm.tokenizing.CACHED_CHARACTERS", 50)
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x00\u0085\u00a0\u1680\u2003\u2028\u3000as'1.!éí€я漢𝒜",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(6000)
    ]
    chunks_df = tokenize_into_chunks(
        documents(rows), tokenizer_file(BYTE_LEVEL_TOKENIZER), capacity=7, end_id=2
    )
    assert row_multiset(chunks_df) == Counter(
        reference_token_pieces(rows, BYTE_LEVEL_TOKENIZER, 7)
    )


def test_packs_chunks_by_best_fit_decreasing(build):
    packed_df = pack_pieces(
        build.frame([(8,), (7,), (6,), (4,), (3,), (1,), (1,)], length="int"), 10
    )
    expected = [
        (0, 0, 8),
        (0, 8, 1),
        (0, 9, 1),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 6),
        (2, 6, 4),
    ]
    assert (
        sorted(collect_tuples(packed_df, "sequence_id", "offset", "length")) == expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 256),
        lambda rng: int(rng.lognormvariate(3.5, 1)) % 256 + 1,
        lambda rng: rng.choice([1, rng.randint(70, 120), rng.randint(1, 256)]),
        lambda rng: 1,
    ],
    ids=["uniform", "mostly short", "a third of one length", "all of one token"],
)
def test_packs_within_one_percent_of_sequential_best_fit_in_bounded_passes(
    build, monkeypatch, draw
):
    passes, plan_sweep = [], packing._plan_sweep
    monkeypatch.setattr(
        packing, "_plan_sweep", lambda *args: passes.append(args) or plan_sweep(*args)
    )
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(4000)]
    packed_df = pack_pieces(
        build.frame([(length,) for length in lengths], length="int"), 256
    )
    assert (
        validate_and_count_sequences(packed_df, 256)
        <= 1.01 * sequential_best_fit(lengths, 256)
        and len(passes) <= 8
    )
    assert row_multiset(packed_df, "length") == Counter((length,) for length in lengths)


def test_packing_is_independent_of_partitioning_and_column_name_collisions(build):
    chunks_df = build.frame(
        [(n, 1 + n * 7 % 10) for n in range(50)], doc_id="int", tokens="int"
    )
    chunks_df = with_clashing_columns(chunks_df).withColumns(
        {"length": chunks_df.tokens, "offset": chunks_df.doc_id}
    )
    first_df, second_df = (
        pack_pieces(chunks_df.repartition(partitions), 10) for partitions in (1, 5)
    )
    assert row_multiset(first_df) == row_multiset(second_df) and row_multiset(
        first_df.drop("sequence_id", "offset")
    ) == row_multiset(chunks_df.drop("offset"))


def test_sequences_decode_to_original_documents(documents):
    texts = {n: generate_text(n, 9 * n, "de") for n in range(12)}
    chunks_df = tokenize_into_chunks(
        documents(texts.items()),
        tokenizer_file(BYTE_LEVEL_TOKENIZER),
        capacity=64,
        end_id=2,
    )
    tokens_by_chunk = {}
    for sequence in records(assemble_sequences(pack_pieces(chunks_df, 64))):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        for chunk in sequence["pieces"]:
            tokens_by_chunk[chunk["doc_id"], chunk["piece"]] = ids[
                chunk["offset"] : chunk["offset"] + chunk["length"]
            ]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER))
    for doc_id, text in texts.items():
        *ids, eos_id = (
            token
            for key in sorted(tokens_by_chunk)
            if key[0] == doc_id
            for token in tokens_by_chunk[key]
        )
        assert tokenizer.decode(ids) == text and eos_id == 2


@pytest.mark.parametrize("length", [0, 11, None])
def test_raises_on_invalid_chunk_length(build, length):
    with pytest.raises(PySparkException, match="length must be"):
        pack_pieces(build.frame([(length,)], length="int"), 10)


def test_empty_input_returns_no_sequences(build):
    assert pack_pieces(build.frame([], length="int"), 10).isEmpty()
