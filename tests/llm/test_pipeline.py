from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import (
    BYTE_LEVEL_TOKENIZER,
    reference_token_pieces,
    validate_and_count_sequences,
)

*FILTERS, (_, PACK) = corpus_pipeline.STAGES


@pytest.mark.parametrize("stage", dict(FILTERS).values(), ids=list(dict(FILTERS)))
def test_filter_stage_preserves_schema_and_row_values(spark, odd_docs, stage):
    result = stage(spark, odd_docs, "")
    rows = row_multiset(result)
    input_rows = row_multiset(odd_docs)
    assert (
        result.dtypes == odd_docs.dtypes
        and set(rows) <= set(input_rows)
        and rows != input_rows
        and len(rows) > 50
    )


def test_packing_stage_packs_every_input_row(spark, odd_docs):
    packed_df = PACK(spark, odd_docs, "")
    expected = Counter(
        chunk[:4]
        for chunk in reference_token_pieces(
            EDGE_CASE_DOCUMENTS, BYTE_LEVEL_TOKENIZER, 1024
        )
    )
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length"
    ) == expected and validate_and_count_sequences(packed_df, 1024)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    valid_docs = [
        (n, generate_text(n, 200, lang), lang, "ab"[n % 2])
        for n, lang in enumerate(["en", "de", "es"] * 8)
    ]
    invalid_docs = [(100, "1 2 3", "en", "a"), (101, None, "de", "b")]
    exact_duplicate = (200, *valid_docs[0][1:])
    near_duplicate = (201, valid_docs[6][1].upper(), "en", "a")
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            documents=[*valid_docs, *invalid_docs, exact_duplicate, near_duplicate],
        ),
    )
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(packed_df.filter("piece = 0"), "doc_id")
    )
    # Source a hits the 2x upsampling cap, so each document from source b is sampled exactly once.
    assert doc_counts == {200: 2} | {n: 2 - n % 2 for n in range(1, 24)}
    assert validate_and_count_sequences(packed_df, 1024) < packed_df.count()


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_cli_writes_sequences_with_token_ids(spark, tmp_path):
    document = (1, generate_text(1, 20), "en", "a")
    corpus_pipeline.main(
        [write_corpus(tmp_path, documents=[document]), str(tmp_path / "sequences")]
    )
    ((*_, ids),) = reference_token_pieces([document], BYTE_LEVEL_TOKENIZER, 1024)
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "sequences")), "sequence_id", "token_ids"
    ) == [(0, 2 * ids)]
