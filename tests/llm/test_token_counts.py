import math
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, row_multiset
from weatherlake.llm.texts import tokenizer_file
from weatherlake.llm.token_counts import PrefixTrie, count_tokens, load_unigram_pieces

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pieces():
    return load_unigram_pieces(tokenizer_file(MODEL))


@pytest.mark.parametrize("trie_nodes", [50, 600_000])
def test_counts_match_reference_unigram_tokenizer_on_full_texts(
    odd_docs, pieces, trie_nodes
):
    min_log_prob = min(pieces.values())
    vocabulary = [
        ("<unk>", min_log_prob),
        *((f"<0x{byte:02X}>", min_log_prob) for byte in range(256)),
        *pieces.items(),
    ]
    tokenizer = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    expected = Counter(
        (doc_id, len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        row_multiset(count_tokens(odd_docs, pieces, trie_nodes=trie_nodes)) == expected
    )


def test_counts_use_most_probable_segmentation_instead_of_shortest(documents):
    pieces = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -5.0, "▁ab": -9.0, "bc": -2.0}
    docs_df = documents([(1, "ab"), (2, "abc"), (3, "ab abc"), (4, "€"), (5, " ")])
    assert dict(collect_tuples(count_tokens(docs_df, pieces))) == {
        1: 3,
        2: 3,
        3: 6,
        4: 4,
        5: 2,
    }


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({bytes([byte]): -1.0 for byte in b"abcd"}, max_nodes=100)
    assert [trie.insert(word) for word in (b"abc", b"abd", b"ab", b"abc")] == [
        3,
        3,
        2,
        3,
    ]
    assert len(trie.children) == 4


def test_rank_based_probabilities_sum_to_one_and_approximate_sentencepiece_counts(
    documents, pieces
):
    assert math.fsum(map(math.exp, pieces.values())) == pytest.approx(1)
    rows = EDGE_CASE_DOCUMENTS[:60]
    reference_token_ids = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(MODEL)
    ).encode([row[1] for row in rows])
    total_tokens = sum(
        count for _, count in collect_tuples(count_tokens(documents(rows), pieces))
    )
    assert total_tokens == pytest.approx(sum(map(len, reference_token_ids)), rel=0.05)
