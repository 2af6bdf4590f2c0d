"""Count unigram tokens using Viterbi segmentation memoized in a trie.

A unigram tokenizer splits a text into the pieces with the highest total log probability. The best
segmentation of a prefix does not depend on what follows, so each task inserts its distinct pre-tokens into
a trie and computes each node's forward score and count once. A pre-token's count is that of its last node.
"""

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from weatherlake.llm.texts import (
    as_list,
    to_byte_buffer,
    split_into_fragments,
    lengths_to_offsets,
    apply_text_udf,
    prepare_udf_text,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Subtracted from the rarest piece's log probability to score a fallback byte.
FALLBACK_PENALTY = 10.0


def load_unigram_pieces(model_path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    BPE models store ranks rather than probabilities, so their probabilities are estimated with Zipf's
    law. The resulting token counts only approximate those of the model's own merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(model.id_to_piece(piece_ids), scores.tolist()))


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], *, trie_nodes: int = 600_000
) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_tokens``, the length of its most probable segmentation.

    As in SentencePiece, a space is prepended to the text, and characters not covered by ``pieces`` fall
    back to one token per byte. Ties go to the segmentation with the longer final piece. Null or empty
    texts have no tokens. Ids are passed through, including nulls and duplicates. Other columns are
    ignored, and empty input returns no rows. Each task resets its trie at ``trie_nodes`` nodes, which
    bounds memory use and does not affect the result.
    """
    spark = docs.sparkSession
    fallback_score = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
    scores = {bytes([byte]): fallback_score for byte in range(256)}
    scores.update(
        {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, score in pieces.items()
        }
    )
    suffix_scores = {
        piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))
    } | scores
    # Split pre-tokens at byte pairs that occur in no piece, since every segmentation has a boundary there.
    is_split_pair = np.ones(1 << 16, dtype=bool)
    is_split_pair[
        [suffix[0] << 8 | suffix[1] for suffix in suffix_scores if len(suffix) > 1]
    ] = False
    broadcast_scores = spark.sparkContext.broadcast(suffix_scores)

    def compute_token_counts(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(broadcast_scores.value, trie_nodes)
        for texts in slices:
            data, offsets = to_byte_buffer(texts)
            fragments = split_into_fragments(
                data,
                offsets,
                is_split_pair[data[:-1].astype(np.uint16) << 8 | data[1:]],
            )
            pre_tokens = fragments.values.dictionary_encode()
            counts = np.fromiter(
                map(trie.insert, as_list(pre_tokens.dictionary)), np.int64
            )
            yield pa.array(
                np.diff(
                    lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
                        fragments.text_edges
                    ]
                )
            )

    text = replace(prepare_udf_text(spark), lit(SPACE_MARK), lit(" "))
    prefixed_text = when(
        col("text").cast("string") != "", concat(lit(" "), text)
    ).otherwise("")
    return docs.select(
        "doc_id",
        apply_text_udf(compute_token_counts, prefixed_text, "bigint").alias("n_tokens"),
    )


class PrefixTrie:
    """Byte-level trie of pre-tokens. Each node stores the score and token count of its prefix's best segmentation.

    ``suffix_scores`` maps every piece to its score, and every other suffix of a piece to negative infinity.
    """

    def __init__(self, suffix_scores: Mapping[bytes, float], max_nodes: int):
        self.endings = suffix_scores
        self.max_nodes = max_nodes
        self._clear()

    def insert(self, pre_token: bytes) -> int:
        """Insert any missing nodes for ``pre_token`` and return its token count."""
        if len(self.scores) >= self.max_nodes:
            self._clear()
        children = self.children
        scores = self.scores
        counts = self.counts
        suffix_scores = self.endings
        node, path = 0, [0]
        for end, byte in enumerate(pre_token, 1):
            edge = node << 8 | byte
            node = children.get(edge)
            if node is None:
                best_score = -math.inf
                backpointer = 0
                start = end - 1
                while (
                    start >= 0
                    and (score := suffix_scores.get(pre_token[start:end])) is not None
                ):
                    score += scores[path[start]]
                    if score >= best_score:
                        best_score, backpointer = score, path[start]
                    start -= 1
                node = len(scores)
                scores.append(best_score)
                counts.append(counts[backpointer] + 1)
                if node < self.max_nodes:
                    children[edge] = node
            path.append(node)
        return counts[node]

    def _clear(self) -> None:
        self.children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("q", [0])
