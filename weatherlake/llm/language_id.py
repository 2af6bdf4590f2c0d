"""Language identification for texts that may mix languages.

A word's script determines its candidate languages, which are scored by naive Bayes on character
n-grams. Viterbi decoding with a penalty for each language switch then segments the text into
labelled spans. The predicted language is the one that covers the most letters.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from weatherlake.llm.texts import (
    SLICE_BYTES,
    Fragments,
    to_byte_buffer,
    split_into_fragments,
    lengths_to_offsets,
    apply_text_udf,
    iter_text_slices,
    prepare_udf_text,
    text_or_empty,
)
from weatherlake.llm.viterbi import decode_spans

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to its script. Each range ends where the next begins.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0750: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3130: "Hangul",
    0x3190: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "other",
    0x20000: "Han",
}
SCRIPTS, SCRIPT_OF_RANGE = np.unique(list(SCRIPT_RANGES.values()), return_inverse=True)

# Minimum fraction of a language's training letters for a script to be associated with that language.
MIN_SCRIPT_SHARE = 0.02

# A word's score for a language that does not use its script. This far outweighs any switch penalty.
EXCLUDED_LANGUAGE_SCORE = -1e4

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
FEATURE_COUNT = 1 << FEATURE_BITS

# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01

# The Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SPACE_BYTE = ord(" ")

# Lowercases A-Z and maps non-letter ASCII bytes to a space.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)
).lower()

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters per language: the log prior, the log likelihood of each hashed n-gram, and the scripts it uses."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    writes: np.ndarray


def train_language_profiles(
    docs: DataFrame, *, texts_per_language: int = 50_000, max_languages: int = 256
) -> LanguageProfiles:
    """Train language profiles on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``texts_per_language`` rows are downsampled by hash to about that many.
    Each profile takes half a megabyte, and exceeding ``max_languages`` raises ``ValueError``.
    Duplicate rows are all counted, and null texts contribute only to the prior. If no rows are
    labelled, the result has no profiles.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), prepare_udf_text(spark).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    counts = np.zeros((len(doc_counts), FEATURE_COUNT + len(SCRIPTS)), dtype=np.float32)
    if doc_counts:
        language_idx = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        hash_bucket = pmod(
            xxhash64("doc_id", "text"), lit(list(doc_counts.values()))[language_idx]
        )
        sample = labelled.filter(hash_bucket < texts_per_language).select(
            language_idx.alias("language"), "text"
        )
        partial_counts = sample.mapInArrow(
            _count_features, "language bigint, feature bigint, count double"
        )
        rows, columns, totals = (
            partial_counts.groupBy("language", "feature").sum("count").toArrow().columns
        )
        counts[rows.to_numpy(), columns.to_numpy()] = totals.to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(counts, [FEATURE_COUNT])
    )
    rows_per_language = np.array(list(doc_counts.values()), dtype=np.float32)
    return LanguageProfiles(
        languages=list(doc_counts),
        log_prior=np.log(rows_per_language / rows_per_language.sum()),
        log_likelihood=np.log(
            (1 - SMOOTHING) * ngram_freqs + SMOOTHING / FEATURE_COUNT
        ),
        writes=script_freqs >= MIN_SCRIPT_SHARE,
    )


def predict_language(
    spark: SparkSession,
    profiles: LanguageProfiles,
    *,
    switch_penalty: float = 12.0,
    word_evidence: float = 6.0,
) -> Column:
    """Predict the language from the ``text`` column, returning a struct of ``lang_pred``, ``score`` and ``spans``.

    The spans cover the text without gaps; each has a ``lang`` and zero-based character offsets
    ``start`` and ``end`` (exclusive). A language switch costs ``switch_penalty``, and ``word_evidence``
    caps how much one word can count against a language. Both are in natural log odds.

    The score, from 0 to 1, is the predicted language's share of the letters times its posterior
    probability given its spans. Letters in an unsupported script count toward no language. Ties go
    to the first language by name. Null texts and texts without letters get ``und`` with score 0 and
    no spans, as does every text if there are no profiles.
    """
    broadcast_profiles = spark.sparkContext.broadcast(vars(profiles))

    def compute(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_profiles = LanguageProfiles(**broadcast_profiles.value)
        for texts in text_slices:
            yield _predict_batch(texts, local_profiles, switch_penalty, word_evidence)

    if not profiles.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(PREDICTION_SCHEMA)
    # Each slice needs a score per word and language, so shrink the slices as the language count grows.
    slice_bytes = SLICE_BYTES * 4 // max(4, len(profiles.languages))
    return apply_text_udf(
        compute, prepare_udf_text(spark), PREDICTION_SCHEMA, slice_bytes
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, **settings: float
) -> DataFrame:
    """Return ``doc_id`` and the prediction fields for each document. ``settings`` are passed to ``predict_language``.

    Null and duplicate ids pass through unchanged. Other columns are ignored, and empty input returns no rows.
    """
    prediction = predict_language(docs.sparkSession, profiles, **settings)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, *, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, unchanged. Texts without letters are always dropped.

    If there are no profiles, every text that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        predict_language(docs.sparkSession, profiles)["score"] > min_score
    )


class _WordCharacters:
    """The code points of distinct words, lowercased and padded with spaces."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.cast(pa.string())), "", " "
        )
        code_points = np.frombuffer(
            to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        category = np.zeros(code_points.max(initial=0) + 1, dtype="S1")
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        category[unique_code_points] = [
            unicodedata.category(chr(code_point))[0]
            for code_point in unique_code_points
        ]

        self.owners = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )
        self.points = np.where(
            np.isin(category, [b"L", b"M"])[code_points],
            code_points,
            np.uint32(SPACE_BYTE),
        )
        is_letter = (category == b"L")[code_points]
        self.letters = np.bincount(self.owners[is_letter], minlength=len(words))
        # Determine each word's script from its middle letter.
        middle_letters = np.append(code_points[is_letter], 0)[
            lengths_to_offsets(self.letters)[:-1] + self.letters // 2
        ]
        self.scripts = SCRIPT_OF_RANGE[
            np.searchsorted(list(SCRIPT_RANGES), middle_letters, side="right") - 1
        ]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashed feature indices for each n-gram length, skipping all-space n-grams."""
        hashes = np.ones_like(self.points)
        has_non_space = np.zeros(len(self.points), dtype=bool)
        for offset in range(MAX_NGRAM_LENGTH):
            shifted = self.points[offset:]
            hashes = (hashes[: len(shifted)] + shifted) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            has_non_space = has_non_space[: len(shifted)] | (shifted != SPACE_BYTE)
            within_word = has_non_space & (
                self.owners[: len(shifted)] == self.owners[offset:]
            )
            yield self.owners[offset:][within_word], (
                hashes[within_word] * HASH_MULTIPLIER
            ) >> np.uint32(32 - FEATURE_BITS)


def _split_words(texts: pa.Array) -> tuple[Fragments, np.ndarray, _WordCharacters]:
    """Split texts before each word. Return the fragments, each fragment's vocabulary index, and the vocabulary."""
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(BYTE_NORMALIZATION_TABLE), np.uint8)
    fragments = split_into_fragments(
        data, offsets, (data[:-1] == SPACE_BYTE) & (data[1:] != SPACE_BYTE)
    )
    words = pc.ascii_rtrim_whitespace(
        fragments.values.view(pa.large_string())
    ).dictionary_encode()
    return fragments, words.indices.to_numpy(), _WordCharacters(words.dictionary)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts and per-script letter counts by language. Script features are indexed after the n-grams."""
    for batch in batches:
        for language_idx in batch["language"].unique().to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language_idx))
            ):
                _, word_ids, vocab = _split_words(texts)
                word_counts = np.bincount(word_ids)
                ngram_counts = sum(
                    np.bincount(features, word_counts[ids], FEATURE_COUNT)
                    for ids, features in vocab.ngrams()
                )
                letter_counts = np.bincount(
                    vocab.scripts, word_counts * vocab.letters, len(SCRIPTS)
                )
                counts = np.concatenate([ngram_counts, letter_counts], dtype=np.float64)
                feature_ids = np.flatnonzero(counts)
                columns = {
                    "language": np.full_like(feature_ids, language_idx),
                    "feature": feature_ids,
                    "count": counts[feature_ids],
                }
                yield pa.record_batch(columns)


def _score_words(
    vocab: _WordCharacters, profiles: LanguageProfiles, word_evidence: float
) -> np.ndarray:
    """Return log odds per language and word, relative to the word's best language; zero if no language is a candidate."""
    candidates = profiles.writes[:, vocab.scripts] & (vocab.letters > 0)
    scores = np.zeros(candidates.shape, dtype=np.float32)
    for word_ids, features in vocab.ngrams():
        for language_idx in np.flatnonzero(candidates.any(axis=1)):
            scores[language_idx] += np.bincount(
                word_ids,
                profiles.log_likelihood[language_idx].take(features),
                scores.shape[1],
            )
    # N-grams of different lengths are highly correlated, so average their scores over the lengths.
    log_odds = (
        scores - scores.max(axis=0, where=candidates, initial=-np.inf)
    ) / MAX_NGRAM_LENGTH
    excluded_scores = np.float32(EXCLUDED_LANGUAGE_SCORE) * candidates.any(axis=0)
    return np.where(candidates, np.maximum(log_odds, -word_evidence), excluded_scores)


def _predict_batch(
    texts: pa.Array,
    profiles: LanguageProfiles,
    switch_penalty: float,
    word_evidence: float,
) -> pa.Array:
    fragments, word_ids, vocab = _split_words(texts)
    scores = _score_words(vocab, profiles, word_evidence).take(word_ids, axis=1)
    starts, labels = decode_spans(
        scores, fragments.text_edges, profiles.log_prior, switch_penalty
    )
    span_offsets = np.append(starts, len(word_ids))
    span_text_ids = np.searchsorted(fragments.text_edges, starts, side="right") - 1

    letter_counts = np.diff(
        lengths_to_offsets(vocab.letters[word_ids])[fragments.text_edges]
    )
    supported_letter_counts = vocab.letters * profiles.writes.any(axis=0)[vocab.scripts]
    letters_per_language = np.full((len(texts), len(profiles.languages)), -1)
    letters_per_language[span_text_ids, labels] = 0
    np.add.at(
        letters_per_language,
        (span_text_ids, labels),
        np.diff(lengths_to_offsets(supported_letter_counts[word_ids])[span_offsets]),
    )
    predictions = letters_per_language.argmax(axis=1)

    matches_prediction = labels == predictions[span_text_ids]
    logits = np.tile(profiles.log_prior.astype(np.float64), (len(texts), 1))
    np.add.at(
        logits,
        span_text_ids[matches_prediction],
        np.add.reduceat(scores, starts, axis=1, dtype=np.float64).T[matches_prediction],
    )
    probability = np.exp(
        logits[np.arange(len(texts)), predictions] - np.logaddexp.reduce(logits, axis=1)
    )
    letter_share = letters_per_language.max(axis=1).clip(0) / letter_counts.clip(1)

    char_offsets = lengths_to_offsets(
        pc.utf8_length(fragments.values.view(pa.large_string())).to_numpy()
    )
    text_starts = char_offsets[fragments.text_edges[span_text_ids]]
    language_names = pa.array([*profiles.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[starts] - text_starts,
            char_offsets[span_offsets[1:]] - text_starts,
            language_names.take(labels),
        ],
        ["start", "end", "lang"],
    )
    span_mask = letter_counts[span_text_ids] > 0
    return pa.StructArray.from_arrays(
        [
            language_names.take(
                np.where(letter_counts > 0, predictions, len(profiles.languages))
            ),
            (letter_share * probability).clip(0, 1),
            pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(span_text_ids[span_mask], minlength=len(texts))
                ),
                spans.filter(span_mask),
            ),
        ],
        ["lang_pred", "score", "spans"],
    )
