"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from weatherlake.llm.texts import (
    as_list,
    from_byte_buffer,
    to_byte_buffer,
    split_into_fragments,
    lengths_to_offsets,
    apply_text_udf,
    segment_positions,
    prepare_udf_text,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

PIECES_SCHEMA = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)

# Each task clears its encoding cache once the cached words exceed this many characters.
CACHED_CHARACTERS = 4_000_000

# Byte-level vocabularies map the space and non-printable bytes to consecutive code points starting at 256.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)}

# Below this code point, recent Unicode versions agree on which characters are letters.
STABLE_LETTERS_END = "\u0800"

# Character classes used to find split points. UNSURE bytes may be the first byte of a whitespace character.
OTHER, LETTER, PUNCTUATION, SPACE, UNSURE = range(5)
BYTES_BY_CHAR_CLASS = {
    LETTER: string.ascii_letters.encode(),
    PUNCTUATION: string.punctuation.encode(),
    SPACE: string.whitespace.encode(),
    UNSURE: b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3",
}
CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, members in BYTES_BY_CHAR_CLASS.items()
            if byte in members
        ),
        OTHER,
    )
    for byte in range(256)
)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, zero-based index ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path``, and ``end_id`` is
    appended. Special token strings are encoded as ordinary text. Documents longer than ``capacity`` are
    split into chunks of that length, with any remainder in the first. ``start`` is the chunk's token
    offset in the document, and ``token_ids`` holds its ids as little-endian unsigned 32-bit integers.

    A null or empty text produces only ``end_id``. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _CachingEncoder(tokenizer_json.value)
        for texts in slices:
            ids, offsets = encoder.encode(texts)
            yield _split_into_chunks(
                np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
            )

    encoded = docs.select(
        "doc_id",
        apply_text_udf(tokenize_slices, prepare_udf_text(spark), PIECES_SCHEMA).alias(
            "pieces"
        ),
    )
    # The arrays are never empty. inline_outer avoids Spark's non-empty filter, which would encode each text twice.
    return encoded.select("doc_id", inline_outer("pieces"))


class _CachingEncoder:
    """Tokenizer wrapper that caches the encoding of each distinct word within a task.

    Word-level encoding is exact for byte-level tokenizers with the standard split pattern, whose tokens
    never span the split points used here. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, pre_tokenizer = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.by_word = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.cache: dict[str, bytes] = {}
        self.cached_characters = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.cached_characters > CACHED_CHARACTERS:
            self.cache, self.cached_characters = {}, 0
        data, offsets = to_byte_buffer(texts)
        fragments = split_into_fragments(
            data, offsets, _find_safe_split_points(data, offsets) & self.by_word
        )
        words = fragments.values.view(pa.large_string()).dictionary_encode()
        encoded = [
            self.cache.get(word) or self._learn(word)
            for word in as_list(words.dictionary)
        ]
        id_bytes, id_offsets = to_byte_buffer(
            pa.array(encoded, pa.binary()).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[fragments.text_edges] // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, word: str) -> bytes:
        if (
            self.by_word
            and word.removeprefix(" ").isalpha()
            and (word.isascii() or max(word) < STABLE_LETTERS_END)
        ):
            # Skip the pre-tokenizer regex: it would not split this word and would dominate the run time.
            ids = [
                token.id
                for token in self.model.tokenize(
                    word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self.cached_characters += len(word)
        return self.cache.setdefault(word, struct.pack(f"<{len(ids)}I", *ids))


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark splits between a letter and punctuation, and before whitespace followed by a non-space in the same text."""
    char_classes = np.frombuffer(data.tobytes().translate(CHAR_CLASS_BY_BYTE), np.uint8)
    is_non_space = np.append(char_classes < SPACE, False)
    is_non_space[offsets] = False
    return (char_classes[:-1] == LETTER) & (char_classes[1:] == PUNCTUATION) | (
        char_classes[1:] == SPACE
    ) & is_non_space[2:]


def _split_into_chunks(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.Array:
    chunk_counts = -(-doc_lengths // capacity)
    chunk_index = segment_positions(chunk_counts)
    ends = (
        np.repeat((doc_lengths - 1) % capacity + 1, chunk_counts)
        + chunk_index * capacity
    )
    starts = (ends - capacity).clip(0)
    token_ids = from_byte_buffer(
        ids, lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())
    fields = {
        "piece": chunk_index.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "token_ids": token_ids,
    }
    return pa.ListArray.from_arrays(
        lengths_to_offsets(chunk_counts), pa.record_batch(fields).to_struct_array()
    )
