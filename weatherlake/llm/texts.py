"""Shared text utilities: the word pattern and vectorized operations on size-bounded slices of texts."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target number of text bytes a task processes at a time. A single text may exceed it.
SLICE_BYTES = 4 << 20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_udf_text(spark: SparkSession) -> Column:
    """Return the ``text`` column as non-null, valid UTF-8 for use in Python UDFs.

    Also limits the session's Arrow batch size to ``SLICE_BYTES``, unless a limit is already configured.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    return make_valid_utf8(text_or_empty())


def apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of each task's texts. It must produce one value per text."""

    @arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts for batch in batches for texts in iter_text_slices(batch, slice_bytes)
        )

    return process_slices(text)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, ending each slice once its size exceeds ``slice_bytes``."""
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        end = min(
            len(texts),
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")),
        )
        yield texts[start:end]
        start = end


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class Fragments:
    """Texts split into consecutive fragments, stored in ``values``.

    Fragment ``i`` spans the byte offsets ``byte_edges[i]`` to ``byte_edges[i + 1]``, and text ``t``
    spans the fragments ``text_edges[t]`` to ``text_edges[t + 1]``. End offsets are exclusive.
    """

    values: pa.Array
    byte_edges: np.ndarray
    text_edges: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> Fragments:
    """Split texts in ``to_byte_buffer`` format after each byte ``i`` where ``split_after[i]`` is true."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1 : len(split_after) + 1] = split_after
    is_boundary[offsets] = True
    byte_offsets = np.flatnonzero(is_boundary)
    return Fragments(
        from_byte_buffer(data, byte_offsets),
        byte_offsets,
        np.searchsorted(byte_offsets, offsets),
    )
