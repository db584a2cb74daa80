"""Task-side Arrow batch helpers: size-bounded slicing, string buffer access and word splitting."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quadra.runtime import session_settings

# Bounds task memory: intermediate arrays are a small multiple of the text processed at a time.
SLICE_BYTES = 2 * 2**20


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few slices within this context, reducing both JVM and Python memory usage."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES}
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS so it no longer counts against the executor's limit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total weight exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield size-bounded slices of whole rows, each with its ``text`` column, with nulls as empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_string())
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice], texts[row_slice]


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. ``values`` must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Zero-copy inverse of ``strings_to_buffers``. ``data_type`` must be large string or large binary."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])
