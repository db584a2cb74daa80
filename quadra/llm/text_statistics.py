"""Exact per-document text statistics used by the quality rules."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from quadra.llm.batches import strings_to_buffers, iter_text_slices, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_CAPITAL = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))

# Must be a power of two because windows are compared by prefix doubling.
WINDOW_WORDS = 8


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS``, which are all zero for null or blank text.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by any eight-word window that occurs more than once.
    """
    df = df.drop(*COUNT_COLUMNS)
    schema = StructType(
        [
            *df.drop("text").schema,
            *[StructField(name, LongType()) for name in COUNT_COLUMNS],
        ]
    )
    return df.mapInArrow(_count_batches, schema)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        counts = _count(texts)
        result = batch.drop_columns("text")
        for name in COUNT_COLUMNS:
            result = result.append_column(name, pa.array(counts[name].astype(np.int64)))
        yield result


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = strings_to_buffers(texts)
    words, text_indices = split_words(texts)
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    ).T
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "word_chars": np.bincount(
            text_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[data]), offsets)),
        "n_capitals": np.diff(
            np.searchsorted(np.flatnonzero(IS_CAPITAL[data]), offsets)
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words, text_indices, len(texts)),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(set(lines))


def _count_repeated_words(
    words: pa.Array, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the words covered by repeated windows in each text, using prefix doubling.

    Windows of 1, 2, 4 and 8 words are dictionary-encoded in turn. A window can only repeat if both of its halves
    repeat, so all other windows are pruned at each step.
    """
    starts = np.arange(len(words))
    keys = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    width = 1
    while True:
        window_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        if width == WINDOW_WORDS:
            newly_covered = np.minimum(
                np.diff(starts, prepend=-WINDOW_WORDS), WINDOW_WORDS
            )
            return np.bincount(text_indices[starts], newly_covered, n_texts)
        id_by_start = np.full(len(words) + width, -1)
        id_by_start[starts] = window_ids[is_repeated]
        starts = starts[id_by_start[starts + width] >= 0]
        keys = id_by_start[starts] << 32 | id_by_start[starts + width]
        width = 2 * width
