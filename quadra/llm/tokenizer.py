"""Exact tokenization whose cost scales with the number of distinct words in a text.

A *chunk* is a sequence of whole pre-tokens. A new chunk starts at a space or line feed that is followed by neither
whitespace nor a special token, and at a punctuation mark that follows an ASCII letter. Word-level and byte-level BPE
never merge across these boundaries. A text's token IDs are therefore the concatenation of its chunks' token IDs, so
each chunk can be encoded once and cached.
"""

import os
import re
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from quadra.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    release_memory,
    buffers_to_strings,
)
from quadra.schema import InputError

TOKEN_ID_DTYPE = np.dtype("<u4")
MEMO_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 160
CHUNKS_PER_CALL = 512

PUNCTUATION = ".,;:!?#$%&*"
CHUNK_START_PATTERN = re.compile(
    rf"(?=[ \n][^\x00-\x20\x80-\xbf\u1000-\u3fff<\[])|(?<=[A-Za-z])(?=[{PUNCTUATION}])"
)

# The same rule as UTF-8 byte lookup tables. The first marks every byte that can start whitespace or a special token.
MERGES_WITH_SPACE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["]
)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))

PROBE_TEXT = " It's  a probe:\n 12,5 m² \t Été   <b> done "


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, raising ``InputError`` if the tokenizer merges across chunk boundaries."""
    definition = Path(path).read_text(encoding="utf-8")
    if not ChunkTokenizer(definition).respects_chunks(PROBE_TEXT):
        raise InputError(
            f"The tokenizer {path} does not encode words independently of each other"
        )
    return spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, tokenizer=None)
    )


def get_worker_tokenizer(broadcast: Broadcast) -> "ChunkTokenizer":
    """Return the ``broadcast_tokenizer`` tokenizer, built once per Python worker so tasks share its chunk cache."""
    state = broadcast.value
    state.tokenizer = state.tokenizer or ChunkTokenizer(state.definition)
    return state.tokenizer


def split_chunks(text: str) -> list[str]:
    """Split a text into chunks. The first chunk may be empty."""
    return CHUNK_START_PATTERN.split(text)


def split_all_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks without copying. Return the chunks and each text's offset into the chunk array."""
    data, offsets = strings_to_buffers(texts)
    is_chunk_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_chunk_start[space_indices] = ~MERGES_WITH_SPACE[data[space_indices + 1]]
    # Ignore trailing whitespace, because the byte after it belongs to the next text.
    is_chunk_start[offsets[1:] - 1] = False
    punctuation_indices = np.flatnonzero(IS_PUNCTUATION[data])
    is_chunk_start[punctuation_indices] = IS_LETTER[data[punctuation_indices - 1]]
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return buffers_to_strings(data, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


class ChunkTable:
    """A cache of ``chunks`` and their token ``ids`` in flat arrays, using a third of the memory of a dictionary.

    Chunks are looked up by hash and then compared by value, so hash collisions never return the wrong IDs.
    """

    def __init__(self):
        # Sentinel entry: the maximum hash maps to the empty chunk and keeps every binary search in bounds.
        self.chunks = pa.array([""], pa.large_string())
        self.ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([~np.uint64(0)])
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            values.nbytes
            for values in (self.chunks, self.ids, self._hashes, self._places)
        )

    def ids_of(
        self, chunks: pa.LargeStringArray, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.LargeBinaryArray:
        """Return the token IDs of distinct chunks, encoding and inserting any that are not cached."""
        chunk_bytes = chunks.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chunk_bytes), np.uint64, len(chunks)
        )
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        table_indices = np.empty(len(chunks), np.int32)
        table_indices[order] = self._places[slots]
        is_new = pc.not_equal(self.chunks.take(table_indices), chunks).to_numpy(
            zero_copy_only=False
        )[order]
        new_indices, slots = order[is_new], slots[is_new]
        table_indices[new_indices] = len(self.chunks) + np.arange(len(new_indices))

        uncached = chunks.take(new_indices)
        ids = pa.array(
            encode(uncached.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()
        )
        self.chunks = pa.concat_arrays([self.chunks, uncached])
        self.ids = pa.concat_arrays([self.ids, ids])
        self._hashes = np.insert(self._hashes, slots, hashes[new_indices])
        self._places = np.insert(self._places, slots, table_indices[new_indices])
        release_memory()
        return self.ids.take(table_indices)


class ChunkTokenizer:
    """A tokenizer with a size-bounded chunk cache. Token IDs are packed as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        self._table = ChunkTable()

    def encode(self, chunks: list[str]) -> list[bytes]:
        """Return the token IDs of each chunk."""
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = [chunk for chunk in chunks if chunk not in self._memo]
        if uncached:
            ids = self._encode_unseen(uncached)
            self._memo.update(zip(uncached, ids))
            self._memo_bytes += (
                CACHE_ENTRY_BYTES * len(uncached)
                + sum(map(len, uncached))
                + sum(map(len, ids))
            )
        return list(map(self._memo.__getitem__, chunks))

    def encode_all(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        """Return the token IDs of each chunk in a large array. Only distinct chunks are converted to Python objects."""
        if self._table.nbytes > MEMO_BYTES:
            self._table = ChunkTable()
        dict_array = chunks.cast(pa.large_string()).dictionary_encode()
        return self._table.ids_of(dict_array.dictionary, self._encode_unseen).take(
            dict_array.indices
        )

    def respects_chunks(self, text: str) -> bool:
        """Return whether encoding ``text`` chunk by chunk gives the same token IDs as encoding it in one call."""
        expected_ids = np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        return expected_ids.tobytes() == b"".join(self.encode(split_chunks(text)))

    def _encode_unseen(self, chunks: list[str]) -> list[bytes]:
        starts = range(0, len(chunks), CHUNKS_PER_CALL)
        return [
            ids
            for start in starts
            for ids in self._encode_together(chunks[start : start + CHUNKS_PER_CALL])
        ]

    def _encode_together(self, chunks: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        bounds = pairwise(
            (lengths_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize).tolist()
        )
        return [ids[start:end] for start, end in bounds]
