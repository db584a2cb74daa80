"""Word trigram extraction, and compact serialization of n-grams and their counts for shuffles.

Each word is identified by a *key*: a short id if it is in the vocabulary of frequent words, otherwise its 64-bit hash.
N-grams are stored as the columns of a key array whose last row is the predicted word. A word's *shape*, the classes
of its first byte and last two bytes, is the only feature available to a model for an unseen word.
"""

import string
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from quadra.llm.batches import strings_to_buffers, lengths_to_offsets

WORD_BITS = 16
WORD_MASK = 2**WORD_BITS - 1

# The header of packed n-grams holds the number of rows and the byte size of the short-id section.
HEADER_FORMAT = "<BQ"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

# Lowercase or non-ASCII, uppercase, digit, period and comma. All other bytes fall into a sixth class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",",
)
N_BYTE_CLASSES = len(BYTE_CLASSES) + 1
BYTE_TO_CLASS = np.select(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in BYTE_CLASSES],
    range(N_BYTE_CLASSES - 1),
    N_BYTE_CLASSES - 1,
)

# Id layout: word shapes first, then three special tokens, then the vocabulary.
N_SHAPES = N_BYTE_CLASSES**3
START, END, STUTTER, FIRST_WORD = range(N_SHAPES, N_SHAPES + 4)

# Trigrams cannot detect long runs of one word, so it is encoded as STUTTER once a run reaches this length.
REPEAT_RUN_LENGTH = 8


def word_ids(
    words: pa.Array, text_indices: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each word's id, or its shape id if out of vocabulary. ``text_indices`` maps each word to its text."""
    data, offsets = strings_to_buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    byte_classes = [
        BYTE_TO_CLASS[data[positions]]
        for positions in (first, np.maximum(last - 1, first), last)
    ]
    ranks = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    ids = np.where(
        ranks < 0,
        np.ravel_multi_index(byte_classes, [N_BYTE_CLASSES] * 3),
        ranks + FIRST_WORD,
    )
    ids[
        _find_repeated_runs(
            pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False), text_indices
        )
    ] = STUTTER
    return ids


def _find_repeated_runs(
    equals_next: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of words that end a run of ``REPEAT_RUN_LENGTH`` identical words within a text."""
    repeat_indices = (
        np.flatnonzero(equals_next & (text_indices[1:] == text_indices[:-1])) + 1
    )
    run_ends = repeat_indices[REPEAT_RUN_LENGTH - 2 :]
    return run_ends[run_ends - repeat_indices[: len(run_ends)] == REPEAT_RUN_LENGTH - 2]


def word_keys(words: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Convert ``word_ids`` output to keys by replacing each shape id with the hash of its word."""
    oov_indices = np.flatnonzero(ids < N_SHAPES)
    keys = ids.astype(np.int64)
    oov_words = (
        words.take(oov_indices).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    keys[oov_indices] = np.fromiter(
        map(xxh3_64_intdigest, oov_words), np.uint64, len(oov_words)
    ).view(np.int64)
    return keys


def encode_words(
    words: pa.Array, text_indices: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``word_ids`` and ``word_keys`` for a word sequence, looking up and hashing each distinct word once."""
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct_words = encoded.dictionary
    distinct_ids = word_ids(distinct_words, np.arange(len(distinct_words)), vocabulary)
    ids = distinct_ids.take(codes)
    keys = word_keys(distinct_words, distinct_ids).take(codes)
    run_ends = _find_repeated_runs(codes[1:] == codes[:-1], text_indices)
    ids[run_ends] = keys[run_ends] = STUTTER
    return ids, keys


def extract_trigrams(
    keys: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one trigram per word and per end of text, as rows (middle, first, last), and each trigram's text index."""
    trigram_counts = np.bincount(text_indices, minlength=n_texts) + 1
    text_starts = lengths_to_offsets(trigram_counts)[:-1]
    grams = np.full((3, len(keys) + n_texts), END)
    middle, first, last = grams
    last[np.arange(len(keys)) + text_indices] = keys
    for earlier, later in ((middle, last), (first, middle)):
        earlier[1:] = later[:-1]
        earlier[text_starts] = START
    return grams, np.repeat(np.arange(n_texts), trigram_counts)


def trailing_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the middle and last word of each trigram."""
    return trigrams[::2]


@dataclass(frozen=True)
class ShardGrid:
    """A square grid of shards, numbered in column-major order. N-grams are partitioned by their middle word.

    Words with an id below ``n_spread`` are hot keys. To avoid skew, their trigrams are spread across the grid row
    by first word.
    """

    side: int
    n_spread: int

    def of_words(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard of each word."""
        return keys % self.side**2

    def of_trigrams(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard of each trigram."""
        shards = self.of_words(trigrams[0])
        hot_indices = np.flatnonzero(self._is_spread(trigrams[0]))
        shards[hot_indices] = (
            trigrams[1][hot_indices] % self.side * self.side
            + shards[hot_indices] % self.side
        )
        return shards

    def of_bigrams(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of bigram index and shard, covering every shard whose trigrams may need the bigram."""
        shards = self.of_words(bigrams[0])
        is_hot = self._is_spread(bigrams[0])
        regular_indices = np.flatnonzero(~is_hot)
        hot_indices = np.flatnonzero(is_hot)
        replica_shards = (
            np.arange(self.side)[:, None] * self.side + shards[hot_indices] % self.side
        )
        return np.append(regular_indices, np.tile(hot_indices, self.side)), np.append(
            shards[regular_indices], replica_shards
        )

    def _is_spread(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) < self.n_spread


def hash_of(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, using the SplitMix64 mixing steps."""
    first_row, *remaining_rows = grams.view(np.uint64)
    hashes = first_row.copy()
    for keys in remaining_rows:
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
        hashes += keys
    return hashes


def pack_ngrams(grams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize up to three rows of keys with one integer per column. Keys too large for ``pack_short_ngrams`` are appended in full."""
    short_grams = np.zeros(len(values), np.uint64)
    for keys in grams.view(np.uint64):
        short_grams <<= WORD_BITS
        short_grams |= np.minimum(keys, WORD_MASK)
    order = np.argsort(short_grams)
    short_grams = short_grams[order]
    short_section = pack_short_ngrams(short_grams, values[order])
    del short_grams
    sorted_rows = (keys[order] for keys in grams.view(np.uint64))
    long_section = b"".join(
        keys.compress(keys >= WORD_MASK).astype("<u8").tobytes() for keys in sorted_rows
    )
    return (
        struct.pack(HEADER_FORMAT, len(grams), len(short_section))
        + short_section
        + zstandard.compress(long_section, 1)
    )


def unpack_ngrams(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_ngrams``. The original column order is not preserved."""
    n_rows, short_size = struct.unpack_from(HEADER_FORMAT, packed)
    short_grams, values = unpack_short_ngrams(
        packed[HEADER_BYTES : HEADER_BYTES + short_size]
    )
    grams = short_grams >> WORD_BITS * np.arange(n_rows)[::-1, None]
    grams &= WORD_MASK
    del short_grams
    long_keys = np.frombuffer(
        zstandard.decompress(packed[HEADER_BYTES + short_size :]), "<i8"
    )
    for keys in grams:
        long_indices = np.flatnonzero(keys == WORD_MASK)
        keys[long_indices], long_keys = (
            long_keys[: len(long_indices)],
            long_keys[len(long_indices) :],
        )
    return grams, values


def pack_short_ngrams(grams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize sorted n-grams of 16-bit ids, each with an integer value, in under three bytes per entry.

    Each word and the value is a field. A field is delta-encoded if all earlier fields match the previous entry. The
    output is one byte giving the width of the values, followed by each field's byte planes as separate zstd blocks.
    """
    prefix_changed = np.zeros(len(grams), bool)
    byte_planes = []
    value_width = np.min_scalar_type(values.astype(np.uint64).max(initial=0)).itemsize
    for field in [
        *np.ascontiguousarray(grams, "<i8").view("<u2").reshape(-1, 4).T[::-1],
        values.astype(f"<u{value_width}"),
    ]:
        deltas = np.diff(field, prepend=field.dtype.type(0))
        byte_planes.extend(
            np.where(prefix_changed, field, deltas)
            .view(np.uint8)
            .reshape(-1, field.itemsize)
            .T
        )
        prefix_changed |= deltas != 0
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(byte_planes) * len(grams)
    )
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([bytes([value_width]), *blocks, compressor.flush()])


def unpack_short_ngrams(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_short_ngrams``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        8 + packed[0], -1
    )
    indices = np.arange(byte_planes.shape[1])
    prefix_changed = np.zeros(len(indices), bool)
    fields = []
    for field_planes in np.split(byte_planes, [2, 4, 6, 8]):
        encoded = (
            np.stack(list(field_planes), axis=1).view(f"<u{len(field_planes)}").ravel()
        )
        prefix_sums = np.cumsum(encoded, dtype=encoded.dtype)
        fields.append(
            prefix_sums
            - (prefix_sums - encoded)[np.maximum.accumulate(indices * prefix_changed)]
        )
        prefix_changed |= encoded != 0
    *words, values = fields
    return np.column_stack(words[::-1]).view("<i8").ravel(), values.astype(np.int64)
