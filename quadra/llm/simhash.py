"""SimHash near-duplicate detection, using an exact similarity join on the codewords of a covering code.

If two fingerprints are within Hamming distance ``d``, one of their 32-bit halves is within ``t = d // 2`` bits. The
join keys (anchors) for a half are the 2^26 codewords of the Hamming code on 31 of its bits. The code has covering
radius 1, so each half is within one bit of exactly one codeword, its nearest anchor. Each fingerprint is replicated
to every anchor within ``1 + t`` bits, which includes the nearest anchor of each match. For ``d = 3`` the replication
factor is 32, and two unrelated fingerprints become a candidate pair with a probability of one in two million.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quadra.llm.batches import (
    slice_by_weight,
    ranges,
    use_small_arrow_batches,
    iter_text_slices,
)
from quadra.llm.components import EDGE_SCHEMA, contract_to_stars, with_component_minimum
from quadra.llm.documents import document_key, select_documents_by_key
from quadra.llm.tiles import TILE_KEYS, assign_tiles
from quadra.operators.skew import salted_lookup_join
from quadra.runtime import materialize
from quadra.schema import InputError

HASH_SEED = 42
CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_SUPPORTED_DISTANCE = 5
PAIRS_PER_STEP = 1_000_000
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate texts and return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    Two texts are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and that document is kept. Null, empty and blank texts have
    fingerprint zero and are clustered like any other. Null ids sort last. Duplicate rows get identical output rows.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance, block_rows)
    return salted_lookup_join(
        fingerprints, representatives, "fingerprint", F.col("row")
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one full row per ``cluster_by_simhash`` cluster, even if that row has exact duplicates."""
    representatives = _select_representatives(
        compute_fingerprints(docs, shingle_words), max_distance, block_rows
    )
    return select_documents_by_key(docs, representatives.select("keeper").distinct())


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``document_key`` as ``key``, its 64-bit SimHash as ``fingerprint``, and a unique ``row`` id."""
    if shingle_words < 1:
        raise InputError("A shingle needs at least one word")
    keyed_docs = docs.select(document_key().alias("key"), "text")
    schema = (
        f"key {keyed_docs.schema['key'].dataType.simpleString()}, fingerprint bigint"
    )
    fingerprints = keyed_docs.mapInArrow(
        partial(_fingerprint_batches, shingle_words), schema
    )
    with use_small_arrow_batches(docs.sparkSession):
        return materialize(
            fingerprints.withColumn("row", F.monotonically_increasing_id())
        )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the bitwise strict majority of the word shingles' XXH64 hashes, ignoring ASCII case."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(),
        minlength=2048,
    )
    bit_counts = byte_counts.reshape(8, 256) @ BYTE_TO_BITS
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, block_rows: int = 1024
) -> DataFrame:
    """Build edges that put any two distinct ``node`` fingerprints within ``max_distance`` bits in one component."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise InputError(f"The bit distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    tiles = assign_tiles(
        explode_anchors(nodes, max_distance), ["anchor"], block_rows
    ).drop("block")
    sorted_tiles = tiles.repartition("anchor", *TILE_KEYS).sortWithinPartitions(
        "anchor", *TILE_KEYS
    )
    # A hash collision between two tiles is harmless: at worst they are compared as one tile.
    members = sorted_tiles.select(
        F.xxhash64("anchor", *TILE_KEYS).alias("tile"), "node", "at_home"
    )
    return members.mapInArrow(partial(_compare_tile_batches, max_distance), EDGE_SCHEMA)


def explode_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Emit ``(node, anchor, at_home)`` for each anchor within ``COVERING_RADIUS + max_distance // 2`` bits of a half.

    ``at_home`` marks the half's nearest anchor.
    """
    word = F.expr("shiftrightunsigned(node, 32 * half)").bitwiseAND(2**CODE_BITS - 1)
    halves = nodes.select("node", F.explode(F.lit([0, 1])).alias("half")).withColumn(
        "word", word
    )
    flip_masks = _bit_flips_by_syndrome(COVERING_RADIUS + max_distance // 2)[
        _syndrome(F.col("word"))
    ]
    return halves.withColumn("flip", F.explode(flip_masks)).select(
        "node",
        (F.col("word").bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("anchor"),
        (F.bit_count("flip") <= COVERING_RADIUS).alias("at_home"),
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is zero only for codewords."""
    masks = [
        sum(1 << pos for pos in range(CODE_BITS) if (pos + 1) >> bit & 1)
        for bit in range(CHECK_BITS)
    ]
    return reduce(
        add,
        [
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
            for bit, mask in enumerate(masks)
        ],
    )


def _bit_flips_by_syndrome(radius: int) -> Column:
    """Build an array, indexed by syndrome, of all XOR masks of at most ``radius`` bits that produce a codeword."""
    flip_masks: list[list[str]] = [[] for _ in range(2**CHECK_BITS)]
    for n_flips in range(radius + 1):
        for positions in combinations(range(CODE_BITS), n_flips):
            syndrome = reduce(xor, [pos + 1 for pos in positions], 0)
            flip_masks[syndrome].append(f"{sum(1 << pos for pos in positions)}L")
    array_exprs = [f"array({', '.join(masks)})" for masks in flip_masks]
    return F.expr(f"array({', '.join(array_exprs)})")


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Map each distinct fingerprint to the key of its connected component's representative document."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
    )
    component_mins = with_component_minimum(
        nodes, build_hamming_edges(nodes, max_distance, block_rows), "first"
    )
    return component_mins.select(
        F.col("node").alias("fingerprint"), F.col("first.key").alias("keeper")
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        fingerprints = [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _compare_tile_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the tiles of a sorted partition, buffering each batch's last tile as it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        members = pa.Table.from_batches([*buffered, batch])
        last_tile_start = (
            np.flatnonzero(np.diff(members["tile"].to_numpy())).max(initial=-1) + 1
        )
        yield from _compare_tiles(members[:last_tile_start], max_distance)
        buffered = members[last_tile_start:].to_batches()
    if buffered:
        yield from _compare_tiles(pa.Table.from_batches(buffered), max_distance)


def _compare_tiles(members: pa.Table, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare each ``at_home`` fingerprint with all members of its tile, and contract the matches to star graphs."""
    nodes = members["node"].to_numpy().view(np.uint64)
    tile_offsets = np.concatenate(
        [[0], np.flatnonzero(np.diff(members["tile"].to_numpy())) + 1, [len(nodes)]]
    )
    probe_rows = np.flatnonzero(members["at_home"].to_numpy())
    tile_indices = np.searchsorted(tile_offsets, probe_rows, "right") - 1
    starts = tile_offsets[tile_indices]
    sizes = np.diff(tile_offsets)[tile_indices]
    for chunk in slice_by_weight(sizes, PAIRS_PER_STEP):
        left = np.repeat(nodes[probe_rows[chunk]], sizes[chunk])
        right = nodes[ranges(starts[chunk], sizes[chunk])]
        # Both fingerprints of a matching pair are replicated to the other's nearest anchor, so one direction suffices.
        is_match = (np.bitwise_count(left ^ right) <= max_distance) & (left < right)
        if is_match.any():
            pairs = pa.table(
                {
                    "node": left[is_match].view(np.int64),
                    "root": right[is_match].view(np.int64),
                }
            )
            yield from contract_to_stars(pairs).to_batches()
