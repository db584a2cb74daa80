"""Bin-pack whole documents into as few training sequences as possible, using an island-model genetic algorithm.

Pieces are sorted by length and assigned round-robin to *lots* of bounded size, so each lot is a stratified sample of
the corpus. Several islands, each a Spark group, evolve packings of the same lot. Between epochs, a shuffle migrates
each island's elite to the next island in a ring. The search uses only lengths and bin indices, never token ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    ranges,
    use_small_arrow_batches,
    buffers_to_strings,
    iter_text_slices,
)
from quadra.llm.documents import unique_column_name
from quadra.llm.genetic_packing import BIN_DTYPE, Island
from quadra.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    split_all_chunks,
    get_worker_tokenizer,
)
from quadra.operators.ordering import with_row_index
from quadra.runtime import get_shuffle_partitions
from quadra.schema import InputError
from quadra.sources.tables import materialize_table

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
POPULATION_SCHEMA = "lot bigint, island int, lengths array<int>, packing array<int>, n_bins int, evenness bigint"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search parameters. Each lot wastes about half a sequence, so larger lots pack more efficiently."""

    lot_pieces: int = 16384
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 40
    elite: int = 2
    seed: int = 42

    def __post_init__(self):
        if min(self.lot_pieces, self.islands, self.population, self.epochs) < 1:
            raise InputError(
                "A search needs at least one piece per lot, island, packing and epoch"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces only if it exceeds ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the piece's token offset in its document.
    Null or empty text yields only ``end_id``. Each row is a document, so duplicate rows produce duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        partial(_tokenize_batches, tokenizer, capacity, end_id), PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each row, replacing any existing columns with those names.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are interchangeable, so the packing
    layout depends only on the lengths. A full-length piece gets its own sequence, with a negative id.
    """
    row_id_col = unique_column_name(pieces, "_row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    with use_small_arrow_batches(pieces.sparkSession):
        pieces = materialize_table(pieces, "pieces")
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = pieces.agg(
        F.count_if(F.col("length") < capacity), F.count_if(~has_valid_length)
    ).collect()[0]
    if n_invalid:
        raise InputError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    short_pieces = pieces.filter(F.col("length") < capacity).select(
        F.col(row_id_col).alias("row"), F.col("length").cast("int")
    )
    assignments_df = _assign_sequences(
        short_pieces, max(math.ceil(n_short / config.lot_pieces), 1), capacity, config
    )
    full_piece_defaults = {
        "sequence_id": F.coalesce("sequence_id", -1 - F.col(row_id_col)),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    return (
        pieces.join(
            assignments_df.withColumnRenamed("row", row_id_col), row_id_col, "left"
        )
        .withColumns(full_piece_defaults)
        .drop(row_id_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_sequences(
    short_pieces: DataFrame, n_lots: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` assigned to each ``row``."""
    ranked_df = with_row_index(
        short_pieces.withColumn("room", capacity - F.col("length")),
        ["room", "row"],
        "rank",
    )
    items_df = ranked_df.withColumns(
        {
            "lot": F.col("rank") % n_lots,
            "item": F.expr(f"rank DIV {n_lots}").cast("int"),
        }
    )
    lots_df = items_df.groupBy("lot").agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    )
    bins_df = _search_best_packings(lots_df, capacity, config).select(
        "lot", F.posexplode("packing").alias("item", "bin")
    )
    assigned_df = items_df.join(bins_df.hint("merge"), ["lot", "item"])
    assigned_df = assigned_df.withColumn(
        "sequence_id", F.col("bin").cast("bigint") * n_lots + F.col("lot")
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned_df.select(
        "row",
        "sequence_id",
        (F.sum("length").over(cumulative_window) - F.col("length")).alias("offset"),
    )


def _search_best_packings(
    lots_df: DataFrame, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    def run_epoch(population: pa.Table) -> pa.Table:
        return evolve_island(population, capacity, config)

    populations_df = lots_df.withColumns(
        {
            "island": F.explode(F.lit(list(range(config.islands)))),
            "packing": F.lit(None).cast("array<int>"),
        }
    )
    for epoch in range(config.epochs):
        # Populations are small but CPU-intensive, so repartition explicitly to stop Spark coalescing them into fewer tasks.
        islands = populations_df.repartition(
            get_shuffle_partitions(lots_df.sparkSession), "lot", "island"
        )
        islands = islands.withColumn("epoch", F.lit(epoch)).groupBy("lot", "island")
        populations_df = islands.applyInArrow(run_epoch, POPULATION_SCHEMA)
    return populations_df.groupBy("lot").agg(
        F.min(F.struct("n_bins", "evenness", "packing"))["packing"].alias("packing")
    )


def evolve_island(
    population: pa.Table, capacity: int, config: GeneticSearchConfig
) -> pa.Table:
    """Run one epoch on one island. Return its population, plus copies of its elite assigned to the next island."""
    lot, island_id, epoch = (
        population[name][0].as_py() for name in ("lot", "island", "epoch")
    )
    lengths = population["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        config.population,
        np.random.default_rng([config.seed, lot, island_id, epoch]),
    )
    if epoch == 0:
        island.seed()
    else:
        # Sort so that a retried task produces the same offspring regardless of shuffle order.
        island.admit(
            sorted(
                (packing.values.to_numpy() for packing in population["packing"]),
                key=np.ndarray.tobytes,
            )
        )
    if epoch == 0 or not island.is_optimal():
        island.breed(config.children)

    migrants = island.population[: config.elite]
    costs, packings = zip(*island.population, *migrants)
    target_islands = [island_id] * len(island.population) + [
        (island_id + 1) % config.islands
    ] * len(migrants)
    int_list_type = pa.list_(pa.from_numpy_dtype(BIN_DTYPE))
    return pa.table(
        {
            "lot": pa.array([lot] * len(target_islands), pa.int64()),
            "island": pa.array(target_islands, pa.int32()),
            "lengths": pa.array([lengths] * len(target_islands), int_list_type),
            "packing": pa.array(packings, int_list_type),
            "n_bins": pa.array([cost[0] for cost in costs], pa.int32()),
            "evenness": pa.array([cost[1] for cost in costs], pa.int64()),
        }
    )


def _tokenize_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        chunks, first_chunk_indices = split_all_chunks(texts)
        data, offsets = strings_to_buffers(
            get_worker_tokenizer(tokenizer).encode_all(chunks)
        )
        doc_offsets = offsets[first_chunk_indices] // TOKEN_ID_DTYPE.itemsize
        token_ids = np.insert(data.view(TOKEN_ID_DTYPE), doc_offsets[1:], end_id)

        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        pieces = buffers_to_strings(
            token_ids,
            lengths_to_offsets(piece_lengths) * TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": pieces.cast(pa.binary()),
            }
        )
