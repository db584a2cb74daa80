"""Test that packing preserves all tokens and respects capacity, and that genetic search beats its greedy baseline."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quadra.llm.genetic_packing import Island
from quadra.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    evolve_island,
    pack_pieces,
    tokenize_into_pieces,
)
from quadra.llm.queries import TOKENIZER_FILENAME, packed_pieces, build_packing_plan
from quadra.llm.tokenizer import TOKEN_ID_DTYPE, resolve_tokenizer_path
from quadra.schema import InputError
from quadra.sources.tables import load_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_row,
)
from tests.llm.test_tokenizer import encode_full_text
from tests.support import assert_same_rows


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*encode_full_text(TOKENIZER_FILENAME, text), 0], TOKEN_ID_DTYPE
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def count_valid_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill bins of size 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2 + 1)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def test_sample_documents_are_packed_near_optimally(spark, tiny_dir):
    packed_rows = packed_pieces(spark, tiny_dir).collect()
    expected = expected_pieces(load_table(spark, tiny_dir, "documents").collect(), 2048)
    assert packed_rows[0].__fields__ == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(
        [piece[:5] for piece in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        count_valid_sequences(packed_rows, 2048)
        <= sum(piece.length for piece in packed_rows) / 2048 + 2
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_document_row(1, "a " * 63),
        make_document_row(2, "a " * 64),
        *[make_document_row(n, generate_text(n, n)) for n in range(3, 60)],
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), resolve_tokenizer_path(TOKENIZER_FILENAME), 64
    )
    packed_df = pack_pieces(
        pieces_df, 64, GeneticSearchConfig(lot_pieces=20, children=5)
    ).checkpoint()
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 64))

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_valid_sequences(packed_df.collect(), 64)
    unpacked = [
        (doc_id, bytes(sequence.ids[4 * start : 4 * end]))
        for sequence in sequences
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert_same_rows(
        unpacked, [(piece[0], piece[4]) for piece in expected_pieces(rows, 64)]
    )


def test_genetic_search_beats_best_fit_decreasing(spark):
    greedy = Island(generate_triplet_lengths(60), 1000, 1, np.random.default_rng(0))
    greedy.seed()
    pieces_df = create_small_dataframe(
        spark,
        [(int(length), "x") for length in generate_triplet_lengths(60)],
        "length bigint, offset string",
    )
    n_sequences = count_valid_sequences(
        pack_pieces(pieces_df, 1000, GeneticSearchConfig(children=300)).collect(), 1000
    )
    assert 60 <= n_sequences <= 64 < greedy.population[0][0][0]


def test_crossover_injects_whole_bins_and_keeps_every_item():
    island = Island(generate_triplet_lengths(60), 1000, 2, np.random.default_rng(1))
    island.seed()
    (_, receiver), (_, donor) = island.population

    def get_bins(packing: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    child = island.cross(receiver, donor)
    assert get_bins(child) & (get_bins(donor) - get_bins(receiver))
    for packing in (child, island.mutate(child)):
        bin_loads = np.bincount(packing, island.lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_elite_migrates_to_next_island():
    initial_state = pa.table(
        {
            "lot": [0],
            "island": [2],
            "epoch": [0],
            "lengths": [generate_triplet_lengths(20).tolist()],
        }
    )
    rows = evolve_island(
        initial_state, 1000, GeneticSearchConfig(islands=3, elite=2)
    ).to_pylist()
    population, migrants = (
        [row["packing"] for row in rows if row["island"] == island_id]
        for island_id in (2, 0)
    )
    assert migrants == population[:2] and len(population) + len(migrants) == len(rows)


def test_empty_input_returns_no_pieces(spark):
    assert build_packing_plan(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(0,), (5,), (9,), (None,)], "length bigint"),
            8,
        )
