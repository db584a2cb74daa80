"""Test embedding clustering against a brute-force pairwise reference, and the error bounds of the binary codes."""

import math
from itertools import combinations

import numpy as np
import pytest

from quadra.llm.binary_codes import (
    encode,
    estimate_cosines,
    compute_pruning_thresholds,
    random_rotation,
)
from quadra.llm.embedding_dedup import (
    CosineJoinConfig,
    cluster_embeddings,
    with_binary_codes,
)
from quadra.llm.queries import near_duplicate_embeddings
from quadra.sources.tables import load_table, create_small_dataframe
from tests.llm.brute_force import min_connected_ids
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int, node string"
EDGE_CASE_VECTORS = [
    (901, None, 0),
    (902, [], 0),
    *[(903, [0.0, -0.0], 0)] * 2,
    *[
        (904, [1.0, None], 0),
        (905, [1.0, math.nan], 0),
        (906, [1.0, math.inf], 0),
        (907, [1.0, 0.0], None),
    ]
    * 2,
    *[(908, [1.0, 0.0], 0)] * 3,
    (909, [1e300, 1e299], 0),
    (None, [1e-300, 0.0], 0),
    (910, [1.0, 0.0], 1),
    (911, [-1.0, 0.0], 0),
    (912, [2.0], 0),
    (913, [3.0], 0),
]


def generate_clustered_vectors() -> list[tuple]:
    """Generate large and small clusters with many cosine similarities just above and just below 0.98."""
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.normal(size=(41, 64)), [120, *[4] * 40], axis=0)
    return [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(centroids + 0.15 * rng.normal(size=centroids.shape))
    ]


def expected_groups(rows) -> list[tuple]:
    normalized = {}
    for index, (_, values, label) in enumerate(rows):
        vector = np.array(values or [], float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            normalized[index] = vector / math.hypot(*vector)
    join_keys = {
        index: (rows[index][2], len(unit_vector))
        for index, unit_vector in normalized.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if join_keys[a] == join_keys[b] and normalized[a] @ normalized[b] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    groups = zip(ids, degrees, min_connected_ids(ids, edges))
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in groups
    ]


def table(spark, rows):
    return create_small_dataframe(
        spark, [(*row, "extra") for row in rows], VECTORS_SCHEMA
    ).coalesce(3)


@pytest.mark.parametrize(
    "block_rows, is_hashed", [(2048, False), (64, False), (8, True)]
)
def test_clusters_match_brute_force_for_single_tile_multi_tile_and_hashed_joins(
    spark, block_rows, is_hashed
):
    config = CosineJoinConfig(block_rows=block_rows)
    rows = generate_clustered_vectors()
    assert (
        with_binary_codes(table(spark, rows), config).first().hyperplanes > 0
    ) == is_hashed
    expected = expected_groups(rows + EDGE_CASE_VECTORS)
    assert 100 < sum(degree for _, degree, _, _ in expected) < 120 * 119
    assert_same_rows(
        cluster_embeddings(table(spark, rows + EDGE_CASE_VECTORS), config), expected
    )


def test_sample_embedding_clusters_match_brute_force(spark, tiny_dir):
    rows = (
        load_table(spark, tiny_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert_same_rows(near_duplicate_embeddings(spark, tiny_dir), expected_groups(rows))


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_and_within_bounds(cosine):
    pair = np.zeros((2, 32))
    pair[0, 0], pair[1, :2] = 1, [cosine, math.sqrt(1 - cosine**2)]
    estimates = []
    for seed in range(1000):
        rotated = pair @ random_rotation(32, seed)
        codes, factors = encode(rotated[:1])
        estimates.append(estimate_cosines(codes, factors, rotated[1:])[0, 0])
        assert estimates[-1] >= compute_pruning_thresholds(factors, 32, cosine, 8.0)[0]
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.015)


def test_thresholds_prune_unrelated_pairs():
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    rotated = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ random_rotation(64, 1)
    )
    codes, factors = encode(rotated[:300])
    assert (
        estimate_cosines(codes, factors, rotated[300:]).T
        < compute_pruning_thresholds(factors, 64, 0.98, 8)
    ).all()
