"""Near-duplicate detection for embeddings, using binary codes with confidence bounds to prune exact comparisons.

Identical vectors are collapsed into one node. Nodes in a *cohort* (same label and dimension) are compared in tiles
of bounded size. Large cohorts are first bucketed with random-hyperplane LSH, using enough hash tables to keep the
chance of missing a similar pair within ``miss_probability``. Each tile emits neighbor counts and a spanning forest
rather than the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadra.llm.batches import strings_to_buffers
from quadra.llm.binary_codes import (
    encode,
    estimate_cosines,
    compute_pruning_thresholds,
    random_rotation,
)
from quadra.llm.components import local_connected_components, with_component_minimum
from quadra.llm.tiles import TILE_KEYS, assign_tiles
from quadra.operators.skew import lookup_join, salted_lookup_join
from quadra.runtime import materialize, get_shuffle_partitions
from quadra.schema import InputError

COHORT_KEYS = ("label", "dimension")
BUCKET_KEYS = (*COHORT_KEYS, "table", "bucket")
CODE_SCHEMA = "code binary, factor double, buckets array<bigint>"
MAX_HYPERPLANES = 32
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class CosineJoinConfig:
    """Similarity join settings: ``threshold`` is the minimum cosine, ``deviations`` the confidence bound width."""

    threshold: float = 0.98
    deviations: float = 8.0
    miss_probability: float = 1e-6
    block_rows: int = 2048
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise InputError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    def tables_needed(self, n_hyperplanes: int) -> int:
        """Return the number of LSH tables needed to meet ``miss_probability`` for a pair at the threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_hyperplanes
        return (
            math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))
            if n_hyperplanes
            else 1
        )


def cluster_embeddings(
    embeddings_df: DataFrame, join: CosineJoinConfig = CosineJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they have the same label and their double-precision cosine similarity meets the threshold.
    ``component_id`` is the smallest ``vec_id`` in the connected component. A row is never linked if its label is
    null, or if its embedding is null, empty, all zeros, or contains a null or non-finite value. Embeddings of
    different lengths are never linked. Exact duplicates are linked to each other. A row with a null id can be
    linked, but is never kept.
    """
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("high"),
        F.xxhash64("embedding", "label").alias("low"),
    )
    hashed_df = embeddings_df.select(
        "vec_id",
        "label",
        "embedding",
        F.when(_is_valid_embedding(), digest).alias("digest"),
    )
    nodes_df = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "label", "embedding"
    )
    nodes_df = nodes_df.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df = materialize(nodes_df.withColumn("node", F.monotonically_increasing_id()))

    matches_df = materialize(
        _compare(
            materialize(with_binary_codes(nodes_df.drop("digest", "first_id"), join)),
            join,
        )
    )
    neighbor_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    components_df = with_component_minimum(
        nodes_df.drop("label", "embedding"),
        matches_df.filter("root < node"),
        "first_id",
    )
    members_df = materialize(
        hashed_df.select(
            "vec_id", "digest", F.monotonically_increasing_id().alias("row")
        )
    )
    component_id = F.coalesce("first_id", "vec_id")
    return salted_lookup_join(
        members_df,
        components_df.join(neighbor_counts_df, "node", "left"),
        "digest",
        F.col("row"),
    ).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("partners", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def with_binary_codes(nodes_df: DataFrame, join: CosineJoinConfig) -> DataFrame:
    """Add each valid vector's ``dimension``, binary ``code``, correction ``factor`` and ``buckets`` (one per table)."""
    nodes_df = nodes_df.withColumn("dimension", F.size("embedding"))
    lsh_params_df = materialize(
        nodes_df.groupBy(*COHORT_KEYS)
        .count()
        .select(*COHORT_KEYS, _optimal_hyperplane_count(join).alias("hyperplanes"))
    )
    nodes_df = lookup_join(nodes_df, lsh_params_df, COHORT_KEYS)
    return nodes_df.mapInArrow(
        partial(_encode_batches, join),
        StructType([*nodes_df.schema, *StructType.fromDDL(CODE_SCHEMA)]),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _optimal_hyperplane_count(join: CosineJoinConfig) -> Column:
    """Return the hyperplanes per table that minimize the tiles per node for a cohort of ``count`` nodes."""
    candidates = [
        f"named_struct('tiles', {join.tables_needed(n)}D * ceil(count / {join.block_rows * 2**n}D), 'hyperplanes', {n})"
        for n in range(MAX_HYPERPLANES + 1)
    ]
    return F.expr(f"least({', '.join(candidates)}).hyperplanes")


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding matrix and its row norms. Rows are scaled exactly by a power of two to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.linalg.norm(matrix, axis=1)


def _encode_batches(
    join: CosineJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lsh_params = np.column_stack(
            [batch["dimension"].to_numpy(), batch["hyperplanes"].to_numpy()]
        )
        for dimension, n_hyperplanes in np.unique(lsh_params, axis=0).tolist():
            sub_batch = batch.filter(
                pa.array((lsh_params == [dimension, n_hyperplanes]).all(axis=1))
            )
            matrix, norms = _to_scaled_matrix(sub_batch["embedding"])
            codes, factors = encode(
                matrix / norms[:, None] @ random_rotation(dimension, join.seed)
            )
            rng = np.random.default_rng([join.seed, dimension, n_hyperplanes])
            projections = rng.standard_normal(
                (join.tables_needed(n_hyperplanes), dimension, n_hyperplanes)
            )
            buckets = np.column_stack(
                [
                    (matrix @ normals > 0) @ 2 ** np.arange(n_hyperplanes)
                    for normals in projections
                ]
            )
            yield (
                sub_batch.append_column(
                    "code", pa.array(map(np.ndarray.tobytes, codes), pa.binary())
                )
                .append_column("factor", pa.array(factors))
                .append_column(
                    "buckets", pa.array(buckets.tolist(), pa.list_(pa.int64()))
                )
            )


def _compare(encoded_df: DataFrame, join: CosineJoinConfig) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("node").combine_chunks().to_batches()[0], join
        )

    bucketed_df = encoded_df.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    )
    tiles_df = assign_tiles(bucketed_df, BUCKET_KEYS, join.block_rows).repartition(
        get_shuffle_partitions(encoded_df.sparkSession), *BUCKET_KEYS, *TILE_KEYS
    )
    return tiles_df.groupBy(*BUCKET_KEYS, *TILE_KEYS).applyInArrow(
        process_tile, "node bigint, root bigint, partners bigint"
    )


def _compare_tile(tile: pa.RecordBatch, join: CosineJoinConfig) -> pa.Table:
    """Return, for each linked node, the smallest node in its tile-local component and its number of linked rows."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for left, right in _iter_similar_pairs(tile, join):
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        roots = local_connected_components(len(nodes), roots[left], roots[right])[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": neighbor_counts}
    ).filter(pa.array(neighbor_counts > 0))


def _iter_similar_pairs(
    tile: pa.RecordBatch, join: CosineJoinConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar pairs between the tile's two blocks in chunks, skipping pairs found in an earlier LSH table."""
    dimension = tile["dimension"][0].as_py()
    table_idx = tile["table"][0].as_py()
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == tile[block_col][0].as_py())
        for block_col in TILE_KEYS
    )
    same_block = tile["low_block"][0] == tile["high_block"][0]
    matrix, norms = _to_scaled_matrix(tile["embedding"])
    rotated = (
        matrix[high_rows]
        / norms[high_rows, None]
        @ random_rotation(dimension, join.seed)
    )
    codes = strings_to_buffers(tile["code"])[0].reshape(len(tile), -1)
    factors = tile["factor"].to_numpy()
    pruning_thresholds = compute_pruning_thresholds(
        factors, dimension, join.threshold, join.deviations
    )
    earlier_buckets = (
        tile["buckets"].flatten().to_numpy().reshape(len(tile), -1).T[:table_idx]
    )

    for start in range(0, len(low_rows), ROWS_PER_CHUNK):
        chunk = low_rows[start : start + ROWS_PER_CHUNK]
        is_candidate = (
            estimate_cosines(codes[chunk], factors[chunk], rotated)
            >= pruning_thresholds[chunk, None]
        )
        if same_block:
            is_candidate &= chunk[:, None] < high_rows
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left, right = chunk[row_mask], high_rows[col_mask]
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        is_match = is_candidate[np.ix_(row_mask, col_mask)] & (
            cosines >= join.threshold
        )
        for buckets in earlier_buckets:
            is_match &= buckets[left, None] != buckets[right]
        left_idx, right_idx = np.nonzero(is_match)
        yield left[left_idx], right[right_idx]
