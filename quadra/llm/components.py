"""Connected components of a graph with 64-bit integer node ids.

An edge is a row ``(node, root)`` with ``root < node``. Each iteration contracts the edges in each bounded bucket of
nodes to stars, then redirects every edge to its root's root (pointer jumping). Edges are only partitioned by ``node``,
so the root of a large component never becomes a hot key. Long chains take a logarithmic number of iterations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.operators.skew import salted_lookup_join
from quadra.runtime import materialize, get_shuffle_partitions

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, given edges ``(left[i], right[i])``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def contract_to_stars(links: pa.Table) -> pa.Table:
    """Contract each component to a star in which every other node points directly to the smallest node."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *np.split(node_indices, 2))]
    return pa.table({"node": nodes, "root": roots}).filter(pa.array(nodes != roots))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component."""
    spark = links.sparkSession
    links = materialize(links.select("node", "root").hint("rebalance", "node"))
    n_buckets = max(
        math.ceil(links.count() / EDGES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    while True:
        bucketed_df = links.withColumn(
            "share", F.pmod(F.xxhash64("node"), F.lit(n_buckets))
        )
        bucketed_df = bucketed_df.repartition(
            max(n_buckets, get_shuffle_partitions(spark)), "share"
        )
        stars_df = materialize(
            bucketed_df.groupBy("share")
            .applyInArrow(contract_to_stars, EDGE_SCHEMA)
            .coalesce(n_buckets)
        )
        # Add a self-loop for each root, so a node with one distinct root is either a leaf or a true root.
        pointers_df = stars_df.unionByName(
            stars_df.select(F.col("root").alias("node"), "root")
        )
        nodes_df = pointers_df.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("highest")
        )
        nodes_df = materialize(nodes_df.filter("root < node").coalesce(n_buckets))
        if nodes_df.filter("root < highest").isEmpty():
            return nodes_df.drop("highest")
        parents_df = nodes_df.filter("highest = node").select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        joined_df = salted_lookup_join(stars_df, parents_df, "root", F.col("node"))
        links = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def with_component_minimum(
    nodes_df: DataFrame, links: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its per-component minimum. ``nodes_df`` must be materialized and unique on ``node``."""
    labeled_df = nodes_df.join(connected_components(links), "node", "left")
    labeled_df = materialize(labeled_df.withColumn("root", F.coalesce("root", "node")))
    minima_df = labeled_df.groupBy("root").agg(
        F.min(value_col).alias("minimum"), F.count("*").alias("size")
    )
    joined_df = salted_lookup_join(
        labeled_df, minima_df.filter("size > 1").drop("size"), "root", F.col("node")
    )
    return joined_df.withColumn(value_col, F.coalesce("minimum", value_col)).select(
        *nodes_df.columns
    )
