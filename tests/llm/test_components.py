"""Test connected components against a reference union-find implementation."""

import random

from quadra.llm.components import EDGE_SCHEMA, connected_components
from quadra.sources.tables import create_small_dataframe
from tests.llm.brute_force import min_node_by_component
from tests.support import assert_same_rows


def test_matches_union_find_on_long_chain_large_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-200, 200), 400)
    pairs = [
        *zip(chain, chain[1:]),
        *[(9000, leaf) for leaf in range(1000, 1500)],
        *[(2**62, -(2**62))] * 3,
    ]
    edges = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    component_by_node = min_node_by_component(
        {node for pair in pairs for node in pair}, pairs
    )
    assert_same_rows(
        connected_components(edges),
        [item for item in component_by_node.items() if item[0] != item[1]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        connected_components(create_small_dataframe(spark, [], EDGE_SCHEMA)).collect()
        == []
    )
