"""Tests for connected components on pathological graph topologies."""

import random
from itertools import pairwise

from tallyfit.llm.components import connected_components
from tallyfit.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal


def test_handles_long_paths_hubs_and_degenerate_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1060), 60)
    hub_edges = [(5000, leaf) for leaf in range(2000, 5000)]
    degenerate_edges = [(7000, 7000), (7001, None), (-5, 7002), (7002, -5), (-5, 7002)]
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *hub_edges,
        *degenerate_edges,
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(5)
    )
    members = {
        0: range(1, 60),
        1000: range(1001, 1060),
        2000: range(2001, 5001),
        -5: [7002],
    }
    assert_rows_equal(
        components_df,
        [(node, min_node) for min_node, nodes in members.items() for node in nodes],
    )


def test_empty_graph_returns_no_rows(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [], "a string, b string")
        ).collect()
        == []
    )
