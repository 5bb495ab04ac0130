"""Tests for connected components on worst-case graphs for naive label propagation."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from newsvane.operators.components import connected_components
from tests.support import assert_same_rows, table


def test_finds_components_of_path_star_and_cycle_graphs(spark):
    path = Random(5).sample(range(150), 150)
    cycle = [1003, 1001, 1004, 1000, 1002, 1003]
    star_edges = [(2999, leaf) for leaf in range(2000, 2300)]
    edges = [
        (max(pair), min(pair))
        for pair in (*pairwise(path), *pairwise(cycle), *star_edges * 2)
    ]
    nodes = {node for edge in edges for node in edge}
    expected = [(node, node // 1000 * 1000) for node in nodes if node % 1000]
    assert_same_rows(
        connected_components(table(spark, "node long, parent long", edges)), expected
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(table(spark, "node long, parent long", [])).isEmpty()
