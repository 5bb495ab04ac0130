"""Tests for connected components with edges distributed across multiple tasks."""

from __future__ import annotations

from random import Random

from newsvane.llm import components
from tests.llm import corpora
from tests.support import table


def test_merges_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    random, nodes = Random(6), range(300)
    edges = [tuple(random.choices(nodes, k=2)) for _ in range(200)]
    component_ids = corpora.compute_component_ids(nodes, edges)
    roots_df = components.find_connected_components(
        table(spark, "node long, parent long", edges).repartition(8)
    )
    corpora.assert_rows_equal_unordered(
        roots_df,
        [(node, component_ids[node]) for node in nodes if component_ids[node] < node],
    )
