"""Tests for the serialized forest that workers cache across tasks."""

from __future__ import annotations

import pytest

from newsvane.models import forest
from newsvane.models.trees import serialize_trees, unpack
from tests.support import predict_forest
from tests.test_trees import cell, grow


def test_tree_groups_are_deserialized_once_across_batches_and_feature_swaps(
    monkeypatch,
):
    unpack_calls = []
    monkeypatch.setattr(
        forest, "unpack", lambda blob: unpack_calls.append(blob) or unpack(blob)
    )
    tree_groups = [grow(cell(2000, 200), seed=seed) for seed in (1, 2)]
    trees = [nodes for group in tree_groups for nodes in group.to_pylist()]
    rows = cell(2000, 400, 3)
    packed = forest.PackedForest([serialize_trees(group) for group in tree_groups])
    for swap in ({}, {"smooth": "tied"}, {"symbol": "date"}):
        swapped = [
            row | {dst: row[src] for dst, src in swap.items()}
            for row in rows.to_pylist()
        ]
        expected = [predict_forest(trees, row) for row in swapped]
        assert packed.p_up(rows.to_batches()[0], swap) == pytest.approx(expected)
    assert len(unpack_calls) == len(tree_groups)
