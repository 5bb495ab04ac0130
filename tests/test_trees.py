"""Node-level tests for decision tree training and prediction within a single task."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.models.trees import TreeTrainer, TreePredictor, serialize_trees, unpack
from newsvane.settings import ForestSettings
from tests.support import predict_forest, find_leaf_index


def cell(n_rows, n_symbols=3, seed=0, label=None):
    rng = np.random.default_rng(seed)
    columns = {
        "date": np.arange(n_rows),
        "symbol": rng.integers(n_symbols, size=n_rows).astype(str),
        "smooth": rng.normal(size=n_rows),
        "tied": rng.integers(3, size=n_rows).astype(float),
        "flat": np.zeros(n_rows),
    }
    labels = label(columns) if label else rng.random(n_rows) < 0.3
    return pa.table({**columns, "label": labels.astype(int)})


def grow(
    rows, n_trees=4, features=("smooth", "tied", "flat"), up_weight=1.0, **hyperparams
):
    return TreeTrainer(rows, features, up_weight).grow(
        n_trees, ForestSettings(**hyperparams), [0]
    )


def get_tree_depth(nodes, node_index=0):
    node = nodes[node_index]
    children = (node["left_node"], node["right_node"]) if node["feature"] else ()
    assert all(child > node_index for child in children)
    return max((1 + get_tree_depth(nodes, child) for child in children), default=0)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(1, 200),
    st.integers(1, 40),
    st.integers(1, 6),
    st.none() | st.integers(1, 4),
)
def test_trees_respect_limits_and_match_reference_predictions(
    n_rows, n_symbols, min_leaf, max_depth
):
    rows = cell(n_rows, n_symbols, seed=n_rows)
    forest = unpack(serialize_trees(grow(rows, min_leaf=min_leaf, max_depth=max_depth)))
    trees = forest.to_pylist()
    records = rows.to_pylist()
    for nodes in trees:
        leaf_sizes = Counter(find_leaf_index(nodes, row) for row in records)
        assert len(leaf_sizes) == sum(node["feature"] is None for node in nodes)
        assert min(leaf_sizes.values()) >= min(min_leaf, n_rows)
        assert get_tree_depth(nodes) <= (max_depth or n_rows)
    expected = [predict_forest(trees, row) for row in records]
    assert TreePredictor(forest).votes(rows) / len(trees) == pytest.approx(expected)


def test_split_search_tries_features_until_valid_split_is_found():
    rows = cell(300, n_symbols=1, label=lambda columns: columns["tied"] == 1)
    votes = TreePredictor(grow(rows, 10, ("flat", "tied"))).votes(rows)
    assert (votes / 10).tolist() == rows["label"].to_pylist()


def test_root_split_minimizes_impurity():
    noise = np.random.default_rng(1).random(2000) < 0.1
    rows = cell(
        2000, n_symbols=1, label=lambda columns: (columns["smooth"] > 0.5) ^ noise
    )
    thresholds = [
        nodes[0]["threshold"] for nodes in grow(rows, features=["smooth"]).to_pylist()
    ]
    assert thresholds == pytest.approx([0.5] * 4, abs=0.1)


def test_symbol_indicators_are_learned():
    rows = cell(600, n_symbols=12, label=lambda columns: columns["symbol"] == "7")
    p_up = TreePredictor(grow(rows, 40)).votes(rows) / 40
    assert ((p_up > 0.5) == rows["label"].to_numpy()).all()


def test_class_weights_balance_prior():
    rows = cell(4000, n_symbols=1)
    n_up = sum(rows["label"].to_pylist())
    forest = grow(rows, 20, ["flat"], up_weight=(4000 - n_up) / n_up)
    assert TreePredictor(forest).votes(rows)[0] / 20 == pytest.approx(0.5, abs=0.01)


def test_training_depends_on_seed_but_not_row_order():
    rows = cell(200)
    assert grow(rows) == grow(rows.take(np.arange(200)[::-1])) != grow(rows, seed=1)


def test_split_search_skips_equivalent_thresholds():
    evaluation_counts = []

    class CountingWeight(float):
        def __mul__(self, positive_counts):
            evaluation_counts.append(positive_counts.size)
            return float(self) * positive_counts

    forest = grow(cell(600, n_symbols=1), 30, ("smooth", "date"), CountingWeight(2))
    n_splits = sum(node["feature"] is not None for node in forest.flatten().to_pylist())
    # Evaluating every bin would apply the weight to more than 32 counts per split.
    assert n_splits < sum(evaluation_counts) < 16 * n_splits


@pytest.mark.parametrize("n_rows", [1023, 1024])
@pytest.mark.parametrize("rises_above", [-9, -3, 0, 3, 9])
def test_counter_bit_width_does_not_change_trees(monkeypatch, n_rows, rises_above):
    rows = cell(n_rows, label=lambda columns: columns["smooth"] > rises_above)
    forest = grow(rows, 20)
    monkeypatch.setattr("newsvane.models.trees._BITS", {np.int64: 21})
    assert grow(rows, 20) == forest


@pytest.mark.parametrize("share", [0, 1], ids=["never dropped", "dropped at once"])
def test_samples_in_leaves_do_not_influence_other_nodes(monkeypatch, share):
    rows = cell(500)
    features = ("smooth", "date", "tied", "flat")
    forest = grow(rows, 20, features)
    monkeypatch.setattr("newsvane.models.trees._MIN_OPEN_SHARE", share)
    assert grow(rows, 20, features) == forest


def test_training_rejects_nan_feature_values():
    rows = cell(200).append_column("gappy", pa.array([np.nan, *range(199)]))
    with pytest.raises(ValueError, match="NaN"):
        grow(rows, features=["gappy"])


@pytest.mark.parametrize("max_depth", [3, 8, None])
@pytest.mark.parametrize("n_symbols", [1, 5, 900])
def test_large_batch_matches_reference_predictions(n_symbols, max_depth):
    forest = grow(
        cell(3000, n_symbols), features=("smooth", "date", "tied"), max_depth=max_depth
    )
    rows = cell(20_000, n_symbols, seed=1)
    trees = forest.to_pylist()
    expected = [predict_forest(trees, row) for row in rows.to_pylist()[::7]]
    assert TreePredictor(forest).votes(rows)[::7] / len(trees) == pytest.approx(
        expected
    )


def test_row_wise_traversal_runs_only_for_symbols_used_in_splits(monkeypatch):
    forest = grow(cell(3000, 900), features=("smooth", "date"))
    rows = cell(3000, 9000)
    original_walk = TreePredictor._walk
    traversal_counts = []

    def spy_walk(predictor, node_indices, *args):
        traversal_counts.append(len(node_indices))
        return original_walk(predictor, node_indices, *args)

    monkeypatch.setattr(TreePredictor, "_walk", spy_walk)
    TreePredictor(forest).votes(rows)
    features_by_tree = [
        {node["feature"] for node in nodes} for nodes in forest.to_pylist()
    ]
    symbols = rows["symbol"].to_pylist()
    assert (
        sum(traversal_counts)
        == sum(
            f"sym_{symbol}" in split_features
            for split_features in features_by_tree
            for symbol in symbols
        )
        > 0
    )


@pytest.mark.parametrize("last_leaf", [6, 3], ids=["own leaves", "a shared leaf"])
def test_redundant_splits_and_extreme_values_match_reference_predictions(last_leaf):
    splits = [(0.0, 1, 2), (5.0, 3, 4), (-5.0, 5, last_leaf)]
    nodes = [
        {"feature": "x", "threshold": threshold, "left_node": left, "right_node": right}
        for threshold, left, right in splits
    ]
    forest = pa.array(
        [[*nodes, *({"up_share": p_up} for p_up in (0.1, 0.2, 0.3, 0.4))]]
    )
    values = [-np.inf, -9.0, -5.0, 0.0, 1e-300, 5.0, 9.0, np.inf] * 300
    rows = pa.table({"symbol": ["A"] * len(values), "x": values})
    expected = [predict_forest(forest.to_pylist(), row) for row in rows.to_pylist()]
    assert TreePredictor(forest).votes(rows).tolist() == expected


def make_unbinned_trees(n_trees, n_leaves, features=("x", "x", "y", "y", "sym_A")):
    """Build random trees with a distinct threshold per split, as in an imported forest."""
    rng = np.random.default_rng(n_leaves)

    def make_node(node_index):
        if node_index >= n_leaves - 1:
            return {"up_share": rng.random()}
        split = {
            "feature": rng.choice(features),
            "threshold": rng.normal(),
            "up_share": 0.5,
        }
        return split | {
            "left_node": 2 * node_index + 1,
            "right_node": 2 * node_index + 2,
        }

    return [
        [make_node(node_index) for node_index in range(2 * n_leaves - 1)]
        for _ in range(n_trees)
    ]


def make_threshold_rows(forest, *extra_values):
    """Build rows with feature values sampled from the split thresholds and ``extra_values``."""
    rng = np.random.default_rng(0)
    thresholds = forest.flatten().field("threshold").drop_null().to_pylist()
    x, y = rng.choice([*thresholds, *extra_values * 50], (2, 3000)).tolist()
    return pa.table({"symbol": rng.choice(["A", "B", None], 3000), "x": x, "y": y})


@pytest.mark.parametrize("n_leaves", [2, 9, 16, 17, 600])
def test_row_wise_traversal_starts_below_top_tree_levels(monkeypatch, n_leaves):
    forest = pa.array(make_unbinned_trees(2400 // n_leaves, n_leaves))
    rows = make_threshold_rows(forest, -np.inf, 0.0, np.inf)
    trees = forest.to_pylist()
    original_walk = TreePredictor._walk
    start_nodes = set()

    def spy_walk(predictor, node_indices, *args):
        start_nodes.update(np.unique(node_indices % len(trees[0])))
        return original_walk(predictor, node_indices, *args)

    monkeypatch.setattr(TreePredictor, "_walk", spy_walk)
    expected = [predict_forest(trees, row) for row in rows.to_pylist()[::7]]
    assert TreePredictor(forest).votes(rows)[::7] / len(forest) == pytest.approx(
        expected
    )
    assert start_nodes <= set(range(15, 31))


@pytest.mark.parametrize("stand_ins", [{}, {"x": "y"}])
def test_columnar_and_row_wise_votes_match_on_null_duplicate_and_empty_input(
    monkeypatch, stand_ins
):
    forest = pa.array(
        [
            tree
            for n_leaves in (16, 1, 600, 5, 40)
            for tree in make_unbinned_trees(9, n_leaves)
        ]
    )
    base_rows = make_threshold_rows(forest, None, np.nan, -0.0, np.inf)
    predictor = TreePredictor(forest)
    tables = [pa.concat_tables([base_rows, base_rows]), base_rows.slice(0, 0)]
    columnar_votes = [predictor.votes(rows, stand_ins).tolist() for rows in tables]
    monkeypatch.setattr("newsvane.models.trees._MIN_COLUMN_ROWS", np.inf)
    assert columnar_votes == [
        predictor.votes(rows, stand_ins).tolist() for rows in tables
    ]
