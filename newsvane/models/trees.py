"""Per-task kernels for ``forest``: train or score a few trees on a bounded set of rows.

Both are vectorised across trees and rows. A tree is a list of ``NODE`` structs whose first element
is the root. A row goes to ``left_node`` if its value of ``feature`` is at most ``threshold``. A
leaf has no feature, and its ``up_share`` is the predicted probability of the up class.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsvane.operators.features import INDICATOR_PREFIX
from newsvane.settings import ForestSettings

NODE = ("feature", "threshold", "left_node", "right_node", "up_share")

# A tally bit-packs three counts into one integer so that a single histogram covers them: distinct
# rows, down-class bootstrap draws and up-class bootstrap draws. Each gets a third of the bits.
_BITS = {np.int32: 10, np.int64: 21}
# (tree, row) pairs per batch: large enough to vectorise, small enough to fit in the CPU cache.
_GROW_BATCH, _WALK_BATCH = 1 << 19, 1 << 16
# Cells per chunk for arrays that are scanned repeatedly, also sized for the CPU cache.
_CELL_BATCH = 1 << 14
# Minimum row count for leaf lookup to pay off, and maximum number of bitmasks (about 64 MB).
_MIN_LOOKUP_ROWS, _MAX_MASKS = 2_000, 1 << 23
_WORD = 64
# Traversal steps between compactions. Filtering out finished rows costs more than a single step.
_STEPS_PER_BATCH = 4
# Likewise, samples in leaves are dropped only once the active fraction falls below this value.
_MIN_OPEN_SHARE = 0.7
# Minimum row count for column-wise split evaluation to amortise its per-node call overhead.
_MIN_COLUMN_ROWS = 2_000


class _BootstrapSamples(NamedTuple):
    """Bootstrap samples and active node tallies. Samples in leaves share a trailing empty node."""

    node: np.ndarray
    row: np.ndarray
    tally: np.ndarray
    totals: np.ndarray
    min_leaf: int

    def histogram(self, bins: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
        """Sum the tallies by bin and node, counting each sample once per array in ``bins``."""
        hist = np.zeros((n_bins, len(self.totals)), self.tally.dtype)
        for feature_bins in bins:
            flat_idx = feature_bins.astype(np.intp)
            flat_idx *= len(self.totals)
            flat_idx += self.node
            np.add.at(hist.ravel(), flat_idx, self.tally)
        return hist


class _Splits(NamedTuple):
    """The best split for each splittable node."""

    node: np.ndarray
    left_tally: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def _take_unchecked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``table.flat[places]`` without bounds-check overhead. Indices must be valid."""
    return table.take(places, mode="wrap")


def _sample_count(tally: np.ndarray) -> np.ndarray:
    return tally & ((1 << _BITS[tally.dtype.type]) - 1)


def _unpack_class_counts(tally: np.ndarray) -> list[np.ndarray]:
    draws = tally >> (bits := _BITS[tally.dtype.type])
    counts = (draws & ((1 << bits) - 1), draws >> bits)
    return [count.astype(np.int32, copy=False).astype(np.float32) for count in counts]


def _raise_malloc_trim_threshold() -> None:
    """Make malloc retain freed memory, avoiding repeated page faults in each training step.

    glibc retains up to twice the largest block ever freed. The block allocated here is never
    accessed.
    """
    np.empty(16 << 20, np.uint8)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each quantile bin's upper edge: the midpoint of two values, or infinity if unused.

    Casting to float32 removes rounding noise, so the trees do not depend on summation order.
    """
    sorted_values = np.sort(values.astype(np.float32))
    lower = np.unique(
        sorted_values[np.arange(1, n_bins) * len(sorted_values) // n_bins]
    )
    upper = np.append(sorted_values, np.inf)[sorted_values.searchsorted(lower, "right")]
    edges = np.full(n_bins, np.inf, np.float32)
    edges[: len(lower)] = (lower + upper) / 2
    return edges


class TreeTrainer:
    """Trains Gini trees on bootstrap samples of rows with ``symbol``, ``label`` and ``features``.

    ``up_weight`` is the weight of the up class relative to the down class. With multiple symbols,
    each gets an indicator feature that is never materialised. Each split considers about
    sqrt(n_features) candidate features, at least one of which is numeric.
    """

    def __init__(
        self,
        rows: pa.Table,
        features: Sequence[str],
        up_weight: float,
        n_bins: int = 32,
    ) -> None:
        tally_type = next(
            (dtype for dtype, bits in _BITS.items() if rows.num_rows < 1 << bits), None
        )
        if tally_type is None:
            raise ValueError(f"{rows.num_rows} rows are too many for one task")
        rows = rows.sort_by([("symbol", "ascending"), ("date", "ascending")])
        columns = [rows[name].to_numpy() for name in features]
        symbols = rows["symbol"].combine_chunks().dictionary_encode()
        indicators = [
            INDICATOR_PREFIX + symbol for symbol in symbols.dictionary.to_pylist()
        ]

        self._n_rows = rows.num_rows
        self._n_numeric = len(features)
        self._up_weight = up_weight
        self._n_symbols = len(indicators) if len(indicators) > 1 else 0
        self._names = pa.array([*features, *indicators])
        self._edges = np.array([_bin_edges(column, n_bins) for column in columns])
        self._bins = np.array(
            list(map(np.searchsorted, self._edges, columns)), np.uint8
        )
        if self._bins.max() >= n_bins:
            raise ValueError("features must not be NaN")
        self._symbols = symbols.indices.to_numpy()
        down_unit = tally_type(1 << _BITS[tally_type])
        self._one_draw = np.where(
            rows["label"].to_numpy() == 1, down_unit * down_unit, down_unit
        )

        n_features = self._n_numeric + self._n_symbols
        n_candidates = math.isqrt(n_features)
        self._numeric_tries = max(1, round(n_candidates * self._n_numeric / n_features))
        self._symbol_tries = min(
            self._n_symbols, max(1, n_candidates - self._numeric_tries)
        )

    def grow(
        self, n_trees: int, settings: ForestSettings, seeds: Sequence[int]
    ) -> pa.ListArray:
        """Train ``n_trees`` trees. Deterministic for the same rows, settings and ``seeds``."""
        _raise_malloc_trim_threshold()
        rng = np.random.default_rng([settings.seed, *seeds])
        batch_size = max(1, _GROW_BATCH // self._n_rows)
        sizes = [
            min(batch_size, n_trees - start) for start in range(0, n_trees, batch_size)
        ]
        return pa.concat_arrays(
            [self._grow_together(size, settings, rng) for size in sizes]
        )

    def _bootstrap(
        self, n_trees: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample rows with replacement; return the tree, row and tally of each distinct pair."""
        n = self._n_rows
        sample_idx = rng.integers(n, size=(n_trees, n))
        sample_idx += n * np.arange(n_trees)[:, None]
        draws = np.bincount(sample_idx.ravel()).astype(self._one_draw.dtype)
        in_bag = np.flatnonzero(draws > 0)
        tree = in_bag // n
        row = in_bag - n * tree
        return (
            tree,
            row,
            1 + _take_unchecked(draws, in_bag) * _take_unchecked(self._one_draw, row),
        )

    def _grow_together(
        self, n_trees: int, settings: ForestSettings, rng: np.random.Generator
    ) -> pa.ListArray:
        node, row, tally = self._bootstrap(n_trees, rng)
        capacity = 2 * len(row) // settings.min_leaf + n_trees
        tree, depth, n_tried, left = np.zeros((4, capacity), np.int32)
        feature = np.full(capacity, -1, np.int32)
        threshold = np.zeros(capacity, np.float32)
        totals = np.zeros(capacity, tally.dtype)
        start_offset = rng.integers(self._n_numeric, size=capacity)
        # Repeat the start of the permutation so each node's candidate features are contiguous.
        feature_order = rng.permutation(self._n_numeric)
        feature_order = np.append(
            feature_order, feature_order[: self._numeric_tries - 1]
        )
        bins = self._bins[feature_order]
        tree[:n_trees] = frontier = frontier_idx = np.arange(n_trees)
        totals[:n_trees] = np.add.reduceat(tally, node.searchsorted(frontier))
        n_nodes = n_trees

        while True:
            size, (n_down, n_up) = _sample_count(
                node_totals := totals[frontier]
            ), _unpack_class_counts(node_totals)
            is_active = (size >= 2 * settings.min_leaf) & (n_down * n_up > 0)
            is_active &= n_tried[frontier] < self._n_numeric
            is_active &= depth[frontier] < (settings.max_depth or self._n_rows)
            if not len(active := np.flatnonzero(is_active)):
                return self._to_arrow(tree[:n_nodes], feature, threshold, left, totals)
            new_idx = np.full(len(frontier) + 1, len(active))
            new_idx[active] = np.arange(len(active))
            node, frontier = (
                _take_unchecked(new_idx[frontier_idx], node),
                frontier[active],
            )
            if size[active].sum() < _MIN_OPEN_SHARE * len(node):
                keep_idx = np.flatnonzero(node < len(frontier))
                node, row, tally = (
                    _take_unchecked(arr, keep_idx) for arr in (node, row, tally)
                )

            offsets = np.append(
                (start_offset[frontier] + n_tried[frontier]) % self._n_numeric, 0
            )
            n_tried[frontier] += self._numeric_tries
            active_totals = np.append(node_totals[active], node_totals.dtype.type(0))
            samples = _BootstrapSamples(
                node, row, tally, active_totals, settings.min_leaf
            )
            best, goes_right = self._choose(samples, offsets, feature_order, bins, rng)

            parents = frontier[best.node]
            children = np.arange(n_nodes, n_nodes + 2 * len(best.node))
            feature[parents], threshold[parents] = best.feature, best.threshold
            left[parents] = children[::2]
            for side, child_tally in enumerate(
                (best.left_tally, totals[parents] - best.left_tally)
            ):
                idx = slice(n_nodes + side, n_nodes + len(children), 2)
                tree[idx], depth[idx], totals[idx] = (
                    tree[parents],
                    depth[parents] + 1,
                    child_tally,
                )
            n_nodes += len(children)

            # Nodes without a valid split stay in the frontier and try their next features. Until
            # the next iteration, ``node`` encodes each sample's (node, side) pair, which
            # ``frontier_idx`` maps to a position in the new frontier.
            unsplit = np.delete(np.arange(len(frontier)), best.node)
            frontier = np.append(children, frontier[unsplit])
            frontier_idx = np.full(2 * len(active_totals), len(frontier))
            for side in (0, 1):
                frontier_idx[2 * best.node + side] = np.arange(side, len(children), 2)
                frontier_idx[2 * unsplit + side] = np.arange(
                    len(children), len(frontier)
                )
            node += node
            node += goes_right

    def _choose(
        self,
        samples: _BootstrapSamples,
        offsets: np.ndarray,
        feature_order: np.ndarray,
        permuted_bins: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[_Splits, np.ndarray]:
        """Return the best candidate split per node and a mask of the samples that go right.

        Each node evaluates the features in ``feature_order`` starting at its offset, plus a random
        contiguous range of symbols. Their bins are concatenated into one histogram, with a final
        bin for all other symbols.
        """
        n_bins = self._edges.shape[1]
        n_symbols = self._n_symbols
        starts = range(0, n_numeric_bins := self._numeric_tries * n_bins, n_bins)
        bin_type = np.min_scalar_type(
            n_candidates := n_numeric_bins + self._symbol_tries
        ).type
        flat_idx = _take_unchecked(offsets * self._n_rows, samples.node)
        flat_idx += samples.row
        bins = [
            _take_unchecked(permuted_bins[i:], flat_idx) + bin_type(start)
            for i, start in enumerate(starts)
        ]
        if n_symbols:
            shift = np.append(rng.integers(n_symbols, size=len(offsets) - 1), 0)
            symbol_bins = bin_type(
                np.minimum(
                    n_numeric_bins + np.arange(2 * n_symbols) % n_symbols, n_candidates
                )
            )
            bins.append(
                _take_unchecked(
                    symbol_bins, self._symbols[samples.row] + shift[samples.node]
                )
            )

        hist = samples.histogram(bins, n_candidates + 1)[:n_candidates]
        non_empty = hist != 0
        for start in starts:
            for prev_bin, curr_bin in pairwise(hist[start : start + n_bins]):
                curr_bin += prev_bin
        node, best_bin, tally = self._best_parts(hist, non_empty, samples)

        split_bin = np.zeros(len(offsets), bin_type)
        split_bin[node] = best_bin
        split_bin = _take_unchecked(split_bin, samples.node)
        goes_right = np.zeros(len(flat_idx), bool)
        for feature_bins, start in zip(bins, starts):
            goes_right |= (feature_bins > split_bin) & (split_bin >= start)
        feature = feature_order.take(
            offsets[node] + (feature_pos := best_bin // n_bins), mode="clip"
        )
        threshold = _take_unchecked(
            self._edges, (feature - feature_pos) * n_bins + best_bin
        )
        if n_symbols:
            goes_right |= bins[-1] == split_bin
            symbol_nodes = node[
                symbol_splits := np.flatnonzero(best_bin >= n_numeric_bins)
            ]
            symbol = (
                best_bin[symbol_splits] - n_numeric_bins - shift[symbol_nodes]
            ) % n_symbols
            feature[symbol_splits], threshold[symbol_splits] = (
                self._n_numeric + symbol,
                0.5,
            )
            tally[symbol_splits] = samples.totals[symbol_nodes] - tally[symbol_splits]
        return _Splits(node, tally, feature, threshold), goes_right

    def _best_parts(
        self, hist: np.ndarray, non_empty: np.ndarray, samples: _BootstrapSamples
    ) -> tuple[np.ndarray, ...]:
        """Return the splittable nodes, with the bin index and tally of each one's best split.

        A split after an empty bin duplicates the previous one, so only ``non_empty`` bins are scored.
        """
        size = _sample_count(hist)
        max_size = _sample_count(samples.totals) - samples.min_leaf
        flat_idx = np.flatnonzero(
            non_empty & (size >= samples.min_leaf) & (size <= max_size)
        )
        node = flat_idx - flat_idx // len(max_size) * len(max_size)
        gain = self._gain(
            _take_unchecked(hist, flat_idx), _take_unchecked(samples.totals, node)
        )
        # Positive floats sort like their bit patterns, so one max over a packed (gain, index) key
        # finds the best split, with ties going to the lowest index.
        sort_key = gain.view(np.int32).astype(np.int64)
        best = np.zeros(len(max_size), np.int64)
        sort_key <<= 32
        sort_key -= flat_idx
        np.maximum.at(best, node, sort_key)
        flat_idx = -best[node := np.flatnonzero(best > 0)] & 0xFFFFFFFF
        return node, flat_idx // len(max_size), _take_unchecked(hist, flat_idx)

    def _gain(self, child: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Return the Gini impurity decrease of a split, up to a per-node factor. Never zero."""
        (n_down_a, n_up_a), (n_down, n_up) = _unpack_class_counts(
            child
        ), _unpack_class_counts(parent)
        cross_diff = n_up_a * n_down - n_down_a * n_up
        weight_a = n_down_a + self._up_weight * n_up_a
        weight_b = n_down + self._up_weight * n_up - weight_a
        gain = (cross_diff * cross_diff + 1e-6) / (weight_a * weight_b + 1e-6)
        return gain.astype(np.float32, copy=False)

    def _to_arrow(self, tree: np.ndarray, *columns: np.ndarray) -> pa.ListArray:
        order = np.argsort(tree.astype(np.min_scalar_type(tree.max())), kind="stable")
        feature, threshold, left, totals = (
            _take_unchecked(column, order) for column in columns
        )
        offsets = np.append(0, np.bincount(tree).cumsum())
        local_idx = np.empty(len(tree), np.int32)
        local_idx[order] = np.arange(len(tree)) - offsets[:-1].repeat(np.diff(offsets))
        n_down, n_up = _unpack_class_counts(totals)
        names = pa.DictionaryArray.from_arrays(feature, self._names, mask=feature < 0)
        up_share = (feature < 0) * n_up / (n_up + n_down / self._up_weight)
        left = _take_unchecked(local_idx, left)
        fields = [names, threshold, left, left + 1, up_share]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, NODE)
        )


class _LeafLookup:
    """Bitmask leaf lookup for trees with only numeric splits, at a cost independent of depth.

    Each node covers one interval per feature. A 64-bit *word* represents up to 64 disjoint nodes
    and has one mask per feature and bin between consecutive ``thresholds``, marking the nodes whose
    interval contains that bin. ANDing a row's masks identifies its node. The first stage finds the
    row's subtree of at most 64 leaves, and that subtree's word gives the leaf. Compare Lucchese et
    al., "QuickScorer" (SIGIR 2015).
    """

    def __init__(
        self, predictor: TreePredictor, thresholds: Sequence[np.ndarray]
    ) -> None:
        (left, right), column = (
            predictor.shortcuts.reshape(-1, 2).T,
            predictor.column - 1,
        )
        levels, visited = [], [predictor.starts]
        while len(level := visited[-1][column[visited[-1]] >= 0]):
            levels.append(level)
            visited.append(np.r_[left[level], right[level]])
        n_leaves = np.ones(len(left), int)
        split_bin = np.zeros(len(left), np.uint8)
        for level in reversed(levels):
            n_leaves[level] = n_leaves[left[level]] + n_leaves[right[level]]
        for i, edges in enumerate(thresholds):
            split_bin[column == i] = (
                edges.searchsorted(predictor.threshold[column == i]) + 1
            )

        subtree, bit = np.arange(len(left)), np.zeros(len(left), int)
        bounds = np.zeros((len(left), len(thresholds), 2), np.uint8)
        bounds[predictor.starts, :, 1] = [len(edges) + 1 for edges in thresholds]
        for level in levels:
            small = level[n_leaves[level] <= _WORD]
            bit[left[small]], bit[right[small]] = (
                bit[small],
                bit[small] + n_leaves[left[small]],
            )
            clipped_bin = split_bin[level].clip(*bounds[level, column[level]].T)
            for side, child in enumerate((right, left)):
                subtree[child[small]], bounds[child[level]] = (
                    subtree[small],
                    bounds[level],
                )
                bounds[child[level], column[level], side] = clipped_bin

        def build_masks(
            nodes: np.ndarray, word: np.ndarray, bit: np.ndarray, n_words: int
        ) -> list:
            masks = [
                np.zeros((n_words, len(edges) + 2), np.uint64) for edges in thresholds
            ]
            flags = np.uint64(1) << bit.astype(np.uint64)
            for table, interval in zip(
                masks, bounds[nodes].transpose(1, 2, 0), strict=True
            ):
                np.add.at(table.ravel(), word * table.shape[1] + interval[0], flags)
                np.subtract.at(
                    table.ravel(), word * table.shape[1] + interval[1], flags
                )
            return [table.cumsum(axis=1, out=table) for table in masks]

        leaves = np.concatenate([level[column[level] < 0] for level in visited])
        subtree_roots, word = np.unique(subtree[leaves], return_inverse=True)
        self._cuts = thresholds
        self._masks = build_masks(leaves, word, bit[leaves], len(subtree_roots))
        self._shares = np.zeros((len(subtree_roots), _WORD + 1))
        self._shares[word, bit[leaves]] = predictor.up_share[leaves]
        top_masks, self._branches = self._masks, None
        if len(subtree_roots) > predictor.n_trees:
            tree = predictor.roots.searchsorted(subtree_roots, "right") - 1
            word, bit = np.divmod(
                np.arange(len(subtree_roots)) - tree.searchsorted(tree), _WORD
            )
            self._branches = np.zeros(
                (predictor.n_trees, stride := word.max() + 1, _WORD + 1), int
            )
            self._branches[tree, word, bit] = np.arange(len(subtree_roots))
            top_masks = build_masks(
                subtree_roots, tree * stride + word, bit, predictor.n_trees * stride
            )
        self._first = [table.T.copy() for table in top_masks]

    def shares(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the ``up_share`` of each row's leaf."""
        bins = [
            (column > edges[:, None])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
            .astype(int)
            for column, edges in zip(columns, self._cuts, strict=True)
        ]
        bit_idx = np.empty((self._first[0].shape[1], columns.shape[1]), np.uint8)
        step = _CELL_BATCH // len(bit_idx) + 1
        for chunk in (
            slice(start, start + step) for start in range(0, bit_idx.shape[1], step)
        ):
            masks = (
                t.take(b[chunk], axis=0, mode="wrap") for t, b in zip(self._first, bins)
            )
            bit_idx[:, chunk] = _common_bit_index(masks).T
        if self._branches is None:
            yield from map(_take_unchecked, self._shares, bit_idx)
            return
        for subtrees, bits in zip(
            self._branches, np.split(bit_idx, len(self._branches))
        ):
            word = reduce(np.add, map(_take_unchecked, subtrees, bits))
            offsets = {
                width: word * width
                for width in {table.shape[1] for table in self._masks}
            }
            masks = (
                _take_unchecked(t, offsets[t.shape[1]] + b)
                for t, b in zip(self._masks, bins)
            )
            yield _take_unchecked(
                self._shares, word * (_WORD + 1) + _common_bit_index(masks)
            )


def _common_bit_index(masks: Iterator[np.ndarray]) -> np.ndarray:
    """Return the index of the single bit set in all masks, or 64 if there is none."""
    return np.bitwise_count(reduce(operator.iand, masks) - np.uint64(1))


class TreePredictor:
    """Scores rows with a set of trees, matching features by name.

    If a tree never splits on a row's symbol, all its indicators are 0 for that row. Such rows use
    leaf lookup on a pruned tree without indicator splits, defined by ``starts`` and ``shortcuts``.
    """

    def __init__(self, trees: pa.ListArray) -> None:
        sizes = pc.list_value_length(trees).to_numpy().astype(np.int64)
        nodes = trees.flatten()
        features = nodes.field("feature").dictionary_encode()
        threshold, left, right, up_share = (
            nodes.field(name).fill_null(0).to_numpy() for name in NODE[1:]
        )
        self.n_trees = len(sizes)
        self.roots = sizes.cumsum() - sizes
        self.threshold = threshold.astype(float)
        self.up_share = up_share.astype(float)
        used_features = features.indices.dictionary_encode()
        names = features.dictionary.take(used_features.dictionary).cast(pa.string())
        self._feature = used_features.indices.fill_null(len(names)).to_numpy()
        self._is_inner = self._feature < len(names)
        self._unknown = len(names) + 1
        is_numeric = pc.invert(is_indicator := pc.starts_with(names, INDICATOR_PREFIX))
        self._symbols = pc.utf8_slice_codeunits(
            names.filter(is_indicator), len(INDICATOR_PREFIX)
        )
        self._indicators = np.append(
            np.flatnonzero(is_indicator), self._unknown
        ).astype(np.int32)

        # Indicator nodes and leaves read column 0, which is all zeros. Leaves point to themselves.
        self._numeric = names.filter(is_numeric).to_pylist()
        is_numeric = np.append(is_numeric, False)
        self.column = (is_numeric.cumsum() * is_numeric).astype(np.int32)[self._feature]
        node_ids = np.arange(len(nodes))
        left, right = np.where(
            self._is_inner, [left, right] + self.roots.repeat(sizes), node_ids
        )
        target = np.where(self.column, node_ids, np.where(threshold < 0, right, left))
        while not np.array_equal(
            next_target := _take_unchecked(target, target), target
        ):
            target = next_target
        self._children = np.c_[left, right].ravel()
        self.starts, self.shortcuts = (
            target[self.roots],
            target.astype(np.int32)[self._children],
        )

    @cached_property
    def _lookup(self) -> _LeafLookup | None:
        """The leaf lookup, or None if shared nodes or too many thresholds require traversal."""
        thresholds = [
            np.unique(self.threshold[self.column == i + 1])
            for i in range(len(self._numeric))
        ]
        widths = [len(edges) + 2 for edges in thresholds]
        n_words = self.n_trees + len(self.column) // 32
        within_limits = (
            0 < max(widths, default=0) <= 256 and sum(widths) * n_words <= _MAX_MASKS
        )
        in_degree = np.bincount(
            np.r_[self.roots, self._children[self._is_inner.repeat(2)]]
        )
        return (
            _LeafLookup(self, thresholds)
            if within_limits and in_degree.max() == 1
            else None
        )

    def votes(
        self, rows: pa.Table, overrides: Mapping[str, str] | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values. ``overrides`` maps input columns to replacement columns."""
        n, overrides = rows.num_rows, overrides or {}
        if n > _CELL_BATCH:
            chunks = (
                rows.slice(start, _CELL_BATCH) for start in range(0, n, _CELL_BATCH)
            )
            return np.concatenate([self.votes(chunk, overrides) for chunk in chunks])
        symbol, *columns = (
            rows[overrides.get(name, name)] for name in ("symbol", *self._numeric)
        )
        values = np.array(
            [np.zeros(n), *(column.to_numpy() for column in columns)], float
        )
        symbol_idx = pc.index_in(symbol.cast(pa.string()), self._symbols).fill_null(
            len(self._symbols)
        )
        indicator_ids = self._indicators[symbol_idx.to_numpy()]
        total = np.zeros(n)
        pairs = []
        n_pairs = 0
        if n < _MIN_LOOKUP_ROWS or self._lookup is None:
            batch_size = _WALK_BATCH // (n + 1) + 1
            for roots in np.split(
                self.roots, range(batch_size, self.n_trees, batch_size)
            ):
                total += self._walk_all_rows(roots, values, indicator_ids)
            return total

        indicator_rows = np.flatnonzero(indicator_ids != self._unknown)
        trees = zip(self.roots, np.split(self._feature, self.roots[1:]))
        for (root, features), scores in zip(
            trees, self._lookup.shares(values[1:]), strict=True
        ):
            is_used = np.zeros(self._unknown + 1, bool)
            is_used[features] = True
            fallback_rows = indicator_rows[is_used[indicator_ids[indicator_rows]]]
            scores[fallback_rows] = 0
            total += scores
            pairs.append([np.full(len(fallback_rows), root), fallback_rows])
            if (
                n_pairs := n_pairs + len(fallback_rows)
            ) > _WALK_BATCH or root == self.roots[-1]:
                total += self._walk(
                    *np.concatenate(pairs, axis=1), values, indicator_ids
                )
                pairs, n_pairs = [], 0
        return total

    def _walk_all_rows(
        self, roots: np.ndarray, values: np.ndarray, indicator_ids: np.ndarray
    ) -> np.ndarray:
        """Sum each row's leaf values over the trees starting at ``roots``.

        The top levels have few nodes, so evaluating each on a whole column is much cheaper than
        gathering a feature and threshold per row. Only deeper levels are traversed row-wise.
        """
        if (n := len(indicator_ids)) < _MIN_COLUMN_ROWS:
            return self._walk(
                roots.repeat(n),
                np.tile(np.arange(n), len(roots)),
                values,
                indicator_ids,
            )
        total, pending = np.zeros(n), []
        for root in roots:
            frontier = []
            idx = self._descend(root, _STEPS_PER_BATCH, values, indicator_ids, frontier)
            is_inner = self._is_inner[frontier]
            total += _take_unchecked(
                np.where(is_inner, 0, self.up_share[frontier]), idx
            )
            if is_inner.any():
                pending.append(
                    (np.array(frontier), idx, _take_unchecked(is_inner, idx))
                )
        if not pending:
            return total
        nodes = (
            _take_unchecked(frontier, idx[is_active])
            for frontier, idx, is_active in pending
        )
        rows = (np.flatnonzero(is_active) for _, _, is_active in pending)
        return self._walk(
            np.concatenate([*nodes]),
            np.concatenate([*rows]),
            values,
            indicator_ids,
            total,
        )

    def _descend(
        self,
        node: int,
        n_steps: int,
        values: np.ndarray,
        indicator_ids: np.ndarray,
        frontier: list[int],
    ) -> np.ndarray:
        """Descend up to ``n_steps`` levels, fill ``frontier`` and return each row's index in it."""
        if n_steps == 0 or not self._is_inner[node]:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left = self._descend(
            self._children[2 * node], n_steps - 1, values, indicator_ids, frontier
        )
        right = self._descend(
            self._children[2 * node + 1], n_steps - 1, values, indicator_ids, frontier
        )
        value = (
            values[column]
            if (column := self.column[node])
            else indicator_ids == self._feature[node]
        )
        # Arithmetic selection is much faster than np.where here.
        return left + (value > self.threshold[node]) * (right - left)

    def _walk(
        self,
        node: np.ndarray,
        row: np.ndarray,
        values: np.ndarray,
        indicator_ids: np.ndarray,
        initial: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Traverse each (node, row) pair and return ``initial`` plus each row's leaf values."""
        total = np.full(len(indicator_ids), initial)
        values = values.T.copy()
        while len(node):
            row_offset = row * values.shape[1]
            indicator = _take_unchecked(indicator_ids, row)
            for _ in range(_STEPS_PER_BATCH):
                value = _take_unchecked(
                    values, row_offset + _take_unchecked(self.column, node)
                )
                if len(self._symbols):
                    value += _take_unchecked(self._feature, node) == indicator
                node = _take_unchecked(
                    self._children,
                    node + node + (value > _take_unchecked(self.threshold, node)),
                )
            is_inner = _take_unchecked(self._is_inner, node)
            done = np.flatnonzero(~is_inner)
            active = np.flatnonzero(is_inner)
            total += np.bincount(
                row[done], self.up_share[node[done]], len(indicator_ids)
            )
            node = _take_unchecked(node, active)
            row = _take_unchecked(row, active)
        return total


def serialize_trees(trees: pa.ListArray) -> bytes:
    """Serialize trees to Arrow IPC, which Spark stores and shuffles far faster than nested rows."""
    batch = pa.record_batch({"nodes": trees})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def unpack(serialized: bytes) -> pa.ListArray:
    """Deserialize trees written by ``serialize_trees``."""
    return pa.ipc.open_stream(serialized).read_next_batch()["nodes"]
