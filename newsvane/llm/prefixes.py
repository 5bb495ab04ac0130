"""Prefix-filter signatures for an exact Jaccard join: rare tokens and frequent-token combinations.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (SIGMOD 2016). Tokens are globally ordered, rarest first, and frequent tokens are hashed into
groups. A candidate that shares no signature within a prefix is missing all of its rare tokens and
all but at most k - 1 tokens of each group. The prefix is extended until that exceeds the number a
similar set can be missing, so two similar sets always share a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from newsvane.llm.words import extend_hash, look_up

# The number of groups scales with the size of a pair's smaller set, in powers of 2 ** _LEVEL_BITS.
_LEVEL_BITS = 2


def _rank_within_groups(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order by group and each sorted item's 0-based rank in its group."""
    order = np.argsort(groups, kind="stable")
    sorted_groups = groups[order]
    return order, np.arange(len(groups)) - np.searchsorted(sorted_groups, sorted_groups)


@dataclass(frozen=True)
class PrefixScheme:
    """A global token ordering and the signature scheme derived from it.

    ``tokens`` is sorted and ``counts`` holds their frequencies; unlisted tokens have frequency 0.
    The counts affect only the number of candidates. Every similar pair is found regardless.
    """

    threshold: Fraction
    combination: int
    frequent_from: int
    tokens: np.ndarray
    counts: np.ndarray

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return signatures, their size bounds and the number of rare-token signatures.

        ``tokens`` must be sorted and distinct. The first signature a candidate shares implies that
        it is missing a known number of earlier tokens. The size bound is the largest size at which
        such a candidate can still meet the threshold.
        """
        size = len(tokens)
        counts = look_up(self.tokens, self.counts, tokens, 0)
        ordered = tokens[np.argsort(counts, kind="stable")]
        min_overlap = math.ceil(self.threshold * size)
        max_missing = size - min_overlap
        n_rare = min(
            int(np.count_nonzero(counts < self.frequent_from)), max_missing + 1
        )
        parts = [(ordered[:n_rare], np.arange(n_rare))]
        if size and n_rare <= max_missing:
            min_level, max_level = (
                (n.bit_length() - 1) // _LEVEL_BITS for n in (min_overlap, size)
            )
            for level in range(min_level, max_level + 1):
                combined, n_missing = self._combine(
                    ordered[n_rare:], level, max_missing - n_rare
                )
                parts.append((combined, n_missing + n_rare))
        signatures, n_missing = map(np.concatenate, zip(*parts, strict=True))
        ratio = (1 + self.threshold) / self.threshold
        return (
            signatures,
            (size - n_missing) * ratio.numerator // ratio.denominator - size,
            n_rare,
        )

    def _combine(
        self, tokens: np.ndarray, level: int, max_missing: int
    ) -> tuple[np.ndarray, ...]:
        """Return the extended prefix's k-wise signatures and the missing-token count before each.

        There are few enough groups that two similar sets must share k tokens in at least one.
        """
        min_overlap = self.threshold * 2 ** (_LEVEL_BITS * level)
        n_groups = int(min_overlap / (2 * (self.combination - 1)))
        k = self.combination if n_groups else 1
        order, ranks = _rank_within_groups((tokens >> 16) % max(n_groups, 1))
        counts_as_missing = np.empty(len(tokens), np.int64)
        counts_as_missing[order] = ranks >= k - 1
        n_missing = (np.cumsum(counts_as_missing) - counts_as_missing)[order]
        tokens = tokens[order]
        prefix = np.flatnonzero(n_missing <= max_missing)

        signatures, last_indices = [], []
        for lags in combinations(range(1, ranks[prefix].max() + 1), k - 1):
            last_idx = prefix[ranks[prefix] >= max(lags, default=0)]
            hashes = extend_hash(tokens[last_idx], level)
            for lag in lags:
                hashes = extend_hash(hashes, tokens[last_idx - lag])
            signatures.append(hashes)
            last_indices.append(last_idx)
        return np.concatenate(signatures), n_missing[np.concatenate(last_indices)]
