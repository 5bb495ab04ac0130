"""An FM-index over the passages of one shard, used to find matches in earlier documents.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform in a
bit-packed wavelet tree and enough suffix tree topology to shorten a match. Matching statistics follow
Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed
Full-Text Indexes" (2010). Each search step is vectorized across all passages.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A wavelet matrix over small integers, with one rank-indexed bit vector per level."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (shift, words, np.cumsum(ones) - ones, len(bits) - ones.sum())
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    @staticmethod
    def _rank(
        words: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63)) - 1
        return ones_before[word_idx] + np.bitwise_count(
            words[word_idx] & low_mask.view(np.uint64)
        )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before the position) plus a per-value offset."""
        for shift, words, ones_before, n_zeros in self._levels:
            ones = self._rank(words, ones_before, positions)
            zeros = positions - ones
            positions = zeros + (values >> shift & 1) * (n_zeros + ones - zeros)
        return positions

    def any_below(self, limits: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return whether each range contains a value below its limit.

        ``ranges`` holds one row of starts and one row of ends.
        """
        found = np.zeros(len(limits), bool)
        for shift, words, ones_before, n_zeros in self._levels:
            ones = self._rank(words, ones_before, ranges)
            bit = limits >> shift & 1
            zeros = ranges - ones
            found |= (bit == 1) & (zeros[1] > zeros[0])
            ranges = zeros + bit * (n_zeros + ones - zeros)
        return found


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    The last symbol must be unique. The LCP array has a -1 sentinel at each end.
    """
    size = len(symbols)
    ranks = [symbols.astype(np.int32)]
    while True:
        step = 1 << (len(ranks) - 1)
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-step] |= ranks[-1][step:]
        suffix_array = np.argsort(pairs)
        pairs = pairs[suffix_array]
        rank = np.zeros(size, np.int32)
        rank[suffix_array[1:]] = np.cumsum(pairs[1:] != pairs[:-1])
        if rank[suffix_array[-1]] == size - 1:
            break
        ranks.append(rank)
    lcp = np.zeros(size - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, np.concatenate([[-1], lcp, [-1]]).astype(np.int32)


def _find_nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of the nearest smaller value in ``direction`` for each interior position."""
    nearest = np.arange(len(values), dtype=np.int32) + direction
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest


class FMIndex:
    """An FM-index over concatenated passages (symbols >= 1), each tagged with its document rank."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, doc_ranks: np.ndarray
    ) -> None:
        ends = np.cumsum(lengths)
        n_passages = len(lengths)
        # Give each passage a unique terminator for sorting, so matches cannot span passages.
        terminated = np.insert(symbols + n_passages, ends, np.arange(n_passages))
        suffix_array, self._common = _build_suffix_and_lcp_arrays(terminated)
        self._parents = np.stack(
            [_find_nearest_smaller(self._common, direction) for direction in (-1, 1)]
        )
        self._owners = WaveletTree(
            np.repeat(doc_ranks, lengths + 1)[suffix_array].astype(np.int32)
        )

        bwt = np.insert(symbols, ends, 0)[suffix_array - 1].astype(np.int32)
        self._transform = WaveletTree(bwt)
        counts = np.bincount(bwt)
        alphabet = np.arange(len(counts))
        self._offsets = (
            np.cumsum(counts) - counts - self._transform.descend(alphabet, alphabet * 0)
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return, for each start position, the length of the longest match in an earlier document.

        Passages are scanned right to left. Backward search extends a match as long as it occurs in
        an earlier document; otherwise the match falls back to its parent in the suffix tree.
        """
        statistics = np.zeros(len(symbols), np.int64)
        positions = np.cumsum(lengths) - 1
        starts, match_lengths = positions + 1 - lengths, np.zeros(
            len(lengths), np.int64
        )
        ranges = np.repeat([[0], [len(self._common) - 1]], len(lengths), axis=1)
        while (active := positions >= starts).any():
            positions, starts, match_lengths, doc_ranks = (
                a[active] for a in (positions, starts, match_lengths, doc_ranks)
            )
            ranges = ranges.compress(active, axis=1)
            query_symbols = symbols[positions]
            extended_ranges = self._offsets[query_symbols] + self._transform.descend(
                query_symbols, ranges
            )
            can_extend = self._owners.any_below(doc_ranks, extended_ranges)
            must_shorten = ~can_extend & (match_lengths > 0)

            depths = self._common[ranges]
            parents = self._parents[:, np.where(depths[0] >= depths[1], *ranges)]
            ranges = np.where(
                can_extend, extended_ranges, np.where(must_shorten, parents, ranges)
            )
            match_lengths = np.where(
                must_shorten, depths.max(axis=0), match_lengths + can_extend
            )
            statistics[positions] = match_lengths
            positions = positions - ~must_shorten
        return statistics
