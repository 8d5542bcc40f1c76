"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all buckets of a task.

Multikey quicksort is fast when suffixes differ early, but scans long common prefixes one key at a time. It therefore
stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which inspects only the bits
where its suffixes branch. Both phases process all groups together using array operations.

The rank of a suffix is the number of suffixes that sort before it. Tied suffixes share a rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.batches import run_start_mask, sliding_word_view

SHALLOW_SORT_BYTES = 16

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_SORT_BYTES,
) -> np.ndarray:
    """Rank the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes, which must be in bounds.

    ``buckets`` must be sorted in ascending order. ``starts[ranks.argsort()]`` is the suffix array.
    """
    ranks = np.maximum.accumulate(
        np.where(run_start_mask(buckets), np.arange(len(starts)), 0)
    )
    if len(_find_ties(ranks)) and depth >= _KEY_BYTES:
        _multikey_quicksort(data, starts, ranks, min(shallow_depth, depth))
    tied = _find_ties(ranks)
    if len(tied):
        ranks[tied] += _BlindTries(data, starts[tied], ranks[tied], depth).ranks()
    return ranks


def _find_ties(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Partition each tied group around a pivot key. Only suffixes equal to the pivot advance to their next key."""
    keys_at = sliding_word_view(data, ">u8")
    # The last member of each group becomes its pivot, so shuffle to randomize pivot selection.
    active = np.random.default_rng(0).permutation(_find_ties(ranks))
    depths = np.zeros(len(active), np.int64)
    pivots = np.empty(len(ranks), np.uint64)
    while len(active):
        group = ranks[active]
        keys = keys_at[starts[active] + depths].astype(np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        is_equal, is_greater = keys == pivot, keys > pivot
        n_less = np.bincount(group[keys < pivot], minlength=len(ranks))[group]
        n_equal = np.bincount(group[is_equal], minlength=len(ranks))[group]
        ranks[active] = group = (
            group + (is_equal | is_greater) * n_less + is_greater * n_equal
        )
        depths += is_equal * _KEY_BYTES
        still_active = (np.bincount(group)[group] > 1) & (
            depths + _KEY_BYTES <= max_depth
        )
        active = active[still_active]
        depths = depths[still_active]


class _BlindTries:
    """One binary blind trie per group of suffixes. Each node stores only the position of the bit it branches on.

    Each suffix creates at most one node, which shares its index. ``_edges`` stores the children of node n at 2n and
    2n + 1, followed by the roots. An edge holds either a node index or, for a leaf, ``~suffix``.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ) -> None:
        self._data = data
        self._starts = starts
        self._prefixes = sliding_window_view(data, depth)
        suffixes = np.arange(len(starts))
        self._roots = 2 * len(starts) + groups
        self._edges = np.zeros(self._roots.max() + 1, np.int64)
        self._edges[self._roots] = ~suffixes
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaves = suffixes.copy()
        pending = suffixes[self._edges[self._roots] != ~suffixes]
        while len(pending):
            pending = np.random.default_rng(0).permutation(self._insert(pending))

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes in the leaves to its left."""
        leaf_counts = np.bincount(self._leaves, minlength=len(self._leaves))
        leaves = np.flatnonzero(leaf_counts)
        paths = [(leaves[active], edges) for active, edges in self._walk(leaves)]
        subtree_counts = np.zeros_like(self._edges)
        ranks = np.zeros_like(leaf_counts)
        for active, edges in paths:
            np.add.at(subtree_counts, edges, leaf_counts[active])
        for active, edges in paths:
            ranks[active] += (edges & 1) * subtree_counts[edges & ~1]
        return ranks[self._leaves]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert each suffix by descending to a leaf and branching at the first bit that differs from that leaf.

        If several suffixes would split the same edge, only one succeeds. Return the others to be retried.
        """
        leaves = ~self._edges[self._last_edges(suffixes)]
        prefix_xor = (
            self._prefixes[self._starts[suffixes]]
            ^ self._prefixes[self._starts[leaves]]
        )
        diff_offsets = (prefix_xor != 0).argmax(axis=1)
        diff_bytes = prefix_xor[np.arange(len(suffixes)), diff_offsets]
        is_new = diff_bytes != 0
        self._leaves[suffixes[~is_new]] = leaves[~is_new]
        suffixes = suffixes[is_new]
        bits = 8 * diff_offsets[is_new] + _LEADING_ZEROS[diff_bytes[is_new]]

        edges = self._last_edges(suffixes, before_bits=bits)
        old_children = self._edges[edges]
        self._edges[edges] = suffixes
        inserted = self._edges[edges] == suffixes
        nodes = suffixes[inserted]
        sides = self._bits(suffixes[inserted], bits[inserted])
        self._branch_bits[nodes] = bits[inserted]
        self._edges[2 * nodes + sides], self._edges[2 * nodes + 1 - sides] = (
            ~nodes,
            old_children[inserted],
        )
        return suffixes[~inserted]

    def _last_edges(
        self, suffixes: np.ndarray, before_bits: np.ndarray | None = None
    ) -> np.ndarray:
        last_edges = self._roots[suffixes]
        for active, edges in self._walk(suffixes, before_bits):
            last_edges[active] = edges
        return last_edges

    def _walk(
        self, suffixes: np.ndarray, before_bits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse level by level, yielding the still-active indices into ``suffixes`` and the edge each followed."""
        active = np.arange(len(suffixes))
        edges = self._roots[suffixes]
        while len(active):
            nodes = self._edges[edges]
            still_active = nodes >= 0
            if before_bits is not None:
                still_active &= self._branch_bits[nodes] < before_bits[active]
            active = active[still_active]
            nodes = nodes[still_active]
            edges = 2 * nodes + self._bits(suffixes[active], self._branch_bits[nodes])
            yield active, edges

    def _bits(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1
