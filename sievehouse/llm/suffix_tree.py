"""An array-based suffix tree over word ids, used to find maximal repeats at its deep internal nodes.

Each suffix is a matrix row padded with ``END``, a sentinel that never matches any id, including itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

END = -1


def runs(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row per slice of ``ids`` given by ``starts`` and ``lengths``, padded with at least one ``END``."""
    width = lengths.max(initial=0) + 1
    rows = sliding_window_view(
        np.concatenate([ids, np.full(width, END, ids.dtype)]), width
    )[starts]
    rows[np.arange(width) >= lengths[:, None]] = END
    return rows


def to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Return one byte-string key per row. Sorting by it makes rows with a common prefix adjacent."""
    return rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel()


class SuffixTree:
    """A suffix tree stored as its sorted ``leaves`` and the longest common prefix (LCP) of adjacent leaves, ``forks``.

    These two arrays define the compacted trie of the suffixes (Mansour et al., 2011): the leaves under an
    internal node of depth d form a maximal interval whose LCP values are all at least d, with one exactly d.
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        self.leaves = np.argsort(to_sort_keys(suffixes))
        sorted_suffixes = suffixes[self.leaves]
        self.forks = _common_prefix_lengths(sorted_suffixes[:-1], sorted_suffixes[1:])

    def internal_nodes(
        self, min_depth: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each depth of at least ``min_depth``, with parallel arrays pairing its nodes with their leaves."""
        for depth in np.unique(self.forks[self.forks >= min_depth]):
            nodes = np.cumsum(np.concatenate([[0], self.forks < depth]))
            is_branching = np.zeros(nodes[-1] + 1, bool)
            is_branching[nodes[1:][self.forks == depth]] = True
            leaf_mask = is_branching[nodes]
            yield depth, nodes[leaf_mask], self.leaves[leaf_mask]


def find_maximal_repeats(
    suffixes: np.ndarray, preceding: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least ``min_length`` words extend left and right of each suffix's start.

    ``preceding`` holds the words before each suffix, nearest first. An internal node represents a
    right-maximal repeat. Two of its leaves extend it to the left as long as their preceding words match,
    so a leaf's best match is its neighbour when sorted by those words. Both extents are 0 without a repeat.
    """
    left, right = np.zeros((2, len(suffixes)), np.int64)
    preceding_rank = np.argsort(np.argsort(to_sort_keys(preceding)))
    min_depth = max(1, min_length - (preceding.shape[1] - 1))
    for depth, nodes, leaves in SuffixTree(suffixes).internal_nodes(min_depth):
        leaves = leaves[np.argsort(nodes * len(suffixes) + preceding_rank[leaves])]
        pairs = np.flatnonzero(nodes[:-1] == nodes[1:])
        extension = _common_prefix_lengths(
            preceding[leaves[pairs]], preceding[leaves[pairs + 1]]
        )
        is_long_enough = extension + depth >= min_length
        for matched in (
            leaves[pairs[is_long_enough]],
            leaves[pairs[is_long_enough] + 1],
        ):
            left[matched], right[matched] = (
                np.maximum(left[matched], extension[is_long_enough]),
                depth,
            )
    return left, right


def _common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    return np.argmin((rows == other_rows) & (rows != END), axis=1)
