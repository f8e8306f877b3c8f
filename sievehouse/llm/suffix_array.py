"""A suffix array over word ids with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Terminates a word sequence. Never matches any id, including another separator.
SEPARATOR_ID = -1

_SLOT_BITS = 24
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixArray:
    def __init__(self, text: np.ndarray) -> None:
        """Sort the suffixes of ``text`` by prefix doubling. ``text`` must end with ``SEPARATOR_ID``.

        Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
        """
        self.text = text
        size = len(text)
        self.suffixes = np.arange(size)
        rank = np.zeros(size, np.int64)
        tied = np.arange(size)
        keys = np.where(text == SEPARATOR_ID, tied, text + size)
        step = 1
        while len(tied):
            order = np.argsort(keys)
            keys = keys[order]
            positions = self.suffixes[tied[order]]
            is_boundary = np.diff(keys, prepend=-1, append=-1) != 0
            self.suffixes[tied] = positions
            rank[positions] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
            still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = rank[positions] * size + rank[positions + step]
            step = 2 * step

    def narrow(
        self, patterns: np.ndarray, starts: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for the suffixes of ``patterns``, extending each match by one word per iteration.

        Yields the match length, the start positions that still match, and for each the half-open range
        of matches in ``suffixes``. The last length yielded for a start is its longest match.
        ``patterns`` must end with ``SEPARATOR_ID``. If ``starts`` is omitted, every suffix is searched for.
        """
        starts = np.flatnonzero(patterns != SEPARATOR_ID) if starts is None else starts
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.text))
        length = 0
        while len(starts):
            target_ids = patterns[starts + length]
            low = self._first_at_least(target_ids, length, low, high)
            high = self._first_at_least(target_ids + 1, length, low, high)
            has_match = (low < high) & (target_ids != SEPARATOR_ID)
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield length, starts, low, high

    def may_open_with(
        self, prefix_hashes: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Check which ``hash_prefixes`` values may start a suffix. Allows false positives, but no false negatives."""
        is_present = np.zeros(1 << _SLOT_BITS, bool)
        is_present[hash_prefixes(self.text, prefix_length)] = True
        return is_present[prefix_hashes]

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the number of leading words each sorted suffix shares with its predecessor.

        If both are preceded by the same word, the LCP is one less than that of the suffix starting there. Only
        the remaining pairs are compared, in O(n log n) steps (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        text = self.text
        positions = np.arange(len(self.text))
        predecessors, lcp = np.zeros((2, len(text)), np.int64)
        predecessors[self.suffixes] = np.roll(self.suffixes, 1)
        active, step = (
            np.flatnonzero(~_words_match(text[positions - 1], text[predecessors - 1])),
            1,
        )
        while len(active):
            offsets = lcp[active, None] + np.arange(step)
            left, right = (
                text.take(starts[active, None] + offsets, mode="clip")
                for starts in (positions, predecessors)
            )
            match_counts = np.logical_and.accumulate(
                _words_match(left, right), axis=1
            ).sum(axis=1)
            lcp[active] += match_counts
            active, step = active[match_counts == step], 2 * step
        return (np.maximum.accumulate(positions + lcp) - positions)[self.suffixes]

    def _first_at_least(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.text[self.suffixes[middle] + depth] < target_ids[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def hash_prefixes(ids: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return a short hash of the first ``prefix_length`` words of each suffix."""
    padded = np.append(ids, np.full(prefix_length, SEPARATOR_ID)).astype(np.uint64)
    hashes = np.zeros(len(ids), np.uint64)
    for offset in range(prefix_length):
        hashes += padded[offset : offset + len(ids)]
        hashes *= _ROLLING_HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).astype(np.int32)


def compute_match_lengths(text: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return the length of the longest match in ``patterns`` starting at each position of ``text``.

    Both must end with ``SEPARATOR_ID``. In their combined suffix array, the longest match is with the
    nearest pattern suffix on either side.
    """

    def compute_lcp_with_previous_pattern(
        lcp: np.ndarray, is_pattern: np.ndarray
    ) -> np.ndarray:
        segment_offsets = (np.cumsum(is_pattern) - is_pattern) * len(lcp)
        return np.minimum.accumulate(lcp - segment_offsets) + segment_offsets

    combined = SuffixArray(np.concatenate([text, patterns]))
    lcp = combined.common_prefixes()
    is_pattern = combined.suffixes >= len(text)
    lcp_with_next = compute_lcp_with_previous_pattern(
        np.roll(lcp, -1)[::-1], is_pattern[::-1]
    )[::-1]
    lengths = np.zeros_like(lcp)
    lengths[combined.suffixes] = np.maximum(
        compute_lcp_with_previous_pattern(lcp, is_pattern), lcp_with_next
    )
    return lengths[: len(text)]


def _words_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right) & (left != SEPARATOR_ID)
