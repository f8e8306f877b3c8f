"""Exact code lengths under prediction by partial matching (PPM), with static counts.

A byte is coded in the longest context observed for a language. If it never followed that context,
an escape is coded (method C: the escape count is the number of distinct successors), the successors are
excluded, and the model backs off to the next shorter context. Below the empty context, the remaining
bytes are equally likely.

An n-gram of up to seven bytes is packed into one integer, a *gram*: a sentinel 1, then the bytes, oldest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_ORDER = 6

_EMPTY = 1
_BYTES_PER_STEP = 1 << 18


def iter_ngram_chunks(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, grams) chunks. Each gram is a byte with up to ``order`` preceding bytes of its text."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), _BYTES_PER_STEP):
        grams = _last(windows[start : start + _BYTES_PER_STEP], order + 1)
        for length in range(order, 0, -1):
            positions = offsets + (length - 1 - start)
            positions = positions[(positions >= 0) & (positions < len(grams))]
            grams[positions] = _last(grams[positions], length)
        yield start, grams


def compute_ngram_costs(
    grams: np.ndarray,
    language_ids: np.ndarray,
    counts: np.ndarray,
    languages: int,
    query_grams: np.ndarray,
) -> np.ndarray:
    """Return the cost in bits of each query gram's last byte given its context (rows), per language (columns).

    ``grams[i]`` occurred ``counts[i]`` times in language ``language_ids[i]``. For each context, ``grams`` must
    include all its successors, as well as those of every suffix of that context.
    """
    nodes = suffixes = np.unique(np.concatenate([[_EMPTY], grams, query_grams]))
    for length in range(_ngram_lengths(nodes[-1]) - 1, 0, -1):
        suffixes = np.unique(
            np.where(
                _ngram_lengths(suffixes) > length, _last(suffixes, length), suffixes
            )
        )
        nodes = np.concatenate([nodes, suffixes])
    nodes = np.unique(np.concatenate([nodes, np.maximum(nodes >> 8, _EMPTY)]))
    lengths = _ngram_lengths(nodes)
    context = np.searchsorted(nodes, nodes >> 8)
    backoff = np.searchsorted(nodes, _last(nodes, np.maximum(lengths - 1, 0)))
    gram_idx = np.searchsorted(nodes, grams)
    query_idx = np.searchsorted(nodes, query_grams)
    bits = np.zeros((len(query_grams), languages))
    for language in range(languages if len(query_grams) else 0):
        mask = language_ids == language
        bits[:, language] = _compute_node_costs(
            np.bincount(gram_idx[mask], counts[mask], len(nodes)),
            lengths,
            context,
            backoff,
        )[query_idx]
    return bits


def _compute_node_costs(
    counts: np.ndarray, lengths: np.ndarray, context: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Return the cost in bits of each node's last byte. Static counts make escape costs constant, exclusions included."""
    seen = counts > 0

    def sum_over_successors(values: np.ndarray) -> np.ndarray:
        return np.bincount(context[seen], values[seen], len(counts)).astype(float)

    num_successors = sum_over_successors(np.ones(len(counts)))
    mass = sum_over_successors(counts) + num_successors
    excluded_prob = sum_over_successors(counts[backoff]) / np.maximum(mass[backoff], 1)
    excluded_prob[0] = min(num_successors[0], 255) / 256
    has_successors = num_successors > 0
    escape_cost = np.zeros(len(counts))
    escape_cost[has_successors] = -np.log2(
        num_successors[has_successors]
        / mass[has_successors]
        / (1 - excluded_prob[has_successors])
    )

    cost = np.full(len(counts), 8.0)
    cost[seen] = -np.log2(counts[seen] / mass[context[seen]])
    for length in range(1, lengths.max() + 1):
        needs_backoff = (lengths == length) & ~seen
        cost[needs_backoff] = (
            escape_cost[context[needs_backoff]] + cost[backoff[needs_backoff]]
        )
    return cost


def _last(grams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel = np.int64(1) << 8 * length
    return grams & sentinel - 1 | sentinel


def _ngram_lengths(grams: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << 8 * np.arange(1, 8), grams, side="right")
