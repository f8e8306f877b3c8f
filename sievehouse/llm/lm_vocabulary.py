"""Maps every word, including unseen ones, to its embeddings in a language model of bounded size.

As context, a word is the sum of two embeddings: a suffix embedding, which shares information between
rare words, and a word embedding, which is looked up by hash for all but the most common words.

As a target, the most common words each have their own class, and the others use their suffix's class.
Within it, each frequent word has a dedicated leaf in a group of words of similar frequency. The remaining
words are hashed to the leaves of one more group, and split a leaf's probability by their exact, smoothed counts.
"""

from __future__ import annotations

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, pmod, right, xxhash64
from xxhash import xxh64_intdigest

from sievehouse.llm.log_bilinear import LEAVES_PER_GROUP, LogBilinear
from sievehouse.llm.words import TokenizedBatch, to_bytes_array, get_utf8_buffers

SMOOTHING = 0.1
END = 0

_NUM_SUFFIX_BUCKETS = 127
_NUM_TOP_TARGETS = 128
_COMMONEST_CONTEXTS = _HASHES = 1 << 15
SHARED_LEAVES = _NUM_SUFFIX_BUCKETS * LEAVES_PER_GROUP

# Matches the seed of Spark's xxhash64.
_HASH_SEED = 42


def shared_leaf_index(word_col: str) -> Column:
    """Return the index of the shared leaf that a binary word would map to if it were not frequent."""
    suffix_bucket = (
        conv(right(F.hex(word_col), lit(4)), 16, 10).cast("int") % _NUM_SUFFIX_BUCKETS
    )
    return suffix_bucket * LEAVES_PER_GROUP + pmod(
        xxhash64(word_col), lit(LEAVES_PER_GROUP)
    )


class Vocabulary:
    """Maps each token to a *code*: 0 for end of text, then frequent words by rank, then the others by hash."""

    def __init__(
        self, frequent_words: pa.Table, tokens: np.ndarray, types: np.ndarray, ends: int
    ) -> None:
        """``tokens`` and ``types`` are counts per ``shared_leaf_index`` of all words, including ``frequent_words``."""
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.words = frequent_words["word"].combine_chunks()
        counts = frequent_words["count"].to_numpy()
        self.counts = np.concatenate([[ends], counts])
        ranks = np.arange(len(counts))
        hashed_features = _features(_hash_words(self.words))
        suffixes, contexts, classes, leaves = hashed_features.T

        shared_leaves = leaves - LEAVES_PER_GROUP
        rare_counts = [
            total - np.bincount(shared_leaves, weights, SHARED_LEAVES)
            for total, weights in ((tokens, counts), (types, None))
        ]
        classes = np.where(
            ranks < _NUM_TOP_TARGETS, 1 + _NUM_SUFFIX_BUCKETS + ranks, classes
        )
        contexts = np.where(
            ranks < _COMMONEST_CONTEXTS,
            1 + _NUM_SUFFIX_BUCKETS + _HASHES + ranks,
            contexts,
        )
        leaves, group_classes = _assign_leaf_groups(classes)
        self._features = np.vstack(
            [[END] * 4, np.column_stack([suffixes, contexts, classes, leaves])]
        ).astype(np.int32)

        self.group_classes = np.concatenate(
            [np.arange(1 + _NUM_SUFFIX_BUCKETS), group_classes]
        )
        self.mass = np.zeros((len(self.group_classes), LEAVES_PER_GROUP))
        self.mass[1 : 1 + _NUM_SUFFIX_BUCKETS].flat = rare_counts[0] + SMOOTHING * (
            rare_counts[1] + 1
        )
        self.mass.flat[self._features[:, -1]] = self.counts + SMOOTHING

    def untrained_network(self, seed: int) -> LogBilinear:
        group_totals, class_totals = self._totals
        num_contexts = (
            1
            + _NUM_SUFFIX_BUCKETS
            + _HASHES
            + min(len(self.words), _COMMONEST_CONTEXTS)
        )
        return LogBilinear.untrained(
            class_totals / class_totals.sum(),
            self.mass / group_totals[:, None],
            num_contexts,
            seed,
        )

    def codes(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the code of every token in a batch, including end-of-text tokens, and the text offsets."""
        codes = np.fromiter(
            map(self._codes.get, words.spellings(), repeat(-1)), np.int32
        )
        rare_indices = np.flatnonzero(codes < 0)
        codes[rare_indices] = len(self.counts) + _hash_words(
            words.vocabulary.take(rare_indices)
        )
        return np.insert(
            codes[words.ids], words.bounds[1:], END
        ), words.bounds + np.arange(len(words.bounds))

    def examples(self, codes: np.ndarray) -> np.ndarray:
        """Build one network example per token of whole texts. Each text's context is left-padded with end tokens."""
        features = self._features.take(codes, axis=0, mode="clip")
        rare_indices = np.flatnonzero(codes >= len(self.counts))
        features[rare_indices] = _features(codes[rare_indices] - len(self.counts))
        previous = np.roll(features[:, :2], 1, axis=0)
        return np.hstack(
            [
                np.roll(previous, 1, axis=0) * (previous != END),
                previous,
                features[:, 2:],
            ]
        )

    @cached_property
    def log_shares(self) -> np.ndarray:
        """Per leaf, the log of the factor the network does not model: P(group | class) divided by the leaf's mass."""
        group_totals, class_totals = self._totals
        return np.log(
            (group_totals / class_totals[self.group_classes])[:, None]
            / np.maximum(self.mass, SMOOTHING)
        ).ravel()

    @property
    def _totals(self) -> tuple[np.ndarray, np.ndarray]:
        group_totals = self.mass.sum(axis=1)
        return group_totals, np.bincount(self.group_classes, group_totals)

    @cached_property
    def _codes(self) -> dict[bytes, int]:
        return {word: code for code, word in enumerate(to_bytes_array(self.words), 1)}


def _hash_words(words: pa.Array) -> np.ndarray:
    """Pack each word's suffix bucket (from its last two bytes) and hash bucket into one integer."""
    data, offsets = get_utf8_buffers(words)
    last_pos = offsets[1:] - 1
    suffixes = (
        np.where(last_pos > offsets[:-1], data[last_pos - 1], 0).astype(np.int64) << 8
        | data[last_pos]
    ) % _NUM_SUFFIX_BUCKETS
    hashes = np.fromiter(
        map(xxh64_intdigest, to_bytes_array(words), repeat(_HASH_SEED)), np.uint64
    )
    return suffixes * _HASHES + (hashes % _HASHES).astype(np.int64)


def _features(packed_hashes: np.ndarray) -> np.ndarray:
    """Return the two context rows, the class and the leaf for words without dedicated ones."""
    suffixes, hashes = np.divmod(packed_hashes, _HASHES)
    leaves = (1 + suffixes) * LEAVES_PER_GROUP + hashes % LEAVES_PER_GROUP
    return np.column_stack(
        [1 + suffixes, 1 + _NUM_SUFFIX_BUCKETS + hashes, 1 + suffixes, leaves]
    )


def _assign_leaf_groups(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each class's words, in order, into groups after the shared ones. Return word leaves and group classes."""
    order = np.argsort(classes, kind="stable")
    slots = (
        np.arange(len(order)) - np.searchsorted(classes[order], classes[order])
    ) % LEAVES_PER_GROUP
    leaves = np.zeros_like(order)
    leaves[order] = (
        _NUM_SUFFIX_BUCKETS + np.cumsum(slots == 0)
    ) * LEAVES_PER_GROUP + slots
    return leaves, classes[order][slots == 0]
