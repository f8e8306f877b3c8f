"""Scores text quality with heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on the relative frequencies of a text's word unigrams, word bigrams
and character 2- to 4-grams. Case and punctuation are preserved, because they help identify low-quality text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from xxhash import xxh32_intdigest

from sievehouse.functions.sql import is_in
from sievehouse.llm.batches import annotate, iter_text_blocks
from sievehouse.llm.training import fit_logistic, sample_labelled_docs, sigmoid
from sievehouse.llm.words import (
    TokenizedBatch,
    to_bytes_array,
    lengths_to_offsets,
    build_span_mask,
    offsets_to_row_indices,
    split_words,
    sum_segments,
    get_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_HASH_BITS = 20
_WORD_NGRAM_SIZES = (1, 2)
_CHAR_NGRAM_SIZES = (2, 3, 4)

# Odd multipliers for 32-bit hash mixing.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x01000193)
_HASH_MIX_MULTIPLIER = np.uint32(0x9E3779B1)

_NUM_FOLDS = 3
_EPOCHS = 3
_LEARNING_RATE = 0.5

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeated_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: TokenizedBatch) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for features, offsets in _hash_ngrams(texts, words):
            margins += sum_segments(self.weights.take(features), offsets) / np.maximum(
                np.diff(offsets), 1
            )
        return sigmoid(margins)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 12 * 1024 * 1024,
) -> QualityModel:
    """Fit on a sample of the documents whose ``quality`` in ``labels`` is 1 (good) or 0.

    The sample has at most ``max_rows`` whole texts and ``max_bytes`` in total, and is fitted in one
    process. Texts of any length are added in random order, skipping those that exceed the remaining
    budget. Probabilities are calibrated by Platt scaling on out-of-fold scores. Without labels,
    every text gets a probability of 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", max_rows)
    selected_keys = []
    remaining_bytes = max_bytes
    for sampling_key, size in sorted(
        sample_df.select("draw", octet_length("text") + 1).collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append(sampling_key)
            remaining_bytes -= size
    train_table = (
        sample_df.filter(is_in("draw", selected_keys)).toArrow().sort_by("draw")
    )
    is_good = train_table["label"].to_numpy().astype(np.float64)
    features = [
        row
        for texts in iter_text_blocks(train_table["text"].combine_chunks())
        for row in _iter_sparse_rows(texts)
    ]

    # Stratify by label so that every fold gets its share of both classes.
    folds = np.argsort(np.argsort(is_good, kind="stable")) % _NUM_FOLDS
    models = [
        _fit_logistic_regression(features, is_good, np.flatnonzero(folds != fold))
        for fold in range(_NUM_FOLDS)
    ]
    out_of_fold_margins = [
        models[fold][indices] @ values
        for fold, (indices, values) in zip(folds, features)
    ]
    slope, bias = _fit_platt_scaling(np.array(out_of_fold_margins), is_good)
    return QualityModel(np.float32(slope) * np.mean(models, axis=0), bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metrics, the heuristic flag ``base_failed``, the ``quality`` score and the filter decision ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words inside five-word windows that occur more than once. ``quality`` is
    the probability that the text is good. A null or empty text has no words, and so fails the rules.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = split_words(texts)
        raw_texts = to_bytes_array(texts)
        word_lengths = pc.utf8_length(
            words.vocabulary.view(pa.large_string())
        ).to_numpy()
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": sum_segments(word_lengths[words.ids], words.bounds),
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
            ],
            "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
            "n_repeat_words": _count_repeated_words(words),
            "quality": model.probabilities(texts, words),
        }

    counts_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    return (
        annotate(docs, f"{counts_schema}, quality double", compute_metrics)
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("quality") >= thresholds.min_probability)
        )
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Count each text's words in repeated windows, grouping by one more word per step and dropping singletons."""
    text_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.bounds[1:][text_indices]
    )
    groups = text_indices[starts]
    for step in range(REPEAT_WINDOW):
        keys = (
            groups.astype(np.int64) * len(words.vocabulary) + words.ids[starts + step]
        )
        groups = pa.array(keys).dictionary_encode().indices.to_numpy()
        repeated = np.flatnonzero(np.bincount(groups)[groups] > 1)
        starts = starts[repeated]
        groups = groups[repeated]
    return sum_segments(
        build_span_mask(starts, starts + REPEAT_WINDOW, len(text_indices)), words.bounds
    )


def _hash_ngrams(
    texts: pa.Array, words: TokenizedBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per n-gram type, the feature index of the n-gram ending at each word or character, and text offsets."""
    word_hashes = np.fromiter(map(xxh32_intdigest, words.spellings()), np.uint32)[
        words.ids
    ]
    code_points = np.frombuffer(
        str(get_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    for symbols, offsets, ngram_sizes in (
        (word_hashes, words.bounds, _WORD_NGRAM_SIZES),
        (code_points, char_offsets, _CHAR_NGRAM_SIZES),
    ):
        prefix_hashes = np.zeros(len(symbols) + 1, np.uint32)
        for size in range(1, max(ngram_sizes) + 1):
            prefix_hashes[offsets] = size - 1
            hashes = (prefix_hashes[:-1] + symbols) * _HASH_MIX_MULTIPLIER
            if size in ngram_sizes:
                yield hashes >> 32 - _HASH_BITS, offsets
            np.multiply(hashes, _ROLLING_HASH_MULTIPLIER, out=prefix_hashes[1:])


def _iter_sparse_rows(texts: pa.Array) -> Iterator[SparseRow]:
    """Yield each text's distinct feature indices and their values."""
    hashed_ngrams = list(_hash_ngrams(texts, split_words(texts)))
    for i in range(len(texts)):
        segments = [
            features[offsets[i] : offsets[i + 1]] for features, offsets in hashed_ngrams
        ]
        sizes = [len(segment) for segment in segments]
        indices, inverse = np.unique(np.concatenate(segments), return_inverse=True)
        yield indices, np.bincount(
            inverse, np.repeat(1 / np.maximum(sizes, 1), sizes)
        ).astype(np.float32)


def _fit_logistic_regression(
    features: Sequence[SparseRow], labels: np.ndarray, train_rows: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights on ``train_rows`` with AdaGrad. The intercept is fitted during calibration."""
    weights, sum_squares = np.zeros((2, 1 << _HASH_BITS), np.float32)
    intercept = math.log(
        (labels[train_rows].sum() + 1)
        / (len(train_rows) - labels[train_rows].sum() + 1)
    )
    for row in np.tile(train_rows, _EPOCHS):
        indices = features[row][0].astype(np.intp)
        values = features[row][1]
        active_weights = weights[indices]
        gradient = (
            np.float32(labels[row] - sigmoid(intercept + active_weights @ values))
            * values
        )
        sum_squares[indices] = active_squares = (
            sum_squares[indices] + gradient * gradient
        )
        weights[indices] = active_weights + _LEARNING_RATE * gradient / np.sqrt(
            active_squares + 1e-6
        )
    return weights


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to probabilities, using Platt's smoothed targets."""
    targets = np.where(
        labels,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    features = np.stack([margins, np.ones(len(margins))], axis=1)
    return fit_logistic(features, targets, prior=np.array([1.0, 0.0]), strength=0.1)
