"""Vectorized tokenization that represents a batch of texts as flat NumPy arrays of bytes or words.

Each flat array is paired with an offsets array: text ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
SHINGLE_SEED = 42

_SPACE = ord(" ")


def build_translation_table(separators: bytes, fold_case: bool = False) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


CASE_PRESERVING_TABLE = build_translation_table(WHITE_SPACE)
LOWERCASE_TABLE = build_translation_table(WHITE_SPACE, fold_case=True)


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts.

    ``ids`` holds each word's index in ``vocabulary`` and ``starts`` its starting byte offset.
    ``bounds`` holds the per-text offsets into both arrays.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


def split_words(
    texts: pa.Array, table: bytes = CASE_PRESERVING_TABLE
) -> TokenizedBatch:
    """Tokenize a batch of texts using a table from ``build_translation_table``."""
    data, offsets = get_utf8_buffers(texts)
    data = translate_bytes(data, table)
    is_word_byte = data != _SPACE
    starts, ends = _runs(is_word_byte, offsets)
    encoded = build_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedBatch(
        encoded.dictionary, ids, starts, np.searchsorted(starts, offsets)
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = get_utf8_buffers(texts)
    starts, _ = _runs(translate_bytes(data, CASE_PRESERVING_TABLE) != _SPACE, offsets)
    return np.diff(np.searchsorted(starts, offsets))


def compute_shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of every shingle of ``shingle_size`` consecutive lowercased words.

    A shorter text yields a single shingle, provided it has at least one word.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_size, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes, and their offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's values using a 64-bit dtype. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. Runs never cross a text boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
