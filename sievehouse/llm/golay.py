"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit segment is within Hamming distance 3 of exactly one of 4096
codewords. Decoding a segment and its 23 one-bit neighbours yields one or six codewords. Two segments
within Hamming distance 2 share a neighbour, and therefore a codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from sievehouse.llm.words import lengths_to_offsets

MAX_DISTANCE = 2
SEGMENT_BITS = 23
INDEX_BITS = 12

# An average; the exact count varies by fingerprint.
KEYS_PER_FINGERPRINT = 21

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the code's generator polynomial.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = SEGMENT_BITS - INDEX_BITS
_MAX_CODEWORDS = 6


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        segments = segments ^ (segments >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return segments


def _build_correction_table() -> np.ndarray:
    """Build a table from syndrome to the XOR mask for each nearby codeword, nearest first and padded with -1."""
    bit_masks = [1 << bit for bit in range(SEGMENT_BITS)]
    error_patterns = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bit_masks, weight)
        ]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flip_masks = np.array([0, *bit_masks])
    corrections = (
        flip_masks
        ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ flip_masks)]
    )
    unique_corrections = (list(dict.fromkeys(row)) for row in corrections.tolist())
    return np.array(
        [row + [-1] * (_MAX_CODEWORDS - len(row)) for row in unique_corrections]
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return one row of nearby codeword indices per segment, nearest first and padded with -1."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(segments)]
    return np.where(
        corrections < 0, -1, (segments[:, None] ^ corrections) >> _CHECK_BITS
    )


def compute_fuzzy_keys(fingerprints: np.ndarray) -> pa.Array:
    """Return the keys for each fingerprint. Any two fingerprints within Hamming distance 2 share a key.

    A fingerprint splits into two segments and an 18-bit remainder. Either one segment matches exactly
    and forms a key with each codeword near the other segment, or both differ by exactly one bit, so the
    remainder matches exactly and forms a key with one codeword from each. In the second case, each
    fingerprint's codewords include the other's nearest one, so both produce the smaller of the two and
    codewords greater than a segment's nearest can be skipped.
    """
    segment_mask = (1 << SEGMENT_BITS) - 1
    low = fingerprints & segment_mask
    high = fingerprints >> SEGMENT_BITS & segment_mask
    remainder = fingerprints >> 2 * SEGMENT_BITS & (1 << 64 - 2 * SEGMENT_BITS) - 1
    low_codewords = find_nearby_codewords(low)
    high_codewords = find_nearby_codewords(high)
    pruned_low, pruned_high = (
        np.where(codewords <= codewords[:, :1], codewords, -1)
        for codewords in (low_codewords, high_codewords)
    )
    codeword_pairs = (
        pruned_low[:, :, None] << INDEX_BITS | pruned_high[:, None, :]
    ).reshape(-1, _MAX_CODEWORDS**2)

    # The -1 padding for missing codewords produces negative keys, which are filtered out below.
    cases = enumerate(
        [(low, high_codewords), (high, low_codewords), (remainder, codeword_pairs)]
    )
    keys = np.hstack(
        [
            (exact_bits[:, None] << 2 | case) << 2 * INDEX_BITS | codewords
            for case, (exact_bits, codewords) in cases
        ]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets((keys >= 0).sum(axis=1)), keys[keys >= 0]
    )
