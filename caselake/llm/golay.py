"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one
of 4,096 codewords. A word's fuzzy indices identify the codewords that it and its one-bit
neighbours decode to; there are either one or six. Two words within Hamming distance 2 have such a
neighbour in common, so they share an index.
"""

from __future__ import annotations

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0xC75
WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = 12
N_FUZZY_INDICES = 6

# The (shift, width) of each fingerprint segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = len(SEGMENTS) - 1


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_index_flip_table() -> np.ndarray:
    """Map each syndrome to XOR masks that turn a word's top 12 bits into indices, nearest first."""
    flips = np.array([0, *(1 << bit for bit in range(WORD_BITS))])
    error_patterns = np.unique(flips[:, None, None] | flips[:, None] | flips)
    syndrome_table = np.empty(1 << CHECK_BITS, np.int64)
    syndrome_table[compute_syndromes(error_patterns)] = error_patterns
    masks = (
        flips
        ^ syndrome_table[
            np.arange(len(syndrome_table))[:, None] ^ compute_syndromes(flips)
        ]
    )
    distinct_masks = [
        list(dict.fromkeys(row)) for row in (masks >> CHECK_BITS).tolist()
    ]
    return np.array(
        [(row * N_FUZZY_INDICES)[:N_FUZZY_INDICES] for row in distinct_masks]
    )


_INDEX_FLIP_TABLE = _build_index_flip_table()


def compute_fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first. A single index is repeated."""
    return (words >> CHECK_BITS)[:, None] ^ _INDEX_FLIP_TABLE[compute_syndromes(words)]


def compute_fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return 33 keys per fingerprint, possibly with duplicates.

    Fingerprints within Hamming distance 2 share at least one key. Two bit errors leave one of the
    three segments unchanged, so each key combines one exact segment with a codeword index for each
    of the other two, giving at least 45 bits. Each fingerprint is at most one bit flip from a
    common midpoint, so at most one of the two indices needs to differ from the nearest.
    """
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in SEGMENTS]
    fuzzy_indices = [compute_fuzzy_indices(segment) for segment in segments]
    keys = []
    for segment_id, segment in enumerate(segments):
        first, second = fuzzy_indices[:segment_id] + fuzzy_indices[segment_id + 1 :]
        prefix = (segment_id << WORD_BITS | segment[:, None]) << 2 * INDEX_BITS
        keys.append(prefix | first << INDEX_BITS | second[:, :1])
        keys.append(prefix | first[:, :1] << INDEX_BITS | second[:, 1:])
    return np.hstack(keys)
