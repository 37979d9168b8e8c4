"""Tokenize batches of texts into hashed words and estimate corpus-wide word frequencies."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caselake.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    ranges,
    aggregate_vector,
)
from caselake.llm.frames import text_or_empty

COUNTER_SLOTS = 1 << 22
STEPS_PER_BIT = 4

# The two odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LANE_BYTES = 8
_PADDING_MASKS = np.array(
    [2**64 - 2 ** (8 * n_bytes) for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts; the words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the hashes, returning the distinct values and each word's index."""
        encoded = pa.array(self.hashes).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class WordFrequencySketch(NamedTuple):
    """Approximate word frequencies, using one byte per hash slot regardless of vocabulary size.

    Each byte is a log count quantized to ``STEPS_PER_BIT`` steps per doubling, and ``total`` is the
    total word count on the same scale. Hash collisions can overestimate a word's frequency.
    """

    steps: np.ndarray
    total: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's quantized log inverse frequency, from 0 to 255."""
        return self.total - self.steps.take(hash_to_slot(hashes, len(self.steps)))

    def bits(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's surprisal in bits: -log2 of its relative frequency in the corpus."""
        return self.of(hashes) / STEPS_PER_BIT


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    for multiplier in _HASH_MULTIPLIERS:
        values = values * np.uint64(multiplier)
        values ^= values >> 32
    return values


def hash_to_slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map the high bits of each hash to a slot index. ``n_slots`` must be less than 2**32."""
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def split_words(texts: pa.Array) -> HashedWords:
    """Lowercase the texts, split them on ASCII whitespace and hash each word."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), " " * _LANE_BYTES, "")
    text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return HashedWords(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def build_frequency_sketch(
    docs: DataFrame, tokenize: Callable[[pa.Array], HashedWords], n_slots: int
) -> WordFrequencySketch:
    """Count all words in the corpus into a sketch with ``n_slots`` counters."""

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks(batch):
            hashes = tokenize(chunk["text"]).hashes
            np.add.at(counts, hash_to_slot(hashes, n_slots), 1.0)
            counts[n_slots] += len(hashes)

    def quantize(counts: np.ndarray) -> np.ndarray:
        return np.rint(np.log2(np.maximum(counts, 1)) * STEPS_PER_BIT).astype(np.uint8)

    log_counts = aggregate_vector(
        docs.select(text_or_empty().alias("text")), n_slots + 1, accumulate, quantize
    )
    return WordFrequencySketch(log_counts[:n_slots], int(log_counts[n_slots]))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing its mixed 8-byte lanes; single-lane spans never collide.

    The last lane is padded with 0xFF, which never occurs in UTF-8.
    """
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=1)

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            lanes[positions] | _PADDING_MASKS.take(remaining_bytes, mode="clip")
        )

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    n_extra_lanes = (lengths[long_spans] - 1) // _LANE_BYTES
    span_indices = np.repeat(long_spans, n_extra_lanes)
    lane_offsets = _LANE_BYTES * ranges(np.ones_like(long_spans), n_extra_lanes)
    extra_hashes = hash_lanes(
        starts[span_indices] + lane_offsets, lengths[span_indices] - lane_offsets
    )
    np.add.at(hashes, span_indices, mix64(extra_hashes + lane_offsets.view(np.uint64)))
    return hashes
