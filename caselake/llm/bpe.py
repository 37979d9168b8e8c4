"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split into pre-tokens. Those already in the vocabulary are resolved by a minimal perfect
hash. The rest are merged from single bytes, lowest rank first, using a heap over a linked list.
No shuffle is needed, and each task holds only the vocabulary and a bounded cache.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from caselake.llm.batches import to_list_array, map_texts, lengths_to_offsets
from caselake.llm.frames import text_or_empty, with_fields
from caselake.llm.perfect_hash import PerfectHash

# Pre-tokenizer for the public 50k rank files: contractions, letters, digits, symbols and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

MEMO_ENTRIES = 500_000
MAX_CACHE_KEY_BYTES = 64


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.array(list(ranks.values()), np.int32)
        self._whole_tokens = PerfectHash(self._tokens)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Merge ranks are indexed by [left][right]. The last entry, for sentinel id -1, stays empty.
        self._merges: list[dict[int, int]] = [
            {} for _ in range(max(ranks.values()) + 2)
        ]
        for token, rank in ranks.items():
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in ranks and right in ranks:
                    self._merges[ranks[left]][ranks[right]] = rank
        self._memo: dict[bytes, bytes] = {}

    @classmethod
    def from_file(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, resolving each distinct pre-token once per batch."""
        pieces_per_text = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.string()
        ).dictionary_encode()
        ids = self._resolve(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        piece_offsets = lengths_to_offsets(
            [len(text_pieces) for text_pieces in pieces_per_text]
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[piece_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        tokens = self._tokens.take(pc.index_in(ids.flatten(), pa.array(self._ids)))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        decoded = pc.binary_join(to_list_array(tokens, offsets), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def _resolve(self, pieces: pa.BinaryArray) -> pa.ListArray:
        positions = self._whole_tokens.find(pieces)
        needs_merge = positions < 0
        get_cached = self._memo.get
        merged = [
            get_cached(piece) or self._merge_and_remember(piece)
            for piece in pieces.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        lengths = np.ones(len(pieces), np.int64)
        lengths[needs_merge] = (
            np.fromiter(map(len, merged), np.int64) // self._ids.itemsize
        )
        ids = np.repeat(self._ids[positions], lengths)
        ids[np.repeat(needs_merge, lengths)] = np.frombuffer(b"".join(merged), np.int32)
        return to_list_array(ids, lengths_to_offsets(lengths))

    def _merge_and_remember(self, piece: bytes) -> bytes:
        packed_ids = array("i", self._merge(piece)).tobytes()
        if len(self._memo) >= MEMO_ENTRIES:
            self._memo.clear()
        if len(piece) <= MAX_CACHE_KEY_BYTES:
            self._memo[piece] = packed_ids
        return packed_ids

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank first and leftmost on ties, in O(n log n) for n bytes.

        Id -1 is a sentinel for both ends and for tokens merged into their predecessor; it never
        forms a pair. A heap entry is stale if its position no longer starts a pair with its rank.
        """
        merges = self._merges
        ids = [-1, *map(self._byte_ids.__getitem__, piece), -1]
        prev_pos = list(range(-1, len(ids) + 1))
        next_pos = prev_pos[2:]
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(ids))
            if (rank := merges[left].get(right)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if merges[ids[pos]].get(ids[removed_pos]) != rank:
                continue
            left, right = prev_pos[pos], next_pos[removed_pos]
            ids[pos], ids[removed_pos] = rank, -1
            next_pos[pos], prev_pos[right] = right, pos
            if (next_rank := merges[ids[left]].get(rank)) is not None:
                heappush(heap, (next_rank, left))
            if (next_rank := merges[rank].get(ids[right])) is not None:
                heappush(heap, (next_rank, pos))
        return [token_id for token_id in ids if token_id >= 0]


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the full encoding of ``text``, without special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows and
    null ids need no special handling. An existing ``token_ids`` column is replaced and all others
    are preserved. Empty input yields an empty result. Merges of equal rank apply leftmost first.
    """
    return docs_df.withColumn(
        "token_ids", map_texts(vocabulary.encode, text_or_empty(), "array<int>")
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    The value is null if the array is null or has a null or unknown id; an empty array yields b"".
    """

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, using one Python worker per task."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result_schema = "struct<token_ids: array<int>, decoded: binary>"
    return with_fields(docs_df, map_texts(round_trip, text_or_empty(), result_schema))
