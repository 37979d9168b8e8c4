"""Candidate filters for an exact Jaccard similarity join, over batches of lines and postings.

When tokens are sorted in one global order, rarest first, any two sets that meet the threshold
share a token in their short prefixes. A posting is one prefix token of one line. Within a token's
posting list, three filters prune candidate pairs with no false negatives:

- length: the two sets must be close in size;
- position: both sets must have enough tokens left, starting from the shared token;
- sketch: each token flips one bit of a line's sketch, so the Hamming distance between two
  sketches is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caselake.llm.batches import Batches, to_list_array, lengths_to_offsets, ranges
from caselake.llm.words import WordFrequencySketch, mix64, split_words

SKETCH_COLUMNS = ("sketch0", "sketch1", "sketch2", "sketch3")
LINE_KEY = ("doc_id", "place")
EARLIER_LINE_KEY = ("earlier_doc_id", "earlier_place")

SUMMARY_SCHEMA = (
    "digest0 bigint, digest1 bigint, doc_id bigint, place bigint, "
    "sketch0 bigint, sketch1 bigint, sketch2 bigint, sketch3 bigint, size int, prefix array<int>"
)
CANDIDATE_SCHEMA = (
    "doc_id bigint, place bigint, earlier_doc_id bigint, earlier_place bigint"
)

INITIAL_WINDOW_SIZE = 64
PAIR_BATCH_SIZE = 1 << 19
POSTING_BATCH_SIZE = 1 << 15


def summarise_lines(
    docs: pa.RecordBatch, frequency_sketch: WordFrequencySketch, threshold: Fraction
) -> pa.RecordBatch:
    """Compute the digest, sketch, size and prefix of each line's token set, skipping empty sets.

    A line's ``place`` is its document's ``first_place`` plus its line number.
    """
    lines = pc.split_pattern(docs["text"], "\n")
    words = split_words(lines.flatten())
    vocabulary, codes = words.vocabulary()
    hash_order = np.argsort(vocabulary)
    rarity_order = hash_order[
        np.argsort(frequency_sketch.of(vocabulary[hash_order]), kind="stable")
    ][::-1]
    ranks = np.empty_like(rarity_order)
    ranks[rarity_order] = np.arange(len(rarity_order))
    line_indices, tokens = _sorted_unique_pairs(words.text_numbers(), ranks.take(codes))
    sizes = np.bincount(line_indices)
    nonempty_lines = np.flatnonzero(sizes)
    sizes = sizes[nonempty_lines]
    starts = lengths_to_offsets(sizes)[:-1]
    doc_indices = pc.list_parent_indices(lines).to_numpy()[nonempty_lines]

    token_hashes = vocabulary[rarity_order]
    mixed_hashes = mix64(token_hashes)
    sketch_word = (mixed_hashes >> 6) % len(SKETCH_COLUMNS)
    sketch_bit = np.uint64(1) << (mixed_hashes & 63)
    prefix_sizes = sizes - _ceil_fraction(sizes, threshold) + 1
    prefixes = token_hashes.astype(np.int32).take(tokens[ranges(starts, prefix_sizes)])
    columns = {
        "digest0": np.add.reduceat(token_hashes.view(np.int64).take(tokens), starts),
        "digest1": np.add.reduceat(mixed_hashes.view(np.int64).take(tokens), starts),
        "doc_id": docs["doc_id"].take(doc_indices),
        "place": docs["first_place"].to_numpy()[doc_indices]
        + nonempty_lines
        - lines.offsets.to_numpy()[doc_indices],
    }
    for index, name in enumerate(SKETCH_COLUMNS):
        bit_masks = (sketch_bit * (sketch_word == index)).view(np.int64)
        columns[name] = np.bitwise_xor.reduceat(bit_masks.take(tokens), starts)
    columns["size"] = sizes.astype(np.int32)
    columns["prefix"] = to_list_array(prefixes, lengths_to_offsets(prefix_sizes))
    return pa.record_batch(columns)


def are_similar(texts: pa.Array, threshold: Fraction) -> pa.Array:
    """For each two-line text, return whether the lines' token sets meet the Jaccard threshold."""
    words = split_words(pc.split_pattern(texts, "\n").flatten())
    line_indices, tokens = _sorted_unique_pairs(
        words.text_numbers(), words.vocabulary()[1]
    )
    total_sizes = np.bincount(line_indices // 2, minlength=len(texts))
    union_sizes = np.bincount(
        _sorted_unique_pairs(line_indices // 2, tokens)[0], minlength=len(texts)
    )
    return pa.array(total_sizes - union_sizes >= _ceil_fraction(union_sizes, threshold))


def generate_candidate_pairs(
    batches: Batches, threshold: Fraction, quota: int
) -> Batches:
    """Yield up to ``quota`` earlier lines that pass the filters for each probe posting.

    Probe postings are those with ``searches`` set. Input must be sorted by ``group``. An output
    row with a null earlier line marks an incomplete search that may have more candidates: it
    either hit the quota or covered only part of the token's posting list (``part`` is set).
    """
    for table in _iter_complete_groups(batches):
        yield from _PostingLists(table, threshold).search(quota)


def _ceil_fraction(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute ``ceil(counts * fraction)`` using exact integer arithmetic."""
    return -(-counts * fraction.numerator // fraction.denominator)


def _sorted_unique_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, value) pairs in sorted order."""
    pairs = np.sort(keys << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _iter_complete_groups(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        groups = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if n_buffered >= POSTING_BATCH_SIZE and last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
            n_buffered = 0
            batch = batch.slice(last_group_start)
        buffer.append(batch)
        n_buffered += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


class _PostingLists:
    """Complete posting groups, each sorted by set size so the length filter is a range scan."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        columns = {name: table[name].to_numpy() for name in table.column_names}
        corpus_order = np.lexsort((columns["place"], columns["doc_id"]))
        group_ids = np.cumsum(np.diff(columns["group"], prepend=0) != 0)
        keys = (group_ids << 32 | columns["size"])[corpus_order]
        key_order = np.argsort(keys, kind="stable")
        order = corpus_order[key_order]
        self.threshold = threshold
        self.keys = keys[key_order]
        self.sizes = self.keys & 0xFFFFFFFF
        self.doc_ids, self.places, self.searches, self.part = (
            columns[name][order] for name in (*LINE_KEY, "searches", "part")
        )
        self.sketches = [
            columns[name][order].view(np.uint64) for name in SKETCH_COLUMNS
        ]
        remaining_tokens = self.sizes - columns["position"][order]
        size_factor = 1 + 1 / threshold
        self.largest_partner = (
            remaining_tokens * size_factor.numerator // size_factor.denominator
            - self.sizes
        )

    def search(self, quota: int) -> Batches:
        """Scan each range in doubling windows to exit early on large near-duplicate clusters."""
        group_keys = self.keys - self.sizes
        low = np.searchsorted(
            self.keys, group_keys + _ceil_fraction(self.sizes, self.threshold)
        )
        high = np.searchsorted(
            self.keys, group_keys + self.largest_partner, side="right"
        )
        n_candidates = np.zeros(len(self.keys), np.int64)
        window_size = INITIAL_WINDOW_SIZE
        while (
            active := np.flatnonzero(
                self.searches & (low < high) & (n_candidates < quota)
            )
        ).size:
            widths = np.minimum(high - low, window_size)
            n_blocks = widths[active].sum() // PAIR_BATCH_SIZE + 1
            for block in np.array_split(active, n_blocks):
                pairs = np.repeat(block, widths[block]), ranges(
                    low[block], widths[block]
                )
                later, earlier = self._filter(*pairs)
                rank = (
                    n_candidates[later]
                    + np.arange(len(later))
                    - np.searchsorted(later, later)
                )
                np.add.at(n_candidates, later, 1)
                yield self._rows(later[rank < quota], earlier[rank < quota])
            low[active] += widths[active]
            window_size = min(2 * window_size, PAIR_BATCH_SIZE)
        is_incomplete = self.searches & (
            self.part | (low < high) | (n_candidates > quota)
        )
        yield self._rows(np.flatnonzero(is_incomplete), None)

    def _filter(
        self, later: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the remaining filters, by posting and then sketch distance."""
        mask = self.sizes[later] <= self.largest_partner[earlier]
        mask &= self.doc_ids[earlier] <= self.doc_ids[later]
        later, earlier = later[mask], earlier[mask]
        hamming_distances = np.zeros(len(later), np.int64)
        for sketch in self.sketches:
            hamming_distances += np.bitwise_count(sketch[later] ^ sketch[earlier])
        total_sizes = self.sizes[later] + self.sizes[earlier]
        mask = hamming_distances <= total_sizes - 2 * _ceil_fraction(
            total_sizes, self.threshold / (1 + self.threshold)
        )
        same_doc = self.doc_ids[earlier] == self.doc_ids[later]
        mask &= ~same_doc | (self.places[earlier] < self.places[later])
        order = np.flatnonzero(mask)[np.lexsort((hamming_distances[mask], later[mask]))]
        return later[order], earlier[order]

    def _rows(self, later: np.ndarray, earlier: np.ndarray | None) -> pa.RecordBatch:
        null_keys = [pa.nulls(len(later), pa.int64())] * 2
        earlier_keys = (
            null_keys
            if earlier is None
            else [self.doc_ids[earlier], self.places[earlier]]
        )
        columns = [self.doc_ids[later], self.places[later], *earlier_keys]
        return pa.record_batch(columns, [*LINE_KEY, *EARLIER_LINE_KEY])
