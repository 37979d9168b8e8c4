"""Detect exact and fuzzy matches of benchmark items in training documents.

Each position in an item produces a seed: the shortest n-gram starting there that is unlikely to
occur by chance, given the corpus word frequencies. Rarity is estimated from unigram counts, so an
item remains detectable however often it is duplicated. Boilerplate shared by many items, such as
an instruction, produces no seeds unless it makes up a large part of an item. Passages containing
a seed are joined to that seed's items, and each candidate pair is scored by Smith-Waterman
alignment.

The benchmark can be of any size. Tasks receive only a fixed-size Bloom filter of its seeds, which
filters out nearly all passages before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from caselake.llm.alignment import (
    MATCH_SCORE,
    find_alignment_start,
    find_best_alignment,
)
from caselake.llm.batches import (
    Batches,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    ranges,
    aggregate_vector,
)
from caselake.llm.frames import row_key, text_or_empty, anti_join_keys
from caselake.llm.words import (
    COUNTER_SLOTS,
    WordFrequencySketch,
    HashedWords,
    hash_to_slot,
    split_words,
    build_frequency_sketch,
)
from caselake.operators.joins import count_by, lookup_join, lookup_join_all
from caselake.sources.staging import materialize

SEED_LENGTHS = range(2, 6)
MIN_ITEM_WORDS = 4
# N-grams that occur in more items than this are treated as boilerplate.
MAX_RARE_ITEM_FREQUENCY = 16
# Longer items are split into chunks with 50% overlap to bound the alignment matrix size.
ITEM_CHUNK_WORDS = 128
# A passage is a block of words plus overlap on both sides, enough to fit a match with insertions.
BLOCK_WORDS = 128
OVERLAP_WORDS = 192
BLOOM_NUM_HASHES = 3

# An odd multiplier for hashing n-grams: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_WORD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class MatchThresholds(NamedTuple):
    """Thresholds for reporting a match.

    A matching word scores 1, and a substitution, insertion or deletion costs 1/2. A match must
    score at least ``min_score`` times the item's word count. That threshold has a floor of
    ``min_words``, unless the item itself is shorter, and is capped at ``enough_words``. A seed is
    expected to occur by chance at most once in ``2 ** seed_bits`` words.
    """

    min_score: float = 0.4
    min_words: int = 8
    enough_words: int = 20
    seed_bits: float = 26


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    n_slots: int = COUNTER_SLOTS,
) -> DataFrame:
    """Return the best match per document and item: ``doc_id``, ``item_id``, ``score`` and span.

    ``benchmark_df`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters
    and digits; in scripts without spaces, each character is a word. ``score`` is 1 for an exact
    match, and ``word_start`` and ``word_end`` (exclusive) give its span. Ties go to the earliest
    match. ``n_slots`` sets the size of the word frequency sketch and the Bloom filter.

    Texts are searched in full. Null or empty texts and items under four words never match. Null
    ids are preserved, duplicate rows in either input count once, and other columns are ignored.
    The result is empty if either input is empty.
    """
    return _find_best_matches(docs_df, benchmark_df, thresholds, n_slots).drop("key")


def report_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    n_slots: int = COUNTER_SLOTS,
) -> DataFrame:
    """Summarize :func:`find_benchmark_matches` with one output row per row of ``docs_df``.

    The result has ``doc_id``, ``contaminated``, ``n_items`` and the fields of the best match, which
    are null if there is no match. Ties go to the lowest item id.
    """
    ranked_match = struct(-col("score"), "item_id", "score", "word_start", "word_end")
    matches_by_key = _find_best_matches(
        docs_df, benchmark_df, thresholds, n_slots
    ).groupBy("key")
    matches_by_key = matches_by_key.agg(
        count("*").alias("n_items"), F.min(ranked_match).alias("best")
    )
    keyed_df = docs_df.select("doc_id", row_key().alias("key"))
    return keyed_df.join(matches_by_key, "key", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.score",
        "best.word_start",
        "best.word_end",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    n_slots: int = COUNTER_SLOTS,
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_matches`, preserving all columns."""
    keys_df = materialize(
        _find_best_matches(docs_df, benchmark_df, thresholds, n_slots)
        .select("key")
        .distinct()
    )
    return anti_join_keys(docs_df, keys_df, row_key())


def _find_best_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: MatchThresholds,
    n_slots: int,
) -> DataFrame:
    sketch = build_frequency_sketch(docs_df, _tokenize, n_slots)
    item_chunks_df = materialize(_pieces(benchmark_df, sketch, thresholds.seed_bits))
    seeds_df = materialize(
        _select_distinctive_seeds(item_chunks_df, thresholds.min_score)
    )
    passages_df = materialize(
        _find_candidate_passages(docs_df, _build_bloom_filter(seeds_df, n_slots))
    )
    hits_df = passages_df.select("passage", explode("seeds").alias("seed"))
    pairs_df = materialize(
        lookup_join(hits_df, seeds_df, "seed").select("passage", "piece").distinct()
    )
    lookups = {
        "passage": passages_df.drop("seeds"),
        "piece": item_chunks_df.drop("seeds"),
    }
    aligned_df = _align_candidates(lookup_join_all(pairs_df, lookups), thresholds)
    ranked_match = struct(-col("score"), "score", "word_start", "word_end")
    best_df = aligned_df.groupBy("key", "doc_id", "item_id").agg(
        F.min(ranked_match).alias("best")
    )
    return best_df.select(
        "key", "doc_id", "item_id", "best.score", "best.word_start", "best.word_end"
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    """Split on anything but letters, digits and marks, and split unspaced scripts by character.

    The non-ASCII characters are collected first, since most batches have none and can skip the
    regex replacements.
    """
    encoded = [
        text.translate(_ASCII_WORD_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    non_ascii_chars = "".join(
        set(b"".join(encoded).translate(None, bytes(range(128))).decode())
    )
    texts = pa.array(encoded, pa.binary()).view(pa.string())
    for pattern, replacement in (
        (_NON_WORD_PATTERN, " "),
        (_UNSPACED_SCRIPT_PATTERN, r" \0 "),
    ):
        if matched_chars := "".join(regex.findall(pattern, non_ascii_chars)):
            texts = pc.replace_substring_regex(texts, f"[{matched_chars}]", replacement)
    return split_words(texts)


def _hash_ngrams(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each seed length with the hashes of all n-grams of that length, by position."""
    hashes = words
    for length in SEED_LENGTHS:
        hashes = hashes[:-1] * HASH_MULTIPLIER + words[length - 1 :]
        yield length, hashes


def _select_rare_ngrams(
    words: np.ndarray, sketch: WordFrequencySketch, seed_bits: float
) -> np.ndarray:
    """Select an item chunk's seeds, falling back to the longest n-gram where none is rare."""
    cumulative_bits = np.concatenate([[0], sketch.bits(words).cumsum()])
    needs_seed, seeds = np.ones(len(words), bool), []
    for length, hashes in _hash_ngrams(words):
        is_rare = cumulative_bits[length:] - cumulative_bits[:-length] >= seed_bits
        is_longest = length == min(SEED_LENGTHS[-1], len(words))
        positions = np.flatnonzero(needs_seed[: len(hashes)] & (is_rare | is_longest))
        needs_seed[positions] = False
        seeds.append(hashes[positions])
    return np.unique(np.concatenate(seeds))


def _pieces(
    benchmark_df: DataFrame, sketch: WordFrequencySketch, seed_bits: float
) -> DataFrame:
    """Split items into distinct chunks, each with a ``piece`` id, word hashes and seeds."""
    hash_list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {"item_id": pa.int64(), "item_words": hash_list_type, "seeds": hash_list_type}
    )

    def split_items(batch: pa.RecordBatch) -> Iterator[dict]:
        words = _tokenize(batch["text"])
        items = np.split(words.hashes, words.offsets[1:-1])
        for item_id, item in zip(batch["item_id"].to_pylist(), items):
            last_start = max(len(item) - ITEM_CHUNK_WORDS, 0)
            for start in [*range(0, last_start, ITEM_CHUNK_WORDS // 2), last_start]:
                item_chunk = item[start : start + ITEM_CHUNK_WORDS]
                seeds = _select_rare_ngrams(item_chunk, sketch, seed_bits).view(
                    np.int64
                )
                yield {
                    "item_id": item_id,
                    "item_words": item_chunk.view(np.int64),
                    "seeds": seeds,
                }

    def split_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.RecordBatch.from_pylist(list(split_items(chunk)), schema)

    items_df = benchmark_df.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    )
    return (
        items_df.mapInArrow(
            split_partition,
            "item_id bigint, item_words array<bigint>, seeds array<bigint>",
        )
        .where(size("item_words") >= MIN_ITEM_WORDS)
        .distinct()
        .withColumn("piece", xxhash64("item_id", "item_words"))
    )


def _select_distinctive_seeds(item_chunks_df: DataFrame, min_score: float) -> DataFrame:
    """Return (``piece``, ``seed``) rows, excluding boilerplate too short to match on its own."""
    seeds_df = item_chunks_df.withColumn("n_seeds", size("seeds")).withColumn(
        "seed", explode("seeds")
    )
    frequent_df = materialize(
        count_by(seeds_df, "seed", "n").where(col("n") > MAX_RARE_ITEM_FREQUENCY)
    )
    boilerplate_df = (
        lookup_join(seeds_df, frequent_df, "seed", "left_semi")
        .groupBy("piece", "n_seeds")
        .agg(collect_list("seed").alias("shared"))
        .where(size("shared") < min_score * col("n_seeds") - SEED_LENGTHS[-1])
    )
    distinctive_seed = explode(
        array_except("seeds", coalesce("shared", array()))
    ).alias("seed")
    return item_chunks_df.join(boilerplate_df, "piece", "left").select(
        "piece", distinctive_seed
    )


def _bloom_index(hashes: np.ndarray, probe: int, n_slots: int) -> np.ndarray:
    """Return the Bloom filter slot of each hash for the given ``probe``."""
    return hash_to_slot(
        hashes * np.uint64(pow(int(HASH_MULTIPLIER), probe + 1, 2**64)), n_slots
    )


def _build_bloom_filter(seeds_df: DataFrame, n_slots: int) -> np.ndarray:
    def add_batch(bits: np.ndarray, batch: pa.RecordBatch) -> None:
        for probe in range(BLOOM_NUM_HASHES):
            bits[
                _bloom_index(batch["seed"].to_numpy().view(np.uint64), probe, n_slots)
            ] = 1

    return aggregate_vector(
        seeds_df.select("seed"), n_slots, add_batch, lambda bits: bits > 0
    )


def _find_candidate_seeds(
    words: np.ndarray, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the n-grams that pass the Bloom filter, sorted by position."""
    all_positions, all_hashes = [], []
    for _, hashes in _hash_ngrams(words):
        positions = np.flatnonzero(bloom.take(_bloom_index(hashes, 0, len(bloom))))
        for probe in range(1, BLOOM_NUM_HASHES):
            positions = positions[
                bloom.take(_bloom_index(hashes[positions], probe, len(bloom)))
            ]
        all_positions.append(positions)
        all_hashes.append(hashes[positions])
    positions = np.concatenate(all_positions)
    hashes = np.concatenate(all_hashes)
    order = np.argsort(positions, kind="stable")
    return positions[order], hashes[order]


def _find_candidate_passages(docs_df: DataFrame, bloom: np.ndarray) -> DataFrame:
    """Return each ``passage`` whose block has candidate seeds, with those seeds and its words."""

    def extract_passages(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize(chunk["text"])
        # Insert a sentinel after each text so n-grams cannot match across document boundaries.
        words = np.insert(tokens.hashes, tokens.offsets[1:], 0)
        doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
        positions, seeds = _find_candidate_seeds(words, bloom)
        rows = np.searchsorted(doc_offsets, positions, side="right") - 1
        block_starts = positions - (positions - doc_offsets[rows]) % BLOCK_WORDS
        blocks, seed_offsets = np.unique(block_starts, return_index=True)
        rows = rows[seed_offsets]
        starts = np.maximum(blocks - OVERLAP_WORDS, doc_offsets[rows])
        lengths = (
            np.minimum(blocks + BLOCK_WORDS + OVERLAP_WORDS, doc_offsets[rows + 1] - 1)
            - starts
        )
        passage_words = words[ranges(starts, lengths)].view(np.int64)
        columns = {
            "key": chunk["key"].take(rows),
            "doc_id": chunk["doc_id"].take(rows),
            "block": blocks - doc_offsets[rows],
            "first_word": starts - doc_offsets[rows],
            "passage_words": to_list_array(passage_words, lengths_to_offsets(lengths)),
            "seeds": to_list_array(
                seeds.view(np.int64), np.append(seed_offsets, len(seeds))
            ),
        }
        return pa.record_batch(columns)

    schema = (
        "key string, doc_id bigint, block bigint, first_word bigint, "
        "passage_words array<bigint>, seeds array<bigint>"
    )
    texts_df = docs_df.select(
        row_key().alias("key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    passages_df = texts_df.mapInArrow(
        lambda batches: (
            extract_passages(chunk) for batch in batches for chunk in iter_chunks(batch)
        ),
        schema,
    )
    return passages_df.withColumn("passage", concat_ws("@", "key", "block")).drop(
        "block"
    )


def _align_candidates(pairs_df: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Align each passage and item chunk pair, and return the score and span of those that match."""
    match_type = pa.struct(
        {"score": pa.float64(), "word_start": pa.int64(), "word_end": pa.int64()}
    )

    def align_pair(
        item: np.ndarray, passage: np.ndarray, first_word: int
    ) -> tuple | None:
        required_words = max(thresholds.min_score * len(item), thresholds.min_words)
        raw_score, item_end, end = find_best_alignment(item, passage)
        if raw_score < MATCH_SCORE * min(
            required_words, thresholds.enough_words, len(item)
        ):
            return None
        start = find_alignment_start(item, passage, item_end, end)
        return (
            raw_score / (MATCH_SCORE * len(item)),
            first_word + start,
            first_word + end,
        )

    def align_partition(batches: Batches) -> Batches:
        for batch in batches:
            inputs = batch.select(["item_words", "passage_words", "first_word"]).columns
            alignments = map(
                align_pair,
                *(column.to_numpy(zero_copy_only=False) for column in inputs),
            )
            matches = pa.array(list(alignments), match_type)
            result = batch.select(["key", "doc_id", "item_id"]).append_column(
                "copy", matches
            )
            yield result.filter(matches.is_valid())

    schema = (
        "key string, doc_id bigint, item_id bigint, "
        "copy struct<score: double, word_start: bigint, word_end: bigint>"
    )
    return pairs_df.mapInArrow(align_partition, schema).select(
        "key", "doc_id", "item_id", "copy.*"
    )
