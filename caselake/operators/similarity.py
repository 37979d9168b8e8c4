"""Exact similarity joins, using signatures that every similar pair is guaranteed to share."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from caselake.operators.joins import (
    count_by,
    lookup_join,
    lookup_join_all,
    find_duplicate_keys,
    union_all,
)
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize

# Texts up to this length use deletion variants as signatures; longer texts use segments.
SHORT_TEXT_LENGTH = 32

# In blocks up to this size, comparing all pairs is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 16


def jaccard_self_join(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has ``set_id`` and ``item``. Returns ``set_a`` < ``set_b``, the number of
    ``shared`` items and the ``similarity``.

    Uses prefix filtering: with items sorted by ascending frequency, two similar sets must share an
    item in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). Only prefix items generate candidates, so an item in nearly every set generates none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members.select("set_id", "item").distinct())
    counts = {
        "set_id": count_by(members, "set_id", "size").where(col("size") >= min_size),
        "item": count_by(members, "item", "holders"),
    }
    members = materialize(lookup_join_all(members, counts))
    candidates = materialize(_generate_candidate_pairs(members, threshold))
    items = members.select("set_id", "item")
    probe_items = lookup_join(items.toDF("small", "item"), candidates, "small")
    shared_items = lookup_join(
        probe_items, items.toDF("large", "item"), ["large", "item"], "left_semi"
    )
    overlaps = count_by(shared_items, candidates.columns, "shared")
    union_size = col("small_size") + col("large_size") - col("shared")
    return overlaps.where(
        _meets_threshold(col("shared"), threshold, union_size)
    ).select(
        least("small", "large").alias("set_a"),
        greatest("small", "large").alias("set_b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def edit_distance_self_join(
    texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all pairs of rows in the same block whose ``text`` is at most ``max_edits`` edits apart.

    Rows must have a unique ``id``, and texts must be distinct within a block. Returns
    ``id_a`` < ``id_b`` and their Levenshtein ``distance``.
    """
    join_keys = [*blocking_keys, "signature"]
    texts = materialize(
        lookup_join(
            texts, find_duplicate_keys(texts, blocking_keys, "id"), blocking_keys
        ).drop("first_id")
    )
    small_blocks = texts.where(col("n_sharing") <= SMALL_BLOCK_SIZE).withColumn(
        "signature", lit(0)
    )
    large_blocks = texts.where(col("n_sharing") > SMALL_BLOCK_SIZE)
    variants = _deletion_variants(large_blocks, max_edits)
    segments, windows = _segments_and_windows(large_blocks, max_edits)
    left = union_all([small_blocks, variants, windows]).select(*join_keys, "id", "text")
    right = union_all([small_blocks, variants, segments]).select(
        *join_keys, "id", "text"
    )
    # Spark's size estimate ignores the signature fan-out, so it must not drive the join strategy.
    right = materialize(right.toDF(*join_keys, "other_id", "other_text"))
    pairs = (
        lookup_join(left, right, join_keys, profile=right)
        .where(col("id") != col("other_id"))
        .select(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
            levenshtein("text", "other_text", max_edits).alias("distance"),
        )
    )
    return pairs.where(col("distance") >= 0).distinct()


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share an item with enough items remaining in both to reach the threshold."""
    ranked = (
        group_and_sort(members, ["set_id"], ["holders", "item"]).number("place").rows()
    )
    ranked = materialize(
        ranked.select(
            "item", "set_id", "size", (col("size") - col("place") + 1).alias("left")
        ).where(_meets_threshold(col("left"), threshold, col("size")))
    )
    min_overlap_ratio = threshold / (1 + threshold)
    small_prefixes = ranked.where(
        _meets_threshold(col("left"), 2 * min_overlap_ratio, col("size"))
    )
    pairs = lookup_join(
        ranked.toDF("item", "large", "large_size", "large_left"),
        small_prefixes.toDF("item", "small", "small_size", "small_left"),
        "item",
    )
    max_overlap = least("small_left", "large_left")
    return (
        pairs.where(array("small_size", "small") < array("large_size", "large"))
        .where(
            _meets_threshold(
                max_overlap, min_overlap_ratio, col("small_size") + col("large_size")
            )
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for short texts by deleting up to ``max_edits`` characters.

    Texts k edits apart become equal when at most k characters are deleted from each.
    """
    variants = texts.where(
        F.length("text") <= SHORT_TEXT_LENGTH + max_edits
    ).withColumns({"_variant": col("text"), "_cut": lit(1)})
    for _ in range(max_edits):
        # Deletion positions never decrease, and the position just past the end deletes nothing.
        positions = sequence("_cut", F.length("_variant") + 1)
        after_deletion = overlay("_variant", lit(""), "_cut", 1)
        variants = variants.withColumn("_cut", explode(positions)).withColumn(
            "_variant", after_deletion
        )
    return variants.select(
        *texts.columns, xxhash64("_variant").alias("signature")
    ).distinct()


def _segments_and_windows(
    texts: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Return signatures for each long text's segments and the windows that could match a segment.

    If a text is split into k + 1 segments, k edits leave one intact and shift it by at most k.
    """
    n_segments = max_edits + 1
    long_texts = texts.where(F.length("text") > SHORT_TEXT_LENGTH).withColumn(
        "_part", explode(lit(list(range(n_segments))))
    )

    def generate_signatures(max_offset: int) -> DataFrame:
        offsets = lit(list(range(-max_offset, max_offset + 1)))
        exploded = long_texts.withColumn("_longer", explode(offsets))
        exploded = exploded.withColumn("_shift", explode(offsets))
        length = F.length("text") + col("_longer")
        width = (length / n_segments).cast("int")
        segment = substr("text", col("_part") * width + col("_shift") + 1, width)
        return exploded.select(
            *texts.columns, xxhash64(length, "_part", segment).alias("signature")
        )

    return generate_signatures(0), generate_signatures(max_edits)
