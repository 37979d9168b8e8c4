"""Remove duplicate and near-duplicate lines with an exact set-similarity join.

Lines with identical token sets are deduplicated first, keeping the earliest. The rest are joined
on their prefix tokens (see ``prefix_filter``), and candidate pairs are verified against the text.

One match is enough to remove a line, so the join never enumerates all pairs. In the first pass,
each posting emits only its best candidate. The few lines that are neither matched nor fully
searched are retried with a larger candidate quota until all are resolved.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caselake.llm.batches import Batches, iter_chunks, map_texts
from caselake.llm.frames import (
    bind_once,
    prefilter_by_keys,
    checkpoint_and_free_shuffles,
    unique_column_name,
    text_or_empty,
    with_fields,
)
from caselake.llm.prefix_filter import (
    CANDIDATE_SCHEMA,
    EARLIER_LINE_KEY,
    LINE_KEY,
    SKETCH_COLUMNS,
    SUMMARY_SCHEMA,
    are_similar,
    generate_candidate_pairs,
    summarise_lines,
)
from caselake.llm.text_statistics import WORD_PATTERN
from caselake.llm.words import COUNTER_SLOTS, split_words, build_frequency_sketch
from caselake.operators.joins import lookup_join, union_all
from caselake.operators.skew import SkewProfile, profile_skew

QUOTA_GROWTH_FACTOR = 256


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, slots: int = COUNTER_SLOTS
) -> DataFrame:
    """Remove the lines of each ``text`` that match an earlier line in the corpus.

    A line's tokens are its lower-cased words, identified by 64-bit hashes. Two lines match if the
    Jaccard similarity of their token sets is at least ``threshold``. Lines are ordered by
    ``doc_id`` and line number, and a line is removed even if the line it matches is also removed.
    ``slots`` sets the size of the token frequency sketch and affects only performance.

    Every row is returned with ``n_lines``, the original line count, and ``removed_lines``, the
    zero-based numbers of the removed lines. Lines with no words are kept. A null text stays null
    and has zero lines, and a text with all lines removed becomes empty. Texts and lines are never
    truncated. Rows with a null id cannot be ordered, so they are left unchanged and excluded from
    matching. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash. Existing columns with the output names
    are overwritten and all others are preserved. Empty input gives empty output.
    """
    retained_col = unique_column_name(docs, "kept")
    joined_df = _with_retained_lines(docs, retained_col, threshold, slots)
    return with_fields(joined_df, _rebuild_text(col(retained_col))).drop(retained_col)


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, slots: int = COUNTER_SLOTS
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but only ``text`` changes and no column is added."""
    retained_col = unique_column_name(docs, "kept")
    joined_df = _with_retained_lines(docs, retained_col, threshold, slots)
    return joined_df.withColumn("text", _rebuild_text(col(retained_col))["text"]).drop(
        retained_col
    )


def _with_retained_lines(
    docs: DataFrame, output_col: str, threshold: float, slots: int
) -> DataFrame:
    """Add a struct with the ``numbers`` of the non-duplicate lines, or null if there are none."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        _base_line_position().alias("first_place"),
        text_or_empty().alias("text"),
    )
    lines = checkpoint_and_free_shuffles(
        _deduplicate_token_sets(texts, exact_threshold, slots)
    )
    unique_lines = lines.select(*LINE_KEY).join(
        _find_duplicate_lines(lines, texts, exact_threshold), list(LINE_KEY), "anti"
    )
    retained = col(output_col)
    join_condition = (col("doc_id") == retained["doc_id"]) & (
        _base_line_position() == retained["first_place"]
    )
    return docs.join(
        _collect_line_numbers(unique_lines).select(struct("*").alias(output_col)),
        join_condition,
        "left",
    )


def _base_line_position() -> Column:
    """Return the ``place`` of a text's first line.

    The high 32 bits hold a text hash, which distinguishes texts that share an id. The low 32 bits
    are reserved for the line number.
    """
    return shiftleft(F.hash("text").cast("long"), 32)


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    """Collect line ``numbers`` per document; each array is bounded by the document's line count."""
    line_number = col("place").bitwiseAND(0xFFFFFFFF)
    by_document = lines.groupBy(
        "doc_id", (col("place") - line_number).alias("first_place")
    )
    return by_document.agg(collect_set(line_number.cast("int")).alias("numbers"))


def _deduplicate_token_sets(
    texts: DataFrame, threshold: Fraction, slots: int
) -> DataFrame:
    """Return the summary of the earliest line for each distinct token set."""
    frequency_sketch = build_frequency_sketch(texts, split_words, slots)

    def summarise_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield summarise_lines(chunk, frequency_sketch, threshold)

    earliest_line = F.min(struct(*LINE_KEY, *SKETCH_COLUMNS, "size", "prefix")).alias(
        "line"
    )
    summaries = texts.mapInArrow(summarise_batches, SUMMARY_SCHEMA)
    return summaries.groupBy("digest0", "digest1").agg(earliest_line).select("line.*")


def _build_postings(lines: DataFrame) -> DataFrame:
    return lines.select(
        *LINE_KEY,
        *SKETCH_COLUMNS,
        "size",
        posexplode("prefix").alias("position", "token"),
    )


def _find_duplicate_lines(
    lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of the lines that match an earlier line.

    Postings of hot tokens are salted to mitigate skew. In the first pass, each line probes only
    its own salt bucket, which resolves nearly all lines in a large near-duplicate cluster.
    Unresolved lines then probe every bucket.
    """
    skew_profile = profile_skew(_build_postings(lines), ["token"])
    salt = pmod(xxhash64(*LINE_KEY), _split_count(skew_profile))
    salted_postings = _build_postings(lines).withColumn("piece", salt)
    postings = salted_postings.withColumns(
        {"searches": lit(True), "part": _split_count(skew_profile) > 1}
    )
    quota, matched_dfs = 1, []
    while True:
        candidates = checkpoint_and_free_shuffles(
            _generate_candidates(postings, threshold, quota)
        )
        has_candidate = col("earlier_place").isNotNull()
        matched_dfs.append(
            checkpoint_and_free_shuffles(
                _verified(candidates.where(has_candidate), texts, threshold)
            )
        )
        incomplete_keys = candidates.where(~has_candidate).select(*LINE_KEY)
        unresolved_keys = checkpoint_and_free_shuffles(
            incomplete_keys.join(matched_dfs[-1], list(LINE_KEY), "left_anti")
        )
        if unresolved_keys.isEmpty():
            return union_all(matched_dfs)
        unresolved_lines = prefilter_by_keys(lines, unresolved_keys, "place").join(
            unresolved_keys, list(LINE_KEY), "semi"
        )
        probe_postings = _build_postings(checkpoint_and_free_shuffles(unresolved_lines))
        all_salts = explode(sequence(lit(0), _split_count(skew_profile) - 1))
        join_sides = [
            probe_postings.withColumn("piece", all_salts).withColumn(
                "searches", lit(True)
            ),
            prefilter_by_keys(salted_postings, probe_postings, "token").withColumn(
                "searches", lit(False)
            ),
        ]
        postings = union_all(join_sides).withColumn("part", lit(False))
        quota *= QUOTA_GROWTH_FACTOR


def _split_count(skew_profile: SkewProfile) -> Column:
    return skew_profile.piece_count(["token"]) if skew_profile else lit(1)


def _generate_candidates(
    postings: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    group_key = shiftleft(col("token").cast("long"), 32) + col("piece")
    return (
        postings.withColumn("group", group_key)
        .drop("token", "piece")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            lambda batches: generate_candidate_pairs(batches, threshold, quota),
            CANDIDATE_SCHEMA,
        )
        .distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line's key for each verified pair, fetching only the candidate lines."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda index: struct(col("first_place") + index, lines[index])
        )

    line_keys = pairs.select(*LINE_KEY).union(pairs.select(*EARLIER_LINE_KEY))
    candidate_docs = prefilter_by_keys(texts, line_keys, "doc_id").join(
        _collect_line_numbers(line_keys), ["doc_id", "first_place"]
    )
    exploded_lines = inline(bind_once(split("text", "\n"), select_lines)).alias(
        "place", "line"
    )
    line_texts = checkpoint_and_free_shuffles(
        candidate_docs.select("doc_id", exploded_lines)
    )
    with_earlier_text = lookup_join(
        pairs, line_texts.toDF(*EARLIER_LINE_KEY, "other"), EARLIER_LINE_KEY
    )
    pair_text = concat_ws("\n", "line", "other")
    is_similar = map_texts(
        partial(are_similar, threshold=threshold), pair_text, "boolean"
    )
    compared_pairs = with_earlier_text.join(line_texts, list(LINE_KEY)).select(
        *LINE_KEY, is_similar.alias("similar")
    )
    return compared_pairs.where("similar").select(*LINE_KEY).distinct()


def _rebuild_text(kept: Column) -> Column:
    """Rebuild a row's text from its retained lines and any lines that contain no words."""

    def rebuild_from_lines(lines: Column) -> Column:
        line_numbers = sequence(lit(0), size(lines) - 1)
        removal_candidates = array_except(
            line_numbers, coalesce(kept["numbers"], array())
        )
        removed_numbers = F.filter(
            removal_candidates, lambda index: lines[index].rlike(WORD_PATTERN)
        )
        retained_lines = transform(
            array_except(line_numbers, removed_numbers), lambda index: lines[index]
        )
        return _result_struct(
            concat_ws("\n", retained_lines), size(lines), removed_numbers
        )

    all_lines = split("text", "\n")
    unchanged = _result_struct(
        col("text"), coalesce(array_size(all_lines), lit(0)), array()
    )
    is_eligible = col("doc_id").isNotNull() & col("text").isNotNull()
    return when(is_eligible, bind_once(all_lines, rebuild_from_lines)).otherwise(
        unchanged
    )


def _result_struct(text: Column, n_lines: Column, removed_lines: Column) -> Column:
    return struct(
        text.alias("text"),
        n_lines.alias("n_lines"),
        removed_lines.alias("removed_lines"),
    )
