"""Find the first texts that match each of many LIKE patterns, without a cross join.

A match must contain all of a pattern's literal fragments, so text substrings are equi-joined to
each pattern's rarest fragment (its anchor), and only those candidates are checked against the full
pattern. A wildcard-only pattern sets just a minimum length, which is used as its join key.

Even the rarest fragment can be common, so texts are scanned in growing ranges and a pattern is
dropped once it has enough matches. The others continue to the last text, so no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    substr,
    transform,
    when,
)

from caselake.functions.text import like_to_regex
from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.operators.ranking import first_per_group, top_k_per_group
from caselake.sources.staging import materialize

# Longer literals are split into several fragments, all of which a match must contain.
MAX_FRAGMENT_LENGTH = 32
FIRST_RANGE = 1024
RANGE_GROWTH_FACTOR = 32

_ANCHOR_COLUMNS = ["fragment", "least_length"]


def find_first_matches(texts: DataFrame, patterns: DataFrame, limit: int) -> DataFrame:
    """Return the ``place`` of the first ``limit`` matching texts for each distinct ``pattern``.

    ``texts`` has ``text`` and ``place``, a consecutive row number from 1. It is read several times.
    """
    pending = materialize(
        _select_anchors(texts, patterns).withColumn("wanted", lit(limit))
    )
    n_texts = texts.count()
    start = 1
    end = FIRST_RANGE
    results = []
    while True:
        matches = _matches(texts.where(col("place").between(start, end)), pending)
        first_matches = top_k_per_group(matches, ["pattern"], ["place"], limit, "turn")
        results.append(
            materialize(
                first_matches.where("turn <= wanted").select("pattern", "place")
            )
        )
        if (
            end >= n_texts
            or (pending := materialize(_unfinished(pending, results[-1]))).isEmpty()
        ):
            return union_all(results)
        start, end = end + 1, end * RANGE_GROWTH_FACTOR


def _select_anchors(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Select each pattern's join key, plus a ``regex`` if its candidates need verification."""
    fragments = materialize(
        patterns.select("pattern", _literal_fragments(col("pattern")).alias("all"))
        .select(
            "pattern",
            size("all").alias("n_fragments"),
            explode("all").alias("fragment"),
        )
        .withColumn("least_length", _min_match_length())
    )
    candidate_anchors = (
        fragments.where(col("n_fragments") > 1).select(_ANCHOR_COLUMNS).distinct()
    )
    frequencies = materialize(
        count_by(
            _find_anchor_occurrences(texts, candidate_anchors), "fragment", "frequency"
        )
    )
    rarest = first_per_group(
        lookup_join(fragments, frequencies, "fragment", "left"),
        ["pattern"],
        ["frequency", "fragment"],
    )
    is_complex_pattern = ~col("pattern").rlike(r"\A%[^%_\\]*%\z")
    anchor_covers_pattern = F.length("pattern") == F.length("fragment") + 2
    regex = when(
        is_complex_pattern | ~anchor_covers_pattern, like_to_regex(col("pattern"))
    )
    return rarest.select("pattern", *_ANCHOR_COLUMNS, regex.alias("regex"))


def _literal_fragments(pattern: Column) -> Column:
    """Extract a pattern's literal fragments, or a single empty string if it has only wildcards."""
    fragment_regex = rf"(?s)(?:\\.|[^%_\\]){{1,{MAX_FRAGMENT_LENGTH}}}"
    escaped = regexp_extract_all(pattern, lit(fragment_regex), 0)
    unescaped = transform(
        escaped, lambda text: regexp_replace(text, r"(?s)\\(.)", "$1")
    )
    return when(size(escaped) > 0, array_distinct(unescaped)).otherwise(lit([""]))


def _min_match_length() -> Column:
    return when(col("fragment") == "", regexp_count("pattern", lit("_"))).otherwise(0)


def _matches(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    candidates = lookup_join(
        _find_anchor_occurrences(texts, anchors), texts.select("place", "text"), "place"
    )
    verified = candidates.where(col("regex").isNull() | regexp_like("text", "regex"))
    return verified.select("pattern", "wanted", "place").distinct()


def _find_anchor_occurrences(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join texts to anchors on substring and minimum length, generating only the lengths in use."""
    anchor_stats = anchors.agg(collect_set(F.length("fragment")), F.max("least_length"))
    widths, max_required_length = anchor_stats.first()
    width, length = col("width"), F.length("text")
    # For the empty fragment, the offsets represent the minimum lengths that the text satisfies.
    max_offset = when(width > 0, length - width).otherwise(
        least(length, lit(max_required_length or 0))
    )
    substrings = (
        texts.withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
        .where(max_offset >= 0)
        .withColumn("offset", explode(sequence(lit(0), max_offset)))
        .select(
            "place",
            substr("text", col("offset") + 1, width).alias("fragment"),
            when(width == 0, col("offset")).otherwise(0).alias("least_length"),
        )
    )
    # Spark estimates the exploded substrings at the size of the texts and might broadcast them.
    return lookup_join(
        substrings.hint("merge"), anchors, _ANCHOR_COLUMNS, profile=substrings
    ).hint("merge")


def _unfinished(pending: DataFrame, matches: DataFrame) -> DataFrame:
    with_counts = pending.join(
        count_by(matches, "pattern", "n_found"), "pattern", "left"
    )
    remaining = col("wanted") - coalesce("n_found", lit(0))
    return (
        with_counts.withColumn("wanted", remaining)
        .where(col("wanted") > 0)
        .drop("n_found")
    )
