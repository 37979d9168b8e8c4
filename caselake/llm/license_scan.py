"""Detect licences by matching sequences of known licence sentences in a text.

Each text is split into sentences, and those without a licensing keyword are filtered out. The rest
are normalised and mapped to sentence ids, and ordered rules over the ids identify the licences.
Every step is a row-level Spark expression, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from caselake.llm.frames import bind_once, text_or_empty
from caselake.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS, LicenseRule

UNKNOWN = "unknown"

# Matches terminal punctuation followed by whitespace (except in "v. 2"), or a line with no letters
# or digits. A single line break is not a sentence boundary, since notices are usually wrapped.
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences`` (licensing sentence ids) and ``licenses`` (detected licences).

    Sentences are normalised to lower-case letters and digits separated by single spaces, so
    comment markers, wrapping and punctuation are ignored. Each sentence yields one id per pattern
    match, or ``unknown`` if there is none. ``unknown`` breaks a rule's sequence, so an added
    licence condition is not silently skipped. Each licence is listed once, in order of appearance.
    If several rules match the same sentences, the first takes precedence.

    Texts are scanned in full, and a null or empty text yields two empty arrays. Rows are processed
    independently, so duplicate rows and null ids need no special handling. Existing columns with
    the output names are overwritten and all others are preserved. Empty input gives empty output.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    def extract_sentence_ids(text: Column) -> Column:
        relevant_sentences = F.filter(split(text, SENTENCE_END_PATTERN), has_keyword)
        ids = transform(
            relevant_sentences,
            lambda sentence: _ids(_normalise_sentence(sentence), sentence_patterns),
        )
        return when(has_keyword(text), flatten(ids)).otherwise(array())

    docs = docs.withColumn(
        "license_sentences", bind_once(lower(text_or_empty()), extract_sentence_ids)
    )
    return docs.withColumn("licenses", _apply_rules(col("license_sentences"), rules))


def _normalise_sentence(sentence: Column) -> Column:
    words = regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    return replace(words, lit("licenc"), lit("licens"))


def _ids(sentence: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def lookup_id(phrase: Column) -> Column:
        patterns = sentence_patterns.items()
        return coalesce(
            *(
                when(phrase.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in patterns
            )
        )

    phrases = regexp_extract_all(
        sentence, lit(rf"\b(?:{'|'.join(sentence_patterns.values())})\b"), 0
    )
    return bind_once(
        transform(phrases, lookup_id),
        lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN))),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Encode the ids as ``<a><b>``, replace rule matches with ``[name]`` and return the names."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        pattern_parts = [
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sentences.split()
        ]
        sequence = regexp_replace(sequence, "".join(pattern_parts), f"[{rule.license}]")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]*)\]"), 1))
