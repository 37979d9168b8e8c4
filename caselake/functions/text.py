"""Trimming, accent folding and wildcard patterns."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# All characters with a canonical decomposition are in the first three Unicode planes.
_DECOMPOSABLE_END = 0x30000

# Hangul syllables decompose algorithmically, not by lookup (The Unicode Standard, section 3.12).
_HANGUL_SYLLABLE_START = 0xAC00
_HANGUL_SYLLABLE_PATTERN = r"[\x{AC00}-\x{D7A3}]"
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def trim_space(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's ``trim`` strips only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean(text: Column) -> Column:
    """Normalize user input for storage: trim whitespace and convert empty strings to null."""
    return empty_to_null(trim_space(text))


def clean_lower(text: Column) -> Column:
    """Clean and lowercase a label or key for comparison."""
    return lower(clean(text))


def fold(text: Column) -> Column:
    """Fold case and accents: apply canonical decomposition, strip combining marks and lowercase.

    Spark's accent-insensitive collations neither sort by code point nor support pattern matching,
    so names are sorted, searched and matched on folded text.
    """
    accented_chars, base_chars = _build_base_letter_map()
    unaccented = regexp_replace(
        translate(_decompose_hangul(text), accented_chars, base_chars), r"\p{M}", ""
    )
    is_ascii = octet_length(text) == length(text)
    return lower(when(is_ascii, text).otherwise(unaccented))


def contains_pattern(term: Column) -> Column:
    """Build a LIKE pattern that matches ``term`` anywhere in folded text."""
    return concat(lit("%"), fold(term), lit("%"))


def like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE ``pattern`` to an equivalent regular expression.

    Spark's LIKE is unsafe for user-supplied patterns: it throws on a backslash before an ordinary
    character, and a few ``%`` wildcards can cause catastrophic backtracking. Here each segment
    between two ``%`` becomes an atomic group, which commits to its first match.
    """
    escaped = regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    underscores_replaced = regexp_replace(escaped, r"_(?!\\E)", ".")
    atomic_groups = regexp_replace(underscores_replaced, r"%(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>"), atomic_groups, lit(r"\z)"))


@cache
def _build_base_letter_map() -> tuple[str, str]:
    """Return all characters that decompose to one base character plus marks, and their bases."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(_DECOMPOSABLE_END))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into their constituent jamo."""
    tail_count = len(_HANGUL_TAILS) + 1

    def to_jamo(char: Column) -> Column:
        index = F.ascii(char) - _HANGUL_SYLLABLE_START
        lead = substring(
            lit(_HANGUL_LEADS),
            (index / (tail_count * len(_HANGUL_VOWELS))).cast("int") + 1,
            1,
        )
        vowel = substring(
            lit(_HANGUL_VOWELS),
            (index / tail_count).cast("int") % len(_HANGUL_VOWELS) + 1,
            1,
        )
        tail = when(
            index % tail_count > 0, substring(lit(_HANGUL_TAILS), index % tail_count, 1)
        )
        jamo = concat_ws("", lead, vowel, tail)
        return when(char.rlike(_HANGUL_SYLLABLE_PATTERN), jamo).otherwise(char)

    decomposed_text = array_join(transform(split(text, ""), to_jamo), "")
    return when(text.rlike(_HANGUL_SYLLABLE_PATTERN), decomposed_text).otherwise(text)
