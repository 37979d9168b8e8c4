"""Per-row text statistics, implemented as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from caselake.llm.frames import indices, bind_once, unique_column_name, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 3

CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}

# (numerator, denominator) columns. Ratios range from 0 to 1; high values suggest low-quality text.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``, replacing any with the same names.

    ``n_words`` and ``word_chars`` count words, split on ASCII whitespace, and their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by trigrams that occur more than once. There is also
    a count for each of ``CHARACTER_CLASSES``. All counts are 0 for a null or empty text.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    temp_columns = {
        words_col: regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": bind_once(col(words_col), _count_repeated_words),
        **{
            name: regexp_count(text, lit(regex))
            for name, regex in CHARACTER_CLASSES.items()
        },
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return (
        docs.withColumns(temp_columns)
        .withColumns(long_counts)
        .drop(words_col, lines_col)
    )


def compute_ratio(name: str) -> Column:
    """Compute one of ``RATIOS`` from the count columns, returning 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, using a sort to keep the cost O(n log n).

    Each n-gram is packed into a long, with its hash in the high bits and its start index in the
    low bits. Sorting these rules out most n-grams; only the rest are sorted and compared as text.
    """

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(ngram_at(start).alias("text"), start.alias("start"))

    packed_ngrams = transform(
        indices(size(words) - WINDOW_WORDS + 1),
        lambda start: shiftleft(xxhash64(ngram_at(start)), 32) + start,
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. Sorting the items must also sort their keys."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return bind_once(sort_array(items), filter_adjacent_duplicates)
