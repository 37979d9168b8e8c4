"""Strict parsers for user-entered text. Each returns null for invalid input and never raises."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def whole_number(text: Column, kind: str = "bigint") -> Column:
    """Parse an integer that fits in type ``kind`` and has no sign, decimal point or exponent."""
    return _cast_if_matches(text, "[0-9]+", kind)


def parse_positive_number(text: Column, kind: str = "bigint") -> Column:
    """Parse a positive integer. Zero is rejected because forms submit 0 for blank fields."""
    return _cast_if_matches(text, "0*+[0-9]+", kind)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV record, preserving quotes. Return null unless it has exactly ``num_fields``.

    ``from_csv`` silently repairs unbalanced quotes, so it would accept malformed records.
    """
    record_pattern = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_simple_record = ~line.contains('"') & (comma_count == num_fields - 1)
    return when(is_simple_record, split(line, ",")).when(
        line.rlike(record_pattern), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`csv_fields` field and unescape inner ones."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_json_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct of ``field_types``; null if malformed or not an object.

    Spark stops parsing after the first JSON value. Wrapping the text as the first of two array
    elements detects trailing content and distinguishes an empty object from a malformed one. The
    second element stores a random sentinel in field ``_end`` so that the input cannot spoof it.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    wrapped = concat(lit("["), text, lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _end: string>>", _STRICT_JSON_OPTIONS
    )

    def get_first_if_valid(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1)["_end"] == _END_SENTINEL)
        return when(is_valid, get(elements, 0))

    # Bind the result to a lambda argument so that repeated references do not reparse the JSON.
    return transform(array(parsed), get_first_if_valid)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a computed column's expression, so a filter on five parsed fields
    would parse the input five times. Spark does not push such filters through a generator.
    """
    return explode(array(value))


def _cast_if_matches(text: Column, pattern: str, kind: str) -> Column:
    """Cast only matching text; the regex is stricter than a cast and far cheaper than a failed one."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))
