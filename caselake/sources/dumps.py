"""Parse the INSERT statements of a SQL dump in parallel, without a database.

Files are split at line-ending semicolons, so a task holds one statement at a time. String literals
are single-quoted, with backslash escapes or doubled quotes. Dump tools escape newlines inside
strings. Unescaped newlines are also supported, unless a string contains a line-ending semicolon
followed by text that looks like the start of a statement.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from caselake.functions.parsing import evaluate_once
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize
from caselake.sources.tables import Folder

# Backslash escape codes in string literals, mapped to the characters they represent.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

_CHUNK_ORDER = ("path", "block", "read_order")
STATEMENT_ORDER = (*_CHUNK_ORDER, "statement_no")

_STATEMENT_DELIMITER = ";\n"
_STRING_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'"
_COMMENT_PATTERN = r"--[^\n]*+|#[^\n]*+|/\*.*?\*/"
_VALUE_PATTERN = rf"(?:{_STRING_PATTERN}|NULL|[-+]?[0-9]++)"
_ROW_PATTERN = rf"\(\s*+{_VALUE_PATTERN}(?:\s*+,\s*+{_VALUE_PATTERN})*+\s*+\)"
_INSERT_PREFIX_PATTERN = r"\A\s*+INSERT\s++(?:IGNORE\s++)?INTO\s++(?:`?\w++`?\.)?`?(\w++)`?\s*+(?:\(([^()]*+)\))?"
_INSERT_PATTERN = rf"(?is){_INSERT_PREFIX_PATTERN}\s*+VALUES\s*+({_ROW_PATTERN}(?:\s*+,\s*+{_ROW_PATTERN})*+)\s*+\z"
# Leading keywords of statements that contain no row data.
_NON_DATA_KEYWORDS = "ALTER|BEGIN|COMMIT|CREATE|DROP|LOCK|SET|START|UNLOCK|USE"


def read_inserts(spark: SparkSession, dump_path: Folder) -> DataFrame:
    """Read a dump file or directory, returning one row per ``statement`` expected to contain data.

    ``table`` and ``columns`` are lowercased; ``columns`` is null if there is no column list.
    ``rows`` holds each row's values as strings, and is null if the statement cannot be parsed.
    Sorting by ``STATEMENT_ORDER`` restores the original statement order.
    """
    uncommented = regexp_replace(
        "piece", rf"(?s)({_STRING_PATTERN})|{_COMMENT_PATTERN}", "$1"
    )
    statements = regexp_extract_all(
        uncommented, lit(rf"(?s)(?:[^;']++|{_STRING_PATTERN}|'.*+)++"), 0
    )
    statement = col("statement")
    column_list = regexp_extract(statement, f"(?i){_INSERT_PREFIX_PATTERN}", 2)
    columns = when(
        column_list != "", regexp_extract_all(lower(column_list), lit(r"\w+"), 0)
    )
    tuples = regexp_extract_all(
        regexp_extract(statement, _INSERT_PATTERN, 3), lit(f"(?is){_ROW_PATTERN}"), 0
    )
    value_pattern = lit(f"(?is){_VALUE_PATTERN}")
    rows = transform(
        tuples,
        lambda row: transform(
            regexp_extract_all(row, value_pattern, 0), _parse_sql_literal
        ),
    )
    return (
        _pieces(spark, dump_path)
        .select(
            *_CHUNK_ORDER, posexplode(statements).alias("statement_no", "statement")
        )
        .where(~statement.rlike(rf"(?i)\A\s*+(?:(?:{_NON_DATA_KEYWORDS})\b|\z)"))
        .withColumn("rows", evaluate_once(rows))
        .select(
            *STATEMENT_ORDER,
            "statement",
            lower(regexp_extract(statement, f"(?i){_INSERT_PREFIX_PATTERN}", 1)).alias(
                "table"
            ),
            columns.alias("columns"),
            when(size("rows") > 0, col("rows")).alias("rows"),
        )
    )


def _pieces(spark: SparkSession, dump_path: Folder) -> DataFrame:
    """Split the dump into chunks of complete statements, rejoining any split inside a string."""
    chunk = col("piece")
    start_pattern = (
        rf"(?is)\A(?:\s++|{_COMMENT_PATTERN})*+(?:INSERT|{_NON_DATA_KEYWORDS})\b"
    )
    raw_chunks = spark.read.text(
        os.fspath(dump_path), lineSep=_STATEMENT_DELIMITER
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        regexp_replace("value", "\\A\N{BYTE ORDER MARK}", "").alias("piece"),
    )
    boundary_flags = {
        "begins": chunk.rlike(start_pattern),
        "ends": chunk.rlike(
            rf"(?s)\A(?:[^'#/-]++|{_STRING_PATTERN}|{_COMMENT_PATTERN}|[/-])*+\z"
        ),
    }
    chunks = materialize(raw_chunks.withColumns(boundary_flags))
    is_start = col("begins")
    is_complete = col("begins") & col("ends")
    if chunks.where(is_start & ~is_complete).isEmpty():
        return chunks
    start_chunk = when(is_start, struct("read_order", "ends"))
    forward_filled = (
        group_and_sort(chunks, ["path"], ["block", "read_order"])
        .last_known("opener", start_chunk)
        .rows()
    )
    group_key = when(~col("opener.ends"), col("opener.read_order")).otherwise(
        col("read_order")
    )
    sorted_chunks = sort_array(collect_list(struct("block", "read_order", "piece")))[
        "piece"
    ]
    order_cols = [
        min_by(name, struct(*_CHUNK_ORDER)).alias(name) for name in _CHUNK_ORDER
    ]
    return forward_filled.groupBy(group_key).agg(
        *order_cols, array_join(sorted_chunks, _STATEMENT_DELIMITER).alias("piece")
    )


def _parse_sql_literal(literal: Column) -> Column:
    def unescape(part: Column) -> Column:
        for escape_code, character in ESCAPES.items():
            part = replace(part, lit(f"\\{escape_code}"), lit(character))
        return regexp_replace(part, r"(?s)\\([^%_])|'(')", "$1$2")

    unquoted = substring(literal, 2, length(literal) - 2)
    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    unescaped = array_join(transform(split(unquoted, r"\\\\"), unescape), "\\")
    return (
        when(~literal.startswith("'"), nullif(upper(literal), lit("NULL")))
        .when(unquoted.contains("\\") | unquoted.contains("'"), unescaped)
        .otherwise(unquoted)
    )
