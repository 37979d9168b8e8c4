"""Substring search for clients by external key, first name or last name.

Matching ignores case, accents and Unicode normalization form. Terms use SQL LIKE syntax: ``_``
matches any one character, ``%`` matches any sequence, and a backslash escapes the next character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    dense_rank,
    explode,
    length,
    lit,
    regexp_like,
    struct,
)

from caselake.functions.parsing import parse_json_object, evaluate_once
from caselake.functions.text import (
    contains_pattern,
    empty_to_null,
    fold,
    like_to_regex,
    trim_space,
)
from caselake.functions.values import any_of
from caselake.operators.joins import lookup_join
from caselake.operators.patterns import find_first_matches
from caselake.operators.ranking import top_k, top_k_per_group
from caselake.operators.sequences import with_row_numbers
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

MAX_SEARCH_RESULTS = 20
SEARCH_COLUMNS = ("external_client_key", "first_name", "last_name")


def search_clients(
    spark: SparkSession,
    source: Source,
    term: str = " Él_R ",
    limit: int = MAX_SEARCH_RESULTS,
) -> DataFrame:
    """Return the first active clients, by name, matching ``term``; a blank term matches none."""
    clients = open_tables(spark, source)["client_records"].where("is_active")
    regex = like_to_regex(contains_pattern(empty_to_null(trim_space(lit(term)))))
    is_match = any_of([regexp_like(fold(col(name)), regex) for name in SEARCH_COLUMNS])
    top_matches = top_k(
        clients.where(is_match), [_client_sort_key()], limit, "result_no"
    )
    return top_matches.select(
        "client_id", "result_no", *SEARCH_COLUMNS, client_label().alias("label")
    )


def search_clients_batch(
    spark: SparkSession,
    source: Source,
    limit: int = MAX_SEARCH_RESULTS,
    min_length: int = 2,
) -> DataFrame:
    """Run all logged searches in one batch, returning the first matches for each distinct term.

    Matching runs on distinct normalized texts, not on clients, so a common name is tested once.
    """
    tables = open_tables(spark, source)
    terms = materialize(_extract_search_terms(tables["app_requests"], min_length))
    search_texts = array(
        fold(col("external_client_key")), "client.first_name", "client.last_name"
    )
    client_texts = (
        tables["client_records"]
        .where("is_active")
        .withColumn("client", _client_sort_key())
        .select("client", explode(array_distinct(search_texts)).alias("text"))
        .dropna(subset="text")
    )
    # Clients that share a text all match together, so only the first `limit` can be in the results.
    client_texts = materialize(
        top_k_per_group(client_texts, ["text"], ["client"], limit, "turn")
    )
    first_clients = client_texts.where(col("turn") == 1)
    ranked_texts = materialize(
        with_row_numbers(first_clients, ["client", "text"], "place").select(
            "place", "text"
        )
    )
    # Texts are ranked by their first client, and a client can be first for at most three texts.
    max_text_matches = limit * len(SEARCH_COLUMNS)
    text_matches = find_first_matches(
        ranked_texts, terms.select("pattern").distinct(), max_text_matches
    )
    client_matches = lookup_join(
        lookup_join(text_matches, ranked_texts, "place"), client_texts, "text"
    ).select("pattern", "client")
    results = _top_clients_per_pattern(client_matches, limit).select(
        "pattern", "result_no", "client.client_id"
    )
    return lookup_join(terms, results.distinct(), "pattern").select(
        "term", "result_no", "client_id"
    )


def client_label() -> Column:
    """Format a client's display label as ``Last, First (key)``, or ``Last, First`` with no key."""
    name = trim_space(concat_ws(", ", "last_name", "first_name"))
    key_suffix = concat(lit("("), empty_to_null(col("external_client_key")), lit(")"))
    return concat_ws(" ", name, key_suffix)


def _client_sort_key() -> Column:
    normalized_names = [
        fold(col(name)).alias(name) for name in ("last_name", "first_name")
    ]
    return struct(*normalized_names, "client_id")


def _extract_search_terms(requests: DataFrame, min_length: int) -> DataFrame:
    bodies = requests.where(col("request_type") == "search_clients").select("body")
    term = trim_space(parse_json_object(col("body"), {"q": "string"})["q"])
    return (
        bodies.select(evaluate_once(term).alias("term"))
        .distinct()
        .where(length("term") >= max(min_length, 1))
        .withColumn("pattern", contains_pattern(col("term")))
    )


def _top_clients_per_pattern(matches: DataFrame, limit: int) -> DataFrame:
    """Keep the rows of each pattern's first ``limit`` distinct clients, pruning before shuffle."""
    rank = dense_rank().over(Window.partitionBy("pattern").orderBy("client"))
    return matches.withColumn("result_no", rank).where(col("result_no") <= limit)
