"""Entity resolution for clients who were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from caselake.functions.text import clean_lower, fold
from caselake.operators.graphs import connected_components
from caselake.operators.joins import (
    count_by,
    lookup_join,
    lookup_join_all,
    find_duplicate_keys,
    union_all,
)
from caselake.operators.similarity import edit_distance_self_join
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

# Sentinel value that staff enter when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# Approximate shard size when pairing records that share a name and birth date.
SHARD_RECORDS = 256


def client_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster records that match transitively on external key, or on name and birth date.

    ``person_id`` is the lowest client id in the cluster. Each record is linked only to the lowest
    id with the same match key, so there are at most twice as many edges as records.
    """
    clients = open_tables(spark, source)["client_records"]
    match_keys = materialize(
        clients.select(
            "client_id",
            normalize_external_key().alias("key"),
            _identity_key().alias("identity"),
        )
    )
    edges = union_all(
        _build_edges_to_min_id(match_keys, key_column)
        for key_column in ("key", "identity")
    )
    components = connected_components(edges).toDF("client_id", "person_id")
    persons = clients.join(components, "client_id", "left").select(
        "client_id", coalesce("person_id", "client_id").alias("person_id")
    )
    with_counts = lookup_join(
        persons,
        count_by(components, "person_id", "others"),
        "person_id",
        "left",
        components,
    )
    n_records = coalesce("others", lit(0)) + 1
    return with_counts.select("client_id", "person_id", n_records.alias("n_records"))


def duplicate_client_pairs(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find record pairs that match exactly on birth date and one name, and fuzzily on the other.

    Names are normalized with ``fold`` and may differ by up to ``max_edits`` edits. The similarity
    join runs on distinct spellings; only its matches are expanded to record pairs.
    """
    clients = open_tables(spark, source)["client_records"]
    identities = materialize(
        clients.select("client_id", _identity_key().alias("identity"))
    )
    records = identities.where(col("identity").isNotNull())
    spellings = materialize(
        records.groupBy("identity").agg(
            F.min("client_id").alias("id"),
            ceil(count("*") / SHARD_RECORDS).alias("shards"),
        )
    )
    names = union_all(
        spellings.select(
            "id",
            "identity.dob",
            lit(exact_field).alias("equal_part"),
            col("identity")[exact_field].alias("equal_name"),
            col("identity")[fuzzy_field].alias("text"),
        )
        for exact_field, fuzzy_field in (
            ("first_name", "last_name"),
            ("last_name", "first_name"),
        )
    )
    fuzzy_matches = edit_distance_self_join(
        names, ["dob", "equal_part", "equal_name"], max_edits
    )
    spelling_pairs = materialize(
        fuzzy_matches.union(spellings.select("id", "id", lit(0)))
    )
    return _expand_to_record_pairs(spelling_pairs, spellings, records)


def normalize_external_key() -> Column:
    """Return the normalized external key, or null for placeholders with no digit, such as N/A."""
    key = col("external_client_key")
    return when(key.rlike("[0-9]"), clean_lower(key))


def _identity_key() -> Column:
    """Return a struct of birth date and normalized names, or null if any is empty or unknown."""
    name_columns = ("first_name", "last_name")
    # Folding strips only combining marks, so any other character keeps the result non-empty.
    has_names = col(name_columns[0]).rlike(r"\P{M}") & col(name_columns[1]).rlike(
        r"\P{M}"
    )
    is_complete = has_names & (col("dob") != lit(PLACEHOLDER_BIRTH_DATE).cast("date"))
    return when(
        is_complete,
        struct("dob", *[fold(col(name)).alias(name) for name in name_columns]),
    )


def _build_edges_to_min_id(match_keys: DataFrame, key_column: str) -> DataFrame:
    records = match_keys.select("client_id", key_column)
    duplicates = lookup_join(
        records, find_duplicate_keys(records, [key_column], "client_id"), key_column
    )
    return duplicates.select(col("client_id").alias("a"), col("first_id").alias("b"))


def _expand_to_record_pairs(
    spelling_pairs: DataFrame, spellings: DataFrame, records: DataFrame
) -> DataFrame:
    """Expand spelling pairs to record pairs, salting the join with a shard number to avoid skew."""
    sharded_records = lookup_join(records, spellings, "identity").select(
        "id", pmod(F.hash("client_id"), "shards"), "client_id"
    )
    shard_counts = spellings.select("id", "shards")
    pairs = lookup_join_all(
        spelling_pairs,
        {
            f"id_{side}": shard_counts.toDF(f"id_{side}", f"shards_{side}")
            for side in "ab"
        },
    )
    for side in "ab":
        join_keys = [f"id_{side}", f"shard_{side}"]
        shard_ids = explode(sequence(lit(0), col(f"shards_{side}") - 1))
        pairs = pairs.withColumn(join_keys[1], shard_ids).join(
            sharded_records.toDF(*join_keys, side), join_keys
        )
    return pairs.where((col("id_a") != col("id_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("client_id_a"),
        greatest("a", "b").alias("client_id_b"),
        "distance",
    )
