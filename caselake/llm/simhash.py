"""Group near-duplicate documents using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated before any join, so a group of exact duplicates costs as much as one
document. Candidates are bucketed by fuzzy key (see ``golay``) and verified by Hamming distance,
and the connected components form the groups. There are no false negatives.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    shiftleft,
    size,
    struct,
    when,
)

from caselake.llm.batches import to_list_array, map_texts
from caselake.llm.frames import row_key, unique_column_name, text_or_empty
from caselake.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from caselake.operators.graphs import connected_components
from caselake.operators.joins import count_by, lookup_join
from caselake.sources.staging import materialize

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
MAX_PAIRWISE_BUCKET_SIZE = 16


def compute_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if there are fewer. A bit is set if it is set
    in the XXH64 of over half the shingles, duplicates included. Text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        bit_weights = np.zeros(64, np.int64)
        while block := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
            bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
        return int.from_bytes(
            np.packbits(bit_weights > 0).tobytes(), "big", signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.cast(pa.binary()).to_pylist()), pa.int64())

    return map_texts(hash_batch, text, "bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits (0, 1 or
    2). ``component_id`` is the smallest id in the document's connected component. Texts are hashed
    in full. Null and empty texts have fingerprint zero and are grouped like any other. Rows with a
    null id are grouped too, but ``component_id`` is null only if all ids in the group are. Rows
    with duplicate ids are grouped by their own texts. Other columns are ignored. Empty input gives
    an empty result.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    components = representatives.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    grouped = lookup_join(fingerprints.drop("key"), components, "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`group_near_duplicates` group.

    The row with the smallest id is kept. Ties between different texts are broken by hash, and ties
    between rows with the same id and text are broken arbitrarily.
    """
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    key = unique_column_name(docs, "key")
    keys_to_keep = representatives.select(col("first.key").alias(key)).distinct()
    return (
        docs.withColumn(key, row_key())
        .join(keys_to_keep, key)
        .dropDuplicates([key])
        .drop(key)
    )


def build_similarity_edges(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Build edges ``a``-``b`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Small buckets are compared pairwise. Large buckets skip the quadratic self-join and are
    connected by :func:`_build_midpoint_edges`, whose cost is linear.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be from 0 to {MAX_DISTANCE}")

    @arrow_udf("array<bigint>")
    def fuzzy_keys_udf(values: pa.Array) -> pa.Array:
        keys = compute_fuzzy_keys(values.to_numpy())
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    bucket_key = explode(array_distinct(fuzzy_keys_udf("fingerprint")))
    keyed = fingerprints.select("fingerprint", bucket_key.alias("bucket"))
    candidate_buckets = materialize(
        count_by(keyed, "bucket", "size").where(col("size") > 1)
    )
    members = materialize(keyed.join(candidate_buckets, "bucket"))
    is_large_bucket = col("size") > MAX_PAIRWISE_BUCKET_SIZE
    small_buckets = members.where(~is_large_bucket).select("bucket", "fingerprint")
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    pairs = small_buckets.toDF("bucket", "a").join(
        small_buckets.toDF("bucket", "b"), "bucket"
    )
    edges = pairs.where((col("a") > col("b")) & is_within_distance).select("a", "b")
    large_bucket_members = (
        members.where(is_large_bucket).select("fingerprint").distinct()
    )
    return edges.union(
        _build_midpoint_edges(large_bucket_members).where(is_within_distance)
    )


def _build_midpoint_edges(fingerprints: DataFrame) -> DataFrame:
    """Build edges between fingerprints within Hamming distance 1 of a common midpoint.

    A midpoint has at most 65 such fingerprints, all within two bits of each other. Each gets an
    edge to one hub: the midpoint itself if it is a fingerprint, which preserves distance-1 edges,
    and otherwise the smallest fingerprint.
    """
    masks = array(lit(0), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    exploded = fingerprints.select("fingerprint", explode(masks).alias("flip"))
    point = col("fingerprint").bitwiseXOR(col("flip")).alias("point")
    points = exploded.groupBy(point).agg(collect_list("fingerprint").alias("around"))
    is_fingerprint = array_contains("around", col("point"))
    hub = when(is_fingerprint, col("point")).otherwise(array_min("around"))
    return points.where(size("around") > 1).select(
        explode("around").alias("a"), hub.alias("b")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each distinct one's group representative (``first``)."""
    simhash = compute_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", row_key().alias("key"), simhash))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = build_similarity_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    roots = components.select("component", "component").distinct()
    clustered = materialize(distinct.join(components.union(roots), "fingerprint"))
    representatives = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = lookup_join(
        clustered.drop("first"), representatives, "component"
    ).drop("component")
    first = coalesce("leader", "first").alias("first")
    return fingerprints, distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", first
    )
