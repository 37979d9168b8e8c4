import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from caselake.llm import golay
from caselake.llm.queries import near_duplicate_groups
from caselake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_similarity_edges,
)
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    frame,
    edge_case_rows,
    random_text,
    records,
    add_colliding_columns,
    random_words,
)
from tests.support import nulls_first, read_table, rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_simhash_dedup(docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = reference_connected_components(range(len(docs)), edges)
    member_ids = [
        [docs[n][0] for n in components[i] if docs[n][0] is not None]
        for i in range(len(docs))
    ]
    return [
        (doc[0], fingerprint, min(ids, default=None))
        for doc, fingerprint, ids in zip(docs, fingerprints, member_ids)
    ]


def test_codewords_match_golay_weight_distribution():
    messages = np.arange(4096) << golay.CHECK_BITS
    codewords = messages | golay.compute_syndromes(messages)
    weights = Counter(np.bitwise_count(codewords).tolist())
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }
    indices = golay.compute_fuzzy_indices(codewords ^ 0b1_0000_0010_0000_0000_0001)
    assert indices[:, 0].tolist() == list(range(4096))
    assert {len(set(row)) for row in indices.tolist()} == {6}


def test_fingerprints_within_two_bits_share_a_fuzzy_key():
    rng = random.Random(7)
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        masks = [
            0,
            *(1 << a | 1 << b for a, b in combinations_with_replacement(range(64), 2)),
        ]
        keys = golay.compute_fuzzy_keys(
            np.array([to_signed_int64(fingerprint ^ mask) for mask in masks])
        )
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edges_match_brute_force_components_with_skewed_buckets(spark, max_distance):
    rng = random.Random(8)
    fingerprints = set()
    for size, n_variable_bits in [(300, 11), (60, 20), *[(4, 5)] * 60]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        for _ in range(size):
            fingerprints.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in bits if rng.random() < 0.25)
                )
            )
    edges = rows(
        build_similarity_edges(
            frame(spark, "fingerprint bigint", zip(fingerprints)), max_distance
        )
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_near_duplicate_groups_match_brute_force(spark, no_broadcast):
    overlapping_docs = [
        (n, " ".join(random_words(n % 3, 600)[n : n + 400])) for n in range(120)
    ]
    short_docs = [
        (200, "A b"),
        (201, "a\tB"),
        (202, "É"),
        (203, "é"),
        (None, "a b"),
        (-4, "a b"),
    ]
    docs = [*overlapping_docs, *short_docs, *edge_case_rows()]
    expected = [
        (n, to_signed_int64(fingerprint), group_id)
        for n, fingerprint, group_id in brute_force_simhash_dedup(docs)
    ]
    actual = group_near_duplicates(
        add_colliding_columns(make_documents_df(spark, docs), "fingerprint")
    )
    assert rows(actual) == sorted(expected, key=nulls_first)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicates = [
        (n, random_text(1).upper() if n % 2 else random_text(1)) for n in range(5, 300)
    ]
    docs = add_colliding_columns(
        make_documents_df(spark, [*duplicates, *edge_case_rows()])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = records(deduplicated_df)
    assert_extra_columns_unchanged(actual)
    expected = [5, 9001, 9004, 9005, None, 9007, 9008, 9008]
    assert Counter(row["doc_id"] for row in actual) == Counter(expected)


def test_empty_input_and_unsupported_distance(spark):
    assert rows(group_near_duplicates(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        build_similarity_edges(frame(spark, "fingerprint bigint", []), 3)


def test_matches_brute_force_on_realistic_documents(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table(data_dir / "sf0.001", "documents")
    ]
    expected = [
        (n, f"{fingerprint:016x}", group_id)
        for n, fingerprint, group_id in brute_force_simhash_dedup(docs)
    ]
    assert rows(near_duplicate_groups(spark, data_dir / "sf0.001")) == sorted(expected)
