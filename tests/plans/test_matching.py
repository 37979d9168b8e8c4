from collections import Counter
from itertools import combinations, pairwise

import pytest

from caselake.plans.matching import clients
from caselake.plans.matching.staff import staff_handoff_rank
from tests import brute_force
from tests.support import client, day, read_table, rows


def test_handoff_rank_matches_reference_pagerank(spark, awkward_dir, no_broadcast):
    staff_ids = [row["staff_id"] for row in read_table(awkward_dir, "staff_records")]
    contacts = sorted(
        (
            row["client_id"],
            row["service_date"],
            row["client_service_id"],
            row["staff_id"],
        )
        for row in read_table(awkward_dir, "contacts")
        if row["staff_id"] in staff_ids
    )
    handoffs = [
        (a[3], b[3]) for a, b in pairwise(contacts) if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*handoffs))
    ranked = rows(staff_handoff_rank(spark, awkward_dir))
    assert [row[:3] for row in ranked] == [
        (s, in_degree[s], out_degree[s]) for s in sorted(staff_ids)
    ]
    expected = brute_force.page_rank(staff_ids, Counter(handoffs))
    assert {row[0]: row[3] for row in ranked} == pytest.approx(expected)


def test_finds_all_duplicate_pairs_across_shards(spark, tables, monkeypatch):
    monkeypatch.setattr(clients, "SHARD_RECORDS", 4)
    names = ["Ann"] * 20 + ["Änne"] * 9
    records = [
        client(n, first_name=name, dob=day("1980-01-01"))
        for n, name in enumerate(names)
    ]
    pairs_df = clients.duplicate_client_pairs(spark, tables(client_records=records))
    assert rows(pairs_df) == [
        (a, b, names[a] != names[b]) for a, b in combinations(range(29), 2)
    ]
