import random
from itertools import pairwise

import pytest

from caselake.operators.graphs import connected_components, resolve_roots, page_rank
from tests import brute_force
from tests.support import rows


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycles = [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1003, 1000),
        (2000, 2001),
        (2001, 2000),
    ]
    actual = resolve_roots(
        spark.createDataFrame(chain + cycles, "node long, target long")
    )
    expected = [(node, 300, 300 - node) for node, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert rows(actual) == expected


def test_connected_components_on_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(10, 210), 200)
    star = [(5000, leaf) for leaf in range(1000, 1400)]
    edges = [*pairwise(path), *star, *star[:5], (-3, -4), (7, 7)]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {node: 10 for node in range(11, 210)} | {
        leaf: 1000 for leaf in range(1001, 1400)
    }
    assert rows(actual) == sorted((expected | {5000: 1000, -3: -4}).items())


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 3, (0, 2): 1, (1, 0): 1, (1, 3): 5},
        {(0, 1): 1, (1, 2): 2, (1, 0): 1, (2, 3): 1, (3, 4): 1, (4, 1): 1},
        {},
    ],
    ids=["dead ends", "no dead end", "no edge"],
)
def test_page_rank_matches_power_iteration(spark, weights):
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    ranks = page_rank(spark.range(5).toDF("node"), edges_df, 6, 0.85)
    assert dict(rows(ranks)) == pytest.approx(
        brute_force.page_rank(range(5), weights, 6)
    )
