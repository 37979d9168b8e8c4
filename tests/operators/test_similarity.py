import random
from fractions import Fraction
from itertools import combinations

import pytest

from caselake.operators.similarity import (
    SHORT_TEXT_LENGTH,
    edit_distance_self_join,
    jaccard_self_join,
)
from tests import brute_force
from tests.support import normalize_row, rows


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_jaccard_self_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    sets = {n: {0, *rng.sample(range(14), rng.randrange(1, 12))} for n in range(80)}
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    actual = jaccard_self_join(
        spark.createDataFrame(members * 2, "set_id long, item long"), threshold, 3
    )
    expected = [
        normalize_row((a, b, len(x & y), len(x & y) / len(x | y)))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert expected and rows(actual) == expected


def test_edit_distance_self_join_matches_brute_force_across_lengths(spark):
    rng = random.Random(2)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = (
        1,
        3,
        8,
        SHORT_TEXT_LENGTH - 1,
        SHORT_TEXT_LENGTH + 1,
        SHORT_TEXT_LENGTH + 3,
        70,
    )
    originals = ["".join(rng.choices("abcд", k=length)) for length in lengths]
    variants = sorted({add_typos(text) for text in originals for _ in range(20)})
    block_text_pairs = [(0, text) for text in variants] + [
        (1, "ann"),
        (1, "anna"),
        (1, "zoe"),
        (2, "ann"),
    ]
    texts = [(n, block, text) for n, (block, text) in enumerate(block_text_pairs)]
    texts_df = spark.createDataFrame(texts, "id long, block int, text string")
    expected = [
        (a, b, distance)
        for (a, block_a, x), (b, block_b, y) in combinations(texts, 2)
        if block_a == block_b and (distance := brute_force.edit_distance(x, y)) <= 2
    ]
    assert rows(edit_distance_self_join(texts_df, ["block"], 2)) == expected
