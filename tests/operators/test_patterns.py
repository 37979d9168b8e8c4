import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from caselake.operators import patterns as matching
from tests import brute_force
from tests.support import rows


def collect_first_matches(spark, texts_df, patterns, limit):
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in patterns], "pattern string"
    )
    return rows(
        matching.find_first_matches(texts_df, patterns_df, limit), "pattern", "place"
    )


@pytest.mark.parametrize("limit", [3, 1000], ids=["the first few", "all"])
def test_find_first_matches_agrees_with_brute_force(
    spark, no_broadcast, monkeypatch, limit
):
    monkeypatch.setattr(matching, "FIRST_RANGE", 4)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab%_\\🙂", k=rng.randrange(9))) for _ in range(150)]
    text_rows = list(enumerate([*texts, "ab" * 40, "ab" * 39 + "b"], 1))
    fragments = ["a", "b", "ab", "%", "_", "\\%", "\\_", "\\\\", "\\a", "🙂"]
    terms = {"".join(rng.choices(fragments, k=rng.randrange(1, 5))) for _ in range(150)}
    patterns = sorted(
        f"%{term}%" for term in terms | {"a\\", "ab" * 30 + "b", "_" * 80, "%%"}
    )
    expected = [
        (pattern, position)
        for pattern in patterns
        for position in [
            position
            for position, text in text_rows
            if brute_force.sql_like(text, pattern)
        ][:limit]
    ]
    texts_df = spark.createDataFrame(text_rows, "place long, text string").coalesce(2)
    assert collect_first_matches(spark, texts_df, patterns, limit) == expected


def test_unselective_pattern_candidates_do_not_grow_with_input_size(spark, monkeypatch):
    wildcard_patterns = [
        "%" + "".join(chars) + "%" for chars in product("_%", repeat=10)
    ][:800]
    letter_patterns = [f"%{a}_{b}%" for a, b in product("abcdef", repeat=2)]
    candidate_counts = []
    original_matches = matching._matches

    def spy_matches(texts, anchors):
        candidate_counts[-1] += matching._find_anchor_occurrences(
            texts, anchors
        ).count()
        return original_matches(texts, anchors)

    monkeypatch.setattr(matching, "_matches", spy_matches)
    for n_texts in (2000, 20_000):
        candidate_counts.append(0)
        texts_df = (
            spark.range(1, n_texts + 1)
            .toDF("place")
            .withColumn("text", md5(F.hex("place")))
        )
        actual = collect_first_matches(
            spark, texts_df, [*wildcard_patterns, *letter_patterns, f"%{'_' * 33}%"], 20
        )
        assert len(actual) == 20 * (len(wildcard_patterns) + len(letter_patterns))
    assert candidate_counts[1] < 1.05 * candidate_counts[0]
