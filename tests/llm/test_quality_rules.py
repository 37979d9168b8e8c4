"""Low-quality text in these tests is synthetic: ordinary words with symbols appended."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb, sqrt
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, explode, lit

from caselake.llm.quality_rules import (
    RiskLimit,
    drop_low_quality,
    evaluate_quality,
    max_allowed_rejections,
)
from caselake.llm.queries import quality_verdicts
from caselake.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    random_text,
    records,
    uses_python_udf,
    add_colliding_columns,
    random_words,
)
from tests.support import read_table


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def make_text_with_symbols(seed, n_symbol_words):
    """Return 60 random words with symbols appended to the first `n_symbol_words`."""
    return " ".join(
        word + "##" * (i < n_symbol_words)
        for i, word in enumerate(random_words(seed, 60))
    )


def test_text_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "#", "é🙂", " ", " ", "\n", "\t", "\r", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    docs = make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    stats_df = with_text_statistics(add_colliding_columns(docs))
    assert not uses_python_udf(stats_df)
    for row in records(stats_df):
        assert reference_text_stats(row["text"]).items() <= row.items()


@pytest.mark.parametrize("rate, level", [(0.05, 0.0125), (0.3, 0.001)])
def test_binomial_bound_is_exact(spark, rate, level):
    def expected_bound(n):
        p = Fraction(str(rate))
        tails = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(int(n * rate) + 1)
        )
        return sum(tail <= level for tail in tails) - 1

    sizes = [0, 1, 85, 86, 130, 500, 3000]
    trials_df = spark.range(1).select(
        explode(lit(sizes).cast("array<bigint>")).alias("n")
    )
    actual = trials_df.select(max_allowed_rejections(col("n"), rate, level)).collect()
    assert [row[0] for row in actual] == list(map(expected_bound, sizes))


def test_binomial_bound_matches_normal_approximation_for_large_samples(spark):
    trials, rate, level = 50_000_000_000, 0.05, 0.01
    bound = max_allowed_rejections(col("id"), rate, level)
    expected = NormalDist(trials * rate, sqrt(trials * rate * (1 - rate))).inv_cdf(
        level
    )
    assert spark.range(trials, trials + 1).select(bound).first()[0] == pytest.approx(
        expected, abs=2
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    rng = random.Random(3)
    specs = [("plain", 1, 0, 0)] * 900 + [("plain", 0, 20, 60)] * 6000
    # 10% of this stratum's good texts look low quality, so its candidate threshold is too strict to certify.
    specs += [("code", 1, 0, 0)] * 540 + [("code", 1, 20, 60)] * 60
    specs += [("tiny", 1, 0, 0)] * 10 + [("tiny", 0, 60, 60)] * 5
    data = [
        (n, make_text_with_symbols(n, rng.randint(*spec[2:])), spec[0])
        for n, spec in enumerate(specs * 2)
    ]
    labels_df = make_labels_df(spark, [(n, spec[1]) for n, spec in enumerate(specs)])
    verdicts = records(
        evaluate_quality(make_documents_df(spark, data), labels_df),
        "doc_id",
        "kept",
        "broken_rules",
    )
    held_out = [
        (specs[i], row) for row in verdicts if (i := row["doc_id"] - len(specs)) >= 0
    ]

    def rejection_rate(lang, quality):
        rejected = [
            not row["kept"] for spec, row in held_out if spec[:2] == (lang, quality)
        ]
        return sum(rejected) / len(rejected)

    assert rejection_rate("plain", 1) == 0 and rejection_rate("plain", 0) > 0.9
    assert rejection_rate("code", 1) <= 0.05
    assert rejection_rate("tiny", 0) == 0
    assert all(row["kept"] != bool(row["broken_rules"]) for row in verdicts)


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    half_repeated = " ".join(
        [*random_words(1, 25), *random_words(2, 50), *random_words(1, 25)]
    )
    over_half = " ".join(
        [*random_words(1, 25), *random_words(2, 49), *random_words(1, 25)]
    )
    data = [
        (1, random_text(1, 49)),
        (2, random_text(2, 50)),
        (3, half_repeated),
        (4, over_half),
        *edge_case_rows(),
    ]
    docs = add_colliding_columns(make_documents_df(spark, data))
    labels_df = make_labels_df(
        spark, [(2, 1), (2, 0), (2, 1), (3, None), (None, 0), (77, 1)]
    )
    filtered_df = drop_low_quality(docs, labels_df.withColumn("text", lit("extra")))
    assert filtered_df.columns == docs.columns
    actual = records(filtered_df)
    assert_extra_columns_unchanged(actual)
    assert Counter(row["doc_id"] for row in actual) == Counter(
        [2, 3, 9004, None, *[9007, 9008] * 2]
    )


def test_empty_input_and_invalid_risk_limit(spark):
    assert (
        records(
            evaluate_quality(make_documents_df(spark, []), make_labels_df(spark, []))
        )
        == []
    )
    with pytest.raises(ValueError):
        RiskLimit(false_rejection=0)


def test_error_rates_are_low_on_realistic_documents(spark, data_dir):
    quality = {
        row["doc_id"]: row["quality"]
        for row in read_table(data_dir / "sf0.1", "labels")
    }
    verdicts = records(quality_verdicts(spark, data_dir / "sf0.1"))
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)
    confusion_matrix = Counter(
        (quality.get(r["doc_id"]), r["kept"]) for r in verdicts if not r["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
