import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    pool_adjacent_violators,
    score_quality,
)
from caselake.llm.queries import quality_scores
from caselake.sources.staging import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    records,
    add_colliding_columns,
    random_words,
)
from tests.support import read_table


def is_high_quality(doc_id):
    """Return a synthetic label that is not linearly separable: 10 to 29 uppercase words."""
    return 10 <= doc_id % 40 < 30


@pytest.fixture(scope="module")
def described(spark):
    def make_text(n):
        return " ".join(
            w.upper() if i < n % 40 else w for i, w in enumerate(random_words(n, 40))
        )

    return materialize(
        extract_document_features(
            make_documents_df(spark, [(n, make_text(n)) for n in range(3000)])
        )
    )


@pytest.fixture(scope="module")
def noisy_labels():
    rng = random.Random(10)
    return [(n, int(is_high_quality(n) != (rng.random() < 0.1))) for n in range(2000)]


@pytest.fixture(scope="module")
def model(spark, described, noisy_labels):
    ignored_labels = [(None, 1), (2001, None), (2002, 7), *noisy_labels[:20]]
    return fit_quality_model(
        described, make_labels_df(spark, [*noisy_labels, *ignored_labels])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=12))
def test_pool_adjacent_violators_matches_isotonic_regression(values):
    counts, sums = pool_adjacent_violators(np.array([(1, value) for value in values])).T
    ends = range(1, len(values) + 1)
    expected = [
        max(
            min(np.mean(values[start:end]) for end in ends[i:])
            for start in range(i + 1)
        )
        for i in range(len(values))
    ]
    assert np.repeat(sums / counts, counts) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution(described, noisy_labels, model):
    labelled = described.where("doc_id < 2000").orderBy("doc_id").toArrow()
    features = model.features.of(labelled["statistics"].combine_chunks())
    residuals = np.array(noisy_labels)[:, 1] - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-6)


def test_held_out_scores_are_accurate_and_calibrated(described, model):
    held_out = records(score_quality(described.where("doc_id >= 2000"), model))
    assert (
        np.mean(
            [(row["score"] > 0.5) == is_high_quality(row["doc_id"]) for row in held_out]
        )
        > 0.92
    )
    clear_positive_scores = [
        row["score"] for row in held_out if 15 <= row["doc_id"] % 40 < 25
    ]
    assert np.mean(clear_positive_scores) == pytest.approx(0.9, abs=0.04)


def test_edge_cases_are_scored_and_identical_texts_score_equally(spark, model):
    docs = add_colliding_columns(
        make_documents_df(spark, edge_case_rows()), "statistics"
    )
    actual = records(
        score_quality(add_colliding_columns(extract_document_features(docs)), model)
    )
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert (
        len({row["score"] for row in actual if row["doc_id"] in (9001, 9002, 9003)})
        == 1
    )


def test_scores_default_to_one_half_without_labels(spark, described):
    empty_df = extract_document_features(make_documents_df(spark, []))
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert records(score_quality(empty_df, model)) == []
    assert {row["score"] for row in records(score_quality(described, model))} == {0.5}


def test_held_out_accuracy(spark, data_dir):
    quality = {
        row["doc_id"]: row["quality"]
        for row in read_table(data_dir / "sf0.01", "labels")
    }
    actual = records(quality_scores(spark, data_dir / "sf0.01"))
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        for r in actual
    )
    held_out = [row for row in actual if row["held_out"] and row["doc_id"] in quality]
    assert (
        np.mean([row["predicted"] == quality[row["doc_id"]] for row in held_out])
        >= 0.95
    )
