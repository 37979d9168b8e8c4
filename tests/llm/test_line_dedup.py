import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import line_dedup
from caselake.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from caselake.llm.queries import texts_without_repeated_lines
from caselake.llm.words import split_words
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
    records,
    add_colliding_columns,
    random_words,
)
from tests.support import read_table, rows


def brute_force_line_dedup(docs, threshold=Fraction(4, 5)):
    seen_sets, deduped_docs = [], []
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id, text in sorted(docs):
        unique_lines = []
        for line in text.split("\n"):
            words = set(line.lower().encode().split())
            if not words or all(
                len(words & s) * denominator < numerator * len(words | s)
                for s in seen_sets
            ):
                unique_lines.append(line)
            seen_sets.append(words)
        deduped_docs.append((doc_id, "\n".join(unique_lines)))
    return deduped_docs


def apply_random_edits(rng, words, edit_rate):
    words = [word for word in words if rng.random() >= edit_rate]
    return " ".join(
        words + random_words(rng.random(), round(rng.random() * edit_rate * len(words)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAéÉ\x00 \t\n", max_size=60), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [text.lower().encode().split() for text in texts]
    actual = split_words(pa.array(texts))
    all_words = sum(words_per_text, [])
    assert actual.text_numbers().tolist() == [
        n for n, words in enumerate(words_per_text) for _ in words
    ]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similarity_join_matches_brute_force(spark, no_broadcast, threshold):
    rng = random.Random(6)
    base_lines = [
        random_words(n, size)
        for n, size in enumerate([1, 2, 4, 5, 9, 10, 20, 40, 40, 300, 900])
    ]

    def make_line():
        return apply_random_edits(
            rng, rng.choice(base_lines), rng.choice([0, 0.1, 0.15, 0.2, 0.4])
        )

    docs = [
        (n - 50, "\n".join(make_line() for _ in range(rng.randint(1, 5))))
        for n in range(200)
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, docs), threshold, slots=64
    )
    assert rows(deduped_df, "doc_id", "text") == brute_force_line_dedup(
        docs, Fraction(str(threshold))
    )


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    near_duplicates_df = make_documents_df(
        spark, [(n, f"{random_text(1, 9)} number{n}") for n in range(6000)]
    )
    assert rows(
        remove_repeated_lines(near_duplicates_df).where("text <> ''"), "doc_id"
    ) == [(0,)]
    assert len(pair_counts) > 1 and sum(pair_counts) < 4 * 6000


def test_threshold_boundaries_chained_duplicates_and_edge_case_rows(spark):
    docs = [
        (1, "a b c d\n\nA B c d e\n \nb c d e\nc d e"),
        (2, "d c b a a"),
        (None, "a b c d\na b c d"),
        (9999, f"first\n{edge_case_rows()[3][1]}"),
    ]
    docs_df = add_colliding_columns(
        make_documents_df(spark, [*docs, *edge_case_rows()]), "n_lines", "removed_lines"
    )
    actual = records(remove_repeated_lines(docs_df))
    assert_extra_columns_unchanged(actual)
    expected_docs = [(1, "a b c d\n\n \nc d e"), (2, ""), docs[2], (9999, "first")]
    row_counts = Counter((row["doc_id"], row["text"]) for row in actual)
    assert row_counts == Counter([*expected_docs, *edge_case_rows()])
    line_stats = {
        row["doc_id"]: (row["n_lines"], row["removed_lines"]) for row in actual
    }
    assert [line_stats[n] for n in (1, 2, 9001, 9002)] == [
        (6, [2, 4]),
        (1, [0]),
        (0, []),
        (1, []),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = make_documents_df(spark, [])
    deduped_df = drop_repeated_lines(empty_df)
    assert deduped_df.columns == empty_df.columns and rows(deduped_df) == []
    with pytest.raises(ValueError):
        remove_repeated_lines(empty_df, 0)


def test_matches_brute_force_on_sample_data(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table(data_dir / "sf0.001", "documents")
    ]
    deduped_df = texts_without_repeated_lines(spark, data_dir / "sf0.001")
    assert rows(deduped_df, "doc_id", "text") == brute_force_line_dedup(docs)
