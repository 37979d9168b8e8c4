"""Tests for decontamination. Benchmark items are synthetic, with deliberately perturbed copies."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm.alignment import find_alignment_start, find_best_alignment
from caselake.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    report_contamination,
)
from caselake.llm.queries import contamination_report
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
from tests.support import read_table, rows

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_benchmark_df(spark, items):
    return frame(spark, "item_id bigint, text string", items)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, item_end, end = find_best_alignment(np.array(item), np.array(passage))
    start = find_alignment_start(np.array(item), np.array(passage), item_end, end)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_seeded_search_matches_all_pairs_alignment(spark, no_broadcast):
    rng = random.Random(5)
    items = [random_words(n, rng.randint(15, 60)) for n in range(8)]
    texts = []
    for n in range(100, 160):
        edited_item = []
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3, 0.7])
        for word in rng.choice(items):
            edited_item += (
                rng.choice([[], ["x"], [word, "x"]])
                if rng.random() < edit_rate
                else [word]
            )
        texts.append(
            [
                *random_words(n, rng.randrange(300)),
                *edited_item,
                *random_words(-n - 1000, 20),
            ]
        )
    expected = [
        (doc_id, item_id, round(raw_score / (2 * len(item)), 9))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (raw_score := reference_alignment_score(item, text))
        >= 2 * min(max(0.4 * len(item), 8), 20)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert 40 < len(expected) < 60
    assert rows(matches_df, "doc_id", "item_id", "score") == expected


def test_report_handles_spans_long_items_cjk_text_and_ties(spark):
    short_item = random_text(1, 30)
    long_item_words = random_words(2, 700)
    cjk_item = "春天来了我们一起去公园散步看花"
    items = [
        (2, short_item),
        (1, short_item),
        (1, short_item),
        (3, " ".join(long_item_words)),
        (4, cjk_item),
    ]
    items += [(5, "ba de fi"), (6, None)]
    docs = [
        (1, f"{random_text(11, 5000)}\n{short_item.upper().replace(' ', ', — ')}!"),
        (2, " ".join([*random_words(12, 7), *long_item_words[320:448]])),
        (3, f"他说：{cjk_item}。好"),
        (4, f"ba de fi {' '.join(long_item_words[:12])} {random_text(14)}"),
    ]
    report_df = report_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert rows(report_df) == [
        (1, True, 2, 1, 1.0, 5000, 5030),
        (2, True, 1, 3, 1.0, 7, 135),
        (3, True, 1, 4, 1.0, 2, 17),
        (4, False, 0, None, None, None, None),
    ]


def test_detects_item_present_in_most_documents_and_keeps_edge_case_rows(spark):
    item = random_text(1, 30)
    contaminated = [(n, f"{item} {random_text(n + 10, 5)}") for n in range(500)] + [
        (None, item),
        (9008, item),
    ]
    docs_df = add_colliding_columns(
        make_documents_df(spark, [*contaminated, *edge_case_rows()])
    )
    clean_df = drop_contaminated(
        docs_df,
        add_colliding_columns(make_benchmark_df(spark, [(None, item), (2, "")])),
    )
    assert clean_df.columns == docs_df.columns
    actual = records(clean_df)
    assert_extra_columns_unchanged(actual)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        edge_case_rows()
    )


def test_shared_boilerplate_matches_only_items_that_are_mostly_boilerplate(spark):
    instruction = random_text(1, 22)
    items = [(n, f"{instruction} {random_text(100 + n, 80)}") for n in range(40)] + [
        (40, instruction)
    ]
    docs_df = make_documents_df(
        spark, [(1, f"{instruction} {random_text(2)}"), (2, items[7][1])]
    )
    matches_df = find_benchmark_matches(docs_df, make_benchmark_df(spark, items))
    assert rows(matches_df, "doc_id", "item_id") == [(1, 40), (2, 7), (2, 40)]


def test_empty_inputs(spark):
    data = [(1, random_text(1))]
    assert (
        rows(
            find_benchmark_matches(
                make_documents_df(spark, data), make_benchmark_df(spark, [])
            )
        )
        == []
    )
    assert (
        rows(
            report_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, data)
            )
        )
        == []
    )


def test_flags_verbatim_leaks_in_sample_data_with_few_false_positives(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    items = [
        " ".join(row["text"].split()) for row in read_table(source_dir, "benchmark")
    ]
    docs = read_table(source_dir, "documents")
    texts = {row["doc_id"]: " ".join(row["text"].split()) for row in docs}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = records(contamination_report(spark, source_dir))
    flagged_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert len(report) == len(texts) and verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(verbatim_ids)
