import zlib

import pytest

from caselake.llm.language_id import fit_language_model, identify_languages
from caselake.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
    records,
    add_colliding_columns,
)
from tests.support import read_table

# Two synthetic languages; the second is written in both Latin and Cyrillic script.
LANGUAGE_VARIANTS = [
    ("aa", SYLLABLES),
    ("bb", "str ung sch eit orn alk ympf".split()),
    ("bb", "ба ве ги до жу ка ло".split()),
]


def make_labeled_texts(first_seed, count):
    seeds = range(first_seed, first_seed + count)
    return [
        (
            n,
            random_text(n, 60, LANGUAGE_VARIANTS[n % 3][1]),
            LANGUAGE_VARIANTS[n % 3][0],
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabeled_rows = [(n, random_text(n, 60), "bb") for n in range(700, 712)]
    invalid_rows = [
        (800, None, "cc"),
        (801, "12 34", "cc"),
        (802, random_text(802), None),
    ]
    train_df = make_documents_df(
        spark, [*make_labeled_texts(0, 600), *mislabeled_rows, *invalid_rows]
    )
    return fit_language_model(
        add_colliding_columns(train_df, "draw", "turn"), sample_per_language=150
    )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    assert (
        set(model.languages) == {"aa", "bb"} and list(model.languages).count("bb") >= 2
    )
    predictions = records(
        identify_languages(
            make_documents_df(spark, make_labeled_texts(1000, 150)), model
        )
    )
    assert all(row["nearest_lang"] == row["lang"] for row in predictions)
    assert sum(row["language"] == row["lang"] for row in predictions) >= 120


def test_rejects_unknown_language_but_reports_nearest(spark, model):
    unknown_lang_df = make_documents_df(
        spark, [(1, random_text(1, 60, "αβ γε δι ζο θυ".split()))]
    )
    (row,) = records(identify_languages(unknown_lang_df, model))
    assert (
        row["rejected"]
        and row["language"] == "und"
        and row["nearest_lang"] in ("aa", "bb")
    )


def test_edge_case_rows(spark, model):
    docs = [*edge_case_rows(), (1, "12 + 3́!"), (2, "x")]
    predictions = records(
        identify_languages(
            add_colliding_columns(make_documents_df(spark, docs), "rejected"), model
        )
    )
    assert len(predictions) == len(docs)
    assert_extra_columns_unchanged(predictions)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["nearest_lang"] != "und") == has_letter
        assert 0 <= row["similarity"] <= has_letter


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert records(identify_languages(make_documents_df(spark, []), empty_model)) == []
    (row,) = records(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_model)
    )
    assert (row["nearest_lang"], row["similarity"], row["rejected"]) == ("und", 0, True)


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(data_dir / "sf0.01", "documents")
    }
    predictions = records(predicted_languages(spark, data_dir / "sf0.01"))
    held_out = [
        row for row in predictions if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert len(predictions) == len(labels) and held_out == [
        row for row in predictions if row["held_out"]
    ]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
