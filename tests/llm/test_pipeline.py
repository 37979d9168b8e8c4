from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from caselake.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    frame,
    edge_case_rows,
    random_text,
    records,
    add_colliding_columns,
)

BANNER = random_text(100, 12)
ITEM = random_text(101, 30)
# Synthetic documents: 2, 4, 5 and 6 are each dropped or emptied by a different stage.
DOCUMENTS = [
    (1, f"{BANNER}\n{random_text(1)}"),
    (2, random_text(2, 20)),
    (3, f"{BANNER}\n{random_text(3, 400)}"),
    (
        4,
        random_text(3, 400)
        .replace(" ", "\n", 1)
        .replace(" ba", "\nba")
        .replace(" de", "\nde"),
    ),
    (5, f"{random_text(5)} {ITEM}"),
    (6, random_text(1)),
    (7, random_text(7)),
]


@pytest.fixture(scope="module")
def source(spark, rank_folder, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    tables = {"documents": DOCUMENTS, "labels": [(1, 1, 0)], "benchmark": [(1, ITEM)]}
    for name, data in tables.items():
        frame(spark, SCHEMAS[name], data).write.parquet(
            str(source_dir / f"{name}.parquet")
        )
    return source_dir


def run_each_stage(spark, docs, source):
    stages = dict(corpus_pipeline.STAGES).values()
    with ThreadPoolExecutor() as pool:
        results = list(pool.map(lambda stage: stage(spark, docs, source), stages))
        assert all(result.columns == docs.columns for result in results[:-1])
        return list(pool.map(records, results))


def test_each_stage_receives_previous_stage_output(spark, source, monkeypatch):
    inputs = []

    def spy_on(stage):
        def wrapper(session, docs, source_dir):
            inputs.append({row["doc_id"]: row for row in records(docs)})
            return stage(session, docs, source_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = {row["doc_id"]: row for row in records(corpus_pipeline.run(spark, source))}
    assert [sorted(set(a) - set(b)) for a, b in zip(inputs, inputs[1:])] == [
        [2],
        [],
        [4],
        [5],
    ]
    assert (inputs[2][3]["text"], inputs[2][3]["n_chars"]) == (
        random_text(3, 400),
        len(random_text(3, 400)),
    )
    assert (
        sorted(tokens) == [1, 3, 6, 7]
        and tokens[6]["n_tokens"] == 0 < tokens[7]["n_tokens"]
    )
    assert all(row["round_trip"] for row in tokens.values())


def test_all_stages_handle_edge_cases_and_extra_columns(spark, source, no_broadcast):
    docs = add_colliding_columns(frame(spark, SCHEMAS["documents"], edge_case_rows()))
    results = run_each_stage(spark, docs.withColumn("n_lines", lit("extra")), source)
    assert list(map(len, results)) == [6, 10, 7, 10, 10]
    for result in results[:-1]:
        assert_extra_columns_unchanged(result)


def test_all_stages_handle_empty_input(spark, source):
    assert (
        run_each_stage(spark, frame(spark, SCHEMAS["documents"], []), source)
        == [[]] * 5
    )
