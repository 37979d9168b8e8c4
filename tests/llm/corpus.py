"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "key _key kept lines words fields slot stratum step score first place numbers size token "
    "group part turns pieces seeds passage piece component bucket label quality n_words"
).split()


def random_words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count=80, syllables=SYLLABLES):
    return " ".join(random_words(seed, count, syllables))


def edge_case_rows():
    """Return rows with null, empty and very long texts, a null ID, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (
            9004,
            "\n".join(random_text(9004 + 10_000 * line, 400) for line in range(250)),
        ),
        (9005, "Ünï cödé 🙂 漢字 \x00 \x1c x́"),
        (None, random_text(9006)),
        (9007, random_text(9007)),
        (9007, random_text(9007)),
        (9008, random_text(9008)),
        (9008, random_text(9009)),
    ]


def frame(spark, schema, data):
    """Create a DataFrame with three partitions, some of which may be empty."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark, data):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return frame(spark, "doc_id bigint, text string, lang string", data)


def make_labels_df(spark, data):
    return frame(spark, "doc_id bigint, quality int", data)


def add_colliding_columns(rows, *extra_columns):
    return rows.withColumns(
        {name: lit("extra") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def records(rows, *columns):
    """Collect a DataFrame as a list of dicts, optionally selecting only the given columns."""
    return (rows.select(*columns) if columns else rows).toArrow().to_pylist()


def assert_extra_columns_unchanged(actual):
    assert actual and all(
        row[name] == "extra" for row in actual for name in COLLIDING_COLUMNS
    )


def uses_python_udf(rows):
    return bool(
        re.search(
            "Python|InArrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
