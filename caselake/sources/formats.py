"""Supported file formats, with the read and write options needed for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False, "encoding": "UTF-8"},
    "csv": {
        **_CSV_OPTIONS,
        "quoteAll": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": True,
        "enforceSchema": False,
    },
}
FORMATS = tuple(_WRITE_OPTIONS)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    split_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write ``rows`` to a new directory, optionally partitioned by ``split_by``.

    JSON keeps null fields. CSV quotes every field, doubles embedded quotes and preserves leading
    and trailing whitespace. ``compression`` overrides the format's default codec; readers detect
    the codec automatically.
    """
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path, mode="errorifexists", partitionBy=split_by)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files with an explicit schema, failing on any record that does not match it."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(list(paths))
