"""Job input: the casework tables, looked up by name."""

from __future__ import annotations

import os
from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.schema import TABLES, Table

Tables = Mapping[str, DataFrame]
Folder = str | os.PathLike
Source = Folder | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open ``source``: a directory of ``<table>.parquet`` or a mapping of names to DataFrames."""
    return source if isinstance(source, Mapping) else ParquetTables(spark, source)


def open_layered_tables(spark: SparkSession, *sources: Source) -> Tables:
    """Resolve each table from the first source that has it; a directory is assumed to have all."""
    return ChainMap(*(open_tables(spark, source) for source in sources))


def table_path(folder: Folder, name: str) -> str:
    """Return a table's path in a source directory. It may be a single file or a directory."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast ``df`` to the schema of ``table``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (col(name) if name in existing_cols else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in table.columns.items()
        ]
    )


class ParquetTables(Mapping[str, DataFrame]):
    """The Parquet tables in a directory, each read on access with its declared schema."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        df = self._spark.read.schema(table.ddl).parquet(table_path(self._folder, name))
        return df.select(*table.columns)

    def __contains__(self, name: object) -> bool:
        return name in TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
