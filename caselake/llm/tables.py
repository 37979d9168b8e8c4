"""Schemas and a reader for the corpus tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselake.sources.tables import Folder, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    """Read the Parquet table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))
