"""Insert already typed rows, such as seed data or the output of another system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.functions.values import first_matching_case
from caselake.operators.constraints import (
    LOADED,
    with_canonical_values,
    with_load_status,
)
from caselake.operators.joins import lookup_join
from caselake.operators.sequences import with_row_numbers
from caselake.plans import ledger
from caselake.schema import REPORTING_TABLES, Table
from caselake.sources.staging import materialize
from caselake.sources.store import open_for_update
from caselake.sources.tables import Folder, Source, conform_to_schema


class RejectedRowsError(ValueError):
    """Raised when a strict insert violates constraints; ``rows`` has the rejects and statuses."""

    def __init__(self, table: Table, rows: DataFrame):
        super().__init__(f"rows break the rules of {table.name}; nothing was inserted")
        self.rows = rows


def insert_rows(
    spark: SparkSession,
    source: Source,
    target: Folder,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Validate ``df`` and insert it into a reporting table, assigning ids in ``order_by`` order.

    A ``strict`` insert is all or nothing. Otherwise valid rows are inserted, and rejected rows
    are returned with their ``status`` and their position in the sort order as ``row_no``.
    """
    if table not in REPORTING_TABLES:
        raise ValueError(f"{table.name} is not a reporting table")
    store, tables = open_for_update(spark, source, target)
    numbered = conform_to_schema(with_row_numbers(df, order_by, table.key), table)
    validated = with_load_status(numbered, table, tables)
    if table.unique_together:
        validated = _flag_existing_keys(
            validated, tables[table.name], table.unique_together
        )
    validated = materialize(validated.withColumnRenamed(table.key, "row_no"))
    rejected = validated.where(col("status") != LOADED)
    if strict and not rejected.isEmpty():
        raise RejectedRowsError(table, rejected)
    with store.publish() as txn:
        accepted = with_canonical_values(
            validated.where(col("status") == LOADED), table
        )
        new_rows = ledger.assign_new_ids(txn, tables, table, accepted, ["row_no"])
        ledger.append_rows(txn, tables, table, new_rows)
    return rejected


def _flag_existing_keys(
    validated: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    existing_keys = existing.select(*key_columns, lit(True).alias("_taken")).distinct()
    is_duplicate = (col("status") == LOADED) & col("_taken")
    status = first_matching_case({"duplicate": is_duplicate}, col("status"))
    return (
        lookup_join(validated, existing_keys, key_columns, "left")
        .withColumn("status", status)
        .select(validated.columns)
    )
