"""Build the five tables of the reporting database from the rows that pass validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.operators.constraints import (
    LOADED,
    with_canonical_values,
    with_load_status,
)
from caselake.operators.joins import count_by, union_all
from caselake.schema import REPORTING_TABLES, Table
from caselake.sources.catalog import register_tables
from caselake.sources.store import TableStore, open_store
from caselake.sources.tables import Folder, Source, conform_to_schema, open_tables


def create_tables(
    spark: SparkSession,
    target: Folder,
    database: str,
    tables: Sequence[Table] = REPORTING_TABLES,
) -> TableStore:
    """Create or replace ``tables`` as empty typed tables, registered in the catalog ``database``."""
    store = open_store(spark, target)
    with store.publish() as transaction:
        for table in tables:
            transaction.replace(
                table.name, spark.createDataFrame([], table.ddl).limit(0)
            )
    register_tables(store, database, [table.name for table in tables])
    return store


def rebuild_reporting_database(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    database: str = "casework_reporting",
) -> DataFrame:
    """Validate and load the reporting tables, and return row counts by table and load status.

    Parent tables load first, so a row whose parent was rejected is an orphan. Rejected rows are
    written unchanged, with their status, to ``<table>_quarantine``. The five tables are published
    together and then registered in the catalog ``database``, replacing any earlier versions.
    """
    raw_tables = open_tables(spark, source)
    store = open_store(spark, target)
    is_loaded = col("status") == LOADED
    with store.publish() as transaction:
        for table in REPORTING_TABLES:
            parents = {
                key.parent: transaction.read(key.parent) for key in table.foreign_keys
            }
            status_df = with_load_status(raw_tables[table.name], table, parents)
            valid_df = with_canonical_values(status_df.where(is_loaded), table)
            transaction.replace(table.name, conform_to_schema(valid_df, table))
            transaction.replace(f"{table.name}_quarantine", status_df.where(~is_loaded))
    table_names = [table.name for table in REPORTING_TABLES]
    register_tables(store, database, table_names)
    statuses = union_all(_collect_row_statuses(store, name) for name in table_names)
    return count_by(statuses, ["table_name", "status"], "n_rows")


def _collect_row_statuses(store: TableStore, table_name: str) -> DataFrame:
    loaded_df = store[table_name].select(lit(LOADED).alias("status"))
    rejected_df = store[f"{table_name}_quarantine"].select("status")
    return loaded_df.union(rejected_df).withColumn("table_name", lit(table_name))
