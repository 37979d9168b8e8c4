"""Register published tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caselake.sources.store import TableStore


def register_tables(
    store: TableStore, database: str, table_names: Sequence[str]
) -> None:
    """Register each table's current files as ``database.<name>``, creating the database if needed.

    The catalog tables are external, so replacing one deletes no data. Replacing a managed table of
    the same name would delete its data, so that raises an error before anything is changed. Tables
    with a ``split_by`` column are registered as partitioned tables.
    """
    spark = store.spark
    qualified_names = {
        name: f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        for name in table_names
    }
    for name, qualified_name in qualified_names.items():
        if len(store.folders(name)) != 1 and not store.entries[name].split_by:
            raise ValueError(f"{name} does not lie in one folder; compact it first")
        if spark.catalog.tableExists(qualified_name):
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :folder",
        args={"folder": f"{store.root}/_database"},
    )
    for name, qualified_name in qualified_names.items():
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        entry = store.entries[name]
        if entry.split_by:
            _register_partitions(store, name, qualified_name)
        else:
            path = store.folders(name)[0]
            schema = store[name].schema
            spark.catalog.createTable(qualified_name, path, entry.file_format, schema)


def load_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Load the tables of a catalog database for use as the ``source`` of any job."""
    catalog_tables = spark.catalog.listTables(_quote_identifier(database))
    return {
        table.name: spark.table(
            f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
        )
        for table in catalog_tables
        if not table.isTemporary
    }


def _register_partitions(store: TableStore, name: str, qualified_name: str) -> None:
    entry = store.entries[name]
    partition_col = _quote_identifier(entry.split_by)
    store.spark.sql(
        f"CREATE TABLE {qualified_name} ({store[name].schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION :folder",
        args={"folder": f"{store.root}/{name}"},
    )
    for partition_value, path in zip(entry.parts, store.folders(name)):
        store.spark.sql(
            f"ALTER TABLE {qualified_name} ADD PARTITION ({partition_col} = :label) LOCATION :folder",
            args={"label": partition_value, "folder": path},
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
