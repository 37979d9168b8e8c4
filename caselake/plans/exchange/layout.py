"""Clustered file layouts that use data skipping in place of database indexes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, date_format, lit

from caselake.operators.joins import union_all
from caselake.schema import CLIENT_SERVICES, REPORTING_TABLES, SERVICE_EVENTS, Table
from caselake.sources.store import TableStore, open_store
from caselake.sources.tables import Folder, Source, open_tables

# The columns that readers filter each table by, most important first.
CLUSTER_COLUMNS = {
    "client_records": ("housing_status", "enrollment_date"),
    "staff_records": ("role",),
    "service_events": ("month", "service_type", "service_date"),
    "client_services": ("client_id",),
    "outcomes": ("client_id", "assessment_date"),
}
# Files have only one sort order, so each additional access path needs its own copy of the links.
LINK_CLUSTER_COLUMNS = {"worker": "staff_id", "event": "service_id"}


def write_clustered_tables(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Cluster the reporting tables for data skipping, and return the row counts and id ranges.

    Events are also partitioned by a ``month`` column, so filters on it get partition pruning.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, target)
    month = coalesce(date_format("service_date", "yyyy-MM"), lit("undated"))
    with store.publish() as txn:
        for table in REPORTING_TABLES:
            if table is not SERVICE_EVENTS:
                txn.replace(table.name, _cluster_table(tables[table.name], table))
        events = _cluster_table(
            tables["service_events"].withColumn("month", month), SERVICE_EVENTS
        )
        txn.replace_parts("service_events", events, "month")
    written_ids = union_all(
        _select_ids_with_folder(store[table.name], table) for table in REPORTING_TABLES
    )
    return written_ids.groupBy("table_name", "folder").agg(
        count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def write_link_access_paths(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write copies of the links clustered by worker and by event, and summarize them per lookup id.

    Both copies are replaced atomically. :func:`read_links` reads from them.
    """
    links = open_tables(spark, source)["client_services"]
    store = open_store(spark, target)
    with store.publish() as txn:
        for access_path, column in LINK_CLUSTER_COLUMNS.items():
            txn.replace(
                f"links_by_{access_path}",
                _sort_by_range(links, column, CLIENT_SERVICES.key),
            )
    return union_all(
        store[f"links_by_{access_path}"]
        .groupBy(lit(access_path).alias("access_path"), col(column).alias("lookup_id"))
        .agg(
            count("*").alias("n_links"),
            count_distinct("client_id").alias("n_clients"),
            F.min(CLIENT_SERVICES.key).alias("first_link_id"),
            F.max(CLIENT_SERVICES.key).alias("last_link_id"),
        )
        for access_path, column in LINK_CLUSTER_COLUMNS.items()
    )


def read_links(
    store: TableStore, access_path: str, ids: Collection[int | None]
) -> DataFrame:
    """Return all links for the given worker or event ids; None matches a null lookup column.

    The filter is pushed down to the Parquet reader, which skips row groups and pages without
    these ids.
    """
    column = col(LINK_CLUSTER_COLUMNS[access_path])
    matches_ids = column.isin([value for value in ids if value is not None])
    return store[f"links_by_{access_path}"].where(
        matches_ids | (column.isNull() & lit(None in ids))
    )


def _cluster_table(df: DataFrame, table: Table) -> DataFrame:
    return _sort_by_range(df, *CLUSTER_COLUMNS[table.name], table.key)


def _sort_by_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort; pass the id last so a skewed value can span files and tasks."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _select_ids_with_folder(df: DataFrame, table: Table) -> DataFrame:
    partition = col("month") if table is SERVICE_EVENTS else lit("all")
    return df.select(
        lit(table.name).alias("table_name"),
        partition.alias("folder"),
        col(table.key).alias("id"),
    )
