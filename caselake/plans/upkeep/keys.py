"""Primary key changes, cascaded to every referencing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.operators.cascades import (
    apply_key_changes,
    validate_key_changes,
    remap_ids,
)
from caselake.operators.forms import newest_request_first
from caselake.operators.graphs import resolve_roots
from caselake.operators.joins import lookup_join, lookup_join_all, union_all
from caselake.operators.ranking import first_per_group
from caselake.operators.sequences import with_row_numbers
from caselake.plans import ledger
from caselake.schema import (
    CLIENT_RECORDS,
    CLIENT_SERVICES,
    CONTACTS,
    OUTCOMES,
    SERVICE_EVENTS,
    STAFF_RECORDS,
    Table,
)
from caselake.sources.staging import materialize
from caselake.sources.store import Transaction, open_for_update
from caselake.sources.tables import Folder, Source, conform_to_schema, open_tables


def rekey_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Apply client id changes, cascade them to child tables, and return the audit rows.

    The child tables are service links, outcomes and contacts. A change is rejected if the client
    does not exist, the new id is already in use, or another request in the same run has the same
    old or new id.
    """
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "rekey_client").select(
        "request_id",
        col("client_id").alias("old_id"),
        col("new_client_id").alias("new_id"),
    )
    validated = materialize(
        validate_key_changes(tables["client_records"], CLIENT_RECORDS, requests)
    )
    applied = validated.where(col("status") == "applied")
    child_tables = [CLIENT_SERVICES, OUTCOMES, CONTACTS]
    audit_rows = union_all(
        _build_rekey_audit_rows(tables[table.name], table, applied)
        for table in (CLIENT_RECORDS, *child_tables)
    )
    with store.publish() as txn:
        for name, df in apply_key_changes(
            tables, CLIENT_RECORDS, applied, child_tables
        ).items():
            txn.replace(name, df)
        if "client_edits" in store:
            edits = store["client_edits"].join(
                tables["client_records"], "client_id", "left_semi"
            )
            txn.replace("client_edits", remap_ids(edits, "client_id", applied))
        txn.append("rekey_request_log", requests)
        txn.append("rekey_quarantine", validated.where(col("status") != "applied"))
        txn.append("rekeyed_rows", audit_rows)
        ledger.get_id_high_water_mark(txn, tables, CLIENT_RECORDS)
    return store["rekeyed_rows"]


def renumber_events_and_staff(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Assign consecutive event and staff ids by date, and return the remapped links and contacts.

    An orphaned foreign key in a link or contact is set to null, since it could otherwise match an
    unrelated row after renumbering. A contact's ``service_id`` references the service catalog and
    is left unchanged. The old-to-new id mappings are published with the tables.
    """
    store, tables = open_for_update(spark, source, target)
    with store.publish() as txn:
        id_maps = {
            table.key: _renumber_table(txn, tables[table.name], table, date_col)
            for table, date_col in (
                (STAFF_RECORDS, "hire_date"),
                (SERVICE_EVENTS, "service_date"),
            )
        }
        txn.replace(
            "client_services", _remap_foreign_keys(tables["client_services"], id_maps)
        )
        contact_id_maps = {"staff_id": id_maps["staff_id"]}
        txn.replace(
            "contacts", _remap_foreign_keys(tables["contacts"], contact_id_maps)
        )
    return union_all(
        store[name].select(lit(name).alias("table_name"), *CLIENT_SERVICES.columns)
        for name in ("client_services", "contacts")
    )


def resolve_rekey_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each client id to its final id using the latest rekey requests, and flag cycles."""
    changes = (
        open_tables(spark, source)["app_requests"]
        .where(col("request_type") == "rekey_client")
        .where(col("client_id") != col("new_client_id"))
    )
    edges = first_per_group(changes, ["client_id"], newest_request_first()).select(
        col("client_id").alias("node"), col("new_client_id").alias("target")
    )
    resolved = resolve_roots(edges).toDF("client_id", "final_client_id", "n_hops")
    return resolved.withColumn("in_loop", col("final_client_id").isNull())


def _build_rekey_audit_rows(
    df: DataFrame, table: Table, id_map: DataFrame
) -> DataFrame:
    ids = df.select(col(table.key).alias("row_key"), col("client_id").alias("old_id"))
    return lookup_join(ids, id_map, "old_id").select(
        lit(table.name).alias("table_name"),
        "row_key",
        col("old_id").alias("old_client_id"),
        col("new_id").alias("new_client_id"),
    )


def _remap_foreign_keys(df: DataFrame, id_maps: dict[str, DataFrame]) -> DataFrame:
    remapped_cols = {key: col(f"new_{key}") for key in id_maps}
    return (
        lookup_join_all(df, id_maps, "left")
        .withColumns(remapped_cols)
        .select(df.columns)
    )


def _renumber_table(
    txn: Transaction, df: DataFrame, table: Table, date_col: str
) -> DataFrame:
    """Rewrite the table with new ids and return the old-to-new id mapping.

    The mapping is appended with its store version, on the first run and whenever an id changes,
    so a rerun cannot lose the original ids.
    """
    new_key = f"new_{table.key}"
    numbered = materialize(with_row_numbers(df, [date_col, table.key], new_key))
    id_map = numbered.select(table.key, new_key)
    txn.replace(
        table.name,
        conform_to_schema(numbered.withColumn(table.key, col(new_key)), table),
    )
    map_table = f"{table.key}_map"
    if (
        map_table not in txn.entries
        or not id_map.where(col(table.key) != col(new_key)).isEmpty()
    ):
        txn.append(map_table, id_map.withColumn("version", lit(txn.version)))
    return id_map
