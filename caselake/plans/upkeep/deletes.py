"""Delete jobs that leave no orphaned rows in the reporting tables.

Each job logs its deletions in the same commit as the updated tables, so a rerun reports the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.operators.cascades import cascade_delete, delete_rows, validate_deletes
from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.plans import ledger
from caselake.schema import (
    CLIENT_RECORDS,
    CLIENT_SERVICES,
    OUTCOMES,
    SERVICE_EVENTS,
    STAFF_RECORDS,
    TABLES,
)
from caselake.sources.staging import materialize
from caselake.sources.store import Transaction, open_for_update
from caselake.sources.tables import Folder, Source, Tables, conform_to_schema


def delete_events_cascade(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    before: str = "2023-01-01",
) -> DataFrame:
    """Purge events dated ``before`` a retention cutoff, and their links; return the purge log."""
    store, tables = open_for_update(spark, source, target)
    events = tables["service_events"]
    is_expired = col("service_date") < lit(before).cast("date")
    expired_ids = events.where(is_expired).select("service_id")
    links = tables["client_services"].select(CLIENT_SERVICES.key, "service_id")
    deleted_by_table = [
        (SERVICE_EVENTS, expired_ids),
        (CLIENT_SERVICES, lookup_join(links, expired_ids, "service_id", "left_semi")),
    ]
    purge_log = union_all(
        df.select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            "service_id",
        )
        for table, df in deleted_by_table
    )
    remaining_by_table = cascade_delete(tables, SERVICE_EVENTS, expired_ids)
    remaining_by_table["service_events"] = events.where(
        ~is_expired | col("service_date").isNull()
    )
    with store.publish() as txn:
        txn.append("event_purge_log", purge_log)
        _overwrite_with_remaining_rows(txn, tables, remaining_by_table)
    return store["event_purge_log"]


def delete_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Process client delete requests and return each client's latest deletion status.

    Clients with service links are retained; the rest are deleted along with their assessments.
    A repeated request for an already deleted client leaves its status as deleted.
    """
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "delete_client")
    validation_results = materialize(validate_deletes(tables, CLIENT_RECORDS, requests))
    ids_to_delete = validation_results.where(col("status") == "deleted").select(
        "client_id"
    )
    outcome_counts = count_by(tables[OUTCOMES.name], "client_id", "n_outcomes_removed")
    deletion_log = validation_results.join(
        outcome_counts.join(ids_to_delete, "client_id"), "client_id", "left"
    )
    if "client_deletions" in store:
        already_deleted = store["client_deletions"].where(col("status") == "deleted")
        repeat_deletes = already_deleted.select(
            "client_id", lit("unknown").alias("status")
        )
        deletion_log = deletion_log.join(
            repeat_deletes, repeat_deletes.columns, "left_anti"
        )
    with store.publish() as txn:
        txn.append("delete_request_log", requests.select("request_id", "client_id"))
        txn.merge(
            "client_deletions",
            deletion_log.fillna(0, "n_outcomes_removed"),
            ["client_id"],
        )
        _overwrite_with_remaining_rows(
            txn, tables, delete_rows(tables, CLIENT_RECORDS, ids_to_delete)
        )
    return store["client_deletions"]


def delete_staff_restrict(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Delete inactive staff, except those still referenced by service links."""
    store, tables = open_for_update(spark, source, target)
    inactive_staff = tables["staff_records"].where(~col("is_active"))
    validation_results = materialize(
        validate_deletes(tables, STAFF_RECORDS, inactive_staff)
    )
    is_deleted = col("status") == "deleted"
    with store.publish() as txn:
        txn.append("staff_deletions", validation_results.where(is_deleted))
        _overwrite_with_remaining_rows(
            txn,
            tables,
            delete_rows(tables, STAFF_RECORDS, validation_results.where(is_deleted)),
        )
    return store["staff_deletions"].unionByName(validation_results.where(~is_deleted))


def _overwrite_with_remaining_rows(
    txn: Transaction, tables: Tables, remaining_by_table: dict[str, DataFrame]
) -> None:
    """Overwrite each table with its remaining rows.

    Also records each table's id high-water mark so that deleted ids are never reused.
    """
    for name, df in remaining_by_table.items():
        txn.replace(name, conform_to_schema(df, TABLES[name]))
        ledger.get_id_high_water_mark(txn, tables, TABLES[name])
