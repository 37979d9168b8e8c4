"""Delete or rekey selected events and staff records, enforcing the schema's key constraints."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from caselake.functions.values import first_matching_case
from caselake.operators.cascades import apply_key_changes, delete_rows
from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.plans import ledger
from caselake.schema import (
    SERVICE_EVENTS,
    STAFF_RECORDS,
    TABLES,
    Table,
    get_child_tables,
)
from caselake.sources.staging import materialize
from caselake.sources.store import open_for_update
from caselake.sources.tables import Folder, Source, Tables, conform_to_schema

# Input schema. new_id is wider than any id column so that out-of-range values can be rejected.
CHANGES = Table(
    "changes",
    {
        "table_name": "string",
        "row_key": "bigint",
        "action": "string",
        "new_id": "decimal(38,0)",
    },
)
APPLIED = "applied"
LOG_TABLE = "correction_log"

_CORRECTABLE_TABLES = (SERVICE_EVENTS, STAFF_RECORDS)


def correct_events_and_staff(
    spark: SparkSession,
    source: Source,
    changes: Folder | DataFrame,
    target: Folder | None = None,
) -> DataFrame:
    """Delete or rekey the listed events and staff records, and return each change's status.

    ``changes`` is a DataFrame or Parquet directory with ``table_name``, ``row_key``, an ``action``
    of delete or rekey and, for a rekey, ``new_id``. Events are deleted first, cascading to their
    service links. Staff records are deleted next, unless links or contacts still reference them.
    Finally, all rekeys are applied at once, cascading to links and contacts. Each change is
    validated, and its ``n_children`` counted, against the tables as of the start of its stage.

    A rejected change goes to ``correction_quarantine`` with the status ``unknown``, ``blocked``,
    ``unavailable`` (its new id is taken, missing or out of range), ``conflicting`` (it shares an id
    with another rekey) or ``invalid``. Changes already processed for this target are skipped.
    """
    store, existing_tables = open_for_update(spark, source, target)
    pending = (
        changes
        if isinstance(changes, DataFrame)
        else spark.read.parquet(os.fspath(changes))
    )
    pending = conform_to_schema(pending, CHANGES).distinct()
    if LOG_TABLE in store:
        pending = pending.subtract(conform_to_schema(store[LOG_TABLE], CHANGES))
    pending = materialize(pending)
    table_names = ("service_events", "staff_records", "client_services", "contacts")
    tables = {
        name: conform_to_schema(existing_tables[name], TABLES[name])
        for name in table_names
    }
    is_applied = col("status") == APPLIED
    validation_results = [_find_invalid_changes(pending)]
    for table in _CORRECTABLE_TABLES:
        validation_results.append(
            materialize(_validate_deletes(tables, table, pending))
        )
        ids_to_delete = (
            validation_results[-1]
            .where(is_applied)
            .select(col("row_key").alias(table.key))
        )
        tables |= delete_rows(tables, table, ids_to_delete)
    rekey_results = [
        materialize(_validate_rekeys(tables, table, pending))
        for table in _CORRECTABLE_TABLES
    ]
    for table, validated_rekeys in zip(_CORRECTABLE_TABLES, rekey_results):
        id_mapping = validated_rekeys.where(is_applied).select(
            "row_key", col("new_id").cast("long")
        )
        tables |= apply_key_changes(
            tables, table, id_mapping.toDF("old_id", "new_id"), TABLES.values()
        )
    correction_log = union_all([*validation_results, *rekey_results])
    with store.publish() as txn:
        for name, df in tables.items():
            txn.replace(name, df)
            ledger.get_id_high_water_mark(txn, existing_tables, TABLES[name])
        txn.append(LOG_TABLE, correction_log)
        txn.append("correction_quarantine", correction_log.where(~is_applied))
    return store[LOG_TABLE].drop("new_id")


def _find_invalid_changes(changes: DataFrame) -> DataFrame:
    table_names = [table.name for table in _CORRECTABLE_TABLES]
    is_valid = col("table_name").isin(table_names) & col("action").isin(
        "delete", "rekey"
    )
    invalid = changes.where(~is_valid.eqNullSafe(True)).withColumn("n_children", lit(0))
    return _with_status(invalid, lit("invalid"))


def _validate_deletes(tables: Tables, table: Table, changes: DataFrame) -> DataFrame:
    has_restrict_fk = any(
        foreign_key.on_delete == "restrict"
        for _, foreign_key in get_child_tables(table)
    )
    rejection_rules = {
        "unknown": ~col("is_stored"),
        "blocked": (col("n_children") > 0) & has_restrict_fk,
    }
    enriched = _add_reference_info(
        tables, table, _filter_changes(changes, table, "delete")
    )
    return _with_status(enriched, first_matching_case(rejection_rules, APPLIED))


def _validate_rekeys(tables: Tables, table: Table, changes: DataFrame) -> DataFrame:
    rekeys = _filter_changes(changes, table, "rekey").withColumn(
        "new_key", col("new_id").try_cast("long")
    )
    existing_ids = tables[table.name].select(
        col(table.key).alias("new_key"), lit(True).alias("taken")
    )
    enriched = lookup_join(
        _add_reference_info(tables, table, rekeys), existing_ids, "new_key", "left"
    )
    for key in ("row_key", "new_key"):
        enriched = lookup_join(
            enriched, count_by(rekeys, key, f"{key}_uses"), key, "left"
        )
    rejection_rules = {
        "unknown": ~col("is_stored"),
        "unavailable": col("taken") | col("new_key").isNull(),
        "conflicting": greatest("row_key_uses", "new_key_uses") > 1,
    }
    return _with_status(enriched, first_matching_case(rejection_rules, APPLIED))


def _filter_changes(changes: DataFrame, table: Table, action: str) -> DataFrame:
    return changes.where((col("table_name") == table.name) & (col("action") == action))


def _add_reference_info(tables: Tables, table: Table, changes: DataFrame) -> DataFrame:
    """Add ``is_stored`` (the target row exists) and ``n_children`` (rows referencing its id)."""
    child_references = union_all(
        tables[child.name].select(col(foreign_key.column).alias("row_key"))
        for child, foreign_key in get_child_tables(table)
    )
    existing_ids = (
        tables[table.name].select(table.key, lit(True)).toDF("row_key", "is_stored")
    )
    with_child_counts = lookup_join(
        changes, count_by(child_references, "row_key", "n_children"), "row_key", "left"
    )
    return lookup_join(with_child_counts, existing_ids, "row_key", "left").fillna(
        {"n_children": 0, "is_stored": False}
    )


def _with_status(changes: DataFrame, status: Column) -> DataFrame:
    n_children = col("n_children").cast("long")
    return changes.select(*CHANGES.columns, status.alias("status"), n_children)
