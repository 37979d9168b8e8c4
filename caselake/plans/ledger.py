"""State tracking for jobs that modify tables: processed-input logs and id high-water marks.

Both are committed in the same version as the rows they describe, which makes reruns idempotent,
even after a crash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.operators.forms import (
    LINE_ORDER,
    deduplicate_requests,
    final_status,
    filter_rejected,
)
from caselake.operators.joins import prefilter_parent, union_all
from caselake.operators.sequences import with_row_numbers
from caselake.schema import Table
from caselake.sources.staging import CheckpointFn, materialize
from caselake.sources.store import Transaction, TableStore
from caselake.sources.tables import Tables, conform_to_schema

REQUEST_QUARANTINE_COLUMNS = (
    "request_id",
    "received_at",
    "user_id",
    "request_type",
    "body",
    "status",
)
LINE_QUARANTINE_COLUMNS = ("file_id", "line_no", "line_text", "status")


def get_unprocessed_requests(
    store: TableStore, tables: Tables, *request_types: str
) -> DataFrame:
    """Return the deduplicated requests of the given types not yet logged in this store."""
    return filter_unprocessed(
        store, deduplicate_requests(tables["app_requests"], *request_types)
    )


def filter_unprocessed(store: TableStore, requests: DataFrame) -> DataFrame:
    """Return the ``requests`` that no batch job or stream has logged in this store yet."""
    logs = [
        store[name].select("request_id")
        for name in store
        if name.endswith("_request_log")
    ]
    if not logs:
        return requests
    processed_ids = prefilter_parent(union_all(logs), requests, "request_id")
    return requests.join(processed_ids, "request_id", "left_anti")


def get_id_high_water_mark(txn: Transaction, tables: Tables, table: Table) -> int:
    """Return the highest id ever used in ``table``, and record it in ``txn`` for later runs."""
    max_id = tables[table.name].agg(F.max(table.key)).first()[0]
    candidates = [
        n for n in (max_id, txn.notes.get(high_water_mark_key(table))) if n is not None
    ]
    txn.notes[high_water_mark_key(table)] = max(candidates, default=0)
    return txn.notes[high_water_mark_key(table)]


def high_water_mark_key(table: Table) -> str:
    """Return the store metadata key for the id high-water mark of ``table``."""
    return f"{table.name}.last_id"


def assign_new_ids(
    txn: Transaction,
    tables: Tables,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    checkpoint: CheckpointFn = materialize,
) -> DataFrame:
    """Assign the next consecutive ids of ``table`` to ``df``; deleted rows' ids are not reused.

    The result is checkpointed, so the table and log writes do not each recompute the ids.
    """
    last_id = get_id_high_water_mark(txn, tables, table)
    txn.notes[high_water_mark_key(table)] = last_id + df.count()
    return checkpoint(
        with_row_numbers(df.drop(table.key), order_by, table.key, last_id + 1)
    )


def copy_table_if_missing(txn: Transaction, tables: Tables, table: Table) -> None:
    """Copy a table from the source into the store, unless it already exists there."""
    if table.name not in txn.entries:
        txn.replace(table.name, conform_to_schema(tables[table.name], table))


def append_rows(txn: Transaction, tables: Tables, table: Table, df: DataFrame) -> None:
    """Append ``df`` to the store's copy of a table, filling missing columns with null."""
    copy_table_if_missing(txn, tables, table)
    txn.append(table.name, conform_to_schema(df, table))


def log_requests(
    txn: Transaction, prefix: str, validated: DataFrame, accepted_values: DataFrame
) -> None:
    """Log the ``validated`` requests, including the stored values of the accepted ones.

    ``<prefix>_log`` gets every status, and ``<prefix>_quarantine`` the raw rejected requests.
    """
    _append_log_and_quarantine(
        txn,
        prefix,
        filter_rejected(validated).select(*REQUEST_QUARANTINE_COLUMNS),
        ["request_id"],
        accepted_values,
    )


def log_lines(
    txn: Transaction, prefix: str, validated: DataFrame, accepted_values: DataFrame
) -> None:
    """Like :func:`log_requests`, for uploaded lines."""
    _append_log_and_quarantine(
        txn,
        prefix,
        filter_rejected(validated).select(*LINE_QUARANTINE_COLUMNS),
        LINE_ORDER,
        accepted_values,
    )


def _append_log_and_quarantine(
    txn: Transaction,
    prefix: str,
    quarantined: DataFrame,
    key_columns: Sequence[str],
    accepted_values: DataFrame,
) -> None:
    log = union_all([quarantined.select(*key_columns, "status"), accepted_values])
    txn.append(f"{prefix}_log", log.withColumn("status", final_status()))
    txn.append(f"{prefix}_quarantine", quarantined)
