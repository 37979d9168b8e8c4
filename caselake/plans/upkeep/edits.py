"""Client record updates. A form always overwrites all six fields, so omitted fields become null.

Each request is validated once, against the table's state at that time. The applied form is stored
with its timestamp, so that an older, late-arriving form cannot overwrite it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from caselake.functions.text import clean_lower
from caselake.functions.values import first_matching_case
from caselake.operators import forms
from caselake.operators.joins import lookup_join, union_all
from caselake.operators.ranking import first_per_group
from caselake.operators.sequences import group_and_sort
from caselake.plans import ledger
from caselake.schema import CLIENT_FIELDS, CLIENT_RECORDS
from caselake.sources.staging import CheckpointFn, materialize
from caselake.sources.store import Transaction, open_for_update
from caselake.sources.tables import Folder, Source, conform_to_schema, open_tables


def update_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Apply each client's latest valid edit and return all clients with the applied request id."""
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "update_client")
    with store.publish() as txn:
        edits_to_apply = validate_and_log_edits(txn, tables, requests)
        txn.replace(
            "client_records", overwrite_fields(tables["client_records"], edits_to_apply)
        )
    return (
        store["client_records"]
        .join(
            store["client_edits"].select("client_id", "request_id"), "client_id", "left"
        )
        .select("client_id", *CLIENT_FIELDS, "request_id")
    )


def upsert_clients_by_key(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Upsert new-client forms by external key to avoid creating duplicate clients.

    Returns the latest valid form per key, with its client id and change type (inserted, updated
    or unchanged). If several existing records share a key, the oldest is updated.
    """
    store, tables = open_for_update(spark, source, target)
    clients = tables["client_records"]
    requests = ledger.get_unprocessed_requests(store, tables, "create_client")
    parsed = forms.parse_request_forms(requests, CLIENT_FIELDS)
    validated = materialize(forms.validate_client_forms(parsed, require_key=True))
    accepted = forms.filter_accepted(validated).select(
        _match_key(), *CLIENT_FIELDS, *forms.REQUEST_ORDER
    )
    change_type = col("change")
    with store.publish() as txn:
        _append_log_and_quarantine(txn, "client_upsert", validated)
        latest = first_per_group(accepted, ["match_key"], forms.newest_request_first())
        forms_to_apply = filter_newer_than_stored(
            txn, "client_upserts", latest, "match_key"
        )
        matched = materialize(_match_by_key(forms_to_apply, clients))
        inserts = matched.where(change_type == "inserted").withColumn(
            "is_active", lit(True)
        )
        new_clients = ledger.assign_new_ids(
            txn, tables, CLIENT_RECORDS, inserts, ["request_id"]
        )
        updated = overwrite_fields(clients, matched.where(change_type == "updated"))
        txn.replace(
            "client_records",
            updated.unionByName(conform_to_schema(new_clients, CLIENT_RECORDS)),
        )
        upserts = matched.where(change_type != "inserted").unionByName(
            new_clients.drop("is_active")
        )
        txn.merge("client_upserts", upserts, ["match_key"])
    return store["client_upserts"].select(
        "match_key", "client_id", "change", *CLIENT_FIELDS
    )


def housing_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each client's housing status history from edit requests as SCD Type 2 periods.

    The first period holds the stored status and has a null ``valid_from``; the last has a null
    ``valid_to``. Statuses are trimmed and lowercased before comparison, and an edit that repeats
    the current status does not start a new period.
    """
    tables = open_tables(spark, source)
    stored = tables["client_records"].select("client_id", "housing_status")
    requests = forms.deduplicate_requests(tables["app_requests"], "update_client")
    matched = lookup_join(
        requests, stored.select("client_id"), "client_id", "left_semi"
    )
    edits = forms.filter_accepted(
        forms.parse_request_bodies(matched, {"housing_status": "string"})
    )
    status = col("housing_status")
    status_events = union_all(
        [stored, edits.select(*stored.columns, *forms.REQUEST_ORDER)]
    )
    status_events = materialize(
        status_events.withColumn("housing_status", clean_lower(status))
    )
    periods = (
        group_and_sort(status_events, ["client_id"], forms.REQUEST_ORDER)
        .previous("before", status)
        .where(col("request_id").isNull() | ~status.eqNullSafe(col("before")))
        .number("version_no")
        .following("valid_to", col("received_at"))
    )
    return periods.rows().select(
        "client_id",
        col("version_no").cast("int"),
        "housing_status",
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def validate_and_log_edits(
    txn: Transaction,
    tables: Tables,
    requests: DataFrame,
    checkpoint: CheckpointFn = materialize,
) -> DataFrame:
    """Validate and log a batch of unprocessed edit requests, and return the edits to apply."""
    edits = forms.validate_client_edits(requests, tables["app_user_roles"])
    validated = checkpoint(forms.check_client_exists(edits, tables, checkpoint))
    _append_log_and_quarantine(txn, "client_edit", validated, "client_id")
    latest = get_latest_edits(forms.filter_accepted(validated))
    edits_to_apply = filter_newer_than_stored(
        txn, "client_edits", latest, "client_id", checkpoint
    )
    txn.merge("client_edits", edits_to_apply, ["client_id"])
    return edits_to_apply


def filter_newer_than_stored(
    txn: Transaction,
    table_name: str,
    incoming: DataFrame,
    key: str,
    checkpoint: CheckpointFn = materialize,
) -> DataFrame:
    """Return incoming forms whose ``key`` has no row, or only an older one, in ``table_name``."""
    if table_name not in txn.entries:
        return incoming
    incoming = checkpoint(incoming)
    request_order = struct(*forms.REQUEST_ORDER)
    stored = txn.read(table_name, incoming.select(key)).select(
        key, request_order.alias("stored_time")
    )
    is_newer = col("stored_time").isNull() | (request_order > col("stored_time"))
    return checkpoint(
        incoming.join(stored, key, "left").where(is_newer).drop("stored_time")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each client."""
    edit_values = edits.select("client_id", *CLIENT_FIELDS, *forms.REQUEST_ORDER)
    return first_per_group(edit_values, ["client_id"], forms.newest_request_first())


def overwrite_fields(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite the six form fields from ``edits``, which must have at most one row per client."""
    edit_structs = edits.select("client_id", struct(*CLIENT_FIELDS).alias("edit"))
    edit = col("edit")
    fields = {
        name: when(edit.isNull(), col(name)).otherwise(edit[name])
        for name in CLIENT_FIELDS
    }
    return conform_to_schema(
        clients.join(edit_structs, "client_id", "left").withColumns(fields),
        CLIENT_RECORDS,
    )


def _append_log_and_quarantine(
    txn: Transaction, table_prefix: str, validated: DataFrame, *extra_columns: str
) -> None:
    txn.append(
        f"{table_prefix}_request_log",
        validated.select("request_id", forms.final_status()),
    )
    rejected = forms.filter_rejected(validated).select(
        *extra_columns, *ledger.REQUEST_QUARANTINE_COLUMNS
    )
    txn.append(f"{table_prefix}_quarantine", rejected)


def _match_key() -> Column:
    return clean_lower(col("external_client_key")).alias("match_key")


def _match_by_key(incoming: DataFrame, clients: DataFrame) -> DataFrame:
    fields = struct(*CLIENT_FIELDS)
    stored = clients.select(_match_key(), "client_id", fields.alias("stored"))
    change_type = first_matching_case(
        {"inserted": col("client_id").isNull(), "unchanged": fields == col("stored")},
        "updated",
    )
    oldest = first_per_group(stored, ["match_key"], ["client_id"])
    return (
        incoming.join(oldest, "match_key", "left")
        .withColumn("change", change_type)
        .drop("stored")
    )
