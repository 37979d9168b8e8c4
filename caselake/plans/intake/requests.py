"""Ingest new clients and contacts from the JSON forms in the request log.

Each job returns its log: one row per request with its status and, if accepted, the stored values
and new id. Ids are assigned in the order in which requests were received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caselake.operators import forms
from caselake.plans import ledger
from caselake.schema import CLIENT_FIELDS, CLIENT_RECORDS, CONTACTS
from caselake.sources.staging import CheckpointFn, materialize
from caselake.sources.store import Transaction, TableStore, open_for_update
from caselake.sources.tables import Folder, Source, Tables


def create_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Create clients from any authenticated user's forms; first and last name are required."""
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "create_client")
    return _insert_clients(store, tables, validate_new_clients(requests))


def create_keyed_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Create clients with strict validation: require client edit permission and a client key."""
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "create_client")
    role_checked = forms.check_role(requests, tables["app_user_roles"], "update_client")
    parsed = forms.parse_request_forms(role_checked, CLIENT_FIELDS)
    return _insert_clients(
        store, tables, forms.validate_client_forms(parsed, require_key=True)
    )


def record_contacts(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    before: str | None = None,
) -> DataFrame:
    """Record service contacts, validating the sender's role, field values and foreign keys.

    With ``before``, requests received at or after that time are left for a later run or a stream.
    """
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, "add_contact")
    if before:
        requests = requests.where(col("received_at") < lit(before).cast("timestamp"))
    with store.publish() as txn:
        add_contacts(txn, tables, requests, "batch")
    return store["contact_request_log"].drop("recorded_by")


def add_contacts(
    txn: Transaction,
    tables: Tables,
    requests: DataFrame,
    recorded_by: str,
    checkpoint: CheckpointFn = materialize,
) -> None:
    """Validate unprocessed ``requests``, append the accepted contacts, and log every request."""
    ledger.copy_table_if_missing(txn, tables, CONTACTS)
    parsed = forms.validate_contact_requests(requests, tables["app_user_roles"])
    validated = checkpoint(
        forms.check_foreign_keys(parsed, tables, CONTACTS.foreign_keys, checkpoint)
    )
    accepted = forms.filter_accepted(validated).withColumn(
        "entered_at", col("received_at")
    )
    new_contacts = ledger.assign_new_ids(
        txn, tables, CONTACTS, accepted, forms.REQUEST_ORDER, checkpoint
    )
    ledger.append_rows(txn, tables, CONTACTS, new_contacts)
    recorded_by_col = lit(recorded_by).alias("recorded_by")
    accepted_values = new_contacts.select(
        "request_id", CONTACTS.key, *forms.CONTACT_FIELDS, "notes_ref", recorded_by_col
    )
    ledger.log_requests(txn, "contact_request", validated, accepted_values)


def validate_new_clients(requests: DataFrame) -> DataFrame:
    """Validate create requests under the default rules: any authenticated user, key optional."""
    auth_checked = forms.reject_forms(requests, unauthorized=col("user_id").isNull())
    parsed = forms.parse_request_forms(auth_checked, CLIENT_FIELDS)
    return forms.validate_client_forms(parsed, require_key=False)


def _insert_clients(
    store: TableStore, tables: Tables, validated: DataFrame
) -> DataFrame:
    with store.publish() as txn:
        ledger.copy_table_if_missing(txn, tables, CLIENT_RECORDS)
        validated = materialize(validated)
        accepted = forms.filter_accepted(validated).withColumn("is_active", lit(True))
        new_clients = ledger.assign_new_ids(
            txn, tables, CLIENT_RECORDS, accepted, forms.REQUEST_ORDER
        )
        ledger.append_rows(txn, tables, CLIENT_RECORDS, new_clients)
        accepted_values = new_clients.select("request_id", "client_id", *CLIENT_FIELDS)
        ledger.log_requests(txn, "client_request", validated, accepted_values)
    return store["client_request_log"]
