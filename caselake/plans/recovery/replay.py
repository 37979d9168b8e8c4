"""Recover the tables by replaying the request log.

Replay applies the same rules as the individual jobs, and each request sees the effects of all
earlier ones. A new client gets the id after the high-water mark, so a valid create is never
rejected because of a rekey. A rekey cascades to the client's service links, assessments and
contacts. A delete leaves the contacts in place, as ``delete_clients`` does.

A replay checkpoints its validation results, and then each large table it has to rewrite, under
staging names in the target. The final commit swaps them all in atomically. An interrupted replay
resumes from the last checkpoint, unless another job has modified the target since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros, when

from caselake.operators import forms
from caselake.operators.joins import union_all
from caselake.plans import ledger
from caselake.plans.accounts import changes as accounts
from caselake.plans.recovery.id_groups import TIME_COLUMNS
from caselake.plans.recovery.id_histories import attach_initial_state
from caselake.plans.recovery.verdicts import (
    judge_writes,
    filter_by_type,
    resolve_final_client_ids,
)
from caselake.plans.upkeep.edits import (
    get_latest_edits,
    filter_newer_than_stored,
    overwrite_fields,
)
from caselake.schema import (
    APP_USER_ROLES,
    APP_USERS,
    CLIENT_RECORDS,
    CLIENT_SERVICES,
    CONTACTS,
    OUTCOMES,
)
from caselake.sources.staging import materialize
from caselake.sources.store import Transaction, TableStore, open_for_update
from caselake.sources.tables import Folder, Source, Tables, conform_to_schema

WRITE_REQUEST_TYPES = (
    *accounts.INITIAL_ROLES,
    "login",
    "create_client",
    "update_client",
    "delete_client",
    "rekey_client",
    "add_contact",
)
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

# Suffix for staging table names. It also keeps staged files under their table's directory.
_STAGING_SUFFIX = "/replayed"
_VERDICTS = f"request_verdicts{_STAGING_SUFFIX}"
_HISTORIES = f"client_id_histories{_STAGING_SUFFIX}"
_STAGED_VERSION_KEY = "replay.saved_at_version"


def replay_request_log(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    until: str | None = None,
    days_per_version: int | None = None,
    max_dependent_requests: int = 250_000,
) -> DataFrame:
    """Recover the tables by applying all logged writes in time order and return their statuses.

    Rejected requests go to ``replay_quarantine``. ``until`` sets the timestamp for point-in-time
    recovery, and ``days_per_version`` also publishes intermediate versions at that interval.
    ``max_dependent_requests`` limits how many id changes one task validates at a time; it does not
    affect the results.
    """
    store, tables = open_for_update(spark, source, target)
    if store.notes.get(_STAGED_VERSION_KEY) == store.version and _all_received_by(
        store[_VERDICTS], until
    ):
        _apply_validation_results(store, tables)
    finished = False
    while not finished:
        pending = ledger.get_unprocessed_requests(
            store, tables, *WRITE_REQUEST_TYPES
        ).where(_is_received_by(until))
        pending = materialize(pending.withColumn("at", unix_micros("received_at")))
        if "replay_request_log" in store and pending.isEmpty():
            break
        in_batch = (
            _is_within_first_days(pending, days_per_version)
            if days_per_version
            else lit(True)
        )
        _stage_validation_results(
            store, tables, pending.where(in_batch), max_dependent_requests
        )
        _apply_validation_results(store, tables)
        finished = pending.where(~in_batch).isEmpty()
    return store["replay_request_log"]


def _is_received_by(cutoff: str | None) -> Column:
    return col("received_at") <= lit(cutoff).cast("timestamp") if cutoff else lit(True)


def _all_received_by(requests: DataFrame, cutoff: str | None) -> bool:
    return requests.where(~_is_received_by(cutoff)).isEmpty()


def _is_within_first_days(requests: DataFrame, days: int) -> Column:
    start_micros = requests.agg(F.min("at")).first()[0] or 0
    return col("at") < start_micros + max(days, 1) * _MICROS_PER_DAY


def _stage_validation_results(
    store: TableStore, tables: Tables, requests: DataFrame, max_group_size: int
) -> None:
    with store.publish() as txn:
        for name in [name for name in txn.entries if name.endswith(_STAGING_SUFFIX)]:
            del txn.entries[name]
        last_ids = [
            ledger.get_id_high_water_mark(txn, tables, t)
            for t in (CLIENT_RECORDS, APP_USERS)
        ]
        validation_results, histories = judge_writes(
            requests, tables, *last_ids, max_group_size
        )
        txn.replace(_VERDICTS, validation_results)
        txn.replace(_HISTORIES, histories)
        txn.notes[_STAGED_VERSION_KEY] = txn.version


def _apply_validation_results(store: TableStore, tables: Tables) -> None:
    """Apply the staged results, writing each table at most once and skipping unchanged ones."""
    validation_results = store[_VERDICTS]
    histories = store[_HISTORIES]
    is_initial = col("at").isNull()
    state = col("state")
    any_rekeyed, any_deleted, max_id = histories.agg(
        bool_or(is_initial & (state["final_id"] != col("client_id"))),
        bool_or(is_initial & state["deleted"]),
        F.max(when(state["in_use"], col("client_id"))),
    ).first()
    child_tables = (CLIENT_SERVICES, OUTCOMES, CONTACTS)
    for table in child_tables:
        cascade_deletes = table is OUTCOMES
        if (
            any_rekeyed or cascade_deletes and any_deleted
        ) and table.name + _STAGING_SUFFIX not in store:
            with store.publish() as txn:
                remapped = _remap_existing_rows(
                    conform_to_schema(tables[table.name], table),
                    histories,
                    cascade_deletes,
                )
                txn.replace(table.name + _STAGING_SUFFIX, remapped)
                txn.notes[_STAGED_VERSION_KEY] = txn.version
    with store.publish() as txn:
        for table in child_tables:
            if table.name + _STAGING_SUFFIX in store:
                txn.entries[table.name] = txn.entries.pop(table.name + _STAGING_SUFFIX)
            ledger.copy_table_if_missing(txn, tables, table)
        _write_log(txn, tables, validation_results)
        _write_accounts(txn, tables, forms.filter_accepted(validation_results))
        _write_clients(
            txn, tables, forms.filter_accepted(validation_results), histories
        )
        _write_contacts(txn, tables, forms.filter_accepted(validation_results))
        high_water_key = ledger.high_water_mark_key(CLIENT_RECORDS)
        txn.notes[high_water_key] = max(
            n for n in (txn.notes[high_water_key], max_id) if n is not None
        )
        del (
            txn.entries[_VERDICTS],
            txn.entries[_HISTORIES],
            txn.notes[_STAGED_VERSION_KEY],
        )


def _remap_existing_rows(
    df: DataFrame, histories: DataFrame, cascade_deletes: bool
) -> DataFrame:
    """Remap rows to their final client ids; if ``cascade_deletes``, drop deleted clients' rows."""
    remapped = resolve_final_client_ids(attach_initial_state(df, histories))
    return remapped.where(col("survives") | lit(not cascade_deletes)).select(df.columns)


def _write_log(txn: Transaction, tables: Tables, validation_results: DataFrame) -> None:
    statuses = validation_results.select(
        "request_id", "request_type", forms.final_status()
    )
    txn.append("replay_request_log", statuses)
    original_requests = forms.deduplicate_requests(
        tables["app_requests"], *WRITE_REQUEST_TYPES
    )
    rejection_reasons = forms.filter_rejected(validation_results).select(
        "request_id", "status"
    )
    txn.append(
        "replay_quarantine", original_requests.join(rejection_reasons, "request_id")
    )


def _write_accounts(txn: Transaction, tables: Tables, accepted: DataFrame) -> None:
    new_accounts = filter_by_type(accepted, *accounts.INITIAL_ROLES)
    users = tables["app_users"].unionByName(conform_to_schema(new_accounts, APP_USERS))
    users_with_logins = accounts.with_logins(users, filter_by_type(accepted, "login"))
    txn.replace("app_users", conform_to_schema(users_with_logins, APP_USERS))
    ledger.append_rows(txn, tables, APP_USER_ROLES, new_accounts)
    txn.notes[ledger.high_water_mark_key(APP_USERS)] += new_accounts.count()


def _write_clients(
    txn: Transaction, tables: Tables, accepted: DataFrame, histories: DataFrame
) -> None:
    retained_requests = accepted.where("survives")
    existing_clients = tables["client_records"]
    new_clients = filter_by_type(retained_requests, "create_client").withColumn(
        "is_active", lit(True)
    )
    clients = union_all(
        [
            _remap_existing_rows(existing_clients, histories, True),
            conform_to_schema(new_clients, CLIENT_RECORDS),
        ]
    )
    if "client_edits" in txn.entries:
        existing_edits = txn.read("client_edits").join(
            existing_clients, "client_id", "left_semi"
        )
        txn.replace(
            "client_edits", _remap_existing_rows(existing_edits, histories, True)
        )
    latest_edits = get_latest_edits(filter_by_type(retained_requests, "update_client"))
    newer_edits = filter_newer_than_stored(
        txn, "client_edits", latest_edits, "client_id"
    )
    txn.merge("client_edits", newer_edits, ["client_id"])
    txn.replace("client_records", overwrite_fields(clients, newer_edits))


def _write_contacts(txn: Transaction, tables: Tables, accepted: DataFrame) -> None:
    new_contacts = filter_by_type(accepted, "add_contact").withColumn(
        "entered_at", col("received_at")
    )
    value_columns = [name for name in CONTACTS.columns if name != CONTACTS.key]
    contacts_with_ids = ledger.assign_new_ids(
        txn,
        tables,
        CONTACTS,
        new_contacts.select(*value_columns, *TIME_COLUMNS),
        TIME_COLUMNS,
    )
    ledger.append_rows(txn, tables, CONTACTS, contacts_with_ids)
