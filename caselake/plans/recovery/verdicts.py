"""Validate logged writes in bulk, with the same results as processing them sequentially.

Only two things depend on request order: which accounts exist and which client ids are in use. Once
those histories are known, every other request needs only a point-in-time lookup of its sender and
its client, so all of them can be validated at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from caselake.operators import forms
from caselake.operators.joins import lookup_join, union_all
from caselake.operators.sequences import as_of_join, with_row_numbers
from caselake.plans.accounts import changes as accounts
from caselake.plans.intake.requests import validate_new_clients
from caselake.plans.recovery.id_groups import TIME_COLUMNS
from caselake.plans.recovery.id_histories import build_id_histories
from caselake.schema import APP_USERS, CONTACTS
from caselake.sources.staging import materialize
from caselake.sources.tables import Tables, conform_to_schema


def judge_writes(
    requests: DataFrame,
    tables: Tables,
    last_client_id: int,
    last_user_id: int,
    max_group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return every request with its ``status`` and values, along with the client id histories.

    Each request's ``client_id`` is replaced by the client's final id after all requests.
    """
    # Run account and client id validation concurrently: they are independent chains of small jobs.
    with ThreadPoolExecutor(1) as pool:
        validate_accounts = inheritable_thread_target(requests.sparkSession)(
            _validate_against_accounts
        )
        accounts_future = pool.submit(validate_accounts, requests, tables, last_user_id)
        id_changes, histories = _validate_id_changes(
            requests, tables, last_client_id, max_group_size
        )
    account_requests, edits_and_contacts = accounts_future.result()
    client_requests = _validate_as_of(
        union_all([id_changes, edits_and_contacts]), tables, histories
    )
    return union_all([account_requests, client_requests]), histories


def filter_by_type(requests: DataFrame, *request_types: str) -> DataFrame:
    """Return the requests of the given types."""
    return requests.where(col("request_type").isin(*request_types))


def resolve_final_client_ids(df: DataFrame) -> DataFrame:
    """Replace ``state`` with the final ``client_id`` and a ``survives`` (not deleted) flag."""
    resolved_columns = {
        "client_id": coalesce("state.final_id", "client_id"),
        "survives": ~col("state.deleted").eqNullSafe(True),
    }
    return df.withColumns(resolved_columns).drop("state")


def _validate_id_changes(
    requests: DataFrame, tables: Tables, last_id: int, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Validate creates, deletes and rekeys, and build the client id histories.

    Checks against the state of each id are deferred to ``_validate_as_of``.
    """
    creates = validate_new_clients(filter_by_type(requests, "create_client"))
    creates = materialize(creates.drop("client_id", "new_client_id", "body"))
    is_rekey = col("request_type") == "rekey_client"
    changes = filter_by_type(requests, "delete_client", "rekey_client").drop("body")
    changes = changes.withColumn("new_client_id", when(is_rekey, col("new_client_id")))
    is_missing_id = col("client_id").isNull() | (
        is_rekey & col("new_client_id").isNull()
    )
    changes = forms.reject_forms(changes, no_client_id=is_missing_id)
    new_ids, histories = build_id_histories(
        forms.filter_accepted(creates),
        forms.filter_accepted(changes),
        tables,
        last_id,
        max_group_size,
    )
    creates = creates.join(new_ids, "request_id", "left")
    creates = forms.reject_forms(creates, no_id_left=col("client_id").isNull())
    return union_all([creates, changes]), histories


def _validate_against_accounts(
    requests: DataFrame, tables: Tables, last_user_id: int
) -> tuple[DataFrame, DataFrame]:
    """Validate registrations, logins, client edits and contacts.

    The client id checks for edits and contacts are deferred to ``_validate_as_of``.
    """
    users = tables["app_users"]
    registrations = accounts.validate_registrations(
        filter_by_type(requests, *accounts.INITIAL_ROLES), users
    )
    accepted_registrations = forms.filter_accepted(registrations).drop("user_id")
    new_accounts = materialize(
        with_row_numbers(
            accepted_registrations, TIME_COLUMNS, "user_id", last_user_id + 1
        )
    )
    logins = materialize(
        _validate_logins(filter_by_type(requests, "login"), users, new_accounts).drop(
            "body"
        )
    )
    role_grants = union_all([tables["app_user_roles"], new_accounts])
    edits = forms.validate_client_edits(
        filter_by_type(requests, "update_client"), role_grants
    )
    contacts = forms.validate_contact_requests(
        filter_by_type(requests, "add_contact"), role_grants
    )
    static_foreign_keys = [
        key for key in CONTACTS.foreign_keys if key.column != "client_id"
    ]
    edits_and_contacts = union_all(
        [edits, forms.check_foreign_keys(contacts, tables, static_foreign_keys)]
    )
    rejected_registrations = forms.filter_rejected(registrations).drop("body")
    return union_all([new_accounts, rejected_registrations, logins]), materialize(
        edits_and_contacts.drop("body")
    )


def _validate_logins(
    requests: DataFrame, users: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Validate logins, rejecting any that precede their account's creation as unknown."""
    logins = accounts.validate_logins(
        requests, users.unionByName(conform_to_schema(new_accounts, APP_USERS))
    )
    creation_times = new_accounts.select(
        col("user_id").alias("account_id"), array(*TIME_COLUMNS).alias("opened")
    )
    status = when(array(*TIME_COLUMNS) < col("opened"), "unknown_account").otherwise(
        col("status")
    )
    return lookup_join(logins, creation_times, "account_id", "left").withColumn(
        "status", status
    )


def _validate_as_of(
    requests: DataFrame, tables: Tables, histories: DataFrame
) -> DataFrame:
    """Validate requests against their client id's state at request time and resolve final ids.

    An id with no history keeps its stored state throughout. An id change succeeded if it is the
    request that set the state.
    """
    stored_ids = tables["client_records"].select(
        "client_id", lit(True).alias("is_stored")
    )
    requests = materialize(lookup_join(requests, stored_ids, "client_id", "left"))
    state_unchanged = ~col("state.set_by").eqNullSafe(col("request_id"))
    validated = forms.reject_forms(
        as_of_join(requests, histories, "client_id", TIME_COLUMNS),
        unknown_id=state_unchanged & ~coalesce("state.in_use", "is_stored", lit(False)),
        blocked=state_unchanged & (col("request_type") == "delete_client"),
        id_taken=state_unchanged & (col("request_type") == "rekey_client"),
    )
    return resolve_final_client_ids(validated)
