"""Registrations and logins. Emails are matched case-insensitively and stored as submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, greatest, lit, lower

from caselake.functions.text import empty_to_null
from caselake.operators import forms
from caselake.operators.joins import lookup_join
from caselake.operators.ranking import first_per_group
from caselake.plans import ledger
from caselake.schema import APP_USER_ROLES, APP_USERS
from caselake.sources.staging import materialize
from caselake.sources.store import open_for_update
from caselake.sources.tables import Folder, Source, conform_to_schema

# Maps each request type that creates an account to the role it grants.
INITIAL_ROLES = {"register": "Staff", "bootstrap_admin": "Admin"}


def register_users(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Create an account with one role for each new email and return each request's status."""
    store, tables = open_for_update(spark, source, target)
    requests = ledger.get_unprocessed_requests(store, tables, *INITIAL_ROLES)
    with store.publish() as draft:
        ledger.copy_table_if_missing(draft, tables, APP_USERS)
        ledger.copy_table_if_missing(draft, tables, APP_USER_ROLES)
        validated = validate_registrations(requests, tables["app_users"])
        accepted = forms.filter_accepted(validated)
        new_users = ledger.assign_new_ids(
            draft, tables, APP_USERS, accepted, forms.REQUEST_ORDER
        )
        ledger.append_rows(draft, tables, APP_USERS, new_users)
        ledger.append_rows(draft, tables, APP_USER_ROLES, new_users)
        log_values = new_users.select(
            "request_id", "user_id", "email", "full_name", "role_name"
        )
        ledger.log_requests(draft, "account_request", validated, log_values)
    return store["account_request_log"]


def apply_logins(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Update each account's last login time and count its successful logins."""
    store, tables = open_for_update(spark, source, target)
    users = tables["app_users"]
    logins = validate_logins(
        forms.deduplicate_requests(tables["app_requests"], "login"), users
    )
    updated_users = materialize(with_logins(users, forms.filter_accepted(logins)))
    with store.publish() as draft:
        draft.replace("app_users", conform_to_schema(updated_users, APP_USERS))
    return updated_users.select("user_id", "last_login_at", "n_logins")


def validate_registrations(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accept the first complete request for each unregistered email and reject the rest."""
    parsed = forms.parse_request_bodies(
        requests, {"email": "string", "full_name": "string"}
    )
    is_incomplete = (
        empty_to_null(col("email")).isNull() | empty_to_null(col("full_name")).isNull()
    )
    parsed = forms.reject_forms(parsed, missing=is_incomplete).withColumn(
        "address", lower("email")
    )
    new_registrations = (
        first_per_group(forms.filter_accepted(parsed), ["address"], forms.REQUEST_ORDER)
        .join(
            users.select(lower("email").alias("address")).distinct(),
            "address",
            "left_anti",
        )
        .select("request_id", lit(True).alias("is_active"))
    )
    role_map = create_map(
        *[lit(name) for pair in INITIAL_ROLES.items() for name in pair]
    )
    flagged = parsed.join(new_registrations, "request_id", "left")
    validated = forms.reject_forms(flagged, exists=col("is_active").isNull())
    return materialize(validated.withColumn("role_name", role_map[col("request_type")]))


def parse_logins(requests: DataFrame) -> DataFrame:
    """Parse ``email`` (lowercased, null if empty) and ``password_ok`` from login requests."""
    parsed = forms.parse_request_bodies(
        requests, {"email": "string", "password_ok": "boolean"}
    )
    return parsed.withColumn("email", lower(empty_to_null(col("email"))))


def validate_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate logins and add ``account_id``, using the oldest account if an email is shared."""
    accounts = users.select(
        lower("email").alias("email"), col("user_id").alias("account_id"), "is_active"
    )
    oldest_accounts = first_per_group(accounts, ["email"], ["account_id"])
    return forms.reject_forms(
        lookup_join(parse_logins(requests), oldest_accounts, "email", "left"),
        missing=col("email").isNull(),
        unknown_account=col("account_id").isNull(),
        inactive=~col("is_active").eqNullSafe(True),
        wrong_password=~col("password_ok").eqNullSafe(True),
    )


def with_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Apply successful ``logins`` to ``users``; ``last_login_at`` never decreases."""
    login_stats = logins.groupBy(col("account_id").alias("user_id")).agg(
        F.max("received_at").alias("newest"), count("*").alias("n_logins")
    )
    return (
        users.join(login_stats, "user_id", "left")
        .withColumn("last_login_at", greatest("last_login_at", "newest"))
        .fillna(0, "n_logins")
        .drop("newest")
    )
