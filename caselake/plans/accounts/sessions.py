"""Session audit that matches authenticated requests to a prior login."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, struct

from caselake.functions.values import first_matching_case
from caselake.operators import forms
from caselake.operators.sequences import as_of_join
from caselake.plans.accounts.changes import INITIAL_ROLES, validate_logins
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables


def audit_request_sign_ins(
    spark: SparkSession, source: Source, session_hours: int = 12
) -> DataFrame:
    """Match each authenticated request to its account's latest login and check session expiry.

    A session is valid from the login time (inclusive) until ``session_hours`` later (exclusive).
    For logins with the same timestamp, the highest request id is treated as the latest.
    """
    tables = open_tables(spark, source)
    raw_requests = tables["app_requests"]
    logins = validate_logins(
        forms.deduplicate_requests(raw_requests, "login"), tables["app_users"]
    )
    sessions = forms.filter_accepted(logins).select(
        col("account_id").alias("user_id"),
        *forms.REQUEST_ORDER,
        struct(*forms.REQUEST_ORDER).alias("state"),
    )
    needs_session = ~col("request_type").isin("login", *INITIAL_ROLES)
    authenticated = raw_requests.where(needs_session & col("user_id").isNotNull())
    requests = materialize(
        authenticated.select("user_id", *forms.REQUEST_ORDER).distinct()
    )
    joined = as_of_join(
        requests, materialize(sessions), "user_id", ["received_at"], ["request_id"]
    )
    expiry = col("state.received_at") + make_dt_interval(hours=lit(session_hours))
    status = first_matching_case(
        {"no_sign_in": col("state").isNull(), "expired": col("received_at") >= expiry},
        "covered",
    )
    login_request_id = col("state.request_id").alias("login_request_id")
    return joined.select(
        "request_id", "user_id", login_request_id, status.alias("status")
    )
