"""Access control reports: user roles, effective permissions and denied requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    sort_array,
    when,
)

from caselake.operators.forms import deduplicate_requests
from caselake.schema import ACCESS_POLICY
from caselake.sources.tables import Source, open_tables


def users_with_roles(
    spark: SparkSession, source: Source, email: str | None = None
) -> DataFrame:
    """List accounts with their comma-separated role names, optionally filtered by ``email``."""
    tables = open_tables(spark, source)
    users = tables["app_users"]
    if email is not None:
        users = users.where(lower("email") == lower(lit(email)))
    roles = tables["app_user_roles"].groupBy("user_id").agg(_role_list().alias("roles"))
    return (
        users.join(roles, "user_id", "left")
        .select("user_id", "email", "full_name", "is_active", "roles")
        .fillna("", "roles")
    )


def access_review(spark: SparkSession, source: Source) -> DataFrame:
    """List the active accounts with access to each protected resource and the granting roles."""
    tables = open_tables(spark, source)
    return (
        _expand_permissions(tables["app_user_roles"])
        .groupBy("user_id", "resource")
        .agg(_role_list().alias("granted_by"))
        .join(tables["app_users"].where("is_active"), "user_id")
        .select("resource", "user_id", "email", "granted_by")
    )


def denied_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Count each user's requests for protected resources that their roles do not allow.

    Unauthenticated requests are always denied and are grouped under a null ``user_id``.
    """
    tables = open_tables(spark, source)
    raw_requests = tables["app_requests"].drop("body", "client_id", "new_client_id")
    attempts = (
        deduplicate_requests(raw_requests, *ACCESS_POLICY)
        .groupBy("user_id", "request_type")
        .agg(
            count("*").alias("n_denied"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    permissions = _expand_permissions(tables["app_user_roles"]).withColumnRenamed(
        "resource", "request_type"
    )
    return attempts.join(permissions, ["user_id", "request_type"], "left_anti")


def _expand_permissions(grants: DataFrame) -> DataFrame:
    """Explode each distinct role grant into one row per ``resource`` the role can access."""
    allowed_resources = [
        when(col("role_name").isin(*roles), resource)
        for resource, roles in ACCESS_POLICY.items()
    ]
    permissions = grants.distinct().withColumn(
        "resource", explode(array(*allowed_resources))
    )
    return permissions.dropna(subset="resource")


def _role_list() -> Column:
    return array_join(sort_array(collect_set("role_name")), ",")
