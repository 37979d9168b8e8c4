"""Reports on services.

An event is one session, and a service link associates it with one client and one staff member.
Each link counts as one delivered service, so a group session is counted multiple times and an
unattended session is not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, desc

from caselake.functions.values import (
    allowed_value_position,
    canonicalize_value,
    rounded_ratio,
)
from caselake.operators.joins import lookup_join_all
from caselake.plans.reports.inputs import as_report_inputs
from caselake.schema import SERVICE_TYPES, STAFF_ROLES
from caselake.sources.tables import Source, open_tables


def service_detail(spark: SparkSession, source: Source) -> DataFrame:
    """List every delivered service with its client's housing status, event details and staff role.

    Links with no matching client, event or staff member are excluded. Rows are sorted oldest first.
    """
    tables = open_tables(spark, source)
    lookup_tables = {
        "staff_id": tables["staff_records"].select(
            "staff_id", col("role").alias("staff_role")
        ),
        "client_id": tables["client_records"].select("client_id", "housing_status"),
        "service_id": tables["service_events"],
    }
    detail = lookup_join_all(tables["client_services"], lookup_tables).select(
        "client_service_id",
        "client_id",
        "housing_status",
        "service_type",
        "service_date",
        "duration_minutes",
        "staff_role",
    )
    return detail.orderBy("service_date", "client_service_id")


def services_per_client(spark: SparkSession, source: Source) -> DataFrame:
    """Count services per client, highest count first; clients with no services get 0."""
    counts = as_report_inputs(spark, source).services_per_client
    return counts.orderBy(desc("total_services"), "client_id")


def services_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered services by type, highest count first, with ties in schema order."""
    counts = as_report_inputs(spark, source).links_per_type_and_day
    return (
        counts.groupBy(_canonicalize_category("service_type", SERVICE_TYPES))
        .agg(F.sum("n_links").alias("total_services"))
        .orderBy(
            desc("total_services"), *_category_sort_order("service_type", SERVICE_TYPES)
        )
    )


def services_by_staff_role(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered services by staff role, highest count first, with ties in schema order."""
    counts = as_report_inputs(spark, source).links_per(
        "staff_records", "staff_id", ["role"]
    )
    return (
        counts.groupBy(_canonicalize_category("role", STAFF_ROLES))
        .agg(F.sum("n_links").alias("services_delivered"))
        .orderBy(desc("services_delivered"), *_category_sort_order("role", STAFF_ROLES))
    )


def monthly_service_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered services by calendar month; undated events are grouped under a null month."""
    counts = as_report_inputs(spark, source).links_per_type_and_day
    return (
        counts.groupBy(date_format("service_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("n_links").alias("total_services"))
        .orderBy("year_month")
    )


def duration_by_service_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average, min and max duration per service type, including unattended events."""
    events = open_tables(spark, source)["service_events"]
    minutes = col("duration_minutes")
    return (
        events.where(minutes.isNotNull())
        .groupBy(_canonicalize_category("service_type", SERVICE_TYPES))
        .agg(
            rounded_ratio(F.sum(minutes), count("*"), 1)
            .cast("double")
            .alias("avg_minutes"),
            F.min(minutes).alias("min_minutes"),
            F.max(minutes).alias("max_minutes"),
        )
        .orderBy(
            desc("avg_minutes"), *_category_sort_order("service_type", SERVICE_TYPES)
        )
    )


def _canonicalize_category(column_name: str, allowed_values: Sequence[str]) -> Column:
    return canonicalize_value(col(column_name), allowed_values).alias(column_name)


def _category_sort_order(
    column_name: str, allowed_values: Sequence[str]
) -> list[Column]:
    return [
        allowed_value_position(col(column_name), allowed_values).asc_nulls_last(),
        col(column_name),
    ]
