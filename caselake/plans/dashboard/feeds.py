"""The three KPI feeds. Contact totals include both active and inactive clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from caselake.functions.text import fold
from caselake.functions.values import minutes_to_hours, month_start
from caselake.operators.joins import count_by, lookup_join
from caselake.sources.tables import Source, open_tables

# Maximum number of rows the dashboard loads from each monthly view.
ORG_FEED_ROW_LIMIT = 24
PROGRAM_FEED_ROW_LIMIT = 500


def org_monthly_feed(
    spark: SparkSession, source: Source, limit: int | None = ORG_FEED_ROW_LIMIT
) -> DataFrame:
    """Return clients, contacts and hours for the latest months, or all if ``limit`` is None."""
    contacts = open_tables(spark, source)["contacts"]
    if limit is not None:
        contacts = _filter_to_latest_months(
            contacts, contacts.select(month_start()).distinct(), limit
        )
    return _apply_limit(
        aggregate_org_monthly(contacts).orderBy(desc("month_start")), limit
    )


def program_monthly_feed(
    spark: SparkSession, source: Source, limit: int | None = PROGRAM_FEED_ROW_LIMIT
) -> DataFrame:
    """Return clients, contacts and minutes per program and month, latest first and then by name.

    The limit applies to rows, so the oldest month may be partial; ``limit=None`` returns all months.
    """
    tables = open_tables(spark, source)
    contacts = tables["contacts"]
    programs = tables["programs"].select("program_id", "program_name")
    if limit is not None:
        program_months = contacts.select("program_id", month_start()).distinct()
        contacts = _filter_to_latest_months(
            contacts, program_months.join(programs, "program_id"), limit
        )
    monthly_metrics = programs.join(aggregate_program_monthly(contacts), "program_id")
    return _apply_limit(monthly_metrics.orderBy(*program_feed_order()), limit)


def org_monthly_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return clients, contacts and hours for every month, with no row limit."""
    return org_monthly_feed(spark, source, limit=None)


def program_monthly_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return clients, contacts and minutes for every program and month, with no row limit."""
    return program_monthly_feed(spark, source, limit=None)


def staff_caseload(
    spark: SparkSession, source: Source, since: str | None = None
) -> DataFrame:
    """Count the active clients seen by each active staff member, optionally ``since`` a date."""
    tables = open_tables(spark, source)
    contacts = tables["contacts"].where(col("staff_id").isNotNull())
    if since:
        contacts = contacts.where(col("service_date") >= lit(since).cast("date"))
    staff_client_pairs = contacts.select("staff_id", "client_id").distinct()
    active_clients = tables["client_records"].where("is_active").select("client_id")
    active_pairs = lookup_join(
        staff_client_pairs, active_clients, "client_id", profile=contacts
    )
    return (
        tables["staff_records"]
        .where("is_active")
        .select("staff_id", "full_name")
        .join(count_by(active_pairs, "staff_id", "active_caseload"), "staff_id", "left")
        .fillna(0, "active_caseload")
        .orderBy(desc("active_caseload"), fold(col("full_name")), "staff_id")
    )


def aggregate_org_monthly(contacts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate clients, contacts and hours by month, plus any ``extra_aggs``."""
    return contacts.groupBy(month_start()).agg(
        count_distinct("client_id").alias("unique_clients_served"),
        count("*").alias("total_service_contacts"),
        minutes_to_hours(F.sum("duration_minutes")).alias("total_hours"),
        *extra_aggs,
    )


def aggregate_program_monthly(contacts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate clients, contacts and minutes by program and month, plus any ``extra_aggs``."""
    return contacts.groupBy("program_id", month_start()).agg(
        count_distinct("client_id").alias("unique_clients_served"),
        count("*").alias("total_contacts"),
        F.sum("duration_minutes").alias("total_minutes"),
        *extra_aggs,
    )


def program_feed_order() -> list[Column]:
    """Return the sort keys: latest month first, then program name ignoring case and accents."""
    return [desc("month_start"), fold(col("program_name")), col("program_id")]


def _filter_to_latest_months(
    contacts: DataFrame, group_keys: DataFrame, limit: int
) -> DataFrame:
    """Filter contacts to the months covered by the latest ``limit`` rows of ``group_keys``.

    Listing group keys is cheap but counting distinct clients is expensive, so older months are
    filtered out at the scan instead of being aggregated and then discarded.
    """
    cutoff_month = (
        group_keys.orderBy(desc("month_start")).limit(limit).agg(F.min("month_start"))
    )
    return contacts.where(col("service_date") >= cutoff_month.scalar())


def _apply_limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)
