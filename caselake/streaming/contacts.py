"""Streaming metrics on contacts.

Structured Streaming does not support exact distinct counts. Instead, the state store tracks which
clients have been counted, with one small entry per client and group, and the stored totals are
incremented for each new client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, when

from caselake.functions.values import minutes_to_hours, month_start
from caselake.operators.joins import lookup_join
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, open_tables
from caselake.streaming.runner import (
    MicroBatch,
    Pace,
    is_new_group,
    read_stream,
    run_stream,
    with_batch_time,
)


def stream_org_monthly(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain monthly totals of unique clients, contacts and hours, including late contacts."""
    store = open_store(spark, target)
    contacts_df = with_batch_time(read_stream(spark, source, "contacts", pace))
    # Rows with a null client_id hold the running totals for the whole month.
    updates_df = (
        contacts_df.select("*", month_start())
        .groupingSets(
            [["month_start", "client_id"], ["month_start"]], "month_start", "client_id"
        )
        .agg(
            is_new_group().alias("is_new"),
            count("*").alias("contacts"),
            F.sum("duration_minutes").alias("minutes"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        is_month_total = col("client_id").isNull()
        batch_metrics_df = batch.rows.groupBy("month_start").agg(
            count_if(col("is_new") & ~is_month_total).alias("unique_clients_served"),
            F.max(when(is_month_total, col("contacts"))).alias(
                "total_service_contacts"
            ),
            F.max(when(is_month_total, col("minutes"))).alias("total_minutes"),
        )
        monthly_df = (
            batch.with_stored("org_monthly", batch_metrics_df, "month_start")
            .groupBy("month_start")
            .agg(
                F.sum("unique_clients_served").alias("unique_clients_served"),
                F.max("total_service_contacts").alias("total_service_contacts"),
                max_by("total_minutes", "total_service_contacts").alias(
                    "total_minutes"
                ),
            )
            .withColumn("total_hours", minutes_to_hours(col("total_minutes")))
        )
        batch.draft.merge("org_monthly", monthly_df, ["month_start"])

    run_stream(updates_df, store, "org_monthly", process_batch, pace)
    return store["org_monthly"].drop("total_minutes").orderBy(desc("month_start"))


def stream_staff_caseload(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the active client count and last service date for each active staff member."""
    tables = open_tables(spark, source)
    store = open_store(spark, target)
    staff_clients_df = (
        with_batch_time(read_stream(spark, source, "contacts", pace))
        .where(col("staff_id").isNotNull())
        .groupBy("staff_id", "client_id")
        .agg(
            is_new_group().alias("is_new"),
            F.max("service_date").alias("last_service_date"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        clients_df = tables["client_records"].where("is_active").select("client_id")
        staff_df = (
            tables["staff_records"].where("is_active").select("staff_id", "full_name")
        )
        last_service_date = F.max("last_service_date").alias("last_service_date")
        batch_metrics_df = (
            lookup_join(batch.rows, clients_df, "client_id")
            .groupBy("staff_id")
            .agg(count_if("is_new").alias("active_caseload"), last_service_date)
        )
        caseloads_df = (
            batch.with_stored("staff_caseload", batch_metrics_df, "staff_id")
            .groupBy("staff_id")
            .agg(F.sum("active_caseload").alias("active_caseload"), last_service_date)
        )
        batch.draft.merge(
            "staff_caseload", staff_df.join(caseloads_df, "staff_id"), ["staff_id"]
        )

    run_stream(staff_clients_df, store, "staff_caseload", process_batch, pace)
    return store["staff_caseload"]
