"""Streaming jobs on requests, which can be delivered more than once and days late.

These jobs keep no streaming state. Processed requests are tracked in the target's log tables, which
the batch jobs share, so each request is applied exactly once by whichever job sees it first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from caselake.functions.values import month_start
from caselake.operators import forms
from caselake.operators.joins import count_by
from caselake.plans import ledger
from caselake.plans.accounts.changes import parse_logins
from caselake.plans.dashboard.feeds import aggregate_org_monthly
from caselake.plans.dashboard.stored_view import (
    METADATA_COLUMNS,
    recompute_months,
    find_stale_months,
)
from caselake.plans.intake.requests import add_contacts
from caselake.plans.upkeep.edits import overwrite_fields, validate_and_log_edits
from caselake.schema import CLIENT_FIELDS, CLIENT_RECORDS
from caselake.sources.store import Transaction, TableStore, open_for_update, open_store
from caselake.sources.tables import Folder, Source, Tables
from caselake.streaming.runner import MicroBatch, Pace, read_request_stream, run_stream

MONTHLY_VIEW = "monthly_contacts"
_VIEW_VERSION_KEY = f"{MONTHLY_VIEW}.current_at"


def stream_record_contacts(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Add each valid request to the contacts table exactly once, and quarantine invalid ones."""
    store, tables = open_for_update(spark, source, target)
    requests_df = read_request_stream(spark, source, "add_contact", pace)
    run_stream(
        requests_df,
        store,
        "record_contacts",
        partial(_process_contact_batch, store, tables),
        pace,
    )
    accepted_df = store["contact_request_log"].where(col("status") == forms.ACCEPTED)
    return accepted_df.select("request_id", *forms.CONTACT_FIELDS, "notes_ref")


def stream_contacts_into_feeds(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record streamed contacts and refresh the monthly metrics in the same transaction.

    The metrics cover the whole contacts table. ``batch_contacts`` and ``streamed_contacts`` count
    each month's contacts added from requests by ``record_contacts`` and by a stream, respectively.
    """
    store, tables = open_for_update(spark, source, target)

    def process_batch(batch: MicroBatch) -> None:
        _process_contact_batch(store, tables, batch)
        _refresh_view(store, batch.draft)

    requests_df = read_request_stream(spark, source, "add_contact", pace)
    run_stream(requests_df, store, "contacts_into_feeds", process_batch, pace)
    # Another job may have changed the contacts while the stream had no new data.
    if store.notes[_VIEW_VERSION_KEY] < store.version:
        with store.publish() as txn:
            _refresh_view(store, txn)
    return store[MONTHLY_VIEW].drop(*METADATA_COLUMNS).orderBy(desc("month_start"))


def stream_client_updates(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge valid edits into a copy of the client table and return each client's latest edit.

    The latest edits are also stored. An incoming edit is applied only if it supersedes the stored
    one, so stale or duplicate deliveries have no effect.
    """
    store, tables = open_for_update(spark, source, target)

    def process_batch(batch: MicroBatch) -> None:
        ledger.copy_table_if_missing(batch.draft, tables, CLIENT_RECORDS)
        new_requests_df = ledger.filter_unprocessed(
            store, forms.deduplicate_requests(batch.rows, "update_client")
        )
        latest_edits_df = validate_and_log_edits(
            batch.draft, tables, new_requests_df, batch.keep
        )
        affected_df = batch.draft.read(
            "client_records", latest_edits_df.select("client_id")
        )
        batch.draft.merge(
            "client_records",
            overwrite_fields(affected_df, latest_edits_df),
            ["client_id"],
        )

    requests_df = read_request_stream(spark, source, "update_client", pace)
    run_stream(requests_df, store, "client_updates", process_batch, pace)
    return store["client_edits"].select(
        "client_id",
        *CLIENT_FIELDS,
        "request_id",
        col("received_at").alias("updated_at"),
    )


def stream_failed_logins(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
    min_failures: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Flag every sliding window with at least ``min_failures`` wrong passwords for one email."""
    store = open_store(spark, target)
    failures_df = (
        parse_logins(read_request_stream(spark, source, "login", pace))
        .where(col("email").isNotNull() & ~col("password_ok"))
        .select("request_id", "received_at", "email")
    )
    key_cols = ["email", "window_start"]

    def process_batch(batch: MicroBatch) -> None:
        txn = batch.draft
        new_df = batch.rows.dropDuplicates(["request_id"])
        if "failed_logins" in txn.entries:
            processed_df = txn.read("failed_logins", new_df.select("request_id"))
            new_df = batch.keep(new_df.join(processed_df, "request_id", "left_anti"))
        txn.append("failed_logins", new_df.select("request_id"))
        window_start = F.window("received_at", window, slide)["start"].alias(
            "window_start"
        )
        counts_df = count_by(
            new_df.select("email", window_start), key_cols, "n_failures"
        )
        totals = batch.with_stored("failure_counts", counts_df, *key_cols).groupBy(
            key_cols
        )
        totals = batch.keep(totals.agg(F.sum("n_failures").alias("n_failures")))
        txn.merge("failure_counts", totals, key_cols)
        txn.merge(
            "login_alerts", totals.where(col("n_failures") >= min_failures), key_cols
        )

    run_stream(failures_df, store, "failed_logins", process_batch, pace)
    return store["login_alerts"]


def _process_contact_batch(
    store: TableStore, tables: Tables, batch: MicroBatch
) -> None:
    new_requests_df = ledger.filter_unprocessed(
        store, forms.deduplicate_requests(batch.rows, "add_contact")
    )
    add_contacts(batch.draft, tables, new_requests_df, "stream", batch.keep)


def _refresh_view(store: TableStore, txn: Transaction) -> None:
    contacts_df = txn.read("contacts")
    recorded_by = col("recorded_by")
    request_counts_df = (
        txn.read("contact_request_log")
        .groupBy(month_start())
        .agg(
            count_if(recorded_by == "batch").alias("batch_contacts"),
            count_if(recorded_by == "stream").alias("streamed_contacts"),
        )
    )

    def compute_metrics(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            aggregate_org_monthly(df, *extra_aggs)
            .join(request_counts_df, "month_start", "left")
            .fillna(0)
        )

    stale_months = find_stale_months(store.get(MONTHLY_VIEW), contacts_df)
    recompute_months(txn, MONTHLY_VIEW, contacts_df, stale_months, compute_metrics)
    txn.notes[_VIEW_VERSION_KEY] = txn.version
