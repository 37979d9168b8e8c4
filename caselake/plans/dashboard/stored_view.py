"""Materialized monthly views, refreshed incrementally by month partition.

Each view row stores a count and a checksum of the contacts it aggregates. Comparing those with
the contacts table detects changed months, regardless of when or how their contacts arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    date_format,
    date_from_unix_date,
    lit,
    unix_date,
    xxhash64,
)

from caselake.functions.values import first_matching_case, month_start
from caselake.operators.joins import lookup_join
from caselake.plans.dashboard.feeds import aggregate_program_monthly
from caselake.schema import CONTACTS
from caselake.sources.store import Transaction, TableStore, open_store
from caselake.sources.tables import Folder, Source, open_tables

VIEW_NAME = "program_monthly"
METADATA_COLUMNS = ("n_merged", "merged_digest", "month")


def refresh_late_months(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    closing: str = "2025-12-01T00:00:00Z",
) -> DataFrame:
    """Refresh the materialized program view, recomputing only months affected by new contacts.

    A new view is initialized from the contacts entered before ``closing``, so the metrics as of
    that cutoff remain readable as a separate version. In the returned view, ``change`` indicates
    whether a row was kept, updated or inserted by contacts entered at or after the cutoff.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, target)
    programs = tables["programs"].select("program_id")
    contacts = lookup_join(tables["contacts"], programs, "program_id", "left_semi")
    cutoff = lit(closing).cast("timestamp")
    if VIEW_NAME not in store:
        refresh_program_view(store, contacts.where(col("entered_at") < cutoff))
    refresh_program_view(store, contacts)
    change_type = first_matching_case(
        {
            "kept": col("last_entered") < cutoff,
            "updated": col("first_entered") < cutoff,
        },
        "inserted",
    )
    view = store[VIEW_NAME].withColumn("change", change_type)
    return view.drop("first_entered", "last_entered", *METADATA_COLUMNS)


def refresh_program_view(store: TableStore, contacts: DataFrame) -> None:
    """Publish the program view of ``contacts`` if the stored view is missing or stale."""
    stale_months = find_stale_months(store.get(VIEW_NAME), contacts)
    entered_at_aggs = F.min("entered_at").alias("first_entered"), F.max(
        "entered_at"
    ).alias("last_entered")

    def aggregate_metrics(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return aggregate_program_monthly(df, *entered_at_aggs, *extra_aggs)

    if stale_months or VIEW_NAME not in store:
        with store.publish() as txn:
            recompute_months(txn, VIEW_NAME, contacts, stale_months, aggregate_metrics)


def find_stale_months(view: DataFrame | None, contacts: DataFrame) -> dict[str, int]:
    """Map each stale month of ``view`` from its partition label to its start date in epoch days.

    This needs one scan and no distinct count, and collects at most one row per calendar month.
    """
    checksums = contacts.groupBy(month_start()).agg(*_checksum_aggregates())
    if view is not None:
        checksums = checksums.union(
            view.select("month_start", -col("n_merged"), "merged_digest")
        )
    has_changed = (F.sum("n_merged") != 0) | (bit_xor("merged_digest") != 0)
    stale_months = (
        checksums.groupBy("month_start")
        .agg(has_changed.alias("differs"))
        .where("differs")
    )
    return dict(
        stale_months.select(
            _month_partition_label(), unix_date("month_start")
        ).collect()
    )


def recompute_months(
    txn: Transaction,
    view_name: str,
    contacts: DataFrame,
    months: dict[str, int],
    aggregate_fn: Callable[..., DataFrame],
) -> None:
    """Overwrite the view's ``months`` with ``aggregate_fn(df, *extra_aggs)`` over their contacts.

    Distinct counts are not additive, so each month is recomputed in full. The partition of a
    month with no contacts is dropped.
    """
    # The lower bound is redundant, but unlike the month list it is pushed down to the Parquet scan.
    min_date = date_from_unix_date(lit(min(months.values(), default=0)))
    is_stale = unix_date(month_start()).isin(list(months.values()))
    affected_contacts = contacts.where((col("service_date") >= min_date) & is_stale)
    recomputed = aggregate_fn(affected_contacts, *_checksum_aggregates()).withColumn(
        "month", _month_partition_label()
    )
    txn.replace_parts(
        view_name, recomputed.repartition("month"), "month", replacing=months
    )


def _checksum_aggregates() -> list[Column]:
    hash_columns = [
        name for name in CONTACTS.columns if name not in ("staff_id", "notes_ref")
    ]
    return [
        count("*").alias("n_merged"),
        bit_xor(xxhash64(*hash_columns)).alias("merged_digest"),
    ]


def _month_partition_label() -> Column:
    return date_format("month_start", "yyyy-MM")
