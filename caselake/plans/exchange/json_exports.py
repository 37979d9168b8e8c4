"""JSON Lines exports. Each job reads its output back, so the result reflects what was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.operators.sequences import group_and_sort
from caselake.schema import CLIENT_RECORDS, CONTACTS, OUTCOMES, Table
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, Tables, open_tables


def exchange_outcomes_json(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export the assessments as JSON records, preserving null fields, and read them back."""
    store = open_store(spark, target)
    with store.publish() as txn:
        txn.replace("outcomes_json", open_tables(spark, source)["outcomes"], "json")
    return store["outcomes_json"]


def export_case_files(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    page_size: int = 200,
    compression: str = "gzip",
) -> DataFrame:
    """Export each client's contacts and assessments as JSON case files, and summarize each page.

    A document holds the client record and one page of entries, which bounds its size regardless
    of history length. A client without entries gets one empty page. Field names are repeated in
    every entry, so the files are compressed; ``compression="none"`` writes plain text.
    """
    pages = build_case_file_pages(open_tables(spark, source), page_size)
    store = open_store(spark, target)
    with store.publish() as txn:
        txn.replace("case_files", pages, "json", compression)

    def count_entries(kind: str) -> Column:
        return size(F.filter("entries.kind", lambda entry_kind: entry_kind == kind))

    return store["case_files"].select(
        "client.client_id",
        "page_no",
        count_entries("contact").alias("n_contacts"),
        count_entries("assessment").alias("n_assessments"),
        array_min("entries.date").alias("first_date"),
        array_max("entries.date").alias("last_date"),
    )


def build_case_file_pages(tables: Tables, page_size: int) -> DataFrame:
    """Return one row per page, with ``client``, ``page_no`` and ``entries``.

    Entries are sorted by date, with assessments first on ties. Client records are unioned in
    before the aggregation that builds the pages, so assembled pages are never shuffled.
    """
    entries = union_all(
        [
            _select_case_entries(tables, OUTCOMES, "assessment", "assessment_date"),
            _select_case_entries(tables, CONTACTS, "contact", "service_date"),
        ]
    )
    numbered = (
        group_and_sort(entries, ["client_id"], ["date", "kind", "id"])
        .number("entry_no")
        .rows()
    )
    paginated = numbered.select(
        "client_id",
        _page_number("entry_no", page_size).alias("page_no"),
        struct("entry_no", "kind", "date", "assessment", "contact").alias("entry"),
    )
    pages = (
        union_all(
            [
                paginated,
                _build_page_headers(tables["client_records"], entries, page_size),
            ]
        )
        .groupBy("client_id", "page_no")
        .agg(
            collect_list("client").alias("records"),
            sort_array(collect_list("entry")).alias("entries"),
        )
    )
    # Pages of an unknown client have no client record, so explode drops them.
    return pages.select(explode("records").alias("client"), "page_no", "entries")


def _build_page_headers(
    clients: DataFrame, entries: DataFrame, page_size: int
) -> DataFrame:
    """Return the ``client`` record once per ``page_no``; every client has at least one page."""
    records = clients.select(
        "client_id", struct(*CLIENT_RECORDS.columns).alias("client")
    )
    extra_page_numbers = sequence(lit(2), _page_number("n_entries", page_size))
    extra_pages = (
        count_by(entries, "client_id", "n_entries")
        .where(col("n_entries") > page_size)
        .select("client_id", explode(extra_page_numbers).alias("page_no"))
    )
    extra_headers = lookup_join(extra_pages, records, "client_id", profile=entries)
    return union_all([records.withColumn("page_no", lit(1)), extra_headers])


def _page_number(entry_no_col: str, page_size: int) -> Column:
    return ceil(col(entry_no_col) / page_size).cast("int")


def _select_case_entries(
    tables: Tables, table: Table, kind: str, date_col: str
) -> DataFrame:
    detail_columns = [
        name for name in table.columns if name not in ("client_id", date_col)
    ]
    return tables[table.name].select(
        "client_id",
        col(date_col).alias("date"),
        lit(kind).alias("kind"),
        col(table.key).alias("id"),
        struct(*detail_columns).alias(kind),
    )
