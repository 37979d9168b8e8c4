"""Ingest new clients, contacts and assessments from uploaded CSV files.

The jobs read the ``upload_lines`` table or, if ``files`` names a folder, the files in it. New ids
are assigned in file and line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, current_timestamp, lit, when

from caselake.functions.parsing import iso_date, whole_number
from caselake.functions.values import first_matching_case
from caselake.operators import forms
from caselake.operators.constraints import violates_rules
from caselake.operators.joins import lookup_join
from caselake.plans import ledger
from caselake.schema import CLIENT_FIELDS, CLIENT_RECORDS, CONTACTS, OUTCOMES
from caselake.sources.staging import materialize
from caselake.sources.store import TableStore, open_for_update
from caselake.sources.tables import Folder, Source, Tables
from caselake.sources.uploads import read_upload_files


def import_clients_csv(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    files: Folder | None = None,
) -> DataFrame:
    """Import client files line by line, and return each line's status and stored values."""
    store, tables = open_for_update(spark, source, target)
    with store.publish() as txn:
        ledger.copy_table_if_missing(txn, tables, CLIENT_RECORDS)
        records = forms.parse_upload_forms(
            _get_unprocessed_lines(store, tables, "client", files), "client"
        )
        validated = materialize(forms.validate_client_forms(records, require_key=False))
        accepted = forms.filter_accepted(validated).withColumn("is_active", lit(True))
        new_clients = ledger.assign_new_ids(
            txn, tables, CLIENT_RECORDS, accepted, forms.LINE_ORDER
        )
        ledger.append_rows(txn, tables, CLIENT_RECORDS, new_clients)
        accepted_values = new_clients.select(
            *forms.LINE_ORDER, "client_id", *CLIENT_FIELDS
        )
        ledger.log_lines(txn, "client_upload", validated, accepted_values)
    return store["client_upload_log"]


def import_contacts_csv(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    files: Folder | None = None,
) -> DataFrame:
    """Import contact files line by line, and return each line's status and stored values."""
    store, tables = open_for_update(spark, source, target)
    with store.publish() as txn:
        ledger.copy_table_if_missing(txn, tables, CONTACTS)
        records = forms.parse_upload_forms(
            _get_unprocessed_lines(store, tables, "contact", files), "contact"
        )
        parsed = forms.validate_contact_forms(records)
        validated = materialize(
            forms.check_foreign_keys(parsed, tables, CONTACTS.foreign_keys)
        )
        accepted = forms.filter_accepted(validated).withColumn(
            "entered_at", current_timestamp()
        )
        new_contacts = ledger.assign_new_ids(
            txn, tables, CONTACTS, accepted, forms.LINE_ORDER
        )
        ledger.append_rows(txn, tables, CONTACTS, new_contacts)
        accepted_values = new_contacts.select(
            *forms.LINE_ORDER, CONTACTS.key, *forms.CONTACT_FIELDS
        )
        ledger.log_lines(txn, "contact_upload", validated, accepted_values)
    return store["contact_upload_log"]


def append_assessment_batches(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    files: Folder | None = None,
) -> DataFrame:
    """Append each assessment file atomically, and return each file's status.

    As in a multi-row insert, one invalid record rejects its whole file. Invalid records are
    quarantined with the rejection reason, so that the sender can fix the file and upload it again.
    """
    store, tables = open_for_update(spark, source, target)
    lines = _get_unprocessed_lines(store, tables, "outcome", files)
    with store.publish() as txn:
        ledger.copy_table_if_missing(txn, tables, OUTCOMES)
        validated = materialize(
            _validate_assessments(forms.parse_upload_forms(lines, "outcome"), tables)
        )
        file_statuses = materialize(_validate_files(lines, validated))
        accepted_files = file_statuses.where(col("status") == "appended").select(
            "file_id"
        )
        accepted = lookup_join(
            forms.filter_accepted(validated), accepted_files, "file_id", "left_semi"
        )
        new_assessments = ledger.assign_new_ids(
            txn, tables, OUTCOMES, accepted, forms.LINE_ORDER
        )
        ledger.append_rows(txn, tables, OUTCOMES, new_assessments)
        txn.append("outcome_upload_log", file_statuses)
        rejected = forms.filter_rejected(validated).select(
            *ledger.LINE_QUARANTINE_COLUMNS
        )
        txn.append("outcome_upload_quarantine", rejected)
    return store["outcome_upload_log"]


def _get_unprocessed_lines(
    store: TableStore, tables: Tables, layout: str, files: Folder | None
) -> DataFrame:
    """Return the lines not yet in the layout's log, which is keyed either by file or by line."""
    lines = (
        read_upload_files(store.spark, files, layout)
        if files
        else tables["upload_lines"]
    )
    lines = lines.where(col("layout") == layout)
    log = store.get(f"{layout}_upload_log")
    if log is None:
        return lines
    join_keys = [name for name in forms.LINE_ORDER if name in log.columns]
    return lookup_join(lines, log.select(join_keys), join_keys, "left_anti")


def _validate_assessments(records: DataFrame, tables: Tables) -> DataFrame:
    typed = records.withColumns(
        {
            "client_id": whole_number(col("client_id")),
            "assessment_date": iso_date(col("assessment_date")),
            "outcome_score": whole_number(col("outcome_score"), "int"),
        }
    )
    validated = forms.reject_forms(
        typed,
        invalid=violates_rules(OUTCOMES, "required"),
        range=violates_rules(OUTCOMES, "range"),
        too_long=violates_rules(OUTCOMES, "too_long"),
    )
    return forms.check_client_exists(validated, tables)


def _validate_files(lines: DataFrame, records: DataFrame) -> DataFrame:
    has_valid_header = bool_or(forms.is_valid_header("outcome"))
    files = lines.groupBy("file_id").agg(has_valid_header.alias("headed"))
    record_stats = records.groupBy("file_id").agg(
        count("*").alias("n_records"),
        count("status").alias("n_bad"),
        F.min(when(col("status").isNotNull(), col("line_no"))).alias("first_bad_line"),
    )
    status = first_matching_case(
        {"bad_header": ~col("headed"), "rejected": col("n_bad") > 0}, "appended"
    )
    return (
        files.join(record_stats, "file_id", "left")
        .fillna(0, ["n_records", "n_bad"])
        .select(
            "file_id", status.alias("status"), "n_records", "n_bad", "first_bad_line"
        )
    )
