"""Load manually entered contacts into the reporting tables so that reports include them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caselake.functions.text import trim_space
from caselake.functions.values import (
    canonicalize_value,
    first_matching_case,
    is_allowed_value,
)
from caselake.operators.constraints import LOADED, violates_rules, with_orphan_flag
from caselake.operators.joins import lookup_join, union_all
from caselake.plans import ledger
from caselake.schema import CLIENT_SERVICES, CONTACTS, SERVICE_EVENTS, SERVICE_TYPES
from caselake.sources.staging import materialize
from caselake.sources.store import open_for_update
from caselake.sources.tables import Folder, Source, Tables

LOG_TABLE = "contact_load_log"
_VALUE_COLUMNS = (
    "client_id",
    "staff_id",
    "service_type",
    "service_date",
    "duration_minutes",
)


def load_contacts_into_reporting(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Create an event and a link for each valid contact, and log the status of every contact.

    A valid contact has a worker, a service whose label is an allowed type, a duration in range,
    and client and worker ids that exist. Invalid contacts go to ``contact_load_quarantine``. New
    ids are assigned in entry order. Later runs process only contacts not yet in the log.
    """
    store, tables = open_for_update(spark, source, target)
    contacts = tables["contacts"].withColumnRenamed(CONTACTS.key, "contact_id")
    if LOG_TABLE in store:
        contacts = contacts.join(store[LOG_TABLE], "contact_id", "left_anti")
    validated = materialize(_validate_contacts(contacts, tables))
    is_loaded = col("status") == LOADED
    with store.publish() as txn:
        last_event_id = ledger.get_id_high_water_mark(txn, tables, SERVICE_EVENTS)
        last_link_id = ledger.get_id_high_water_mark(txn, tables, CLIENT_SERVICES)
        accepted = validated.where(is_loaded).select(
            "contact_id", "status", "entered_at", *_VALUE_COLUMNS
        )
        events = ledger.assign_new_ids(
            txn, tables, SERVICE_EVENTS, accepted, ["entered_at", "contact_id"]
        )
        new_rows = events.withColumn(
            CLIENT_SERVICES.key, col("service_id") - last_event_id + last_link_id
        )
        txn.notes[ledger.high_water_mark_key(CLIENT_SERVICES)] += new_rows.count()
        ledger.append_rows(txn, tables, SERVICE_EVENTS, new_rows)
        ledger.append_rows(txn, tables, CLIENT_SERVICES, new_rows)
        id_columns = col("service_id").alias("event_id"), col(
            CLIENT_SERVICES.key
        ).alias("link_id")
        loaded = new_rows.select("contact_id", "status", *id_columns, *_VALUE_COLUMNS)
        rejected = validated.where(~is_loaded)
        txn.append(
            LOG_TABLE, union_all([loaded, rejected.select("contact_id", "status")])
        )
        txn.append("contact_load_quarantine", rejected)
    return store[LOG_TABLE]


def _validate_contacts(contacts: DataFrame, tables: Tables) -> DataFrame:
    label = trim_space(col("service_type"))
    service_types = (
        tables["service_catalog"]
        .where(is_allowed_value(label, SERVICE_TYPES))
        .select(
            "service_id", canonicalize_value(label, SERVICE_TYPES).alias("service_type")
        )
    )
    foreign_keys = [
        fk for fk in CLIENT_SERVICES.foreign_keys if fk.parent != SERVICE_EVENTS.name
    ]
    status = first_matching_case(
        {
            "missing": col("staff_id").isNull(),
            "undeclared": col("service_type").isNull(),
            "range": violates_rules(SERVICE_EVENTS, "range"),
            "orphan": col("is_orphan"),
        },
        LOADED,
    )
    flagged = with_orphan_flag(
        lookup_join(contacts, service_types, "service_id", "left"), tables, foreign_keys
    )
    return flagged.select(*contacts.columns, "service_type", status.alias("status"))
