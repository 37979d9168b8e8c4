"""Test that jobs sharing a target apply each request exactly once. All personal data is synthetic."""

from caselake.plans.dashboard.feeds import org_monthly_feed, program_monthly_view
from caselake.plans.dashboard.stored_view import refresh_late_months
from caselake.plans.intake.reporting import load_contacts_into_reporting
from caselake.plans.intake.requests import create_clients, record_contacts
from caselake.plans.intake.uploads import import_contacts_csv
from caselake.plans.reports.services import services_by_type
from caselake.plans.upkeep.deletes import delete_clients
from caselake.plans.upkeep.edits import update_clients, upsert_clients_by_key
from caselake.plans.upkeep.keys import rekey_clients
from caselake.sources.store import TableStore
from caselake.sources.tables import open_layered_tables
from caselake.streaming.requests import stream_contacts_into_feeds
from tests.support import (
    START_TIME,
    add_file,
    client,
    contact,
    make_request,
    rows,
    upload,
)

METRIC_COLUMNS = (
    "program_id",
    "month_start",
    "unique_clients_served",
    "total_contacts",
    "total_minutes",
)
SEED_TABLES = {
    "client_records": [client(1)],
    "staff_records": [(1,)],
    "programs": [(1,)],
    "service_catalog": [(1, "Referral")],
    "app_user_roles": [(1, "Staff")],
}


def make_client_form(first_name, key="K"):
    return {"external_client_key": key, "first_name": first_name, "last_name": "Ray"}


def make_contact_request(request_id, service_date="2025-01-02"):
    body = {"client_id": 1, "program_id": 1, "service_id": 1, "duration_minutes": 30}
    return make_request(
        request_id, "add_contact", {**body, "service_date": service_date}
    )


def open_current_tables(spark, source, target):
    return open_layered_tables(spark, TableStore(spark, target), source)


def names(spark, target):
    return rows(TableStore(spark, target)["client_records"], "client_id", "first_name")


def test_rejected_update_is_not_applied_to_client_created_later_with_same_id(
    spark, tables, target
):
    update_request = make_request(
        1, "update_client", make_client_form("Edit"), client_id=2
    )
    source = tables(
        **SEED_TABLES,
        app_requests=[
            update_request,
            make_request(2, "create_client", make_client_form("New")),
        ],
    )
    for job in (update_clients, create_clients, update_clients):
        job(spark, source, target)
    assert names(spark, target) == [(1, "Ann"), (2, "New")]
    assert rows(TableStore(spark, target)["client_edit_quarantine"], "status") == [
        ("unknown_id",)
    ]


def test_late_update_does_not_overwrite_newer_update_after_rekey(spark, tables, target):
    rekey_request = make_request(6, "rekey_client", client_id=1, new_client_id=9)
    update_request = make_request(
        5, "update_client", make_client_form("Newer"), client_id=1
    )
    source = tables(**SEED_TABLES, app_requests=[update_request, rekey_request])
    update_clients(spark, source, target)
    rekey_clients(spark, source, target)
    add_file(
        source,
        "app_requests",
        [make_request(4, "update_client", make_client_form("Older"), client_id=9)],
    )
    assert rows(update_clients(spark, source, target), "first_name", "request_id") == [
        ("Newer", 5)
    ]


def test_upsert_is_not_reapplied_after_update_changes_key(spark, tables, target):
    update_request = make_request(
        2, "update_client", make_client_form("Bo", key="Other"), client_id=2
    )
    source = tables(
        **SEED_TABLES,
        app_requests=[
            make_request(1, "create_client", make_client_form("Bo")),
            update_request,
        ],
    )
    for job in (upsert_clients_by_key, update_clients, upsert_clients_by_key):
        job(spark, source, target)
    assert names(spark, target) == [(1, "Ann"), (2, "Bo")]


def test_repeated_delete_requests_keep_one_status_per_client(spark, tables, target):
    source = tables(client_records=[client(1), client(2)], client_services=[(1, 2)])
    for id_offset in (10, 20):
        delete_requests = [
            make_request(id_offset + n, "delete_client", client_id=n) for n in (1, 2, 3)
        ]
        add_file(source, "app_requests", delete_requests)
        statuses = rows(delete_clients(spark, source, target), "client_id", "status")
        assert statuses == [(1, "deleted"), (2, "blocked"), (3, "unknown")]


def test_materialized_view_includes_contacts_regardless_of_entry_time(
    spark, tables, target
):
    # Request 0 is received exactly at the existing contact's entered_at, and request -5 before it.
    source = tables(
        **SEED_TABLES,
        contacts=[contact(1, 1, "2025-01-01", entered_at=START_TIME)],
        app_requests=[make_contact_request(0), make_contact_request(-5, "2024-06-01")],
        upload_lines=upload(1, "contact", "1,1,1,2023-02-03,45,,"),
    )
    refresh_late_months(spark, source, target)
    for job, expected_total in ((import_contacts_csv, 2), (record_contacts, 4)):
        job(spark, source, target)
        current_tables = open_current_tables(spark, source, target)
        view_rows = rows(
            refresh_late_months(spark, current_tables, target), *METRIC_COLUMNS
        )
        assert view_rows == rows(
            program_monthly_view(spark, current_tables), *METRIC_COLUMNS
        )
        assert sum(row[3] for row in view_rows) == expected_total
    assert len(rows(refresh_late_months(spark, source, target))) == 1


def test_contact_is_counted_once_whether_stream_or_batch_runs_first(
    spark, tables, target
):
    source = tables(
        **SEED_TABLES,
        app_requests=[
            make_contact_request(1),
            make_contact_request(2),
            make_contact_request(2),
            make_contact_request(3, "never"),
        ],
    )
    count_columns = ("total_service_contacts", "batch_contacts", "streamed_contacts")
    record_contacts(spark, source, target, before="2025-11-01T00:00:02Z")
    assert rows(stream_contacts_into_feeds(spark, source, target), *count_columns) == [
        (2, 1, 1)
    ]
    add_file(
        source,
        "app_requests",
        [
            make_contact_request(4),
            make_contact_request(2),
            make_contact_request(3, "never"),
        ],
    )
    record_contacts(spark, source, target)
    assert rows(stream_contacts_into_feeds(spark, source, target), *count_columns) == [
        (3, 2, 1)
    ]
    store = TableStore(spark, target)
    assert rows(store["contacts"], "client_service_id") == [(1,), (2,), (3,)]
    assert rows(org_monthly_feed(spark, store), "total_service_contacts") == [(3,)]
    assert rows(store["contact_request_quarantine"], "request_id", "status") == [
        (3, "invalid")
    ]


def test_reports_count_each_loaded_contact_once(spark, tables, target):
    source = tables(**SEED_TABLES)
    for contact_id in (2, 1):
        add_file(source, "contacts", [contact(contact_id, 1, "2025-01-01", staff_id=1)])
        load_log_df = load_contacts_into_reporting(spark, source, target)
    assert rows(load_log_df, "contact_id", "event_id", "link_id") == [
        (1, 2, 2),
        (2, 1, 1),
    ]
    assert rows(
        services_by_type(spark, open_current_tables(spark, source, target))
    ) == [("Referral", 2)]
