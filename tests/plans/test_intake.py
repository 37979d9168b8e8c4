"""Tests for intake job output. All people, emails and malformed lines are synthetic."""

from datetime import datetime

import pytest

from caselake.plans.accounts.changes import apply_logins, register_users
from caselake.plans.intake import requests, uploads
from caselake.plans.intake.inserts import RejectedRowsError, insert_rows
from caselake.plans.upkeep.deletes import delete_clients
from caselake.schema import CLIENT_FIELDS, CLIENT_SERVICES
from caselake.sources.store import TableStore
from tests.support import (
    add_file,
    client,
    day,
    make_request,
    rows,
    session_setting,
    upload,
)

NAME_FIELDS = {"first_name": "\tBo ", "last_name": "Ray"}
SEED_TABLES = {
    "client_records": [client(5)],
    "programs": [(1, "Van", False)],
    "service_catalog": [(1, "Meal")],
    "app_user_roles": [(1, "Staff")],
}


def test_create_clients_appends_active_clients_and_quarantines_rejects(
    spark, tables, target
):
    app_requests = [
        make_request(1, "create_client", NAME_FIELDS),
        make_request(2, "create_client", {"first_name": "X"}),
    ]
    source = tables(**SEED_TABLES, app_requests=app_requests + app_requests)
    requests.create_clients(spark, source, target)
    add_file(
        source,
        "app_requests",
        [app_requests[0], make_request(3, "create_client", NAME_FIELDS)],
    )
    requests.create_clients(spark, source, target)
    store = TableStore(spark, target)
    clients = rows(store["client_records"], "client_id", "first_name", "is_active")
    assert clients == [(5, "Ann", None), (6, "Bo", True), (7, "Bo", True)]
    quarantined = rows(store["client_request_quarantine"], "body", "status")
    assert quarantined == [('{"first_name": "X"}', "missing")]


def test_deleted_client_id_is_not_reused(spark, tables, target):
    app_requests = [
        make_request(1, "delete_client", client_id=5),
        make_request(2, "create_client", NAME_FIELDS),
    ]
    source = tables(**SEED_TABLES, app_requests=app_requests)
    delete_clients(spark, source, target)
    requests.create_clients(spark, source, target)
    assert rows(TableStore(spark, target)["client_records"], "client_id") == [(6,)]


def test_contact_is_recorded_with_request_timestamp(spark, tables, target):
    form = {"client_id": "5", "program_id": 1, "service_id": 1, "staff_id": 0}
    form |= {
        "service_date": "2025-10-05",
        "duration_minutes": 20,
        "service_mode": "Phone",
    }
    source = tables(**SEED_TABLES, app_requests=[make_request(9, "add_contact", form)])
    requests.record_contacts(spark, source, target)
    assert rows(TableStore(spark, target)["contacts"]) == [
        (1, 5, 1, None, 1, day("2025-10-05"), 20, None, datetime(2025, 11, 1, 0, 0, 9))
    ]


def test_invalid_assessment_rejects_entire_file(spark, tables, target):
    upload_lines = [
        *upload(1, "outcome", "5,2025-01-01,10,", "5,2025-01-02,101,"),
        *upload(2, "outcome", '5,2025-01-03,30," a, ""b"" "', "", "5,2025-01-04,40,"),
        *upload(3, "outcome", "5,2025-01-05,50,", header="client_id"),
    ]
    source = tables(
        **SEED_TABLES, outcomes=[(70, 5, None, 1, "")], upload_lines=upload_lines
    )
    uploads.append_assessment_batches(spark, source, target)
    store = TableStore(spark, target)
    stored = rows(store["outcomes"], "outcome_id", "outcome_score", "notes")
    assert stored == [(70, 1, ""), (71, 30, 'a, "b"'), (72, 40, None)]
    quarantined = rows(
        store["outcome_upload_quarantine"], "file_id", "line_no", "status"
    )
    assert quarantined == [(1, 3, "range"), (3, 2, "bad_header")]


def test_csv_import_preserves_line_order_and_is_idempotent(
    spark, tables, tmp_path, target
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        "\ufeff" + ",".join(CLIENT_FIELDS),
        *(f"K{n},Bo,Ray,,," for n in range(300)),
    ]
    (input_dir / "good.csv").write_text("\r\n".join(lines), encoding="utf-8")
    (input_dir / "bad.csv").write_text("name\nBo\n", encoding="utf-8")
    source = tables(**SEED_TABLES)
    for _ in range(2):
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
            log_df = uploads.import_clients_csv(spark, source, target, files=input_dir)
    expected = [
        (None, None, "bad_header"),
        *((n + 6, f"K{n}", "accepted") for n in range(300)),
    ]
    assert rows(log_df, "client_id", "external_client_key", "status") == expected


def test_corrected_file_is_accepted_under_same_name(spark, tables, tmp_path, target):
    source = tables(**SEED_TABLES)
    csv_path = tmp_path / "scores.csv"
    for score in (101, 100):
        csv_path.write_text(
            f"client_id,assessment_date,outcome_score,notes\n5,2025-01-01,{score},\n"
        )
        log_df = uploads.append_assessment_batches(
            spark, source, target, files=csv_path
        )
    assert rows(log_df, "status") == [("appended",), ("rejected",)]
    assert rows(TableStore(spark, target)["outcomes"], "outcome_score") == [(100,)]


def test_registration_creates_account_and_role(spark, tables, target):
    def make_user_payload(email):
        return {"email": email, "full_name": "Bo Ray"}

    app_requests = [
        make_request(1, "register", make_user_payload("ANN@example.org")),
        make_request(2, "bootstrap_admin", make_user_payload("bo@example.org")),
        make_request(3, "register", make_user_payload("BO@example.org")),
    ]
    source = tables(
        **SEED_TABLES,
        app_users=[(1, "ann@example.org", "Ann", False)],
        app_requests=app_requests,
    )
    register_users(spark, source, target)
    store = TableStore(spark, target)
    assert rows(store["app_users"], "user_id", "is_active") == [(1, False), (2, True)]
    assert rows(store["app_user_roles"]) == [(1, "Staff"), (2, "Admin")]
    assert rows(store["account_request_quarantine"], "request_id") == [(1,), (3,)]


def test_login_only_advances_last_login_timestamp(spark, tables, target):
    future_login = datetime(2030, 1, 1)
    users = [
        (1, "ann@example.org", "Ann", True, None),
        (2, "bo@example.org", "Bo", True, future_login),
    ]
    emails = enumerate(["ANN@example.org", "bo@example.org"], 1)
    app_requests = [
        make_request(n, "login", {"email": email, "password_ok": True})
        for n, email in emails
    ]
    apply_logins(spark, tables(app_users=users, app_requests=app_requests), target)
    updated_user = (*users[0][:4], datetime(2025, 11, 1, 0, 0, 1))
    assert rows(TableStore(spark, target)["app_users"]) == [updated_user, users[1]]


def test_strict_insert_is_atomic(spark, tables, target):
    parent_tables = {"staff_records": [(1,), (2,)], "service_events": [(1,)]}
    source = tables(**SEED_TABLES, **parent_tables, client_services=[(10, 5, 1, 1)])
    links_df = spark.createDataFrame(
        [
            ("a", 5, 1, 1),
            ("b", 5, 1, 2),
            ("c", 5, 1, 2),
            ("d", 6, 1, 2),
            ("e", 5, None, 2),
        ],
        "line string, client_id long, service_id long, staff_id long",
    )
    with pytest.raises(RejectedRowsError):
        insert_rows(spark, source, target, CLIENT_SERVICES, links_df, ["line"])
    assert TableStore(spark, target).version == 0
    rejected_df = insert_rows(
        spark, source, target, CLIENT_SERVICES, links_df, ["line"], strict=False
    )
    expected_rejections = [
        (1, "duplicate"),
        (3, "duplicate"),
        (4, "orphan"),
        (5, "missing"),
    ]
    assert rows(rejected_df, "row_no", "status") == expected_rejections
    assert rows(TableStore(spark, target)["client_services"]) == [
        (10, 5, 1, 1),
        (11, 5, 1, 2),
    ]


def test_json_body_with_trailing_content_is_malformed(spark, tables):
    body = '{"first_name":"a","last_name":"b"}'
    suffixes = enumerate(["", ",null] junk", ",{}]"])
    source = tables(
        app_requests=[
            make_request(n, "create_client", body + suffix) for n, suffix in suffixes
        ]
    )
    statuses = rows(requests.create_clients(spark, source), "request_id", "status")
    assert statuses == [(0, "accepted"), (1, "malformed"), (2, "malformed")]
