"""Test the tables written by the update, delete, rekey and merge jobs."""

import pytest

from caselake.plans.upkeep import deletes, edits, keys, merges
from caselake.sources.store import TableStore
from tests.support import client, contact, day, make_request, rows

CLIENT_FORM = {"external_client_key": "K-9", "first_name": "Bo", "last_name": "Ray"}


@pytest.fixture
def run(spark, tables, target):
    """Return a function that runs a job on three seed clients and returns the target store.

    Client 3 has no rows in client_services.
    """

    def run_job(job, *requests, **options):
        source = tables(
            client_records=[
                client(1, external_client_key="K-1", dob=day("1980-01-01"), age=40),
                client(2, external_client_key=" k-1"),
                client(3, external_client_key="N/A"),
            ],
            staff_records=[
                (7, "A", None, day("2020-01-01"), False),
                (8, "B", None, None, False),
            ],
            service_events=[
                (10, None, day("2023-01-01")),
                (20, None, day("2022-12-31")),
                (30,),
            ],
            client_services=[
                (1, 2, 10, 7),
                (2, 1, 10, 7),
                (3, 1, 20, 7),
                (4, None, 99, None),
            ],
            outcomes=[(1, 1), (2, 2), (3, 3), (4, None)],
            contacts=[contact(1, 2, "2025-01-01", staff_id=7)],
            app_user_roles=[(1, "Admin")],
            app_requests=requests,
        )
        job(spark, source, target, **options)
        return TableStore(spark, target)

    return run_job


def test_latest_update_overwrites_only_form_fields(run):
    store = run(
        edits.update_clients,
        make_request(
            1, "update_client", {**CLIENT_FORM, "dob": "1999-09-09"}, client_id=1
        ),
        make_request(2, "update_client", CLIENT_FORM, client_id=1),
        make_request(3, "update_client", CLIENT_FORM, client_id=44),
        make_request(4, "update_client", CLIENT_FORM, client_id=2, user_id=None),
    )
    clients = rows(store["client_records"], "client_id", "first_name", "dob", "age")
    assert clients == [
        (1, "Bo", None, 40),
        (2, "Ann", None, None),
        (3, "Ann", None, None),
    ]
    quarantined = rows(store["client_edit_quarantine"], "request_id", "status")
    assert quarantined == [(3, "unknown_id"), (4, "forbidden")]


def test_upsert_updates_oldest_match_or_inserts_active_client(run):
    store = run(
        edits.upsert_clients_by_key,
        make_request(1, "create_client", {**CLIENT_FORM, "external_client_key": "k-1"}),
        make_request(2, "create_client", CLIENT_FORM),
        make_request(3, "create_client", {**CLIENT_FORM, "external_client_key": " "}),
    )
    assert rows(
        store["client_records"], "client_id", "first_name", "age", "is_active"
    ) == [
        (1, "Bo", 40, None),
        (2, "Ann", None, None),
        (3, "Ann", None, None),
        (4, "Bo", None, True),
    ]
    assert rows(store["client_upsert_quarantine"], "request_id", "status") == [
        (3, "missing")
    ]


def test_event_delete_cascades_only_to_referencing_links(run):
    store = run(deletes.delete_events_cascade)
    assert rows(store["service_events"], "service_id") == [(10,), (30,)]
    assert rows(store["client_services"]) == [
        (1, 2, 10, 7),
        (2, 1, 10, 7),
        (4, None, 99, None),
    ]


def test_blocked_client_delete_preserves_assessments(run):
    store = run(
        deletes.delete_clients,
        *(make_request(n, "delete_client", client_id=n) for n in (1, 3))
    )
    assert rows(store["client_records"], "client_id") == [(1,), (2,)]
    assert rows(store["outcomes"], "outcome_id") == [(1,), (2,), (4,)]


def test_referenced_inactive_staff_are_not_deleted(run):
    assert rows(run(deletes.delete_staff_restrict)["staff_records"], "staff_id") == [
        (7,)
    ]


def test_rekey_cascades_to_links_and_assessments(run):
    id_pairs = enumerate([(1, 100), (2, 3), (44, 45), (3, 200), (3, 201)])
    rekey_requests = [
        make_request(n, "rekey_client", client_id=old_id, new_client_id=new_id)
        for n, (old_id, new_id) in id_pairs
    ]
    store = run(keys.rekey_clients, *rekey_requests)
    assert rows(store["client_records"], "client_id", "age") == [
        (2, None),
        (3, None),
        (100, 40),
    ]
    assert rows(store["client_services"], "client_id") == [
        (None,),
        (2,),
        (100,),
        (100,),
    ]
    assert rows(store["outcomes"], "client_id") == [(None,), (2,), (3,), (100,)]
    assert rows(store["rekey_quarantine"], "old_id", "status") == [
        (2, "id_taken"),
        (3, "several_new_ids"),
        (3, "several_new_ids"),
        (44, "unknown"),
    ]


def test_renumbering_writes_parent_tables_and_id_mappings(run):
    store = run(keys.renumber_events_and_staff)
    events = rows(store["service_events"], "service_id", "service_date")
    assert events == [(1, None), (2, day("2022-12-31")), (3, day("2023-01-01"))]
    assert rows(store["staff_records"], "staff_id", "full_name") == [(1, "B"), (2, "A")]
    assert rows(store["service_id_map"]) == [(10, 3, 1), (20, 2, 1), (30, 1, 1)]
    assert rows(store["staff_id_map"]) == [(7, 2, 1), (8, 1, 1)]


def test_rekey_cascades_to_contacts(run):
    rekey_request = make_request(1, "rekey_client", client_id=2, new_client_id=200)
    store = run(keys.rekey_clients, rekey_request)
    assert rows(store["contacts"], "client_id") == [(200,)]


def test_staff_renumbering_cascades_to_contacts(run):
    store = run(keys.renumber_events_and_staff)
    assert rows(store["contacts"], "staff_id", "service_id") == [(2, 1)]


def test_merge_reassigns_child_rows_to_surviving_client(run):
    store = run(merges.merge_duplicate_clients)
    assert rows(store["client_records"], "client_id") == [(1,), (3,)]
    assert rows(store["client_merge_map"]) == [(2, 1)]
    assert rows(store["client_services"]) == [
        (1, 1, 10, 7),
        (3, 1, 20, 7),
        (4, None, 99, None),
    ]
    assert rows(store["outcomes"], "client_id") == [(None,), (1,), (1,), (3,)]
    assert rows(store["contacts"], "client_id") == [(1,)]
