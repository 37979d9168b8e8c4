import random
from collections import Counter

from caselake.plans.recovery import id_histories, replay
from caselake.plans.recovery.id_changes import group_histories
from caselake.plans.recovery.id_groups import build_bounded_groups
from caselake.plans.recovery.replay import replay_request_log
from caselake.schema import TABLES
from caselake.sources.store import TableStore
from tests.plans.sequential_replay import SequentialReplay
from tests.support import (
    client,
    contact,
    crash_before_publishing,
    nulls_first,
    normalize_row,
    make_request,
    rows,
)


def assert_equals_sequential_replay(spark, source, target):
    expected = SequentialReplay(source)
    store = TableStore(spark, target)
    assert rows(store["replay_request_log"]) == sorted(expected.log)
    changed_tables = [name for name in store if name in TABLES]
    assert len(changed_tables) == 6
    for name in changed_tables:
        expected_rows = [normalize_row(row.values()) for row in expected.tables[name]]
        assert rows(store[name]) == sorted(expected_rows, key=nulls_first), name
    rejections = [
        (request_id, status)
        for request_id, _, status in expected.log
        if status != "accepted"
    ]
    assert rows(store["replay_quarantine"], "request_id", "status") == sorted(
        rejections
    )
    return expected


def count_table_writes(target, name):
    return len(list((target / name).rglob("_SUCCESS")))


def test_matches_sequential_replay_on_realistic_data(spark, data_dir, target):
    replay_request_log(spark, data_dir / "sf0.01", target, days_per_version=50)
    assert count_table_writes(target, "replay_request_log") == 2
    assert_equals_sequential_replay(spark, data_dir / "sf0.01", target)


def test_incremental_replay_matches_sequential_on_edge_cases(
    spark, awkward_dir, target, no_broadcast
):
    first_run_count = replay_request_log(
        spark, awkward_dir, target, until="2025-11-01T00:02:00Z"
    ).count()
    assert 0 < first_run_count < replay_request_log(spark, awkward_dir, target).count()
    assert_equals_sequential_replay(spark, awkward_dir, target)


def test_account_and_role_take_effect_at_registration(spark, tables, target):
    edit_payload = {"external_client_key": "K", "first_name": "Bo", "last_name": "Ray"}
    app_requests = []
    for user_id in (1, 2):
        user_payload = {
            "email": f"user{user_id}@example.org",
            "full_name": "Bo",
            "password_ok": True,
        }
        attempts = [("login", user_payload), ("update_client", edit_payload)]
        for request_type, body in (*attempts, ("register", user_payload), *attempts):
            app_requests.append(
                make_request(
                    len(app_requests), request_type, body, user_id=user_id, client_id=1
                )
            )
    # User 2 has an orphaned role row that predates the account.
    source = tables(
        client_records=[client(1)],
        app_user_roles=[(2, "Admin")],
        app_requests=app_requests,
    )
    log = rows(replay_request_log(spark, source, target), "request_id", "status")
    rejections = [entry for entry in log if entry[1] != "accepted"]
    assert rejections == [
        (0, "unknown_account"),
        (1, "forbidden"),
        (5, "unknown_account"),
    ]
    assert_equals_sequential_replay(spark, source, target)


def test_create_after_rekey_gets_next_available_id(spark, tables, target):
    client_payload = {"first_name": "Bo", "last_name": "Ray"}
    app_requests = [
        make_request(1, "rekey_client", client_id=1, new_client_id=3),
        make_request(2, "rekey_client", client_id=77, new_client_id=500),
        make_request(3, "create_client", client_payload),
        make_request(4, "rekey_client", client_id=4, new_client_id=9),
        make_request(5, "create_client", client_payload),
    ]
    source = tables(client_records=[client(1), client(2)], app_requests=app_requests)
    replay_request_log(spark, source, target)
    clients = rows(
        TableStore(spark, target)["client_records"], "client_id", "first_name"
    )
    assert clients == [(2, "Ann"), (3, "Ann"), (9, "Bo"), (10, "Bo")]
    assert_equals_sequential_replay(spark, source, target)


def test_replay_without_rekeys_skips_python_processing_and_link_rewrites(
    spark, tables, target, monkeypatch
):
    def group_histories_expecting_no_steps(steps, starts):
        assert steps.isEmpty()
        return group_histories(steps, starts)

    monkeypatch.setattr(
        id_histories, "group_histories", group_histories_expecting_no_steps
    )
    client_payload = {"first_name": "Bo", "last_name": "Ray"}
    app_requests = [
        (
            make_request(n, "delete_client", client_id=client_id)
            if client_id
            else make_request(n, "create_client", client_payload)
        )
        for n, client_id in enumerate([3, 1, None, 2, 3, 3, None, 1])
    ]
    seed_tables = {
        "client_records": [client(1), client(2)],
        "client_services": [(1, 2)],
    }
    source = tables(**seed_tables, outcomes=[(1, 1), (2, 3)], app_requests=app_requests)
    replay_request_log(spark, source, target, until="2025-11-01T00:00:01Z")
    replay_request_log(spark, source, target)
    assert_equals_sequential_replay(spark, source, target)
    assert count_table_writes(target, "client_services") == 1


def test_dependent_id_changes_are_validated_in_batches_and_not_repeated_after_crash(
    spark, tables, target, monkeypatch
):
    rng = random.Random(4)
    request_types = ["rekey_client"] * 5 + [
        "delete_client",
        "update_client",
        "add_contact",
    ] * 2
    app_requests = []
    for n in range(1, 400):
        old_id, new_id = rng.choices(range(1, 30), k=2)
        form = {
            "external_client_key": "K",
            "first_name": f"Sent {n}",
            "last_name": "Lee",
        }
        form |= {
            "client_id": old_id,
            "program_id": 1,
            "service_id": 1,
            "duration_minutes": n,
        }
        form |= {"service_date": "2025-01-01"}
        request_type = rng.choice([*request_types, "create_client"])
        app_requests.append(
            make_request(n, request_type, form, client_id=old_id, new_client_id=new_id)
        )
    source = tables(
        client_records=[client(n, age=n) for n in range(1, 13)],
        client_services=[(1, 2), (2, 5), (3, 20)],
        outcomes=[(n, n) for n in range(1, 30)],
        contacts=[contact(n, n, "2024-01-01") for n in range(1, 30)],
        programs=[(1,)],
        service_catalog=[(1,)],
        app_user_roles=[(1, "Staff")],
        app_requests=app_requests,
    )
    with crash_before_publishing(after=2):
        replay_request_log(spark, source, target, max_dependent_requests=160)
    assert not set(TableStore(spark, target)) & set(TABLES)
    monkeypatch.delattr(replay, "judge_writes")
    replay_request_log(spark, source, target)
    results = {
        entry[1:]
        for entry in assert_equals_sequential_replay(spark, source, target).log
    }
    assert {("rekey_client", "id_taken"), ("delete_client", "blocked")} <= results
    assert {
        status for request_type, status in results if request_type == "create_client"
    } == {"accepted"}
    assert count_table_writes(target, "client_services") == 1


def test_hot_key_requests_do_not_cause_extra_writes(spark, tables, target):
    rng = random.Random(5)
    app_requests = []
    for n in range(1, 600):
        old_id, new_id = rng.choice(
            [(1, 1000 + n), (2, 2), (10 + n, 5000), (3, None), (1, None)]
        )
        if n == 300:
            old_id, new_id = 4, 1
        request_type = "rekey_client" if new_id else "delete_client"
        app_requests.append(
            make_request(n, request_type, client_id=old_id, new_client_id=new_id)
        )
    source = tables(
        client_records=[client(n, age=n) for n in range(1, 700)],
        client_services=[(1, 1), (2, 3)],
        app_requests=app_requests,
    )
    replay_request_log(spark, source, target, max_dependent_requests=10)
    assert count_table_writes(target, "client_records") == 1
    assert_equals_sequential_replay(spark, source, target)


def test_pruning_no_op_requests_preserves_id_histories(spark):
    rng = random.Random(6)
    request_types = [
        "create_client",
        "delete_client",
        "delete_client",
        *["rekey_client"] * 5,
    ]
    steps = []
    for n in range(6000):
        base_id, request_type = 10 * rng.randrange(500), rng.choice(request_types)
        old_id, new_id = (base_id + rng.choice([0, 0, 0, *range(10)]) for _ in range(2))
        steps.append(
            (
                n // 7,
                n,
                request_type,
                old_id,
                new_id if request_type == "rekey_client" else None,
            )
        )
    schema = "at long, request_id long, request_type string, client_id long, new_client_id long"
    initial_states = [(n, rng.random() < 0.5, rng.random() < 0.2) for n in range(5000)]
    initial_states_df = spark.createDataFrame(
        initial_states, "client_id long, stored boolean, linked boolean"
    )
    steps_df = spark.createDataFrame(steps, schema)
    full_df, pruned_df = (
        build_bounded_groups(steps_df, initial_states_df.where("stored"), n)[0]
        for n in (6000, 1)
    )
    assert pruned_df.count() < full_df.count() == 6000
    full_history, pruned_history = (
        Counter(group_histories(df, initial_states_df).collect())
        for df in (full_df, pruned_df)
    )
    # Pruning may drop the single history row of an unchanged ID, which only records its initial state.
    changed_ids = {row.client_id for row in full_history if row.at is not None}
    assert not pruned_history - full_history
    assert not [
        row for row in full_history - pruned_history if row.client_id in changed_ids
    ]
