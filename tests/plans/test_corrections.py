from caselake.cli import main
from caselake.plans.upkeep.corrections import correct_events_and_staff
from caselake.sources.store import TableStore
from tests.support import contact, rows

EVENT, WORKER = "service_events", "staff_records"
# Each change, followed by its expected status and child row count.
CHANGES = [
    (EVENT, 1, "delete", None, "applied", 2),
    (EVENT, 1, "rekey", "50", "unknown", 0),
    (EVENT, 2, "rekey", "1", "applied", 1),
    (EVENT, 3, "rekey", "2", "unavailable", 0),
    (EVENT, 4, "rekey", "9223372036854775808", "unavailable", 0),
    (EVENT, 5, "rekey", "60", "conflicting", 0),
    (EVENT, 6, "rekey", "60", "conflicting", 0),
    (EVENT, 99, "delete", None, "unknown", 1),
    (WORKER, 1, "delete", None, "applied", 0),
    (WORKER, 2, "delete", None, "blocked", 2),
    (WORKER, 2, "rekey", "20", "applied", 2),
    (WORKER, 3, "delete", None, "blocked", 1),
    (WORKER, 4, "rekey", "40", "conflicting", 0),
    (WORKER, 4, "rekey", "41", "conflicting", 0),
    ("outcomes", 1, "delete", None, "invalid", 0),
]


def test_corrections_cascade_or_are_rejected_and_are_idempotent(
    spark, tables, target, tmp_path
):
    source = tables(
        service_events=[(n, None, None, n) for n in range(1, 7)],
        staff_records=[(n,) for n in range(1, 5)],
        client_services=[(1, 7, 1, 1), (2, 8, 1, 1), (3, 7, 2, 2), (4, 7, 99, None)],
        contacts=[
            contact(n, 7, "2025-01-01", staff_id=n, service_id=2) for n in (2, 3)
        ],
    )
    schema = "table_name string, row_key long, action string, new_id string"
    changes_df = spark.createDataFrame([change[:4] for change in CHANGES * 2], schema)
    log_df = correct_events_and_staff(spark, source, changes_df, target)
    assert rows(log_df) == sorted((*change[:3], *change[4:]) for change in CHANGES)
    store = TableStore(spark, target)
    events = rows(store[EVENT], "service_id", "duration_minutes")
    assert events == [(1, 2), (3, 3), (4, 4), (5, 5), (6, 6)]
    assert rows(store[WORKER], "staff_id") == [(3,), (4,), (20,)]
    assert rows(store["client_services"]) == [(3, 7, 1, 20), (4, 7, 99, None)]
    assert rows(store["contacts"], "staff_id", "service_id") == [(3, 2), (20, 2)]
    assert store["correction_quarantine"].count() == 11

    changes_df.write.parquet(str(tmp_path / "changes"))
    options = [f"--changes={tmp_path / 'changes'}", f"--target={target}"]
    main(["correct_events_and_staff", str(source), *options])
    rerun_store = TableStore(spark, target)
    assert rerun_store.version == 2 and all(
        rows(rerun_store[name]) == rows(store[name]) for name in store
    )
