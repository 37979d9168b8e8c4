"""Test that jobs that modify tables are idempotent and publish one version per run."""

import pytest

from caselake.jobs import JOBS
from caselake.sources.store import TableStore
from tests.support import rows, run_checks_concurrently

MUTATING_JOBS = [
    "create_clients",
    "create_keyed_clients",
    "record_contacts",
    "import_clients_csv",
    "import_contacts_csv",
    "append_assessment_batches",
    "load_contacts_into_reporting",
    "write_link_access_paths",
    "register_users",
    "apply_logins",
    "update_clients",
    "upsert_clients_by_key",
    "delete_events_cascade",
    "delete_clients",
    "delete_staff_restrict",
    "rekey_clients",
    "renumber_events_and_staff",
    "merge_duplicate_clients",
]


@pytest.fixture(scope="module")
def two_runs(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_job(name):
        JOBS[name](spark, awkward_dir, base_dir / name)
        store = TableStore(spark, base_dir / name)
        return store.version, {table_name: rows(df) for table_name, df in store.items()}

    return run_checks_concurrently(request, lambda name: (run_job(name), run_job(name)))


@pytest.mark.parametrize("name", MUTATING_JOBS)
def test_job_is_idempotent(two_runs, name):
    (first_version, first_tables), (second_version, second_tables) = two_runs[
        name
    ].result()
    assert (first_version, second_version) == (1, 2)
    assert second_tables == first_tables
