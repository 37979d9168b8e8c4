"""Test that streaming jobs match the batch results despite out-of-order data and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from caselake.plans.upkeep.edits import update_clients
from caselake.schema import CONTACTS
from caselake.sources.store import TableStore
from caselake.streaming.contacts import stream_org_monthly
from caselake.streaming.requests import stream_client_updates, stream_record_contacts
from caselake.streaming.runner import Pace
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    add_file,
    assert_matches_sql,
    crash_after_publishing,
    rows,
)

STREAMED_TABLES = ("app_requests", "contacts", "outcomes")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class IncrementalSource:
    """Source of shuffled edge-case data that delivers the streamed tables in three batches."""

    def __init__(self, folder, streamed_tables=STREAMED_TABLES):
        self.folder = folder
        self._streamed = streamed_tables
        self._rows = generate_edge_case_rows()
        for name, table_rows in self._rows.items():
            random.Random(5).shuffle(table_rows)
            if name not in streamed_tables:
                add_file(folder, name, table_rows)

    def deliver(self, *batch_indices):
        for batch_index in batch_indices:
            for name in self._streamed:
                add_file(self.folder, name, self._rows[name][batch_index::3])
        return self.folder


@pytest.fixture
def arrivals(tmp_path):
    return IncrementalSource(tmp_path / "source")


@pytest.mark.parametrize("job", [stream_org_monthly, stream_record_contacts])
def test_batch_published_before_crash_is_applied_exactly_once(
    spark, arrivals, target, job
):
    source = arrivals.deliver(0, 1)
    with crash_after_publishing():
        job(spark, source, target, ONE_FILE_PER_BATCH)
    assert TableStore(spark, target).version == 1
    assert_matches_sql(
        job(spark, source, target, ONE_FILE_PER_BATCH), job.__name__, source
    )
    assert TableStore(spark, target).version == 2


def test_streaming_client_updates_match_batch_job(spark, arrivals, tmp_path):
    source = arrivals.deliver(0, 1, 2)
    stream_client_updates(spark, source, tmp_path / "streamed", ONE_FILE_PER_BATCH)
    update_clients(spark, source, tmp_path / "batch")
    stream_store, batch_store = (
        TableStore(spark, tmp_path / name) for name in ("streamed", "batch")
    )
    assert rows(stream_store["client_records"]) == rows(batch_store["client_records"])


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, arrivals, target
):
    source = arrivals.deliver(0)
    contacts_df = spark.readStream.schema(CONTACTS.ddl).parquet(
        str(source / "contacts.parquet")
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while TableStore(spark, target).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = Pace(interval="200 milliseconds")
        future = pool.submit(
            stream_org_monthly, spark, {"contacts": contacts_df}, target, options
        )
        try:
            wait_for_version(1)
            arrivals.deliver(1)
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), "stream_org_monthly", source)


def test_stream_without_input_files_returns_empty_table(spark, arrivals, target):
    (arrivals.folder / "contacts.parquet").mkdir()
    assert rows(stream_org_monthly(spark, arrivals.folder, target)) == []
    source = arrivals.deliver(0)
    assert_matches_sql(
        stream_org_monthly(spark, source, target), "stream_org_monthly", source
    )


def test_stream_fails_to_resume_without_checkpoint(spark, arrivals, target):
    with TableStore(spark, target).publish() as txn:
        txn.notes["org_monthly.last_batch"] = 4
    with pytest.raises(ValueError, match="cannot resume"):
        stream_org_monthly(spark, arrivals.deliver(0), target)
