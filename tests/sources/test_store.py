from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, raise_error

from caselake.sources import store as store_module
from caselake.sources.store import TableStore
from tests.support import crash_before_publishing, rows


@pytest.fixture
def store(spark, target):
    store = TableStore(spark, target)
    with store.publish() as txn:
        txn.replace("a", spark.range(1))
        txn.replace("b", spark.range(2))
    return store


def read_store_contents(spark, target, version=None):
    return {name: rows(df) for name, df in TableStore(spark, target, version).items()}


def test_failed_write_publishes_no_tables(spark, store, target):
    original_contents = read_store_contents(spark, target)
    with pytest.raises(Exception, match="bad row"), store.publish() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5).where(raise_error("bad row").isNull()))
    assert read_store_contents(spark, target) == original_contents


def test_crash_before_manifest_write_preserves_previous_version(spark, store, target):
    original_contents = read_store_contents(spark, target)
    with crash_before_publishing(), store.publish() as txn:
        txn.append("a", spark.range(5))
        txn.notes["progress"] = 1
    assert read_store_contents(spark, target) == original_contents
    assert store.notes == TableStore(spark, target).notes == {}


def test_append_preserves_existing_files_and_versions(spark, store, target):
    (original_dir,) = store.folders("a")
    with store.publish() as txn:
        txn.append("a", spark.range(7, 8))
    assert store.folders("a")[0] == original_dir
    assert read_store_contents(spark, target)["a"] == [(0,), (7,)]
    assert read_store_contents(spark, target, version=1)["a"] == [(0,)]


def test_small_appends_are_compacted_without_rewriting_large_directories(
    spark, target, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    store = TableStore(spark, target)
    for start, end in pairwise([0, *range(5000, 5008)]):
        with store.publish() as txn:
            txn.append("t", spark.range(start, end))
        assert len(store.folders("t")) <= 4
    assert rows(store["t"]) == [(n,) for n in range(5007)]
    assert TableStore(spark, target, version=1).folders("t")[0] in store.folders("t")


def test_partition_read_fails_after_unpartitioned_append(spark, target):
    store = TableStore(spark, target)
    with store.publish() as txn:
        df = spark.range(4).withColumn("half", col("id") % 2)
        txn.replace_parts("t", df, "half")
    assert rows(store.read_parts("t", ["1"])) == [(1,), (3,)]
    with store.publish() as txn:
        txn.append("t", spark.range(5, 6))
    with pytest.raises(ValueError, match="not split"):
        store.read_parts("t", ["1"])


def test_second_concurrent_commit_fails(spark, store, target):
    with pytest.raises(FileExistsError), store.publish() as slow_txn:
        slow_txn.replace("a", spark.range(3))
        with TableStore(spark, target).publish() as fast_txn:
            fast_txn.replace("a", spark.range(9, 10))
    assert read_store_contents(spark, target)["a"] == [(9,)]


@pytest.mark.parametrize(
    "size", [5, 20_000], ids=["folded into the table", "folded together"]
)
def test_merge_inserts_updates_and_deletes_rows(spark, target, monkeypatch, size):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = TableStore(spark, target)
    expected = {key: 0 for key in range(size)}
    with store.publish() as txn:
        txn.replace("t", spark.range(size).withColumn("value", lit(0)))
    for changes in ({1: 1, -1: 1}, {1: None, 2: 2}, {-1: None, 2: 3}, {1: 4, 3: None}):
        changes_df = spark.createDataFrame(list(changes.items()), "id long, value int")
        with store.publish() as txn:
            txn.merge("t", changes_df, ["id"], delete=col("value").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert len(store.entries["t"].change_sets) <= 2
    assert rows(store["t"]) == sorted(expected.items())
    assert rows(store.rows_of(store.entries["t"], spark.range(-1, 4))) == [
        (0, 0),
        (1, 4),
        (2, 3),
    ]
    with pytest.raises(ValueError, match="compact"):
        store.folders("t")
    store.compact("t")
    assert rows(spark.read.parquet(*store.folders("t"))) == sorted(expected.items())
