"""Read tables as streams and commit each micro-batch exactly once."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from caselake.schema import TABLES
from caselake.sources.filesystem import Location
from caselake.sources.staging import CheckpointFn, short_lived
from caselake.sources.store import Transaction, TableStore
from caselake.sources.tables import Source, table_path

# State is never evicted, so default to RocksDB, which stores it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger options. With an ``interval`` such as "1 minute", the stream runs until stopped."""

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``rows``, transaction (``draft``) and checkpoint function (``keep``)."""

    rows: DataFrame
    draft: Transaction
    keep: CheckpointFn

    def stored(self, name: str) -> DataFrame | None:
        """Return the current contents of a stored table, or None before its first write."""
        return self.draft.read(name) if name in self.draft.entries else None

    def with_stored(self, name: str, df: DataFrame, *key_cols: str) -> DataFrame:
        """Union ``df`` with the rows of a stored table that match it on ``key_cols``."""
        if name not in self.draft.entries:
            return df
        df = self.keep(df)
        return df.union(self.draft.read(name, df.select(*key_cols)).select(df.columns))


def read_stream(
    spark: SparkSession, source: Source, name: str, options: Pace
) -> DataFrame:
    """Read a table as a file stream, or return its streaming DataFrame from a mapping source."""
    if isinstance(source, Mapping):
        if not source[name].isStreaming:
            raise ValueError(f"{name} must be a streaming DataFrame")
        return source[name]
    path = table_path(source, name)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    reader = spark.readStream.schema(TABLES[name].ddl)
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(path)


def read_request_stream(
    spark: SparkSession, source: Source, request_type: str, options: Pace
) -> DataFrame:
    """Read ``app_requests`` as a stream, filtered to one request type."""
    requests_df = read_stream(spark, source, "app_requests", options)
    return requests_df.where(col("request_type") == request_type)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp column required by :func:`is_new_group`."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that, in update mode, is true only in a group's first micro-batch.

    It gives the same exact distinct counts as ``dropDuplicates``, but partial aggregation before
    the shuffle avoids a skewed task when one client has most of the rows.
    """
    return F.min("_batch_time") == F.max("_batch_time")


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[MicroBatch], None],
    options: Pace,
) -> None:
    """Run ``process_batch`` on each micro-batch, committing one version of ``store`` per batch.

    The batch ID is committed with the tables, which makes writes idempotent: a batch that Spark
    replays after a failure is detected by its ID and not applied again.
    """
    spark = store.spark
    last_batch_key = f"{job_name}.last_batch"
    checkpoint_dir = f"{store.root}/_checkpoints/{job_name}"
    if (
        store.notes.get(last_batch_key, -1) >= 0
        and not Location(spark, checkpoint_dir).exists()
    ):
        raise ValueError(
            f"{checkpoint_dir} is gone, so {job_name} cannot resume; use a new target"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(spark) as checkpoint_fn:
            # Even a replayed batch must be materialized, or the streaming state would not advance.
            batch_df = checkpoint_fn(batch_df)
            if (
                last_batch_key not in store.notes
                or batch_id > store.notes[last_batch_key]
            ):
                with store.publish() as txn:
                    process_batch(MicroBatch(batch_df, txn, checkpoint_fn))
                    txn.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _CONF_LOCK, _temporary_session_defaults(spark, _STATE_STORE_CONF):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in store.notes:
        commit_batch(spark.createDataFrame([], stream_df.schema).limit(0), -1)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys; a query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
