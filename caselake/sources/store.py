"""Job output: a versioned directory of tables that are committed atomically.

Parquet has no transactions, so data files are immutable. A job writes new directories and then
one small manifest, ``_versions/<number>.json``, that lists the directories of every table. Readers
use the latest manifest. A job that fails partway therefore leaves the previous version intact,
and no job ever deletes committed data.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from posixpath import dirname

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from caselake.operators.ranking import first_per_group
from caselake.sources.filesystem import Location
from caselake.sources.formats import read_files, write_files
from caselake.sources.staging import get_checkpoint_dir
from caselake.sources.tables import Folder, Source, Tables, open_layered_tables

MAX_CONCURRENT_WRITES = 6

# Compaction thresholds that bound the directory count of tables with frequent streaming writes.
MAX_PARTS = 64
MAX_CHANGE_SETS = 16


@dataclass
class ManifestEntry:
    """Manifest metadata for one table. Directory paths are relative to the store root."""

    schema: dict
    file_format: str = "parquet"
    parts: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)
    split_by: str | None = None
    compression: str | None = None


class TableStore(Mapping[str, DataFrame]):
    """The committed tables under ``root``, at the given version or the latest by default.

    A store is a mapping from table name to DataFrame, so it can be the ``source`` of any job.
    ``notes`` holds metadata that is committed with the tables, such as a job's progress.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int | None = None):
        self.spark = spark
        self.root = str(Location(spark, root))
        self.version = self._newest_version() if version is None else version
        self.entries: dict[str, ManifestEntry] = {}
        self.notes: dict = {}
        if self.version:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.entries = {
                name: ManifestEntry(**t) for name, t in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows_of(self.entries[name])

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, for tools that read files directly."""
        entry = self.entries[name]
        if entry.change_sets:
            raise ValueError(
                f"{name} has changes that are applied on reading; compact it first"
            )
        return self.paths(list(entry.parts.values()))

    def read_parts(self, name: str, labels: Sequence[str]) -> DataFrame:
        """Read the given partitions of a table without listing or opening any others."""
        entry = self.entries[name]
        if not entry.split_by:
            raise ValueError(f"{name} is not split, or has been added to since")
        parts = {label: entry.parts[label] for label in labels if label in entry.parts}
        return self.rows_of(replace(entry, parts=parts)).drop(entry.split_by)

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Open a transaction and commit it as the next version if all its writes succeed."""
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            txn = Transaction(self, pool)
            yield txn
            txn.wait()
        tables = {name: asdict(entry) for name, entry in txn.entries.items()}
        manifest = json.dumps({"tables": tables, "notes": txn.notes})
        self._manifest(txn.version).create_text(manifest)
        self.version, self.entries, self.notes = txn.version, txn.entries, txn.notes

    def compact(self, name: str) -> None:
        """Rewrite a table into a single directory and commit it as a new version."""
        entry = self.entries[name]
        with self.publish() as txn:
            txn.replace(name, self[name], entry.file_format, entry.compression)

    def paths(self, folders: Sequence[str]) -> list[str]:
        """Resolve relative directory paths from a manifest against the store root."""
        return [f"{self.root}/{folder}" for folder in folders]

    def rows_of(
        self, entry: ManifestEntry, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the table described by a manifest entry, optionally filtered to ``keys_df``.

        The key filter is applied before change sets are merged, so looking up a few keys scans the
        table without shuffling it. For a partitioned table, the partition column comes last.
        """
        schema = StructType.fromJson(entry.schema)
        paths = self.paths(list(entry.parts.values()))
        if entry.split_by:
            return _filter_by_keys(
                self._partitions(paths, schema.add(entry.split_by, "string")), keys_df
            )
        base_df = _filter_by_keys(
            read_files(self.spark, paths, schema, entry.file_format), keys_df
        )
        if not entry.change_sets:
            return base_df
        changes_df = self.latest_changes(entry, keys_df)
        unchanged_df = base_df.join(changes_df, entry.key, "left_anti").select(
            schema.names
        )
        return unchanged_df.unionByName(
            changes_df.where(~col("_deleted")).select(schema.names)
        )

    def latest_changes(
        self, entry: ManifestEntry, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change for each key across an entry's change sets."""
        schema = (
            StructType.fromJson(entry.schema)
            .add("_deleted", "boolean")
            .add("_at", "long")
        )
        changes_df = read_files(self.spark, self.paths(entry.change_sets), schema)
        return first_per_group(
            _filter_by_keys(changes_df, keys_df), entry.key, [desc("_at")]
        )

    def _partitions(self, paths: list[str], schema: StructType) -> DataFrame:
        """Read partition directories with one scan per base path, i.e. per original write."""
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in groupby(sorted(paths), dirname)
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else read_files(self.spark, [], schema)
        )

    def _newest_version(self) -> int:
        names = Location(self.spark, f"{self.root}/_versions").names()
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:08d}.json")


class Transaction:
    """The pending version of a store. Writes run concurrently and are invisible until commit."""

    def __init__(self, store: TableStore, pool: ThreadPoolExecutor):
        self.version = store.version + 1
        self.entries = copy.deepcopy(store.entries)
        self.notes = copy.deepcopy(store.notes)
        self._store = store
        self._pool = pool
        self._writes: dict[str, list[Future]] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Later appends use the same format and compression."""
        schema = df.schema.jsonValue()
        self.entries[name] = ManifestEntry(schema, file_format, compression=compression)
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name. Existing rows are rewritten only to compact small parts."""
        entry = self.entries.setdefault(name, ManifestEntry(df.schema.jsonValue()))
        df = _cast_to_stored_schema(entry, df)
        if len(entry.parts) >= MAX_PARTS:
            df = df.union(self._take_small_parts(name))
        folder = self._write(name, df, entry.file_format, compression=entry.compression)
        entry.parts[folder.rpartition("/")[2]] = folder
        entry.split_by = None

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        label: str,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Partition by column ``label`` and overwrite the partitions in ``replacing``, or all."""
        if replacing is None or name not in self.entries:
            self.entries[name] = ManifestEntry(
                df.drop(label).schema.jsonValue(), split_by=label
            )
        if self.entries[name].split_by != label:
            raise ValueError(f"{name} is not split by {label}")
        for value in replacing or ():
            self.entries[name].parts.pop(value, None)
        folder = self._write(name, df, split_by=label)
        self.wait(name)
        for child in Location(
            self._store.spark, f"{self._store.root}/{folder}"
        ).names():
            if child.startswith(f"{label}="):
                self.entries[name].parts[child.partition("=")[2]] = f"{folder}/{child}"

    def merge(
        self, name: str, df: DataFrame, key: Sequence[str], delete: Column | None = None
    ) -> None:
        """Upsert rows on a non-null ``key``, deleting those that match the ``delete`` condition.

        This is merge-on-read: only ``df`` is written, as a change set that readers apply, so a
        small batch does not require rewriting a large table.
        """
        is_deleted = lit(False) if delete is None else coalesce(delete, lit(False))
        if name not in self.entries:
            self.replace(name, df.where(~is_deleted))
            return
        if len(self.entries[name].change_sets) >= MAX_CHANGE_SETS:
            self._fold_changes(name)
        entry = self.entries[name]
        entry.key, entry.split_by = list(key), None
        metadata_cols = [
            is_deleted.alias("_deleted"),
            lit(self.version).cast("long").alias("_at"),
        ]
        entry.change_sets.append(
            self._write(name, _cast_to_stored_schema(entry, df, *metadata_cols))
        )

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table including uncommitted writes, optionally filtered to ``keys_df``."""
        self.wait(name)
        return self._store.rows_of(self.entries[name], keys_df)

    def wait(self, *names: str) -> None:
        """Wait for writes to the given tables (all by default) and raise the first failure."""
        for name in names or self._writes:
            for future in self._writes.get(name, []):
                future.result()

    def _take_small_parts(self, name: str) -> DataFrame:
        """Remove the smaller half of a table's parts from its entry and return their rows."""
        self.wait(name)
        entry = self.entries[name]
        labels = sorted(entry.parts, key=lambda label: self._size([entry.parts[label]]))
        small_parts = {
            label: entry.parts.pop(label) for label in labels[: len(labels) // 2]
        }
        return self._store.rows_of(
            ManifestEntry(entry.schema, entry.file_format, small_parts)
        )

    def _fold_changes(self, name: str) -> None:
        """Compact change sets into one, or into the base table once they reach 25% of its size."""
        entry = self.entries[name]
        if 4 * self._size(entry.change_sets) >= self._size(list(entry.parts.values())):
            self.replace(name, self.read(name).hint("rebalance"))
        else:
            entry.change_sets = [self._write(name, self._store.latest_changes(entry))]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            Location(self._store.spark, path).size()
            for path in self._store.paths(folders)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        split_by: str | None = None,
        compression: str | None = None,
    ) -> str:
        folder = f"{name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        write_fn = inheritable_thread_target(self._store.spark)(write_files)
        path = f"{self._store.root}/{folder}"
        future = self._pool.submit(
            write_fn, df, path, file_format, split_by, compression
        )
        self._writes.setdefault(name, []).append(future)
        return folder


def open_store(spark: SparkSession, target: Folder | None) -> TableStore:
    """Open the store at ``target``, or a new one in the session's checkpoint directory."""
    return TableStore(
        spark, target or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def open_for_update(
    spark: SparkSession, source: Source, target: Folder | None
) -> tuple[TableStore, Tables]:
    """Return a job's target store and its input tables, with the store layered over the source.

    The source is read-only. A table in the store takes precedence over the source table of the
    same name, so jobs that share a target see each other's updates.
    """
    store = open_store(spark, target)
    return store, open_layered_tables(spark, store, source)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    )


def _cast_to_stored_schema(
    entry: ManifestEntry, df: DataFrame, *extra: Column
) -> DataFrame:
    fields = StructType.fromJson(entry.schema).toNullable()
    return df.select(
        *[col(f.name).cast(f.dataType).alias(f.name) for f in fields], *extra
    )
