"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from caselake.operators.joins import fits_broadcast
from caselake.sources.staging import materialize

FILTER_SLOTS = 1 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a non-null row key from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64("text", *extra_cols))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def anti_join_keys(docs_df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``key`` is not in the single-column ``keys_df``.

    If ``keys_df`` is too large to broadcast, rows whose hash slot matches no key still bypass the
    shuffle join, so their texts are not shuffled.
    """
    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key_col, key)
    keys_df = keys_df.toDF(key_col)
    if fits_broadcast(keys_df):
        return keyed_df.join(broadcast(keys_df), key_col, "left_anti").drop(key_col)
    false_positives_df = prefilter_by_keys(keyed_df, keys_df, key_col).join(
        keys_df, key_col, "left_anti"
    )
    return (
        _join_on_hash_slots(keyed_df, keys_df, key_col, "left_anti")
        .drop(key_col)
        .union(false_positives_df.drop(key_col))
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` before a shuffle to rows with ``key`` in ``keys_df``, plus false positives."""
    return _join_on_hash_slots(df, keys_df, key, "left_semi")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark delete its shuffle files immediately.

    Those files are never read again, so a job only needs enough disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _join_on_hash_slots(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast join ``df`` to the distinct hash slots of ``keys_df``, at most ``FILTER_SLOTS``."""
    slot = pmod(F.hash(key), lit(FILTER_SLOTS))
    slot_col = unique_column_name(df, "slot")
    slots_df = keys_df.select(slot.alias(slot_col)).distinct()
    return df.join(broadcast(slots_df), slot == col(slot_col), how)
