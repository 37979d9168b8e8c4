"""Skew-tolerant joins from a large table to its parent tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, pmod, sequence

from caselake.functions.values import any_null
from caselake.operators.skew import SkewProfile, estimate_size_bytes, profile_skew
from caselake.sources.staging import materialize

_ADAPTIVE_SKEW_JOIN_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def with_accurate_size(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with reliable size statistics, for a parent that is likely to be small.

    Spark estimates a filtered aggregate to be as large as its input. If that estimate rules out a
    broadcast, the rows are materialized so that their actual size determines the join strategy.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def prefilter_parent(parent: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join a large ``parent`` to the keys of ``rows``, if broadcastable, to avoid a shuffle."""
    keys = rows.select(key)
    if fits_broadcast(parent) or not fits_broadcast(keys):
        return parent
    return parent.join(broadcast(keys), key, "left_semi")


def lookup_join(
    rows: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(parent, on, how)`` as an inner, left, semi or anti join with skewed ``rows``.

    A parent within the session's broadcast threshold is broadcast. Otherwise adaptive query
    execution (AQE) splits the skewed shuffle partitions, which needs no extra pass. If that is
    disabled, hot keys are detected by sampling and salted; ``profile`` is then an optional cheaper
    DataFrame with the same key distribution, sampled instead of ``rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(parent):
        return rows.join(broadcast(parent), keys, how)
    if all(
        rows.sparkSession.conf.get(name).lower() == "true"
        for name in _ADAPTIVE_SKEW_JOIN_CONFS
    ):
        return _splittable_join(rows, parent, keys, how)
    skew_profile = profile_skew(rows if profile is None else profile, keys)
    return salted_join(rows, parent, keys, how, skew_profile)


def lookup_join_all(
    rows: DataFrame, parents: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to several parents, given as a mapping from join key to DataFrame."""
    joined = rows
    for join_key, parent in parents.items():
        joined = lookup_join(joined, parent, join_key, how, profile=rows)
    return joined


def salted_join(
    rows: DataFrame,
    parent: DataFrame,
    keys: list[str],
    how: str,
    skew_profile: SkewProfile,
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating their parent rows for each salt.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    """
    if not skew_profile:
        return rows.join(parent, keys, how)
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns), skew_profile.piece_count(keys))
    )
    salts = sequence(lit(0), skew_profile.piece_count(_cast_keys_like(rows, keys)) - 1)
    replicated = parent.withColumn("_salt", explode(salts))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def count_by(rows: DataFrame, keys: str | Sequence[str], output_col: str) -> DataFrame:
    """Return one row per key, with its row count in ``output_col``."""
    return rows.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(
        count("*").alias(output_col)
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the duplicate keys, with their row count ``n_sharing`` and minimum id ``first_id``.

    Keys that contain a null are never considered duplicates.
    """
    non_null = rows.where(~any_null(keys))
    key_counts = non_null.groupBy(*keys).agg(
        count("*").alias("n_sharing"), F.min(id_col).alias("first_id")
    )
    return with_accurate_size(key_counts.where(col("n_sharing") > 1))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _splittable_join(
    rows: DataFrame, parent: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with dedicated shuffles, so that AQE can always split skewed partitions.

    Spark does not optimize a skewed join that shares its shuffle with an aggregation or another
    join on the same key. An extra join key, derived from the others, prevents that reuse.
    """
    derived_key = F.hash(*_cast_keys_like(rows, keys)).bitwiseAND(1)
    left, right = (side.withColumn("_derived", derived_key) for side in (rows, parent))
    return left.join(right, [*keys, "_derived"], how).drop("_derived")


def _cast_keys_like(rows: DataFrame, keys: list[str]) -> list[Column]:
    return [col(key).try_cast(rows.schema[key].dataType) for key in keys]
