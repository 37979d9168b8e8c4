"""Detect skewed groups that are too large for one task.

All walk-ins share one record and the front desk shares one account, so a single key can account
for a large fraction of a table. A fixed-size sample identifies these hot keys and the split points
that divide their rows evenly. The sample only affects partitioning; results never depend on it.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    rand,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

SPLITS_PER_PARTITION = 4
SAMPLES_PER_SPLIT = 20
MAX_SPLITS = 50_000

_ROW_OVERHEAD_BYTES = 8
_FULL_PRECISION_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SkewProfile:
    """The split points of a table's skewed groups; at most ``MAX_SPLITS`` of them.

    Groups are identified by a hash of their key. The profile is falsy if no group is skewed.
    """

    cuts: list[dict]
    cut_type: DataType

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def contains(self, keys: Sequence[Column | str]) -> Column:
        """Return whether a row belongs to a skewed group."""
        return _group_hash(keys).isin(list(_count_split_points(self.cuts)))

    def piece_count(self, keys: Sequence[Column | str]) -> Column:
        """Return the number of tasks to distribute a row's group across."""
        counts = from_json(
            lit(json.dumps(_count_split_points(self.cuts))), "map<string, int>"
        )
        return when(
            self.contains(keys), counts[_group_hash(keys).cast("string")]
        ).otherwise(1)

    def with_piece(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add a split index, non-decreasing along ``order_by`` within a group; 0 if not skewed.

        The index is the number of split points before the row, found by binary search. Each step is
        a separate projection, which Spark compiles; a loop in one expression would be interpreted.
        """
        position = when(self.contains(keys), _sort_position(keys, order_by))
        df = df.withColumns({"_position": position, output_col: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = lit(json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]))
            midpoints = from_json(
                midpoints_json, ArrayType(self.cut_type), _FULL_PRECISION_OPTIONS
            )
            is_after_midpoint = col("_position") > get(midpoints, col(output_col))
            df = df.withColumn(
                output_col,
                2 * col(output_col) + when(is_after_midpoint, 1).otherwise(0),
            )
        return df.drop("_position")


def profile_skew(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewProfile:
    """Split a sorted sample evenly, and keep the split points of groups that have two or more.

    The sampling rate is derived from the size of the input files, so one pass is usually enough.
    Rows are counted only if the resulting sample is too small.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_splits = min(SPLITS_PER_PARTITION * n_partitions, MAX_SPLITS)
    target_sample_size = n_splits * SAMPLES_PER_SPLIT
    positions = df.select(_sort_position(keys, order_by).alias("position"))
    row_bytes = _ROW_OVERHEAD_BYTES + positions._jdf.schema().defaultSize()
    estimated_rows = estimate_size_bytes(positions) // row_bytes
    n_sampled, split_points = _sample_split_points(positions, estimated_rows, n_splits)
    if n_sampled < target_sample_size / 2 and estimated_rows > target_sample_size:
        _, split_points = _sample_split_points(positions, positions.count(), n_splits)
    counts = _count_split_points(split_points)
    return SkewProfile(
        [point for point in split_points if counts[point["group"]] > 1],
        positions.schema["position"].dataType,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``df``, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sample_split_points(
    positions: DataFrame, n_rows: int, n_splits: int
) -> tuple[int, list[dict]]:
    """Sample ``positions``, of about ``n_rows`` rows, and return the sample size and split points."""
    target_sample_size = n_splits * SAMPLES_PER_SPLIT
    sample = (
        positions.withColumn("draw", rand(seed=0))
        .where(col("draw") < target_sample_size / max(n_rows, 1))
        .orderBy("draw")
        .limit(target_sample_size)
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    step = ceil(size("positions") / n_splits)
    split_points = F.filter("positions", lambda _, index: index % step == step - 1)
    n_sampled, points_json = sample.select(
        size("positions"), to_json(split_points, _FULL_PRECISION_OPTIONS)
    ).first()
    return n_sampled, json.loads(points_json)


def _count_split_points(split_points: list[dict]) -> Counter:
    return Counter(point["group"] for point in split_points)


def _group_hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


def _sort_position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    sort_cols = [col(name).alias(f"by{index}") for index, name in enumerate(order_by)]
    return struct(_group_hash(keys).alias("group"), *sort_cols)
