"""Top-k selection and exact percentiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows in each task before the shuffle, so a huge group costs
    no more than a small one. This applies for ``k`` up to the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold``, by default 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: SortOrder, order_by: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows overall, numbered from 1; only those are windowed in one task."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    Also returns ``n_rows`` and the non-null count ``n_values``. The computation uses a histogram,
    which suits low-cardinality values such as days.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count("*").alias("n_rows"), count(value_col).alias("n_values")
    )
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum("n_values").over(group_window.orderBy(value_col)),
            "_all": F.sum("n_values").over(group_window),
        }
    )
    percentile_cols = [
        F.min(
            when(col("_so_far") * 100 >= col("_all") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        *percentile_cols,
    )
