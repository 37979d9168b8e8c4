"""Frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.sources.staging import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_support: float, max_size: int
) -> DataFrame:
    """Find the sorted itemsets that occur in at least a ``min_support`` fraction of the baskets.

    Returns ``items``, ``n_baskets`` and ``support``. Identical baskets are processed once, and only
    frequent itemsets are extended, up to ``max_size`` items. Spark's FP-growth has no size limit,
    so a few hundred very large baskets would make it enumerate billions of itemsets.
    """
    sorted_baskets = baskets.select(sort_array("items").alias("rest"))
    basket_counts = materialize(count_by(sorted_baskets, "rest", "n"))
    total_baskets = basket_counts.agg(F.sum("n")).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_support)) * total_baskets)
    candidates = basket_counts.withColumn("items", F.slice("rest", 1, 0))
    levels = []
    for _ in range(max_size):
        if levels:
            candidates = lookup_join(
                candidates, levels[-1].select("items"), "items", "left_semi"
            )
        candidates = candidates.select("*", posexplode("rest")).select(
            array_append("items", col("col")).alias("items"),
            F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
            "n",
        )
        counts = candidates.groupBy("items").agg(F.sum("n").alias("n_baskets"))
        levels.append(materialize(counts.where(col("n_baskets") >= min_count)))
    return union_all(levels).withColumn(
        "support", try_divide("n_baskets", lit(total_baskets))
    )
