import numpy as np
from pyspark.sql.functions import col

from caselake.llm import frames
from caselake.llm.batches import BLOCK_CELLS, aggregate_vector
from tests.support import rows


def test_anti_join_keeps_unmatched_rows_despite_hash_collisions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_SLOTS", 64)
    docs_df = spark.range(300).withColumn("key", -col("id"))
    unmatched_df = frames.anti_join_keys(docs_df, spark.range(0, 300, 7), col("id"))
    assert rows(unmatched_df) == [(n, -n) for n in range(300) if n % 7]


def test_aggregate_vector_sums_partitions_across_blocks(spark):
    size = 2 * BLOCK_CELLS + 5

    def accumulate(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() ** 2 % size, 1)

    expected = np.bincount(np.arange(50_000) ** 2 % size, minlength=size)
    assert (
        aggregate_vector(spark.range(50_000), size, accumulate).tolist()
        == expected.tolist()
    )
