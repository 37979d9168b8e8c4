import pytest
from pyspark.sql.functions import spark_partition_id

from caselake.operators.joins import fits_broadcast, lookup_join, prefilter_parent
from tests.support import rows, session_setting


@pytest.fixture
def children(spark):
    key_expr = "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN id % 97 END"
    return spark.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def parents(spark):
    return spark.range(50).selectExpr("CAST(id AS int) AS key", "id * 2 AS label")


@pytest.mark.parametrize("adaptive", ["true", "false"], ids=["splittable", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(
    spark, children, parents, no_broadcast, how, adaptive
):
    with session_setting(spark, "spark.sql.adaptive.skewJoin.enabled", adaptive):
        actual = rows(lookup_join(children, parents, "key", how))
    assert actual == rows(children.join(parents, "key", how))


def test_aqe_splits_hot_key_between_aggregations_on_join_key(
    spark, children, no_broadcast
):
    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").sum("id", "count")
        totals_df.collect()
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    counts_df = children.groupBy("key").count()
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        assert not uses_skew_join(children.join(counts_df, "key"))
        assert uses_skew_join(lookup_join(children, counts_df, "key"))


def test_salting_spreads_hot_key_across_partitions(
    spark, children, parents, no_broadcast
):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(children, parents, "key").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = rows(
            joined_df.where("key = 1").groupBy("task").count(), "count"
        )
    assert len(partition_sizes) > 2
    assert partition_sizes[-1][0] < 2100 * 0.6


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_large_parent_is_prefiltered_by_small_batch_keys(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        assert rows(prefilter_parent(spark.range(5000), spark.range(-1, 2), "id")) == [
            (0,),
            (1,),
        ]
        assert (
            prefilter_parent(spark.range(5000), spark.range(4000), "id").count() == 5000
        )
