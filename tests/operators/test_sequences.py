import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, row_number

from caselake.operators.sequences import as_of_join, group_and_sort, with_row_numbers
from caselake.operators.skew import profile_skew
from tests.support import rows, session_setting


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 1 (mostly on one day) and a third have a null key."""
    return spark.range(6000).selectExpr(
        "id * id AS id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 200 END AS key",
        "CASE WHEN id % 10 > 1 THEN 5 WHEN id % 10 = 1 THEN id % 13 END AS day",
        "CASE WHEN id % 701 < 3 THEN id END AS value",
    )


def test_window_operations_match_native_windows(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("day", "id")
    expected = skewed.select(
        "*",
        row_number().over(window),
        lag(value).over(window),
        lead(value).over(window),
        last(value, ignorenulls=True).over(window),
    ).toDF(*skewed.columns, "a", "b", "c", "d")
    ordered = group_and_sort(skewed, ["key"], ["day", "id"])
    assert ordered.hot
    windowed = (
        ordered.number("a")
        .previous("b", value)
        .following("c", value)
        .last_known("d", value)
    )
    assert rows(windowed.rows()) == rows(expected)


def test_running_total_and_maximum_match_native_windows(skewed):
    amount = col("id") % 7
    window = Window.partitionBy("key").orderBy("day", "id")
    expected = skewed.select(
        "*", F.sum(amount).over(window), F.max("value").over(window)
    )
    windowed = group_and_sort(skewed, ["key"], ["day", "id"]).running_total("a", amount)
    assert rows(windowed.running_maximum("b", col("value")).rows()) == rows(expected)


def test_detects_hot_keys_when_planner_overestimates_row_count(spark):
    filtered_df = (
        spark.range(3_000_000)
        .where("id % 1000 = 0")
        .selectExpr("id", "greatest(id, 2e6) AS key")
    )
    assert profile_skew(filtered_df, ["key"], ["id"])


def test_lag_skips_buckets_emptied_by_filter(skewed):
    has_value = col("value").isNotNull()
    window = Window.partitionBy("key").orderBy("day", "id")
    expected = skewed.where(has_value).withColumn("before", lag("id").over(window))
    ordered = group_and_sort(skewed, ["key"], ["day", "id"]).where(has_value)
    assert rows(ordered.previous("before", col("id")).rows()) == rows(expected)


def test_hot_keys_are_split_into_small_buckets(skewed):
    skew_profile = profile_skew(skewed, ["key"], ["day", "id"])
    bucketed_df = skew_profile.with_piece(skewed, ["key"], ["day", "id"], "piece")
    max_bucket_size = (
        bucketed_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 6000 / 8


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed, partitions):
    numbered_df = with_row_numbers(
        skewed.repartition(partitions), ["id"], "number", start=2**40
    )
    assert rows(numbered_df, "id", "number") == [
        (n * n, 2**40 + n) for n in range(6000)
    ]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered_df = with_row_numbers(skewed, ["day", "id"], "number")
        before = numbered_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert set(numbered_df.collect()) == set(before)


def test_as_of_join_selects_latest_state_at_or_before_timestamp(spark):
    visits = spark.createDataFrame([(1, 4), (1, 5), (1, 9), (2, 9)], "key int, at int")
    states = spark.createDataFrame(
        [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 10, 3, "c")],
        "key int, at int, id int, state string",
    )
    actual = as_of_join(visits, states, "key", ["at"], ["id"])
    assert rows(actual) == [(1, 4, None), (1, 5, "b"), (1, 9, "b"), (2, 9, None)]
