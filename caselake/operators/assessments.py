"""Time series operations on client assessments, ordered by date and then by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lead, struct

from caselake.operators.ranking import first_per_group, top_k_per_group

SERIES_ORDER = ("assessment_date", "outcome_id")


def filter_scored_assessments(outcomes: DataFrame) -> DataFrame:
    """Return the assessments with a non-null client, date and score, dropping their notes."""
    required_columns = ["client_id", "assessment_date", "outcome_score"]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return outcomes.where(not_null_filter).select("outcome_id", *required_columns)


def get_latest_assessments(assessments: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest assessment per client, further grouped by any ``group_columns``."""
    return first_per_group(assessments, ["client_id", *group_columns], _newest_first())


def get_latest_with_previous(assessments: DataFrame) -> DataFrame:
    """Return each client's latest assessment, with the prior one in the ``previous`` struct."""
    # Take the top two rows before applying lead() so Spark can push the limit below the shuffle.
    top_two = top_k_per_group(assessments, ["client_id"], _newest_first(), 2, "_place")
    window = Window.partitionBy("client_id").orderBy(*_newest_first())
    previous = lead(struct(*SERIES_ORDER, "outcome_score")).over(window)
    return (
        top_two.withColumn("previous", previous)
        .where(col("_place") == 1)
        .drop("_place")
    )


def compute_score_changes(assessment_pairs: DataFrame) -> DataFrame:
    """Return both scores and their difference for each :func:`get_latest_with_previous` row."""
    previous_score = col("previous.outcome_score")
    latest_score = col("outcome_score")
    return assessment_pairs.select(
        "client_id",
        "outcome_id",
        previous_score.alias("previous_score"),
        latest_score.alias("latest_score"),
        (latest_score.cast("long") - previous_score).alias("change_score"),
    )


def find_score_declines(assessment_pairs: DataFrame) -> DataFrame:
    """Return the :func:`compute_score_changes` rows of clients whose latest score decreased."""
    return compute_score_changes(assessment_pairs).where(col("change_score") < 0)


def _newest_first() -> list[Column]:
    return [desc(name) for name in SERIES_ORDER]
