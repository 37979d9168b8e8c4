"""Reports on assessment scores.

A client's latest assessment is the one with the most recent date. Ties are broken by the highest
id, which is the assessment entered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from caselake.functions.values import canonicalize_value, rounded_ratio
from caselake.operators.assessments import find_score_declines
from caselake.plans.reports.inputs import as_report_inputs
from caselake.schema import HOUSING_STATUSES
from caselake.sources.tables import Source


def outcome_by_housing_status(spark: SparkSession, source: Source) -> DataFrame:
    """Average all scores by housing status; clients with more assessments carry more weight."""
    inputs = as_report_inputs(spark, source)
    client_totals = (
        inputs["outcomes"]
        .where(col("outcome_score").isNotNull())
        .groupBy("client_id")
        .agg(F.sum("outcome_score").alias("points"), count("*").alias("n"))
    )
    housing_status = canonicalize_value(col("housing_status"), HOUSING_STATUSES)
    return (
        client_totals.join(inputs["client_records"], "client_id")
        .groupBy(housing_status.alias("housing_status"))
        .agg(
            rounded_ratio(F.sum("points"), F.sum("n"), 1)
            .cast("double")
            .alias("avg_outcome_score"),
            F.sum("n").alias("n_assessments"),
        )
        .orderBy(desc("avg_outcome_score"), "housing_status")
    )


def latest_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assessed client's latest assessment, highest score first."""
    inputs = as_report_inputs(spark, source)
    return (
        inputs.last_assessment.join(inputs["client_records"], "client_id")
        .select(
            "client_id",
            "housing_status",
            col("assessment_date").alias("latest_assessment_date"),
            col("outcome_score").alias("latest_outcome_score"),
        )
        .orderBy(desc("latest_outcome_score"), "client_id")
    )


def declining_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return clients whose latest score is below their previous one, largest decline first."""
    inputs = as_report_inputs(spark, source)
    return (
        find_score_declines(inputs.last_two_assessments)
        .join(inputs["client_records"], "client_id")
        .select(
            "client_id",
            "housing_status",
            "previous_score",
            "latest_score",
            "change_score",
        )
        .orderBy("change_score", "client_id")
    )


def client_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's service count and latest score, which is null if never assessed."""
    inputs = as_report_inputs(spark, source)
    latest_scores = inputs.last_assessment.select(
        "client_id", col("outcome_score").alias("latest_outcome_score")
    )
    summary = inputs.services_per_client.join(latest_scores, "client_id", "left")
    return summary.orderBy(
        desc("total_services"), desc("latest_outcome_score"), "client_id"
    )
