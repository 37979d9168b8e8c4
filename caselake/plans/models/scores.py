"""Prediction of each client's next assessment score."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    log1p,
    lower,
    max_by,
    min_by,
    unix_date,
)

from caselake.operators.assessments import filter_scored_assessments
from caselake.operators.constraints import violates_rules
from caselake.operators.joins import union_all
from caselake.schema import HOUSING_STATUSES, OUTCOMES
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

# Weight of the global mean in the baseline, equivalent to this many days of a client's own scores.
SMOOTHING_DAYS = 0.5
# Weight of the prior that the baseline's residual is zero, equivalent to this many examples.
PRIOR_WEIGHT = 40.0
# Scores are divided by this so that all features have roughly unit scale and can share one penalty.
SCORE_SCALE = 10


def predict_next_score(
    spark: SparkSession, source: Source, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Predict each client's first score on or after ``cutoff`` from their earlier scores.

    A single score is noisy, so the baseline shrinks the last score towards the client's recent
    mean and the global mean. A ridge regression then fits the residuals on history, time and
    housing features. With fewer training examples, predictions stay closer to the baseline.
    """
    tables = open_tables(spark, source)
    is_before_cutoff = col("assessment_date") < lit(cutoff).cast("date")
    assessments = filter_scored_assessments(tables["outcomes"]).where(
        ~violates_rules(OUTCOMES, "range")
    )
    clients = tables["client_records"].select("client_id", "housing_status")
    features = _feature_columns()
    daily_scores = materialize(
        _add_history_features(assessments)
        .where(is_before_cutoff | (col("last_date") < lit(cutoff).cast("date")))
        .join(clients, "client_id")
    )
    baseline = _baseline_prediction(
        daily_scores.where(is_before_cutoff).agg(avg("closing_score")).first()[0] or 0
    )
    residual = col("actual_score") - baseline
    examples = daily_scores.where(col("n_days") > 0).withColumns(
        {**features, "error": residual}
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = _fit_residual_model(examples.where(is_before_cutoff), assembler)
    predictions = model.transform(
        assembler.transform(examples.where(~is_before_cutoff))
    )
    min_score, max_score = OUTCOMES.ranges["outcome_score"]
    clipped_score = greatest(
        lit(min_score), least(lit(max_score), baseline + col("prediction"))
    )
    return predictions.select(
        "client_id",
        "outcome_id",
        "last_score",
        "actual_score",
        clipped_score.alias("predicted_score"),
    )


def _baseline_prediction(global_mean: float) -> Column:
    client_estimate = (col("last_score") + col("recent_mean")) / 2
    n_days = col("n_days")
    return (n_days * client_estimate + SMOOTHING_DAYS * global_mean) / (
        n_days + SMOOTHING_DAYS
    )


def _fit_residual_model(
    train_df: DataFrame, assembler: VectorAssembler
) -> LinearRegressionModel:
    """Fit a ridge regression on residuals; a weighted zero-residual row shrinks the intercept."""
    feature_names = assembler.getInputCols()
    power_sums = [coalesce(F.sum(F.pow("error", power)), lit(0)) for power in range(3)]
    count, residual_sum, sum_of_squares, *means = train_df.agg(
        *power_sums, *map(avg, feature_names)
    ).first()
    feature_means = {name: lit(mean or 0.0) for name, mean in zip(feature_names, means)}
    prior_df = train_df.sparkSession.range(1).withColumns(
        {**feature_means, "error": lit(0.0), "weight": lit(PRIOR_WEIGHT)}
    )
    weighted_df = union_all([train_df.withColumn("weight", lit(1.0)), prior_df])
    # Spark divides the penalty by the label standard deviation, and the loss by the total weight.
    total_weight = count + PRIOR_WEIGHT
    label_stddev = (
        math.sqrt(sum_of_squares / total_weight - (residual_sum / total_weight) ** 2)
        or 1.0
    )
    ridge = LinearRegression(
        labelCol="error",
        weightCol="weight",
        regParam=label_stddev * PRIOR_WEIGHT / total_weight,
        standardization=False,
        solver="normal",
    )
    return ridge.fit(assembler.transform(weighted_df))


def _add_history_features(assessments: DataFrame) -> DataFrame:
    """Return the first assessment per client and day, with features from earlier days only."""
    daily_scores = assessments.groupBy("client_id", "assessment_date").agg(
        F.min("outcome_id").alias("outcome_id"),
        min_by("outcome_score", "outcome_id").alias("actual_score"),
        max_by("outcome_score", "outcome_id").alias("closing_score"),
    )
    client_window = Window.partitionBy("client_id").orderBy("assessment_date")
    history_window = client_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_scores.withColumns(
        {
            "last_date": lag("assessment_date").over(client_window),
            "last_score": lag("closing_score").over(client_window),
            "recent_mean": avg("closing_score").over(client_window.rowsBetween(-3, -1)),
            "mean_score": avg("closing_score").over(history_window),
            "mean_day": avg(unix_date("assessment_date")).over(history_window),
            "n_days": F.count("*").over(history_window),
        }
    )


def _feature_columns() -> dict[str, Column]:
    housing_status = lower("housing_status")
    return {
        "last_level": col("last_score") / SCORE_SCALE,
        "recent_level": col("recent_mean") / SCORE_SCALE,
        "mean_level": col("mean_score") / SCORE_SCALE,
        "thinness": 1 / col("n_days"),
        "thin_mean": col("mean_score") / SCORE_SCALE / col("n_days"),
        "gap": log1p(datediff("assessment_date", "last_date")),
        "history_age": log1p(unix_date("assessment_date") - col("mean_day")),
        **{
            name: housing_status.eqNullSafe(name.lower()).cast("int")
            for name in HOUSING_STATUSES
        },
    }
