"""Client disengagement (churn) prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from caselake.operators.joins import union_all
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

# Two synthetic clients that act as a prior, each as (days since each contact, disengaged label).
# One had weekly contacts for six months and stayed; the other had one old contact and disengaged.
PRIOR_CLIENT_PROFILES = ((range(3, 183, 7), False), (range(75, 76), True))


def predict_disengagement(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2025-10-01",
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each recently served client's risk of no contact in the next ``horizon_days``.

    Training examples come from two earlier snapshot dates whose labels are known by ``cutoff``:
    the latest such date, and one year back to match the season. A logistic regression is fitted
    on contact recency and frequency features. The training set always includes the two
    ``PRIOR_CLIENT_PROFILES``, so the model can rank clients even if none has disengaged yet.
    """
    tables = open_tables(spark, source)
    features = _feature_aggregates()
    lookback_days = sorted({0, horizon_days, max(365, horizon_days)})
    days_ago = col("days_ago")
    examples = materialize(
        tables["contacts"]
        .select("client_id", "service_date")
        .distinct()
        .withColumn("look_back", explode(lit(lookback_days)))
        .withColumn(
            "days_ago", datediff(lit(cutoff), "service_date") - col("look_back")
        )
        .where(days_ago > -horizon_days)
        .groupBy("client_id", "look_back")
        .agg(
            bool_or(days_ago.between(1, horizon_days)).alias("recently_served"),
            bool_and(days_ago > 0).alias("disengaged"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .where("recently_served")
        .join(tables["client_records"].select("client_id"), "client_id")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = union_all(
        [examples.where(col("look_back") > 0), _build_prior_examples(spark)]
    )
    labelled_df = assembler.transform(train_df).withColumn(
        "label", col("disengaged").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        materialize(labelled_df)
    )
    predictions = model.transform(
        assembler.transform(examples.where(col("look_back") == 0))
    )
    risk = vector_to_array("probability")[1].alias("risk")
    return predictions.select("client_id", "disengaged", risk)


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    contacts = union_all(
        spark.range(days.start, days.stop, days.step, numPartitions=1).select(
            col("id").alias("days_ago"), lit(disengaged).alias("disengaged")
        )
        for days, disengaged in PRIOR_CLIENT_PROFILES
    )
    features = [feature.alias(name) for name, feature in _feature_aggregates().items()]
    return contacts.groupBy("disengaged").agg(*features)


def _feature_aggregates() -> dict[str, Column]:
    """Return the feature aggregates over a client's contact days before the snapshot date."""
    days_ago = when(col("days_ago") > 0, col("days_ago"))
    return {
        "silence": F.min(days_ago),
        "log_silence": log(F.min(days_ago)),
        "tenure": log(F.max(days_ago)),
        "days_seen": log1p(count(days_ago)),
        **{
            f"seen_in_{days}": log1p(count_if(days_ago <= days))
            for days in (30, 90, 365)
        },
    }
