"""Program recommendations for client referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    desc,
    explode,
    lit,
    log,
    log1p,
    size,
    sort_array,
    when,
)

from caselake.operators.joins import count_by, lookup_join
from caselake.operators.ranking import top_k_per_group
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

# A program's popularity is its distinct client count over this many days before the cutoff.
POPULARITY_WINDOW_DAYS = 365

# Additive smoothing for observed and expected co-occurrences; shrinks rare pairs' lift towards 1.
SMOOTHING_CLIENTS = 20


def recommend_programs(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2025-01-01",
    suggestions: int = 3,
) -> DataFrame:
    """Recommend active programs that each client has not used, from the history before ``cutoff``.

    The model is naive Bayes: a program's popularity times its co-occurrence lift with each
    program the client has used. Clients with the same programs get the same recommendations,
    so training and scoring run on distinct program sets rather than on clients.
    """
    tables = open_tables(spark, source)
    cutoff_date = lit(cutoff).cast("date")
    programs = tables["programs"].where("is_active").select("program_id")
    past_contacts = tables["contacts"].where(col("service_date") < cutoff_date)
    is_recent = col("service_date") >= date_sub(cutoff_date, POPULARITY_WINDOW_DAYS)
    histories = materialize(
        lookup_join(past_contacts, programs, "program_id", "left_semi")
        .groupBy("client_id")
        .agg(
            sort_array(collect_set("program_id")).alias("used"),
            collect_set(when(is_recent, col("program_id"))).alias("recent"),
        )
        .join(tables["client_records"].select("client_id"), "client_id")
    )
    program_sets = count_by(histories, "used", "clients")
    recent_usage = histories.select(explode("recent").alias("program_id"))
    popularity = count_by(recent_usage, "program_id", "n")
    used_programs = program_sets.select("used", explode("used").alias("given"))
    scores = (
        lookup_join(
            used_programs,
            materialize(_compute_program_lifts(program_sets, programs)),
            "given",
        )
        .where(~array_contains("used", col("program_id")))
        .groupBy("used", "program_id")
        .agg(F.sum(log("lift")).alias("log_lift"))
        .join(popularity, "program_id", "left")
        .withColumn("score", log1p(coalesce("n", lit(0))) + col("log_lift"))
    )
    top_programs = top_k_per_group(
        scores, ["used"], [desc("score"), "program_id"], suggestions, "place"
    )
    recommendations = lookup_join(
        histories.select("client_id", "used"), top_programs, "used"
    )
    return recommendations.select("client_id", "place", "program_id")


def _compute_program_lifts(program_sets: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute the ``lift`` of every active program for each ``given`` program a client may use.

    The result's size depends only on the number of programs. Each client's weight is split across
    their programs, so the walk-in record, which uses all of them, does not inflate every lift.
    """
    cooccurrences = materialize(
        program_sets.withColumn("given", explode("used"))
        .withColumn("program_id", explode(array_remove("used", col("given"))))
        .groupBy("given", "program_id")
        .agg(F.sum(col("clients") / (size("used") - 1)).alias("observed"))
    )
    marginals = cooccurrences.groupBy("given").agg(F.sum("observed"))
    total = cooccurrences.agg(F.sum("observed")).scalar()
    expected = coalesce(col("given_total") * col("program_total") / total, lit(0))
    lift = (coalesce("observed", lit(0)) + SMOOTHING_CLIENTS) / (
        expected + SMOOTHING_CLIENTS
    )
    return (
        programs.toDF("given")
        .withColumn(
            "program_id", explode(programs.agg(collect_list("program_id")).scalar())
        )
        .join(cooccurrences, ["given", "program_id"], "left")
        .join(marginals.toDF("given", "given_total"), "given", "left")
        .join(marginals.toDF("program_id", "program_total"), "program_id", "left")
        .select("given", "program_id", lift.alias("lift"))
    )
