"""Distinct client counts. These are non-additive, so each rollup level is computed separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    trunc,
    when,
    year,
)

from caselake.functions.text import clean_lower, empty_to_null
from caselake.functions.values import month_start, calendar_months_between
from caselake.operators.joins import count_by, lookup_join
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, open_tables

CUBE_DIMENSIONS = {"y": "service_year", "p": "program_id", "s": "service_label"}

# Each contact adds up to eight keys to a task's hash table, so this caps it at two million keys.
CUBE_CONTACTS_PER_TASK = 250_000

# 2**14 registers: about 0.8% standard error, in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def unduplicated_service_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct clients, contacts and minutes by year, program and service, with subtotals.

    ``level`` lists the dimensions a row is grouped by (y, p, s), or is ``total`` for none.
    """
    tables = open_tables(spark, source)
    contacts = tables["contacts"]
    labels = build_service_labels(tables["service_catalog"])
    client_totals = (
        lookup_join(contacts, labels, "service_id", "left")
        .groupBy(
            year("service_date").alias("service_year"),
            "program_id",
            coalesce("label", lit("unknown")).alias("service_label"),
            "client_id",
        )
        .agg(
            count("*").alias("total_contacts"),
            F.sum("duration_minutes").alias("total_minutes"),
        )
    )
    grouping_cols = {
        name: when(col("level").contains(code), col(name))
        for code, name in CUBE_DIMENSIONS.items()
    }
    sum_aggs = [F.sum(name).alias(name) for name in ("total_contacts", "total_minutes")]
    # Spark would size partitions by shuffle bytes, which ignores the fan-out of the later explode.
    n_tasks = contacts.count() // CUBE_CONTACTS_PER_TASK + 1
    # ``cube`` would shuffle eight copies of every row. Partitioning by client (few rows each) keeps
    # the explode and per-client aggregation partition-local, so only the totals are shuffled after.
    return (
        client_totals.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), "client_id"
        )
        .withColumn("level", explode(lit(["yps", "yp", "ys", "ps", "y", "p", "s", ""])))
        .withColumns(grouping_cols)
        .groupBy("client_id", "level", *grouping_cols)
        .agg(*sum_aggs)
        .groupBy(
            coalesce(empty_to_null(col("level")), lit("total")).alias("level"),
            *grouping_cols,
        )
        .agg(count("*").alias("unique_clients"), *sum_aggs)
    )


def rolling_client_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count clients served, new clients and trailing 12-month clients for each month.

    Each service month counts a client toward the trailing total until their next service month,
    for at most 12 months. A client's spans never overlap, so a sum can replace a distinct count.
    """
    contacts = open_tables(spark, source)["contacts"]
    client_months = contacts.select("client_id", month_start()).distinct()
    client_window = Window.partitionBy("client_id").orderBy("month_start")
    months_to_next = calendar_months_between(col("next_month"), "month_start")
    spans = (
        client_months.withColumns(
            {
                "is_new": lag("month_start").over(client_window).isNull(),
                "next_month": lead("month_start").over(client_window),
            }
        )
        .groupBy("month_start", least(months_to_next, lit(12)).alias("span"))
        .agg(count("*").alias("clients"), count_if("is_new").alias("new"))
    )
    is_span_start = col("offset") == 0
    monthly_counts = (
        spans.withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(add_months("month_start", "offset").alias("month_start"))
        .agg(
            F.sum(when(is_span_start, col("clients"))).alias("clients_served"),
            F.sum(when(is_span_start, col("new"))).alias("new_clients"),
            F.sum("clients").alias("clients_12_months"),
        )
    )
    month_spine = _build_month_spine(contacts)
    return (
        month_spine.join(monthly_counts, "month_start", "left")
        .fillna(0)
        .orderBy("month_start")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly enrollment cohort served, by months since enrollment."""
    tables = open_tables(spark, source)
    cohorts = (
        tables["client_records"]
        .where(col("enrollment_date").isNotNull())
        .select("client_id", trunc("enrollment_date", "month").alias("cohort_month"))
    )
    client_months = (
        tables["contacts"]
        .select("client_id", month_start())
        .distinct()
        .join(cohorts, "client_id")
        .withColumn(
            "months_since", calendar_months_between("month_start", "cohort_month")
        )
        .where(col("months_since") >= 0)
    )
    return (
        count_by(client_months, ["cohort_month", "months_since"], "clients_served")
        .join(count_by(cohorts, "cohort_month", "cohort_size"), "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "clients_served")
        .withColumn("retention", col("clients_served") / col("cohort_size"))
    )


def program_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the client overlap (Jaccard similarity) of each pair of programs sharing clients.

    Clients are first counted by the set of programs they use, whose size is bounded by the number
    of programs. Pairs are then generated once per distinct set rather than once per client.
    """
    tables = open_tables(spark, source)
    client_programs = tables["contacts"].select("client_id", "program_id").distinct()
    client_programs = lookup_join(
        client_programs, tables["programs"].select("program_id"), "program_id"
    )
    program_ids = sort_array(collect_set("program_id"))
    program_sets = client_programs.groupBy("client_id").agg(program_ids.alias("ids"))
    remaining_ids = F.slice("ids", col("pos") + 2, size("ids"))
    pair_counts = (
        count_by(program_sets, "ids", "clients")
        .select("*", posexplode("ids").alias("pos", "program_id_a"))
        .withColumn("program_id_b", explode(remaining_ids))
        .groupBy("program_id_a", "program_id_b")
        .agg(F.sum("clients").alias("shared_clients"))
    )
    program_sizes = count_by(client_programs, "program_id", "clients")
    union_size = col("clients_a") + col("clients_b") - col("shared_clients")
    return (
        pair_counts.join(
            program_sizes.toDF("program_id_a", "clients_a"), "program_id_a"
        )
        .join(program_sizes.toDF("program_id_b", "clients_b"), "program_id_b")
        .select(
            "program_id_a", "program_id_b", "clients_a", "clients_b", "shared_clients"
        )
        .withColumn("overlap", col("shared_clients") / union_size)
    )


def approx_program_reach(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write one HLL sketch of clients per program and month, then merge them to estimate reach."""
    sketches = (
        open_tables(spark, source)["contacts"]
        .groupBy("program_id", month_start())
        .agg(
            count("*").alias("total_contacts"),
            hll_sketch_agg("client_id", HLL_LG_CONFIG_K).alias("clients"),
        )
    )
    store = open_store(spark, target)
    with store.publish() as draft:
        draft.replace("program_reach_sketches", sketches)
    return estimate_reach_from_sketches(store["program_reach_sketches"])


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate reach per month, year and ``all``; a null ``program_id`` means all programs."""
    periods = [date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy")]
    return (
        sketches.withColumn("period", explode(array(*periods, lit("all"))))
        .withColumn("program_id", explode(array("program_id", lit(None))))
        .groupBy("program_id", "period")
        .agg(
            F.sum("total_contacts").alias("total_contacts"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def build_service_labels(catalog: DataFrame) -> DataFrame:
    """Map each service to a ``label`` with case and whitespace normalized, dropping blanks."""
    labels = catalog.select(
        "service_id", clean_lower(col("service_type")).alias("label")
    )
    return labels.dropna(subset="label")


def _build_month_spine(contacts: DataFrame) -> DataFrame:
    first_month, last_month = (
        trunc(agg_fn("service_date"), "month") for agg_fn in (F.min, F.max)
    )
    months = contacts.agg(
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")).alias("months")
    )
    return months.select(explode("months").alias("month_start"))
