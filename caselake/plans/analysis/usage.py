"""Service usage analyses: episodes, top clients, durations, bundles, workload and wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    lower,
    percentile_approx,
    size,
    trunc,
    unix_date,
    when,
    year,
)

from caselake.functions.values import month_start
from caselake.operators.itemsets import find_frequent_itemsets
from caselake.operators.joins import lookup_join
from caselake.operators.ranking import exact_percentiles, top_k_per_group
from caselake.plans.analysis.reach import build_service_labels
from caselake.sources.tables import Source, Tables, open_tables

# The relative rank error of a duration percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def care_episodes(
    spark: SparkSession, source: Source, max_gap_days: int = 90
) -> DataFrame:
    """Sessionize each client's contacts into episodes, splitting on gaps over ``max_gap_days``.

    Such a gap cannot occur within a bucket of ``max_gap_days + 1`` days, so contacts are first
    aggregated by bucket and program. This keeps the window sort small even for skewed clients.
    """
    date_bucket = floor(unix_date("service_date") / (max_gap_days + 1))
    bucket_totals = (
        open_tables(spark, source)["contacts"]
        .groupBy("client_id", "program_id", date_bucket)
        .agg(
            F.min("service_date").alias("first_day"),
            F.max("service_date").alias("last_day"),
            count("*").alias("contacts"),
            F.sum("duration_minutes").alias("minutes"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("first_day", "program_id")
    last_seen = F.max("last_day").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = datediff("first_day", "last_seen")
    return (
        bucket_totals.withColumn("last_seen", last_seen)
        .withColumn("away", when(gap_days > max_gap_days, gap_days))
        .withColumn("episode_no", (count("away").over(client_window) + 1).cast("int"))
        .groupBy("client_id", "episode_no")
        .agg(
            F.min("first_day").alias("start_date"),
            F.max("last_day").alias("end_date"),
            F.sum("contacts").alias("n_contacts"),
            F.sum("minutes").alias("total_minutes"),
            count_distinct("program_id").alias("n_programs"),
            F.max("away").alias("days_away"),
        )
    )


def top_clients_per_program(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top ``places`` clients by service minutes for each program and year."""
    tables = open_tables(spark, source)
    programs = tables["programs"].select("program_id")
    totals = (
        lookup_join(tables["contacts"], programs, "program_id", "left_semi")
        .groupBy("program_id", year("service_date").alias("service_year"), "client_id")
        .agg(
            F.sum("duration_minutes").alias("total_minutes"),
            count("*").alias("n_contacts"),
        )
        .join(tables["client_records"].select("client_id"), "client_id")
    )
    group_cols = ["program_id", "service_year"]
    ranked = top_k_per_group(
        totals, group_cols, [desc("total_minutes"), "client_id"], places, "place"
    )
    return ranked.select(
        *group_cols, "place", "client_id", "total_minutes", "n_contacts"
    )


def approx_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of positive durations by program and service."""
    percentiles = (50, 90, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        open_tables(spark, source)["contacts"]
        .where(col("duration_minutes") >= 1)
        .groupBy("program_id", "service_id")
        .agg(
            count("*").alias("n_contacts"),
            percentile_approx("duration_minutes", quantiles, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns(
            {f"p{p}_minutes": col("found")[i] for i, p in enumerate(percentiles)}
        )
        .drop("found")
    )


def service_bundles(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    max_services: int = 4,
) -> DataFrame:
    """Find frequent itemsets of services that a client receives within one calendar month."""
    tables = open_tables(spark, source)
    monthly_services = tables["contacts"].select(
        "client_id", month_start(), "service_id"
    )
    # Labels are deduplicated per basket, so basket size is bounded by the service catalog.
    baskets = (
        lookup_join(
            monthly_services,
            build_service_labels(tables["service_catalog"]),
            "service_id",
        )
        .groupBy("client_id", "month_start")
        .agg(collect_set("label").alias("items"))
    )
    return (
        find_frequent_itemsets(baskets, min_support, max_services)
        .where(size("items") > 1)
        .select(
            array_join("items", " + ").alias("bundle"),
            size("items").alias("n_services"),
            "n_baskets",
            "support",
        )
    )


def staff_monthly_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sessions, clients and minutes per staff member; group sessions count once."""
    tables = open_tables(spark, source)
    group_cols = ["staff_id", "month_start"]
    client_events = _join_links_to_dated_events(tables).select(
        "*", month_start(), col("client_id").alias("attendee")
    )
    # Grouping sets yield one row per session and one per client for each staff month in one pass.
    sessions_and_clients = client_events.groupingSets(
        [[*group_cols, "service_id", "duration_minutes"], [*group_cols, "client_id"]],
        *group_cols,
        "service_id",
        "duration_minutes",
        "client_id",
    ).agg((F.min("attendee") < F.max("attendee")).alias("is_group"))
    return (
        sessions_and_clients.groupBy(*group_cols)
        .agg(
            count("service_id").alias("n_events"),
            count_if("is_group").alias("n_group_events"),
            count("client_id").alias("n_clients"),
            coalesce(F.sum("duration_minutes"), lit(0)).alias("event_minutes"),
        )
        .join(tables["staff_records"].select("staff_id"), "staff_id")
    )


def wait_to_first_service(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and p90 days from enrollment to first service, by quarter."""
    tables = open_tables(spark, source)
    service_days = (
        _join_links_to_dated_events(tables)
        .select("client_id", "service_date")
        .distinct()
    )
    wait_days = datediff("service_date", "enrollment_date")
    wait_times = (
        tables["client_records"]
        .where(col("enrollment_date").isNotNull())
        .join(service_days, "client_id", "left")
        .groupBy(
            "client_id", trunc("enrollment_date", "quarter").alias("quarter_start")
        )
        .agg(F.min(when(wait_days >= 0, wait_days)).alias("wait"))
    )
    percentiles = {"median_days": 50, "p90_days": 90}
    summary = exact_percentiles(wait_times, ["quarter_start"], "wait", percentiles)
    return summary.withColumnsRenamed({"n_rows": "n_enrolled", "n_values": "n_served"})


def crisis_follow_up(
    spark: SparkSession, source: Source, follow_up_days: int = 7, repeat_days: int = 30
) -> DataFrame:
    """Count crises per month and how many had a timely follow-up service or a repeat crisis."""
    is_crisis = lower("service_type") == "crisis intervention"
    # Pre-aggregate by client and day to limit each window partition to one row per day.
    client_days = (
        _join_links_to_dated_events(open_tables(spark, source))
        .groupBy("client_id", "service_date")
        .agg(
            count_distinct(when(is_crisis, col("service_id"))).alias("crises"),
            bool_or(~is_crisis).alias("other_service"),
        )
    )
    lookahead_window = (
        Window.partitionBy("client_id")
        .orderBy(desc("service_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    event_conditions = {
        "to_service": col("other_service"),
        "to_crisis": col("crises") > 0,
    }
    days_to_next = {
        name: datediff(
            F.min(when(condition, col("service_date"))).over(lookahead_window),
            "service_date",
        )
        for name, condition in event_conditions.items()
    }
    followed_up_crises = when(
        col("to_service") <= follow_up_days, col("crises")
    ).otherwise(0)
    repeated_crises = when(col("to_crisis") <= repeat_days, col("crises")).otherwise(0)
    return (
        client_days.withColumns(days_to_next)
        .where(col("crises") > 0)
        .groupBy(month_start())
        .agg(
            F.sum("crises").alias("n_crises"),
            F.sum(followed_up_crises).alias("n_followed_up"),
            F.sum(repeated_crises).alias("n_repeated"),
        )
        .withColumn("follow_up_rate", col("n_followed_up") / col("n_crises"))
    )


def _join_links_to_dated_events(tables: Tables) -> DataFrame:
    """Join client-service links to their events, excluding null client ids and service dates."""
    links = tables["client_services"].where(col("client_id").isNotNull())
    events = tables["service_events"].where(col("service_date").isNotNull())
    return lookup_join(links, events, "service_id")
