"""Dashboard panels built from the two monthly feeds.

Filters apply after the feeds' row limits, so filtering to a month beyond a limit returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    when,
)

from caselake.functions.text import empty_to_null
from caselake.functions.values import minutes_to_hours, month_start
from caselake.operators.ranking import top_k, top_k_per_group
from caselake.plans.dashboard.feeds import (
    ORG_FEED_ROW_LIMIT,
    PROGRAM_FEED_ROW_LIMIT,
    program_feed_order,
    program_monthly_feed,
)
from caselake.sources.tables import Source, open_tables

PREVIEW_ROWS = 60
PROGRAM_COLUMNS = (
    "program_name",
    "month_start",
    "unique_clients_served",
    "total_contacts",
    "total_minutes",
)


def build_feed_filter(month: str | None = None, program: str | None = None) -> Column:
    """Build a predicate on month start date and exact program name, ignoring empty arguments."""
    predicate = lit(True)
    if month:
        predicate &= col("month_start") == lit(month).cast("date")
    if program:
        predicate &= col("program_name") == program
    return predicate


def filtered_program_preview(
    spark: SparkSession,
    source: Source,
    month: str = "2025-11-01",
    program: str = "Harrowmere Clinic",
) -> DataFrame:
    """Preview the program feed with no filter, the month filter, the program filter and both."""
    filters = {
        "none": build_feed_filter(),
        "month": build_feed_filter(month=month),
        "program": build_feed_filter(program=program),
        "both": build_feed_filter(month, program),
    }
    matching_filters = array(
        *[when(predicate, name) for name, predicate in filters.items()]
    )
    tagged_feed = program_monthly_feed(spark, source).withColumn(
        "setting", explode(matching_filters)
    )
    preview = top_k_per_group(
        tagged_feed.dropna(subset="setting"),
        ["setting"],
        program_feed_order(),
        PREVIEW_ROWS,
        "row_no",
    )
    return preview.select("setting", "row_no", *PROGRAM_COLUMNS)


def program_contact_totals(
    spark: SparkSession, source: Source, month: str | None = None
) -> DataFrame:
    """Sum the feed's contacts by program name for the bar chart; missing names become Unknown."""
    program_name = coalesce(empty_to_null(col("program_name")), lit("Unknown"))
    return (
        program_monthly_feed(spark, source)
        .where(build_feed_filter(month))
        .groupBy(program_name.alias("program_name"))
        .agg(F.sum("total_contacts").alias("total_contacts"))
        .orderBy("program_name")
    )


def org_trend(
    spark: SparkSession, source: Source, months: int = ORG_FEED_ROW_LIMIT
) -> DataFrame:
    """Return the line chart's contacts and hours for the latest months, oldest first."""
    latest_months = (
        open_tables(spark, source)["contacts"]
        .groupBy(month_start())
        .agg(
            count("*").alias("contacts"),
            minutes_to_hours(F.sum("duration_minutes")).alias("hours"),
        )
        .orderBy(desc("month_start"))
        .limit(months)
    )
    points = top_k(latest_months, ["month_start"], months, "point_no")
    return points.select("month_start", "point_no", "contacts", "hours")


def dashboard_filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """List the dashboard's filter options: months (latest first) and program names."""
    months = (
        open_tables(spark, source)["contacts"]
        .select(month_start())
        .distinct()
        .withColumn("option_value", col("month_start").cast("string"))
    )
    program_names = get_program_names(program_monthly_feed(spark, source)).toDF(
        "option_value"
    )
    month_options = top_k(
        months, [desc("month_start")], ORG_FEED_ROW_LIMIT, "option_no"
    )
    program_options = top_k(
        program_names, ["option_value"], PROGRAM_FEED_ROW_LIMIT, "option_no"
    )
    return _tag_filter_options("month", month_options).unionByName(
        _tag_filter_options("program", program_options)
    )


def build_headline_metrics(org_feed: DataFrame, program_feed: DataFrame) -> DataFrame:
    """Return one row with the latest month's metrics and the count of distinct program names."""

    def latest_value(column: str) -> Column:
        return coalesce(max_by(column, "month_start"), lit(0))

    metrics = org_feed.agg(
        F.max("month_start").alias("month_start"),
        latest_value("unique_clients_served").alias("unique_clients"),
        latest_value("total_service_contacts").alias("total_contacts"),
        latest_value("total_hours").alias("total_hours"),
    )
    program_count = get_program_names(program_feed).agg(count("*"))
    return metrics.withColumn("active_programs", program_count.scalar())


def get_program_names(program_feed: DataFrame) -> DataFrame:
    """Return the distinct non-empty program names in a program feed."""
    return (
        program_feed.select("program_name").where(col("program_name") != "").distinct()
    )


def _tag_filter_options(dimension: str, options: DataFrame) -> DataFrame:
    return options.select(
        lit(dimension).alias("dimension"), "option_value", "option_no"
    )
