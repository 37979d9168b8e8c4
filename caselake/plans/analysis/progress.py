"""Assessment score trends against services received, and client follow-up lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    last,
    lit,
    max_by,
    struct,
    when,
)

from caselake.operators.assessments import (
    SERIES_ORDER,
    find_score_declines,
    get_latest_assessments,
    get_latest_with_previous,
    filter_scored_assessments,
)
from caselake.operators.joins import lookup_join, union_all
from caselake.operators.ranking import first_per_group
from caselake.operators.sequences import as_of_join, group_and_sort
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables


def program_outcome_change(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize per program the change from each client's score at entry to their latest score."""
    tables = open_tables(spark, source)
    programs = tables["programs"].select("program_id")
    entry_dates = (
        lookup_join(tables["contacts"], programs, "program_id", "left_semi")
        .groupBy("client_id", "program_id")
        .agg(F.min("service_date").alias("entered"))
    )
    daily_scores = get_latest_assessments(
        filter_scored_assessments(tables["outcomes"]), "assessment_date"
    )

    def latest_score(condition: Column) -> Column:
        return max_by(
            col("outcome_score").cast("long"), when(condition, col("assessment_date"))
        )

    # Join fan-out is bounded: per client, at most one entry per program and one score per day.
    is_after_entry = col("assessment_date") > col("entered")
    score_changes = (
        entry_dates.join(daily_scores, "client_id", "left")
        .groupBy("client_id", "program_id")
        .agg(
            (latest_score(is_after_entry) - latest_score(~is_after_entry)).alias(
                "change"
            )
        )
    )
    count_aggs = {
        "n_clients": count("*"),
        "n_measured": count("change"),
        "n_improved": count_if(col("change") > 0),
        "n_declined": count_if(col("change") < 0),
    }
    summary = score_changes.groupBy("program_id").agg(
        *[agg.alias(name) for name, agg in count_aggs.items()],
        avg("change").alias("avg_change"),
    )
    return programs.join(summary, "program_id", "left").fillna(0, list(count_aggs))


def services_between_assessments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each score change with the client's contact totals since the previous assessment."""
    tables = open_tables(spark, source)
    assessments = filter_scored_assessments(tables["outcomes"])
    score_delta = col("outcome_score").cast("long") - col("before.outcome_score")
    score_changes = (
        group_and_sort(assessments, ["client_id"], SERIES_ORDER)
        .previous("before", struct("assessment_date", "outcome_score"))
        .rows()
        .where(col("before").isNotNull())
        .select(
            "outcome_id",
            "client_id",
            datediff("assessment_date", "before.assessment_date").alias("days_between"),
            score_delta.alias("change_score"),
        )
    )
    contact_totals = _contacts_by_next_assessment(assessments, tables["contacts"])
    return score_changes.join(contact_totals, "outcome_id", "left").fillna(
        0, ["n_contacts", "total_minutes"]
    )


def score_at_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Join each contact to the client's latest score as of that day, with the score's age."""
    tables = open_tables(spark, source)
    contacts = tables["contacts"].select(
        "client_service_id", "client_id", col("service_date").alias("day")
    )
    scores = filter_scored_assessments(tables["outcomes"]).select(
        "outcome_id",
        "client_id",
        col("assessment_date").alias("day"),
        struct("outcome_id", "outcome_score", "assessment_date").alias("state"),
    )
    joined = as_of_join(
        contacts, scores, "client_id", ["day"], ["outcome_id", "client_service_id"]
    )
    return joined.select(
        "client_service_id",
        "client_id",
        "state.outcome_id",
        "state.outcome_score",
        datediff("day", "state.assessment_date").alias("score_age_days"),
    )


def declining_client_outreach(spark: SparkSession, source: Source) -> DataFrame:
    """Build per-staff call lists of active clients whose latest score fell, largest drop first.

    Each client is assigned to the active staff member who saw them most recently, or is left
    unassigned if there is none.
    """
    tables = open_tables(spark, source)
    active_staff = tables["staff_records"].where("is_active").select("staff_id")
    contacts = tables["contacts"].select(
        "client_service_id",
        "client_id",
        "staff_id",
        col("service_date").alias("last_seen"),
    )
    latest_contacts = first_per_group(
        lookup_join(contacts, active_staff, "staff_id", "left_semi"),
        ["client_id"],
        [desc("last_seen"), desc("client_service_id")],
    )
    call_list = materialize(
        find_score_declines(
            get_latest_with_previous(filter_scored_assessments(tables["outcomes"]))
        )
        .join(
            tables["client_records"].where("is_active").select("client_id"), "client_id"
        )
        .join(latest_contacts, "client_id", "left")
        .select("client_id", "change_score", "staff_id", "last_seen")
    )
    ranked = (
        group_and_sort(call_list, ["staff_id"], ["change_score", "client_id"])
        .number("call_no")
        .rows()
    )
    is_assigned = col("staff_id").isNotNull()
    return ranked.withColumn("call_no", when(is_assigned, col("call_no").cast("int")))


def overdue_assessments(
    spark: SparkSession,
    source: Source,
    report_date: str = "2025-12-31",
    due_after_days: int = 180,
    served_within_days: int = 90,
) -> DataFrame:
    """List active, recently served clients who are overdue for an assessment.

    For clients who were never assessed, the due date is calculated from the enrollment date.
    """
    tables = open_tables(spark, source)
    as_of_date = lit(report_date).cast("date")
    recently_served = (
        tables["contacts"]
        .where(
            col("service_date").between(
                date_sub(as_of_date, served_within_days - 1), as_of_date
            )
        )
        .groupBy("client_id")
        .agg(F.max("service_date").alias("last_contact"))
    )
    latest_assessments = (
        filter_scored_assessments(tables["outcomes"])
        .where(col("assessment_date") <= as_of_date)
        .groupBy("client_id")
        .agg(F.max("assessment_date").alias("last_assessed"))
    )
    days_overdue = (
        datediff(as_of_date, coalesce("last_assessed", "enrollment_date"))
        - due_after_days
    )
    return (
        tables["client_records"]
        .where("is_active")
        .join(recently_served, "client_id")
        .join(latest_assessments, "client_id", "left")
        .select(
            "client_id",
            "last_contact",
            "last_assessed",
            days_overdue.alias("days_overdue"),
        )
        .where(col("days_overdue") > 0)
    )


def _contacts_by_next_assessment(
    assessments: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Aggregate contacts and minutes by the first assessment on or after the service date.

    Rows are pre-aggregated by client and day, limiting each window partition to one row per day.
    """
    timeline = union_all(
        [
            assessments.select(
                "client_id", col("assessment_date").alias("day"), "outcome_id"
            ),
            contacts.select(
                "client_id", col("service_date").alias("day"), "duration_minutes"
            ),
        ]
    )
    daily_totals = timeline.groupBy("client_id", "day").agg(
        F.min("outcome_id").alias("first_of_day"),
        count_if(col("outcome_id").isNull()).alias("contacts"),
        F.sum("duration_minutes").alias("minutes"),
    )
    backfill_window = Window.partitionBy("client_id").orderBy(desc("day"))
    return (
        daily_totals.withColumn(
            "outcome_id", last("first_of_day", ignorenulls=True).over(backfill_window)
        )
        .groupBy("outcome_id")
        .agg(
            F.sum("contacts").alias("n_contacts"),
            F.sum("minutes").alias("total_minutes"),
        )
    )
