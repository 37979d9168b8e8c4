"""Streaming alerts on assessments, which can arrive long after their assessment date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
)

from caselake.operators.assessments import (
    get_latest_with_previous,
    compute_score_changes,
    filter_scored_assessments,
)
from caselake.operators.joins import lookup_join, union_all
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, open_tables
from caselake.streaming.runner import MicroBatch, Pace, read_stream, run_stream


def stream_declining_outcomes(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain alerts for clients whose score declined, deleting alerts that no longer apply.

    Only each client's latest two assessments are stored, since older ones cannot affect the result.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, target)

    def process_batch(batch: MicroBatch) -> None:
        pairs_df = batch.with_stored(
            "last_assessments", get_latest_with_previous(batch.rows), "client_id"
        )
        latest = struct("assessment_date", "outcome_id", "outcome_score")
        candidates_df = pairs_df.select("client_id", inline(array(latest, "previous")))
        pairs_df = batch.keep(
            get_latest_with_previous(filter_scored_assessments(candidates_df))
        )
        batch.draft.merge("last_assessments", pairs_df, ["client_id"])
        clients_df = tables["client_records"].select("client_id")
        changes_df = compute_score_changes(pairs_df).join(clients_df, "client_id")
        not_declining = ~(col("change_score") < 0).eqNullSafe(True)
        batch.draft.merge(
            "decline_alerts", changes_df, ["client_id"], delete=not_declining
        )

    assessments_df = filter_scored_assessments(
        read_stream(spark, source, "outcomes", pace)
    )
    run_stream(assessments_df, store, "declining_outcomes", process_batch, pace)
    return store["decline_alerts"]


def stream_assessment_follow_up(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = Pace(),
    below_score: int = 30,
    within_days: int = 14,
) -> DataFrame:
    """Match each low score to the first contact in its follow-up window, in any arrival order.

    New assessments are joined to all known contact dates, and new contacts to the stored
    assessments. Stored rows are read only within ``within_days`` of the batch's date range.
    """
    store = open_store(spark, target)
    assessment_cols = ["outcome_id", "client_id", "assessment_date"]
    contact_day_cols = ["client_id", "service_date"]
    low_scores_df = filter_scored_assessments(
        read_stream(spark, source, "outcomes", pace)
    ).where(col("outcome_score") < below_score)
    contacts_df = read_stream(spark, source, "contacts", pace)

    def process_batch(batch: MicroBatch) -> None:
        new_scores_df = batch.rows.select(assessment_cols).dropna()
        new_days_df = batch.keep(
            batch.rows.select(contact_day_cols).dropna().distinct()
        )
        days_df = batch.stored("contact_days")
        follow_ups_df = batch.stored("follow_ups")
        if follow_ups_df is None:
            updates_df = _add_first_follow_up(new_scores_df, new_days_df, within_days)
        else:
            days_df = days_df.where(
                _date_range_filter(
                    "service_date", new_scores_df, "assessment_date", within_days
                )
            )
            follow_ups_df = follow_ups_df.where(
                _date_range_filter(
                    "assessment_date", new_days_df, "service_date", within_days
                )
            )
            updates_df = _add_first_follow_up(
                new_scores_df, days_df.union(new_days_df), within_days
            ).unionByName(
                _find_updated_follow_ups(follow_ups_df, new_days_df, within_days)
            )
        batch.draft.append(
            "contact_days", new_days_df.sortWithinPartitions("service_date")
        )
        sorted_df = updates_df.sortWithinPartitions("assessment_date")
        batch.draft.merge("follow_ups", sorted_df, ["outcome_id"])

    events_df = union_all(
        [low_scores_df.select(assessment_cols), contacts_df.select(contact_day_cols)]
    )
    run_stream(events_df, store, "assessment_follow_up", process_batch, pace)
    return store["follow_ups"]


def _add_first_follow_up(
    assessments_df: DataFrame, days_df: DataFrame, within_days: int
) -> DataFrame:
    """Add the earliest contact date from ``days_df`` in each assessment's follow-up window.

    An equi-join on client and date avoids a per-client cross product of assessments and contacts.
    """
    join_keys = ["client_id", "assessment_date"]
    window_dates = sequence(
        col("assessment_date") + 1, col("assessment_date") + within_days
    )
    candidates_df = (
        assessments_df.select(join_keys)
        .distinct()
        .withColumn("service_date", explode(window_dates))
    )
    first_contact_df = (
        candidates_df.join(days_df, ["client_id", "service_date"])
        .groupBy(join_keys)
        .agg(F.min("service_date").alias("follow_up_date"))
    )
    days_to_follow_up = datediff("follow_up_date", "assessment_date").alias(
        "days_to_follow_up"
    )
    joined_df = lookup_join(assessments_df, first_contact_df, join_keys, "left")
    return joined_df.select(
        *assessments_df.columns, "follow_up_date", days_to_follow_up
    )


def _find_updated_follow_ups(
    follow_ups_df: DataFrame, new_days_df: DataFrame, within_days: int
) -> DataFrame:
    """Return updated follow-ups where ``new_days_df`` provides a first or an earlier contact."""
    assessments_df = follow_ups_df.withColumnRenamed("follow_up_date", "known").drop(
        "days_to_follow_up"
    )
    matched_df = _add_first_follow_up(assessments_df, new_days_df, within_days).dropna(
        subset="follow_up_date"
    )
    is_earlier = col("known").isNull() | (col("follow_up_date") < col("known"))
    return matched_df.where(is_earlier).drop("known")


def _date_range_filter(
    filter_col: str, df: DataFrame, date_col: str, margin_days: int
) -> Column:
    """Build a pushdown filter for ``filter_col`` within ``margin_days`` of the range in ``df``."""
    min_day, max_day = df.agg(
        unix_date(F.min(date_col)), unix_date(F.max(date_col))
    ).first()
    if min_day is None:
        return lit(False)
    lower, upper = (
        date_from_unix_date(lit(day))
        for day in (min_day - margin_days, max_day + margin_days)
    )
    return col(filter_col).between(lower, upper)
