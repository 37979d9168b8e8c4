"""Generate all ten reports in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from caselake.operators.joins import union_all
from caselake.plans.reports import outcomes, services
from caselake.plans.reports.inputs import ReportInputs
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, Source, open_tables

# Maps each report to the column summed for its control total, so recipients can check completeness.
CONTROL_COLUMNS = {
    services.service_detail: "duration_minutes",
    services.services_per_client: "total_services",
    services.services_by_type: "total_services",
    services.services_by_staff_role: "services_delivered",
    services.monthly_service_trend: "total_services",
    services.duration_by_service_type: "max_minutes",
    outcomes.outcome_by_housing_status: "n_assessments",
    outcomes.latest_outcome: "latest_outcome_score",
    outcomes.declining_outcomes: "change_score",
    outcomes.client_summary: "total_services",
}


def run_report_pack(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish all ten reports in one transaction and return their control totals.

    Each report is written in sorted order to its own directory, and the totals are computed from
    the written files. A rerun overwrites the whole pack.
    """
    inputs = ReportInputs(open_tables(spark, source), shared=True)
    store = open_store(spark, target)
    with store.publish() as txn:
        for report in CONTROL_COLUMNS:
            txn.replace(report.__name__, report(spark, inputs))
    return union_all(
        store[report.__name__].agg(
            lit(report.__name__).alias("report"),
            count("*").alias("n_rows"),
            coalesce(F.sum(column), lit(0)).alias("control_total"),
        )
        for report, column in CONTROL_COLUMNS.items()
    )
