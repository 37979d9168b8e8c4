"""Dashboard feed exports: JSON records for the web page and CSV for download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all

from caselake.plans.dashboard.feeds import org_monthly_feed, program_monthly_feed
from caselake.plans.dashboard.panels import (
    PROGRAM_COLUMNS,
    build_feed_filter,
    build_headline_metrics,
)
from caselake.sources.store import TableStore, open_store
from caselake.sources.tables import Folder, Source

# Matches one CSV record, up to the first newline outside quotes.
_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n])++'


def dashboard_refresh(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish both monthly feeds together as JSON records and return the headline metrics.

    The metrics are computed from the published feeds, so they are always consistent with them.
    """
    store = open_store(spark, target)
    with store.publish() as draft:
        draft.replace("org_monthly_feed", org_monthly_feed(spark, source), "json")
        draft.replace(
            "program_monthly_feed", program_monthly_feed(spark, source), "json"
        )
    return build_headline_metrics(
        store["org_monthly_feed"], store["program_monthly_feed"]
    )


def export_org_monthly_csv(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the organization feed as a single fully quoted CSV file and return its records."""
    feed = org_monthly_feed(spark, source).where(build_feed_filter(month))
    formatted_feed = feed.withColumn(
        "total_hours", col("total_hours").cast("decimal(20,2)")
    )
    return _export_feed(open_store(spark, target), "org_monthly_csv", formatted_feed)


def export_program_monthly_csv(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    month: str | None = None,
    program: str | None = None,
) -> DataFrame:
    """Write the program feed as a single fully quoted CSV file and return its records."""
    feed = program_monthly_feed(spark, source).where(build_feed_filter(month, program))
    store = open_store(spark, target)
    return _export_feed(store, "program_monthly_csv", feed.select(*PROGRAM_COLUMNS))


def _export_feed(store: TableStore, table_name: str, feed: DataFrame) -> DataFrame:
    """Write ``feed`` as CSV and read it back as numbered records.

    The feed's row limit leaves it sorted in a single partition, so the output is one small file.
    """
    with store.publish() as draft:
        draft.replace(table_name, feed, "csv")
    csv_text = store.spark.read.text(store.folders(table_name), wholetext=True)
    records = csv_text.select(
        posexplode(regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 0))
    )
    return records.select(
        (col("pos") + 1).alias("line_no"), col("col").alias("line_text")
    )
