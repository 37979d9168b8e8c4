"""Program demand forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, explode, lit, trunc

from caselake.functions.values import calendar_months_between
from caselake.operators.joins import count_by
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables

# A program's level is its mean over this many months; kept short to track sudden growth.
LEVEL_WINDOW_MONTHS = 3
SEASONALITY_YEARS = 3


def forecast_program_contacts(
    spark: SparkSession,
    source: Source,
    first_month: str = "2025-10-01",
    months: int = 3,
) -> DataFrame:
    """Forecast each active program's contacts for up to twelve months, alongside actual counts.

    A forecast is the program's recent level times a seasonal factor. The factor is the ratio of
    the same month's count to the corresponding level in earlier years, pooled over all programs
    because individual programs are too noisy. It defaults to 1 if no earlier year has enough data.
    """
    if not 1 <= months <= 12:
        raise ValueError("months must be from 1 to 12")
    tables = open_tables(spark, source)
    start_month = trunc(lit(first_month), "month")
    programs = tables["programs"].where("is_active").select("program_id")
    contacts = tables["contacts"].withColumn(
        "ahead", calendar_months_between("service_date", start_month)
    )
    monthly_counts = materialize(
        count_by(contacts, ["program_id", "ahead"], "n").join(programs, "program_id")
    )
    history = monthly_counts.where(col("ahead") < 0)
    levels = (
        history.where(col("ahead") >= -LEVEL_WINDOW_MONTHS)
        .groupBy("program_id")
        .agg((F.sum("n") / LEVEL_WINDOW_MONTHS).alias("level"))
    )
    return (
        programs.withColumn("ahead", explode(lit(list(range(months)))))
        .join(monthly_counts, ["program_id", "ahead"], "left")
        .join(levels, "program_id", "left")
        .join(_compute_seasonal_factors(history), "ahead", "left")
        .fillna({"n": 0, "level": 0.0, "factor": 1.0})
        .select(
            "program_id",
            add_months(start_month, "ahead").alias("month_start"),
            col("n").alias("actual_contacts"),
            (col("level") * col("factor")).alias("forecast_contacts"),
        )
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute the ``factor`` per month offset ``ahead``, from years with a full level window."""
    totals = (
        history.withColumn(
            "years_back", explode(lit(list(range(1, SEASONALITY_YEARS + 1))))
        )
        .groupBy("years_back", (col("ahead") + 12 * col("years_back")).alias("ahead"))
        .agg(F.sum("n").alias("n"))
    )
    levels = (
        totals.where(col("ahead").between(-LEVEL_WINDOW_MONTHS, -1))
        .groupBy("years_back")
        .agg(avg("n").alias("level"), count("*").alias("months"))
        .where(col("months") == LEVEL_WINDOW_MONTHS)
    )
    return (
        totals.join(levels, "years_back")
        .groupBy("ahead")
        .agg((F.sum("n") / F.sum("level")).alias("factor"))
    )
