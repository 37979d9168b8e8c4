"""Pick lists for the contact form, each sorted by name, ignoring case and accents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower

from caselake.functions.text import clean, empty_to_null, fold
from caselake.operators.joins import union_all
from caselake.operators.ranking import first_per_group
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables


def active_programs(spark: SparkSession, source: Source) -> DataFrame:
    """List the active programs by name."""
    return _list_active_options(
        open_tables(spark, source)["programs"], "program_id", "program_name"
    )


def active_staff(spark: SparkSession, source: Source) -> DataFrame:
    """List the active workers by name."""
    return _list_active_options(
        open_tables(spark, source)["staff_records"], "staff_id", "full_name"
    )


def list_services(spark: SparkSession, source: Source) -> DataFrame:
    """List the full (small) service catalog by type, including blank and duplicate labels."""
    catalog = open_tables(spark, source)["service_catalog"]
    row_number = F.row_number().over(
        Window.orderBy(fold(col("service_type")), "service_id")
    )
    return catalog.select(
        "service_id", "service_type", row_number.alias("item_no")
    ).orderBy("item_no")


def distinct_service_types(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate services by label, ignoring case and surrounding spaces; keep the first."""
    catalog = open_tables(spark, source)["service_catalog"]
    labelled = catalog.withColumn("label", clean(col("service_type"))).dropna(
        subset="label"
    )
    order_by = [fold(col("service_type")), col("service_id")]
    return first_per_group(labelled, [lower("label")], order_by).orderBy(*order_by)


def entry_form_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Build the form's three numbered pick lists; an unnamed item is labelled with its id."""
    programs = active_programs(spark, source).toDF("item_id", "name")
    staff = active_staff(spark, source).toDF("item_id", "name")
    pick_lists = {
        "program": programs.withColumn("label", _name_or_id("Program")),
        "staff": staff.withColumn("label", _name_or_id("Staff")),
        "service": distinct_service_types(spark, source).toDF(
            "item_id", "name", "label"
        ),
    }
    items = union_all(
        df.withColumn("list_name", lit(name)) for name, df in pick_lists.items()
    )
    items = materialize(items.withColumn("name", fold(col("name"))))
    numbered = (
        group_and_sort(items, ["list_name"], ["name", "item_id"])
        .number("item_no")
        .rows()
    )
    return numbered.select("list_name", "item_id", "item_no", "label")


def _list_active_options(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return (
        df.where("is_active")
        .select(id_col, name_col)
        .orderBy(fold(col(name_col)), id_col)
    )


def _name_or_id(prefix: str) -> Column:
    fallback_label = concat_ws(" ", lit(prefix), col("item_id").cast("string"))
    return coalesce(empty_to_null(col("name")), fallback_label)
