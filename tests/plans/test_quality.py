import pytest

from caselake.plans.quality.checks import data_quality_summary
from caselake.plans.quality.rebuild import create_tables, rebuild_reporting_database
from caselake.plans.reports.outcomes import client_summary
from caselake.schema import HOUSING_STATUSES, REPORTING_TABLES, TABLES
from caselake.sources.catalog import load_catalog_tables
from caselake.sources.tables import open_tables
from tests.support import rows


def test_rebuilt_database_passes_data_quality_checks(
    spark, awkward_dir, tables, target
):
    create_tables(spark, target, "rebuilt")
    for table in REPORTING_TABLES:
        stored_df = spark.table(f"rebuilt.{table.name}")
        assert stored_df.dtypes == list(table.columns.items()) and stored_df.isEmpty()
    first_run = rows(rebuild_reporting_database(spark, awkward_dir, target, "rebuilt"))
    assert (
        rows(rebuild_reporting_database(spark, awkward_dir, target, "rebuilt"))
        == first_run
    )
    rebuilt_tables = load_catalog_tables(spark, "rebuilt")
    loaded_counts = {name: n for name, status, n in first_run if status == "loaded"}
    assert {name: df.count() for name, df in rebuilt_tables.items()} == loaded_counts
    assert (
        rows(
            data_quality_summary(
                spark, {**open_tables(spark, tables()), **rebuilt_tables}
            )
        )
        == []
    )
    housing_statuses = {
        status
        for (status,) in rows(client_summary(spark, rebuilt_tables), "housing_status")
    }
    assert housing_statuses <= set(HOUSING_STATUSES)


def test_create_tables_does_not_drop_managed_table(spark, target):
    spark.sql("CREATE DATABASE in_use")
    spark.range(3).write.saveAsTable("in_use.outcomes")
    with pytest.raises(ValueError, match="not an external table"):
        create_tables(spark, target, "in_use", [TABLES["outcomes"]])
    assert spark.table("in_use.outcomes").count() == 3
