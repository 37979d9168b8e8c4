"""Data quality checks that report schema rule violations, one row per violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caselake.operators.constraints import (
    get_column_rules,
    find_column_violations,
    count_foreign_key_violations,
    find_foreign_key_violations,
    count_unique_violations,
    find_unique_violations,
)
from caselake.operators.joins import union_all
from caselake.schema import REPORTING_TABLES, TABLES
from caselake.sources.tables import Source, Tables, open_tables

_UNIQUE_KEYS = [
    *((table, (table.key,)) for table in REPORTING_TABLES),
    *(
        (table, table.unique_together)
        for table in TABLES.values()
        if table.unique_together
    ),
]
_CHILD_TABLES = [table for table in TABLES.values() if table.foreign_keys]


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls in required columns and over-length notes. An empty string is not null."""
    return _check_columns(open_tables(spark, source), "required", "too_long").drop(
        "bad_value"
    )


def check_declared_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report values outside their column's allowed list, ignoring case but not whitespace."""
    return _check_columns(open_tables(spark, source), "declared_value")


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Report ages, durations and scores outside their inclusive ranges."""
    violations = _check_columns(open_tables(spark, source), "range")
    return violations.withColumn("bad_value", col("bad_value").cast("int"))


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report every row with a duplicate primary key, composite link key or email."""
    tables = open_tables(spark, source)
    return union_all(
        find_unique_violations(tables[table.name], table, key)
        for table, key in _UNIQUE_KEYS
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys in assessments, links and contacts that have no parent row."""
    return find_foreign_key_violations(open_tables(spark, source), _CHILD_TABLES)


def data_quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of all five checks by table, rule and column, with an example row key."""
    tables = open_tables(spark, source)
    column_violations = _check_columns(
        tables, "required", "too_long", "declared_value", "range"
    )
    violation_counts = [
        column_violations.withColumn("n_findings", lit(1)),
        *(
            count_unique_violations(tables[table.name], table, key)
            for table, key in _UNIQUE_KEYS
        ),
        count_foreign_key_violations(tables, _CHILD_TABLES),
    ]
    return (
        union_all(violation_counts)
        .groupBy("table_name", "rule", "column_name")
        .agg(
            F.sum("n_findings").alias("n_findings"),
            F.min("row_key").alias("first_row_key"),
        )
    )


def _check_columns(tables: Tables, *rule_types: str) -> DataFrame:
    return union_all(
        find_column_violations(tables[table.name], table, rules)
        for table in REPORTING_TABLES
        if (rules := get_column_rules(table, rule_types))
    )
