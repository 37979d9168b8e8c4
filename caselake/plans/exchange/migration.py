"""Migrate the five tables of a casework database from a SQL dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    forall,
    get,
    lit,
    posexplode,
    size,
    when,
    zip_with,
)

from caselake.functions.values import any_of
from caselake.operators.joins import union_all
from caselake.operators.sequences import with_row_numbers
from caselake.schema import TABLES, Table
from caselake.sources.dumps import STATEMENT_ORDER, read_inserts
from caselake.sources.staging import materialize
from caselake.sources.store import open_store
from caselake.sources.tables import Folder, conform_to_schema


def _build_layout(name: str, *columns: str) -> Table:
    column_types = TABLES[name].columns
    return Table(
        name, {column: column_types[column] for column in columns or column_types}
    )


# Maps each source table name to its target table, limited to the columns the source database has.
DUMP_LAYOUTS = {
    "clients": _build_layout(
        "client_records",
        "client_id",
        "age",
        "gender",
        "housing_status",
        "enrollment_date",
    ),
    "staff": _build_layout("staff_records", "staff_id", "role", "hire_date"),
    "services": _build_layout("service_events"),
    "client_services": _build_layout("client_services"),
    "outcomes": _build_layout("outcomes"),
}

_LISTING_COLUMNS = (
    "client_id",
    "staff_id",
    "service_id",
    "age",
    "gender",
    "housing_status",
    "role",
    "service_type",
    "duration_minutes",
    "outcome_score",
    "notes",
)


def import_sql_dump(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Restore the reporting tables from the SQL dump at ``source``, and return the restored rows.

    All five tables are replaced atomically. Columns missing from the dump are null, and
    constraints are not checked. If a statement omits the id column, its rows get sequential ids
    after the highest id. Each statement is all or nothing: if it is malformed, references an
    unknown table or column, or has a value of the wrong type, it goes to ``dump_quarantine``.
    """
    inserts = read_inserts(spark, source)
    layout_checks = [
        (col("table") == name) & _matches_layout(layout)
        for name, layout in DUMP_LAYOUTS.items()
    ]
    invalid_statement = when(~any_of(layout_checks).eqNullSafe(True), col("statement"))
    inserts = materialize(inserts.withColumn("statement", invalid_statement))
    is_valid = col("statement").isNull()
    missing_id_checks = [
        (col("table") == name) & ~array_contains("columns", layout.key)
        for name, layout in DUMP_LAYOUTS.items()
    ]
    tables_missing_ids = (
        inserts.where(any_of(missing_id_checks)).agg(collect_set("table")).first()[0]
    )
    store = open_store(spark, target)
    with store.publish() as txn:
        for name, layout in DUMP_LAYOUTS.items():
            df = _cast_insert_rows(
                inserts.where(is_valid & (col("table") == name)), layout
            )
            df = _fill_missing_ids(df, layout.key) if name in tables_missing_ids else df
            txn.replace(layout.name, conform_to_schema(df, TABLES[layout.name]))
        txn.replace("dump_quarantine", inserts.where(~is_valid).select("statement"))
    listing = union_all(
        _select_listing_columns(store[layout.name], layout)
        for layout in DUMP_LAYOUTS.values()
    )
    return listing.select("table_name", "row_key", "row_date", *_LISTING_COLUMNS)


def _resolve_insert_columns(layout: Table) -> Column:
    """Return a statement's column list, defaulting to all of the layout's columns in order."""
    return coalesce("columns", lit(list(layout.columns)))


def _matches_layout(layout: Table) -> Column:
    """Check that a statement lists distinct layout columns and has a castable value for each."""
    insert_columns = _resolve_insert_columns(layout)
    layout_columns = lit(list(layout.columns))

    def fails_cast(value: Column, name: Column) -> Column:
        column_types = layout.columns.items()
        cast_failures = [
            (name == column) & value.try_cast(dtype).isNull()
            for column, dtype in column_types
        ]
        return value.isNotNull() & any_of(cast_failures)

    def is_valid_row(row: Column) -> Column:
        cast_failures = zip_with(row, insert_columns, fails_cast)
        return (size(row) == size(insert_columns)) & ~array_contains(
            cast_failures, True
        )

    has_valid_columns = size(array_intersect(insert_columns, layout_columns)) == size(
        insert_columns
    )
    return has_valid_columns & forall("rows", is_valid_row)


def _cast_insert_rows(inserts: DataFrame, layout: Table) -> DataFrame:
    column_indexes = [
        (array_position(_resolve_insert_columns(layout), name) - 1)
        .cast("int")
        .alias(name)
        for name in layout.columns
    ]
    df = inserts.select(*STATEMENT_ORDER, *column_indexes, "rows")
    df = df.select("*", posexplode("rows").alias("row_no", "row"))
    column_types = layout.columns.items()
    typed_columns = [
        get("row", name).try_cast(dtype).alias(name) for name, dtype in column_types
    ]
    return df.select(*STATEMENT_ORDER, "row_no", *typed_columns)


def _fill_missing_ids(df: DataFrame, id_col: str) -> DataFrame:
    df = materialize(df)
    max_id = df.agg(F.max(id_col)).first()[0] or 0
    without_ids = df.where(col(id_col).isNull()).drop(id_col)
    with_new_ids = with_row_numbers(
        without_ids, [*STATEMENT_ORDER, "row_no"], id_col, max_id + 1
    )
    return df.dropna(subset=id_col).unionByName(with_new_ids)


def _select_listing_columns(df: DataFrame, layout: Table) -> DataFrame:
    date_columns = [
        col(name).alias("row_date") for name in layout.columns if name.endswith("_date")
    ]
    key_columns = lit(layout.name).alias("table_name"), col(layout.key).alias("row_key")
    return df.select(
        *key_columns,
        *date_columns,
        *(name for name in layout.columns if name in _LISTING_COLUMNS),
    )
