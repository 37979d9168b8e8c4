"""Cascade deletes and key updates along the declared foreign keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from caselake.functions.values import first_matching_case
from caselake.operators.joins import count_by, lookup_join, union_all
from caselake.schema import Table, get_child_tables
from caselake.sources.tables import Tables


def validate_deletes(tables: Tables, table: Table, keys: DataFrame) -> DataFrame:
    """Assign each distinct key a ``status`` of unknown, blocked or deleted.

    A delete is blocked if child rows reference the key through an ON DELETE RESTRICT foreign key.
    ``n_links`` is the number of such references.
    """
    key = table.key
    references = [
        tables[child.name].select(col(foreign_key.column).alias(key))
        for child, foreign_key in get_child_tables(table)
        if foreign_key.on_delete == "restrict"
    ]
    reference_counts = count_by(
        union_all(references or [keys.select(key).limit(0)]), key, "n_links"
    )
    existing = (
        tables[table.name]
        .select(key)
        .join(reference_counts, key, "left")
        .fillna(0, "n_links")
    )
    status = first_matching_case(
        {"unknown": col("n_links").isNull(), "blocked": col("n_links") > 0}, "deleted"
    )
    joined = keys.select(key).dropna().distinct().join(existing, key, "left")
    return joined.select(key, status.alias("status"), "n_links").fillna(0, "n_links")


def cascade_delete(
    tables: Tables, table: Table, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return each ON DELETE CASCADE child table without the rows that reference ``keys``."""
    return {
        child.name: _exclude_ids(
            tables[child.name], foreign_key.column, keys.select(table.key)
        )
        for child, foreign_key in get_child_tables(table)
        if foreign_key.on_delete == "cascade"
    }


def delete_rows(tables: Tables, table: Table, keys: DataFrame) -> dict[str, DataFrame]:
    """Return ``table`` and its cascading child tables after deleting ``keys``.

    Restricting foreign keys are not checked here; call :func:`validate_deletes` first.
    """
    remaining = _exclude_ids(tables[table.name], table.key, keys.select(table.key))
    return {table.name: remaining, **cascade_delete(tables, table, keys)}


def validate_key_changes(
    existing: DataFrame, table: Table, changes: DataFrame
) -> DataFrame:
    """Assign each distinct ``(old_id, new_id)`` pair a ``status``: applied or a rejection reason.

    All changes are validated against the same snapshot, so one cannot free up an id for another.
    """
    changes = changes.select("old_id", "new_id").dropna().distinct()
    existing_ids = existing.select(table.key, lit(True))
    enriched = changes
    for side in ("old", "new"):
        column = f"{side}_id"
        id_stats = count_by(changes, column, f"{side}_uses").join(
            existing_ids.toDF(column, f"{side}_stored"), column, "left"
        )
        enriched = lookup_join(enriched, id_stats, column, profile=changes)
    status = first_matching_case(
        {
            "unknown": col("old_stored").isNull(),
            "id_taken": col("new_stored"),
            "several_new_ids": col("old_uses") > 1,
            "several_old_ids": col("new_uses") > 1,
        },
        "applied",
    )
    return enriched.select("old_id", "new_id", status.alias("status"))


def apply_key_changes(
    tables: Tables, table: Table, mapping: DataFrame, children: Collection[Table]
) -> dict[str, DataFrame]:
    """Replace each ``old_id`` with its ``new_id`` in ``table`` and the given ``children``."""
    columns = {table.name: table.key}
    columns |= {
        child.name: key.column
        for child, key in get_child_tables(table)
        if child in children
    }
    return {
        name: remap_ids(tables[name], column, mapping)
        for name, column in columns.items()
    }


def remap_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each ``old_id`` in ``column`` with its ``new_id``, leaving unmapped ids unchanged."""
    new_ids = mapping.select(col("old_id").alias(column), "new_id")
    remapped = lookup_join(df, new_ids, column, "left").withColumn(
        column, coalesce("new_id", column)
    )
    return remapped.select(df.columns)


def _exclude_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return lookup_join(df, ids.toDF(column), column, "left_anti").select(df.columns)
