"""Validate tables against their declared constraints.

The ``find_*_violations`` functions return one row per violation, with ``table_name``, ``row_key``,
``rule``, ``column_name`` and one detail column. :func:`with_load_status` adds a status to each row.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, lower, struct

from caselake.functions.values import (
    any_of,
    canonicalize_value,
    first_matching_case,
    is_allowed_value,
)
from caselake.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_all,
    prefilter_parent,
    find_duplicate_keys,
    union_all,
)
from caselake.schema import TABLES, ForeignKey, Table
from caselake.sources.staging import CheckpointFn, materialize
from caselake.sources.tables import Tables

LOADED = "loaded"


class ColumnRule(NamedTuple):
    """A validation rule on a single column; ``broken`` is true for rows that violate it."""

    kind: str
    column: str
    broken: Column


def get_column_rules(table: Table, kinds: Collection[str]) -> list[ColumnRule]:
    """Return the table's rules of the given kinds: required, too_long, declared_value or range."""
    rules = [
        ColumnRule("required", name, col(name).isNull()) for name in table.required
    ]
    for name, limit in table.max_lengths.items():
        rules.append(ColumnRule("too_long", name, length(name) > limit))
    for name, allowed in table.declared.items():
        rules.append(
            ColumnRule("declared_value", name, ~is_allowed_value(col(name), allowed))
        )
    for name, (low, high) in table.ranges.items():
        rules.append(ColumnRule("range", name, ~col(name).between(low, high)))
    return [rule for rule in rules if rule.kind in kinds]


def violates_rules(table: Table, *kinds: str) -> Column:
    """Return a predicate for rows that violate any of the table's rules of the given kinds."""
    return any_of([rule.broken for rule in get_column_rules(table, kinds)])


def find_column_violations(
    df: DataFrame, table: Table, rules: list[ColumnRule]
) -> DataFrame:
    """Find all violations of ``rules`` in a single scan, with each value as a string ``bad_value``."""
    checks = [
        struct(
            lit(rule.kind).alias("rule"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("bad_value"),
            rule.broken.alias("broken"),
        )
        for rule in rules
    ]
    return (
        df.where(any_of([rule.broken for rule in rules]))
        .select(*_row_identifier_columns(table), inline(array(*checks)))
        .where("broken")
        .drop("broken")
    )


def find_unique_violations(
    df: DataFrame, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    """Find all rows with duplicate values in ``columns``, ignoring keys that contain a null."""
    key = _unique_key_columns(table, columns)
    keyed = df.withColumns(key).select(*_row_identifier_columns(table), *key)
    return lookup_join(
        keyed, find_duplicate_keys(keyed, list(key), "row_key"), list(key)
    ).select(
        "table_name",
        "row_key",
        *_rule_columns("unique", ",".join(columns)),
        "n_sharing",
    )


def count_unique_violations(
    df: DataFrame, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    """Count :func:`find_unique_violations` rows per duplicate key, with the lowest ``row_key``."""
    key = _unique_key_columns(table, columns)
    groups = (
        df.withColumns(key)
        .dropna(subset=list(key))
        .groupBy(*key)
        .agg(*_violation_aggregates(table.key))
    )
    return groups.where(col("n_findings") > 1).select(
        lit(table.name).alias("table_name"),
        *_rule_columns("unique", ",".join(columns)),
        "n_findings",
        "row_key",
    )


def find_foreign_key_violations(
    tables: Tables, children: Collection[Table]
) -> DataFrame:
    """Find all non-null foreign key values in ``children`` that have no parent row.

    Small parent tables are broadcast, and each child is read once. Otherwise only the distinct ids
    are shuffled, and a second scan selects the rows that reference one of the few missing ids.
    """
    references = _unpivot_foreign_keys(tables, children)
    parents = _union_parent_ids(tables, children)
    join_keys = ["parent", "id"]
    if fits_broadcast(parents):
        orphans = lookup_join(references, parents, join_keys, "left_anti")
    else:
        missing = (
            references.select(join_keys)
            .distinct()
            .join(parents, join_keys, "left_anti")
        )
        orphans = lookup_join(references, materialize(missing), join_keys, "left_semi")
    return orphans.select(
        "table_name", "row_key", "rule", "column_name", col("id").alias("missing_id")
    )


def count_foreign_key_violations(
    tables: Tables, children: Collection[Table]
) -> DataFrame:
    """Count violations per column and missing id in a single scan, with the lowest ``row_key``."""
    group_columns = ["table_name", "rule", "column_name"]
    reference_counts = (
        _unpivot_foreign_keys(tables, children)
        .groupBy(*group_columns, "parent", "id")
        .agg(*_violation_aggregates("row_key"))
    )
    missing = reference_counts.join(
        _union_parent_ids(tables, children), ["parent", "id"], "left_anti"
    )
    return missing.drop("parent", "id")


def with_orphan_flag(
    df: DataFrame,
    tables: Tables,
    foreign_keys: Collection[ForeignKey],
    checkpoint: CheckpointFn | None = None,
) -> DataFrame:
    """Add ``is_orphan``, which is true if any non-null foreign key in the row has no parent row.

    If a parent is too large to broadcast, ``df`` is read more than once. Pass a ``checkpoint``
    function to avoid recomputing an expensive ``df`` in that case.
    """
    parents = {
        key.column: _select_parent_ids(tables, key).withColumn(
            f"_has_{key.column}", lit(True)
        )
        for key in foreign_keys
    }
    if checkpoint and not all(map(fits_broadcast, parents.values())):
        df = checkpoint(df)
        parents = {
            name: prefilter_parent(parent, df, name) for name, parent in parents.items()
        }
    orphan_checks = [
        col(name).isNotNull() & col(f"_has_{name}").isNull() for name in parents
    ]
    return lookup_join_all(df, parents, "left").select(
        *df.columns, any_of(orphan_checks).alias("is_orphan")
    )


def with_load_status(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Add a ``status`` column: missing, undeclared, range, orphan, duplicate or loaded.

    If otherwise valid rows share a unique key, only the one with the lowest id is marked loaded.
    """
    status = first_matching_case(
        {
            "missing": violates_rules(table, "required"),
            "undeclared": violates_rules(table, "declared_value"),
            "range": violates_rules(table, "range", "too_long"),
            "orphan": col("is_orphan"),
        },
        LOADED,
    )
    validated = with_orphan_flag(df, parents, table.foreign_keys)
    validated = validated.select(*df.columns, status.alias("status"))
    if table.foreign_keys:
        validated = materialize(validated)
    return _mark_duplicates(validated, table) if table.unique_together else validated


def with_canonical_values(df: DataFrame, table: Table) -> DataFrame:
    """Normalize the table's enum columns to the canonical spelling of their allowed values."""
    return df.withColumns(
        {
            name: canonicalize_value(col(name), values)
            for name, values in table.declared.items()
        }
    )


def _mark_duplicates(validated: DataFrame, table: Table) -> DataFrame:
    is_valid = col("status") == LOADED
    key = _unique_key_columns(table, table.unique_together)
    keyed = validated.withColumns(key)
    duplicate_keys = find_duplicate_keys(keyed.where(is_valid), list(key), table.key)
    is_duplicate = is_valid & (col(table.key) > col("first_id"))
    return (
        lookup_join(keyed, duplicate_keys, list(key), "left")
        .withColumn(
            "status", first_matching_case({"duplicate": is_duplicate}, col("status"))
        )
        .select(validated.columns)
    )


def _unique_key_columns(table: Table, columns: tuple[str, ...]) -> dict[str, Column]:
    return {
        f"_key_{name}": lower(name) if table.columns[name] == "string" else col(name)
        for name in columns
    }


def _select_parent_ids(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    key = TABLES[foreign_key.parent].key
    return tables[foreign_key.parent].select(col(key).alias(foreign_key.column))


def _union_parent_ids(tables: Tables, children: Collection[Table]) -> DataFrame:
    parent_names = dict.fromkeys(
        key.parent for table in children for key in table.foreign_keys
    )
    return union_all(
        tables[name].select(
            _parent_table_index(name), col(TABLES[name].key).alias("id")
        )
        for name in parent_names
    )


def _unpivot_foreign_keys(tables: Tables, children: Collection[Table]) -> DataFrame:
    """Unpivot foreign keys to one row per non-null ``id``, with the ``parent`` it references."""

    def unpivot_table(table: Table) -> DataFrame:
        references = [
            struct(
                *_rule_columns("foreign_key", key.column),
                _parent_table_index(key.parent),
                col(key.column).alias("id"),
            )
            for key in table.foreign_keys
        ]
        return tables[table.name].select(
            *_row_identifier_columns(table), inline(array(*references))
        )

    return union_all(map(unpivot_table, children)).where(col("id").isNotNull())


def _parent_table_index(name: str) -> Column:
    return lit(list(TABLES).index(name)).alias("parent")


def _violation_aggregates(row_key: str) -> list[Column]:
    return [count("*").alias("n_findings"), F.min(row_key).alias("row_key")]


def _row_identifier_columns(table: Table) -> list[Column]:
    return [lit(table.name).alias("table_name"), col(table.key).alias("row_key")]


def _rule_columns(kind: str, column_name: str) -> list[Column]:
    return [lit(kind).alias("rule"), lit(column_name).alias("column_name")]
