"""Merge duplicate client records into a single surviving record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from caselake.operators.cascades import remap_ids
from caselake.operators.joins import (
    count_by,
    lookup_join,
    find_duplicate_keys,
    union_all,
)
from caselake.operators.ranking import first_per_group
from caselake.plans import ledger
from caselake.plans.matching.clients import normalize_external_key
from caselake.schema import CLIENT_RECORDS, CLIENT_SERVICES
from caselake.sources.staging import materialize
from caselake.sources.store import open_for_update
from caselake.sources.tables import Folder, Source


def merge_duplicate_clients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge records that share an external key into the oldest, and return counts per survivor.

    Outcomes, contacts and service links are reassigned to the survivor, and its links are then
    deduplicated. ``client_merge_map`` maps each merged id to its surviving id.
    """
    store, tables = open_for_update(spark, source, target)
    clients = tables["client_records"]
    links = tables["client_services"]
    id_map = materialize(_build_survivor_mapping(clients))
    duplicates = id_map.where(col("old_id") != col("new_id"))
    survivor_lookup = id_map.toDF("client_id", "new_id")
    remapped_links = materialize(_remap_to_survivors(links, survivor_lookup))
    deduped_links = first_per_group(
        remapped_links, CLIENT_SERVICES.unique_together, [CLIENT_SERVICES.key]
    )
    unaffected_links = lookup_join(links, survivor_lookup, "client_id", "left_anti")
    with store.publish() as txn:
        survivors = clients.join(
            duplicates, col("client_id") == col("old_id"), "left_anti"
        )
        txn.replace("client_records", survivors)
        txn.replace("outcomes", remap_ids(tables["outcomes"], "client_id", duplicates))
        txn.replace("contacts", remap_ids(tables["contacts"], "client_id", duplicates))
        txn.replace("client_services", deduped_links.unionByName(unaffected_links))
        txn.append("client_merge_map", duplicates)
        ledger.get_id_high_water_mark(txn, tables, CLIENT_RECORDS)
        dfs_by_metric = {
            "n_records": id_map.select(col("new_id").alias("client_id")),
            "n_outcomes": _remap_to_survivors(tables["outcomes"], survivor_lookup),
            "n_contacts": _remap_to_survivors(tables["contacts"], survivor_lookup),
            "n_links": deduped_links,
            "n_links_before": remapped_links,
        }
        n_dropped = col("n_links_before") - col("n_links")
        merge_stats = _count_rows_per_survivor(dfs_by_metric).withColumn(
            "n_links_dropped", n_dropped
        )
        txn.append("client_merges", merge_stats.drop("n_links_before"))
    return store["client_merges"]


def _build_survivor_mapping(clients: DataFrame) -> DataFrame:
    """Map ``old_id`` to the surviving ``new_id`` for every record with a duplicate external key."""
    keyed = clients.select("client_id", normalize_external_key().alias("key"))
    group_members = lookup_join(
        keyed, find_duplicate_keys(keyed, ["key"], "client_id"), "key"
    )
    return group_members.select(
        col("client_id").alias("old_id"), col("first_id").alias("new_id")
    )


def _remap_to_survivors(df: DataFrame, survivor_lookup: DataFrame) -> DataFrame:
    """Return only the rows of clients in a duplicate group, remapped to the survivor's id."""
    matched = lookup_join(df, survivor_lookup, "client_id")
    return matched.withColumn("client_id", col("new_id")).select(df.columns)


def _count_rows_per_survivor(dfs_by_metric: dict[str, DataFrame]) -> DataFrame:
    counts = union_all(
        count_by(df, "client_id", metric) for metric, df in dfs_by_metric.items()
    )
    totals = [coalesce(F.sum(metric), lit(0)).alias(metric) for metric in dfs_by_metric]
    return counts.groupBy("client_id").agg(*totals)
