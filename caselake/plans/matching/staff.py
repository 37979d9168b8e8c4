"""Caseload similarity and handoff centrality for staff, based on shared clients."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caselake.operators.graphs import page_rank
from caselake.operators.joins import count_by, lookup_join
from caselake.operators.sequences import group_and_sort
from caselake.operators.similarity import jaccard_self_join
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, Tables, open_tables


def similar_caseloads(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_clients: int = 5,
) -> DataFrame:
    """Find all pairs of staff whose caseloads overlap enough for them to cover for each other.

    Overlap is measured as the Jaccard similarity of their client sets.
    """
    contacts = _filter_known_staff_contacts(open_tables(spark, source))
    caseloads = contacts.select(
        col("staff_id").alias("set_id"), col("client_id").alias("item")
    )
    pairs = jaccard_self_join(caseloads, Fraction(str(min_similarity)), min_clients)
    return pairs.toDF("staff_id_a", "staff_id_b", "shared_clients", "similarity")


def staff_handoff_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank staff by PageRank over handoffs: a client's successive contacts with different staff."""
    tables = open_tables(spark, source)
    order_by = ["service_date", "client_service_id"]
    handoffs = (
        group_and_sort(_filter_known_staff_contacts(tables), ["client_id"], order_by)
        .previous("source", col("staff_id"))
        .rows()
        .select("source", col("staff_id").alias("target"))
        .where(col("source") != col("target"))
    )
    edges = materialize(count_by(handoffs, ["source", "target"], "weight"))
    nodes = tables["staff_records"].select(col("staff_id").alias("node"))
    ranked = page_rank(nodes, edges, iterations, damping).toDF("staff_id", "centrality")
    for endpoint, count_column in (
        ("target", "handoffs_in"),
        ("source", "handoffs_out"),
    ):
        totals = edges.groupBy(col(endpoint).alias("staff_id")).agg(
            F.sum("weight").alias(count_column)
        )
        ranked = ranked.join(totals, "staff_id", "left").fillna(0, count_column)
    return ranked.select("staff_id", "handoffs_in", "handoffs_out", "centrality")


def _filter_known_staff_contacts(tables: Tables) -> DataFrame:
    contacts = tables["contacts"].select(
        "client_service_id", "client_id", "staff_id", "service_date"
    )
    return lookup_join(
        contacts, tables["staff_records"].select("staff_id"), "staff_id", "left_semi"
    )
