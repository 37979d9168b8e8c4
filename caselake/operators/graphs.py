"""Graph algorithms over edge tables with integer node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from caselake.operators.joins import (
    lookup_join,
    lookup_join_all,
    salted_join,
    union_all,
)
from caselake.operators.skew import profile_skew
from caselake.sources.staging import CheckpointFn, materialize, short_lived

ITERATIONS_PER_CHECKPOINT = 10


def resolve_roots(
    pointers: DataFrame, checkpoint: CheckpointFn = materialize
) -> DataFrame:
    """Follow each ``node``'s single ``target`` pointer to its root, a node with no target.

    Returns ``node``, ``root`` and ``hops``; the last two are null if the path enters a cycle.
    Pointer jumping doubles the distance each iteration, so a chain of n nodes takes about log2(n).
    """
    initial_state = {"hops": lit(1).cast("long"), "ended": lit(False)}
    paths = checkpoint(pointers.select("node", "target").withColumns(initial_state))
    prev_unresolved = None
    n_unresolved = paths.count()
    # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
    while n_unresolved and n_unresolved != prev_unresolved:
        paths = checkpoint(_extend_paths(paths))
        prev_unresolved = n_unresolved
        n_unresolved = paths.where(~col("ended")).count()
    return paths.select(
        "node",
        when(col("ended"), col("target")).alias("root"),
        when(col("ended"), col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the minimum node id reachable via ``a``-``b`` edges.

    The minimum node of each component is omitted. Each iteration links every node to its minimum
    neighbour and contracts the resulting trees, so the edge set shrinks geometrically and no task
    needs a whole component or all neighbours of a node. Only the result remains on disk.
    """
    with short_lived(edges.sparkSession) as checkpoint:
        edges = checkpoint(_canonicalize_edges(edges))
        root_mappings = []
        while not edges.isEmpty():
            min_neighbours = edges.groupBy(col("a").alias("node")).agg(
                F.min("b").alias("target")
            )
            roots = resolve_roots(min_neighbours, checkpoint).select("node", "root")
            root_mappings.append(roots)
            root_lookups = {
                endpoint: roots.toDF(endpoint, f"root_{endpoint}") for endpoint in "ab"
            }
            contracted = lookup_join_all(edges, root_lookups, "left").select(
                [
                    coalesce(f"root_{endpoint}", endpoint).alias(endpoint)
                    for endpoint in root_lookups
                ]
            )
            edges = checkpoint(_canonicalize_edges(contracted))
        components = (
            edges.sparkSession.range(0).select("id", "id").toDF("node", "component")
        )
        while root_mappings:
            joined = lookup_join(
                root_mappings.pop(),
                components.toDF("root", "component"),
                "root",
                "left",
            )
            resolved = joined.select(
                "node", coalesce("component", "root").alias("component")
            )
            components = (checkpoint if root_mappings else materialize)(
                components.unionByName(resolved)
            )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node``.

    Ranks start at 1 and sum to the node count. ``edges`` has ``source``, ``target`` and ``weight``.
    A dangling node (one with no outgoing edges) distributes its rank evenly over all nodes.
    """
    transitions, ranks = _build_transitions_and_ranks(nodes, edges)
    skew_profile = profile_skew(transitions, ["node", "is_pool"])
    for iteration in range(1, iterations + 1):
        incoming_rank = F.sum(col("share") * col("rank"))
        ranks = (
            salted_join(transitions, ranks, ["node", "is_pool"], "inner", skew_profile)
            .groupBy(col("target").alias("node"), col("to_pool").alias("is_pool"))
            .agg(
                ((1 - damping) * F.max("target_size") + damping * incoming_rank).alias(
                    "rank"
                )
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return ranks.where(~col("is_pool")).select("node", "rank")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target."""
    next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
    extended = lookup_join(
        paths.where(~col("ended")), next_paths, "target", "left"
    ).select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    return paths.where("ended").unionByName(extended).hint("rebalance")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher node id to the lower, dropping self-loops and duplicates."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return oriented.where(col("a") != col("b")).distinct()


def _build_transitions_and_ranks(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the transition probabilities between nodes and the initial ranks.

    A virtual node, the pool, tracks the total rank of the dangling nodes: it receives the same
    contributions they do and redistributes them to all nodes. Each iteration is then one join and
    one aggregation, with no total to collect in between.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    nodes = materialize(
        nodes.join(out_weights.toDF("node", "total"), "node", "left").select(
            "node", "total"
        )
    )
    n_nodes, n_sources = nodes.agg(count("*"), count("total")).first()
    n_dangling = n_nodes - n_sources
    from_nodes = lookup_join(edges, nodes.toDF("source", "total"), "source").select(
        "source", lit(False), "target", col("weight") / col("total")
    )
    from_pool = nodes.select(lit(0), lit(True), "node", lit(1 / max(n_nodes, 1)))
    to_nodes = from_nodes.union(from_pool).toDF("node", "is_pool", "target", "share")
    dangling_nodes = nodes.where(col("total").isNull()).select(
        col("node").alias("target")
    )
    to_pool = (
        lookup_join(to_nodes, dangling_nodes, "target", "left_semi")
        .groupBy("node", "is_pool")
        .agg(F.sum("share").alias("share"), lit(0).alias("target"))
    )
    transitions = union_all(
        [
            to_nodes.withColumns({"to_pool": lit(False), "target_size": lit(1)}),
            to_pool.withColumns({"to_pool": lit(True), "target_size": lit(n_dangling)}),
        ]
    )
    pool_rank = nodes.sparkSession.range(1).select(
        "id", lit(True), lit(float(n_dangling))
    )
    initial_ranks = nodes.select("node", lit(False), lit(1.0)).union(pool_rank)
    return materialize(transitions), initial_ranks.toDF("node", "is_pool", "rank")
