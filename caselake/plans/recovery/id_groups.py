"""Partition client id create, delete and rekey requests into small independent groups.

These are the only requests whose outcomes depend on each other: a rekey requires its old id to be
in use and its new id to be free at that moment. Requests interact only within a connected
component of the rekey graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, least, lit, struct, when

from caselake.operators.graphs import connected_components
from caselake.operators.joins import count_by, lookup_join
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize

# Sort key of the request log: time received, in microseconds, with the request id as tiebreaker.
TIME_COLUMNS = ("at", "request_id")


def build_bounded_groups(
    steps: DataFrame, clients: DataFrame, max_size: int
) -> tuple[DataFrame, Column | None]:
    """Return the requests that could succeed, each with its ``id_group``, and an optional horizon.

    The horizon is an array of ``TIME_COLUMNS`` values before which no group has more than
    ``max_size`` requests. It is None if no group exceeds that limit.
    """
    if max_size < 1:
        raise ValueError("a group must be allowed at least one request")
    steps = steps.select(*TIME_COLUMNS, "request_type", "client_id", "new_client_id")
    grouped = _assign_id_groups(steps)
    if count_by(grouped, "id_group", "size").where(col("size") > max_size).isEmpty():
        return grouped, None
    grouped = _assign_id_groups(materialize(_prune_failing_requests(steps, clients)))
    numbered = (
        group_and_sort(grouped, ["id_group"], TIME_COLUMNS).number("place").rows()
    )
    horizon = (
        numbered.where(col("place") > max_size)
        .agg(F.min(array(*TIME_COLUMNS)))
        .first()[0]
    )
    return grouped, None if horizon is None else lit(horizon).cast("array<bigint>")


def _assign_id_groups(steps: DataFrame) -> DataFrame:
    rekey_edges = steps.select("client_id", "new_client_id").dropna().toDF("a", "b")
    components = connected_components(rekey_edges).toDF("client_id", "id_group")
    grouped = lookup_join(steps, components, "client_id", "left")
    return materialize(
        grouped.withColumn("id_group", coalesce("id_group", "client_id"))
    )


def _prune_failing_requests(steps: DataFrame, clients: DataFrame) -> DataFrame:
    """Drop requests that are guaranteed to fail, which covers most requests on a hot id.

    In a run of consecutive requests that all release an id, or all claim it, at most one succeeds.
    After a rekey whose precondition on its other id is known to hold, the rest of the run must
    fail. So must every delete after the first in a run.
    """
    steps = steps.where(~col("client_id").eqNullSafe(col("new_client_id")))
    id_events = materialize(_explode_request_ids(steps, clients))
    other_id_allows = id_events.where("allows").select(
        "request_id", (~col("fills")).alias("fills")
    )
    is_delete = col("request_type") == "delete_client"
    run_cutoffs = (
        id_events.join(
            other_id_allows.withColumn("decides", lit(True)),
            ["request_id", "fills"],
            "left",
        )
        .groupBy("id", "run")
        .agg(
            F.min(when(col("decides"), array(*TIME_COLUMNS))).alias("decided"),
            F.min(when(is_delete, array(*TIME_COLUMNS))).alias("first_delete"),
        )
    )
    is_after_cutoff = array(*TIME_COLUMNS) > least(
        "decided", when(is_delete, col("first_delete"))
    )
    failing_requests = lookup_join(id_events, run_cutoffs, ["id", "run"]).where(
        is_after_cutoff
    )
    return steps.join(failing_requests.select("request_id"), "request_id", "left_anti")


def _explode_request_ids(steps: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row per request and ``id``, with its ``run`` and whether it claims (``fills``) it.

    ``allows`` is true when the request's precondition on the id is known to hold. That is only
    checked for an id's first request, when its state still matches ``clients``.
    """
    is_create = col("request_type") == "create_client"
    id_structs = array(
        struct(col("client_id").alias("id"), is_create.alias("fills")),
        struct(col("new_client_id").alias("id"), lit(True).alias("fills")),
    )
    id_events = steps.select(*TIME_COLUMNS, "request_type", inline(id_structs)).dropna(
        subset="id"
    )
    stored_ids = clients.select(col("client_id").alias("id"), lit(True).alias("stored"))
    fills = col("fills")
    previous_fills = col("filled_before")
    return (
        group_and_sort(
            materialize(lookup_join(id_events, stored_ids, "id", "left")),
            ["id"],
            TIME_COLUMNS,
        )
        .previous("filled_before", fills)
        .derive("run_start", when(~previous_fills.eqNullSafe(fills), col("request_id")))
        .last_known("run", col("run_start"))
        .rows()
        .withColumn(
            "allows", previous_fills.isNull() & (fills == col("stored").isNull())
        )
    )
