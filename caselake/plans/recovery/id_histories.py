"""Build the state history of each client id in the request log and assign ids to new clients.

A history has one row for an id's initial ``state``, with a null timestamp, and one row per state
change. A state records the request that produced it (``set_by``), whether the id is ``in_use`` and
``linked`` to services, the ``final_id`` that its rows are remapped to, and whether their client is
eventually ``deleted``. Histories are computed from the requests alone; the large tables are read
only once, for the initial states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_add,
    when,
)

from caselake.operators.joins import lookup_join, union_all
from caselake.operators.ranking import first_per_group
from caselake.operators.sequences import group_and_sort
from caselake.plans.recovery.id_changes import group_histories
from caselake.plans.recovery.id_groups import TIME_COLUMNS, build_bounded_groups
from caselake.sources.staging import materialize
from caselake.sources.tables import Tables

_STEP_COLUMNS = [*TIME_COLUMNS, "request_type", "client_id"]


def build_id_histories(
    creates: DataFrame,
    changes: DataFrame,
    tables: Tables,
    last_id: int,
    max_group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``client_id`` assigned to each create and the histories of all affected ids.

    ``changes`` holds the deletes and rekeys. A new client gets the id after the high-water mark,
    so a rekey can shift the ids of later creates, which can in turn decide whether a later rekey
    succeeds. The loop iterates to a fixed point, resolving at least the next such create on each
    pass. Usually there are none and a single pass is enough.
    """
    changes = changes.select(*_STEP_COLUMNS, "new_client_id")
    initial_states = materialize(_build_initial_states(changes, tables))
    rekeyed_ids = initial_states.where("rekeyed").drop("rekeyed")
    dependent_changes = lookup_join(changes, rekeyed_ids, "client_id", "left_semi")
    dependent_creates = changes.select(_STEP_COLUMNS).limit(0)
    while True:
        rekeyed_histories = _build_rekeyed_histories(
            union_all([dependent_changes, dependent_creates]),
            rekeyed_ids,
            max_group_size,
        )
        creates_with_ids = materialize(
            _assign_client_ids(creates, rekeyed_histories, last_id)
        )
        previous_creates = dependent_creates
        dependent_creates = lookup_join(
            creates_with_ids, rekeyed_ids, "client_id", "left_semi"
        ).select(_STEP_COLUMNS)
        if (
            previous_creates.union(dependent_creates)
            .groupBy(_STEP_COLUMNS)
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            break
    steps = union_all([changes, creates_with_ids.dropna(subset="client_id")])
    independent_histories = _build_independent_histories(
        lookup_join(steps, rekeyed_ids, "client_id", "left_anti"), initial_states
    )
    return creates_with_ids.select("request_id", "client_id"), materialize(
        rekeyed_histories.unionByName(independent_histories)
    )


def attach_initial_state(df: DataFrame, histories: DataFrame) -> DataFrame:
    """Add each client's initial ``state`` to rows that predate ``histories``."""
    initial_states = histories.where(col("at").isNull()).select("client_id", "state")
    return lookup_join(df, initial_states, "client_id", "left")


def _build_initial_states(changes: DataFrame, tables: Tables) -> DataFrame:
    """Flag each id in ``changes`` as ``stored``, ``linked`` and ``rekeyed`` (source or target)."""
    exploded_id = explode(array("client_id", "new_client_id")).alias("client_id")
    referenced_ids = changes.select(
        exploded_id, col("new_client_id").isNotNull().alias("rekeyed")
    ).dropna()
    stored_ids = tables["client_records"].select("client_id", lit(True).alias("stored"))
    linked_ids = (
        tables["client_services"]
        .select("client_id", lit(True).alias("linked"))
        .distinct()
    )
    ids = referenced_ids.groupBy("client_id").agg(bool_or("rekeyed").alias("rekeyed"))
    return (
        ids.join(stored_ids, "client_id", "left")
        .join(linked_ids, "client_id", "left")
        .fillna(False)
    )


def _assign_client_ids(
    creates: DataFrame, histories: DataFrame, last_id: int
) -> DataFrame:
    """Assign sequential ids after ``last_id``, skipping ahead when a rekey takes a higher id.

    A create gets a null id only if the maximum possible id has already been used.
    """
    used_higher_ids = histories.where(
        col("state.in_use") & (col("client_id") > last_id)
    )
    rekeys = used_higher_ids.join(creates, "request_id", "left_anti").select(
        *TIME_COLUMNS, "client_id"
    )
    timeline = materialize(
        union_all([creates.select(*TIME_COLUMNS, "request_type"), rekeys])
    )
    is_create = col("request_type").isNotNull()
    n_created = col("n_created")
    with_offsets = (
        group_and_sort(timeline, [], TIME_COLUMNS)
        .running_total("n_created", is_create.cast("long"))
        .derive("offset", col("client_id") - n_created)
        .running_maximum("highest_offset", col("offset"))
    )
    new_id = try_add(n_created, greatest("highest_offset", lit(last_id)))
    return (
        with_offsets.rows()
        .where(is_create)
        .withColumn("client_id", new_id)
        .select(_STEP_COLUMNS)
    )


def _build_independent_histories(
    steps: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Build the histories of ids that no rekey references.

    Such an id is created at most once and then deleted at most once.
    """
    request_time = struct(*TIME_COLUMNS)
    is_create = col("request_type") == "create_client"
    creation_times = steps.where(is_create).select(
        "client_id", request_time.alias("created")
    )
    ids = (
        initial_states.where(~col("rekeyed"))
        .join(creation_times, "client_id", "full")
        .fillna(False)
    )
    can_delete = (col("stored") | (request_time > col("created"))) & ~col("linked")
    deletes = lookup_join(steps.where(~is_create), ids, "client_id").where(can_delete)
    deletion_times = deletes.groupBy("client_id").agg(
        F.min(request_time).alias("removed")
    )
    is_deleted = col("removed").isNotNull()

    def build_history_entry(
        event_time: Column, condition: Column, in_use: Column, deleted: Column
    ) -> Column:
        state = struct(
            event_time["request_id"].alias("set_by"),
            in_use.alias("in_use"),
            "linked",
            col("client_id").alias("final_id"),
            deleted.alias("deleted"),
        )
        return struct(
            condition.alias("happens"), event_time.alias("time"), state.alias("state")
        )

    true_lit, false_lit = lit(True), lit(False)
    history = array(
        build_history_entry(
            when(false_lit, col("created")), true_lit, col("stored"), is_deleted
        ),
        build_history_entry(
            col("created"), col("created").isNotNull(), true_lit, is_deleted
        ),
        build_history_entry(col("removed"), is_deleted, false_lit, false_lit),
    )
    entries = ids.join(deletion_times, "client_id", "left").select(
        "client_id", inline(history)
    )
    return entries.where("happens").select("client_id", "time.*", "state")


def _build_rekeyed_histories(
    steps: DataFrame, initial_states: DataFrame, max_group_size: int
) -> DataFrame:
    """Build the histories of rekeyed ids in time-ordered batches, so each group fits in a task."""
    batch_histories = []
    while True:
        grouped_steps, cutoff = build_bounded_groups(
            steps, initial_states.where("stored"), max_group_size
        )
        in_batch = lit(True) if cutoff is None else array(*TIME_COLUMNS) < cutoff
        batch_histories.append(
            materialize(group_histories(grouped_steps.where(in_batch), initial_states))
        )
        if cutoff is None:
            break
        steps = grouped_steps.where(~in_batch)
        initial_states = materialize(
            _compute_final_states(initial_states, batch_histories[-1])
        )
    combined = batch_histories.pop()
    while batch_histories:
        combined = materialize(_concat_histories(batch_histories.pop(), combined))
    return combined


def _compute_final_states(initial_states: DataFrame, histories: DataFrame) -> DataFrame:
    """Return ``initial_states`` updated with the latest state of each id in ``histories``."""
    latest = first_per_group(
        histories, ["client_id"], [desc(name) for name in TIME_COLUMNS]
    )
    updated_states = latest.select(
        "client_id", col("state.in_use").alias("stored"), "state.linked"
    )
    return initial_states.join(histories, "client_id", "left_anti").unionByName(
        updated_states
    )


def _concat_histories(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Concatenate the histories of two consecutive batches."""
    keyed_by_final_id = earlier.select(
        struct("*").alias("row"), col("state.final_id").alias("client_id")
    )
    earlier_state = col("row.state")
    later_state = col("state")
    state = earlier_state.withField(
        "final_id", coalesce(later_state["final_id"], earlier_state["final_id"])
    )
    state = state.withField(
        "deleted", earlier_state["deleted"] | later_state["deleted"].eqNullSafe(True)
    )
    updated_earlier = attach_initial_state(keyed_by_final_id, later).select(
        col("row").withField("state", state).alias("row")
    )
    is_initial = col("at").isNull()
    new_initial_states = later.where(is_initial).join(
        earlier.where(is_initial), "client_id", "left_anti"
    )
    return union_all(
        [updated_earlier.select("row.*"), new_initial_states, later.where(~is_initial)]
    )
