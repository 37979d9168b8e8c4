"""Compute client id state histories by replaying each group of ids connected by rekeys."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from caselake.operators.joins import union_all
from caselake.plans.recovery.id_groups import TIME_COLUMNS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_TYPE = pa.struct(
    {
        "set_by": pa.int64(),
        "in_use": pa.bool_(),
        "linked": pa.bool_(),
        "final_id": pa.int64(),
        "deleted": pa.bool_(),
    }
)
_HISTORY_SCHEMA = pa.schema(
    {
        "client_id": pa.int64(),
        "at": pa.int64(),
        "request_id": pa.int64(),
        "state": _STATE_TYPE,
    }
)
_BATCH_ROWS = 10_000


def group_histories(steps: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Return the state history of each id in the size-bounded groups of ``steps``.

    ``initial_states`` indicates which ids are ``stored`` and ``linked`` before the first step.
    """
    exploded_ids = explode(array("client_id", "new_client_id")).alias("client_id")
    ids = steps.select("id_group", exploded_ids).dropna().distinct()
    initial_states = ids.join(initial_states, "client_id", "left")
    return (
        union_all([initial_states.withColumn("request_type", lit("start")), steps])
        .repartition("id_group")
        .sortWithinPartitions("id_group", *TIME_COLUMNS)
        .mapInArrow(_build_partition_histories, from_arrow_schema(_HISTORY_SCHEMA))
    )


def _build_partition_histories(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    steps = chain.from_iterable(batch.to_pylist() for batch in batches)
    groups = (
        list(_iter_successful_steps(group))
        for _, group in groupby(steps, itemgetter("id_group"))
    )
    rows = chain.from_iterable(map(_backfill_states, groups))
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, _HISTORY_SCHEMA)


def _iter_successful_steps(steps: Iterable[dict]) -> Iterator[dict]:
    """Yield start rows and successful requests, each with its ids that are linked afterwards."""
    in_use_ids, linked_ids = set(), set()
    for step in steps:
        request_type = step["request_type"]
        old_id = step["client_id"]
        new_id = step["new_client_id"]
        if request_type == "start":
            in_use_ids.update([old_id] if step["stored"] else [])
            linked_ids.update([old_id] if step["linked"] else [])
        elif request_type == "create_client" and old_id not in in_use_ids:
            in_use_ids.add(old_id)
        elif (
            request_type == "delete_client"
            and old_id in in_use_ids
            and old_id not in linked_ids
        ):
            in_use_ids.remove(old_id)
        elif (
            request_type == "rekey_client"
            and old_id in in_use_ids
            and new_id not in in_use_ids
        ):
            for ids in (in_use_ids, linked_ids):
                if old_id in ids:
                    ids.remove(old_id)
                    ids.add(new_id)
        else:
            continue
        yield {**step, "linked_ids": linked_ids & {old_id, new_id}}


def _backfill_states(successes: list[dict]) -> Iterator[dict]:
    """Yield id states in reverse order, backfilling ``final_id`` and ``deleted`` from later steps."""
    final_states: dict[int, dict] = {}

    def get_final_state(client_id: int) -> dict:
        return final_states.get(client_id) or {"final_id": client_id, "deleted": False}

    def build_history_row(step: dict, client_id: int, in_use: bool) -> dict:
        state = {
            "set_by": step["request_id"],
            "in_use": in_use,
            **get_final_state(client_id),
        }
        state["linked"] = client_id in step["linked_ids"]
        return {**step, "client_id": client_id, "state": state}

    for step in reversed(successes):
        request_type = step["request_type"]
        old_id = step["client_id"]
        new_id = step["new_client_id"]
        yield build_history_row(
            step, old_id, request_type == "create_client" or bool(step["stored"])
        )
        if request_type == "rekey_client":
            yield build_history_row(step, new_id, True)
            final_states[old_id] = get_final_state(new_id)
        elif request_type == "delete_client":
            final_states[old_id] = {**get_final_state(old_id), "deleted": True}
