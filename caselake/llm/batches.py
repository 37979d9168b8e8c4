"""Running numpy and Arrow code inside tasks, in bounded memory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Small enough for a chunk's working arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 19
BLOCK_CELLS = 1 << 14

Batches = Iterable[pa.RecordBatch]


def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows, each with one ``text`` and at most ``CHUNK_BYTES`` of further ones."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply a function of an array of texts to a column, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [function(chunk["text"]) for chunk in iter_chunks(batch)]
        )

    # Without this mark the optimiser may copy the call into each expression that uses its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def aggregate_vector(
    rows: DataFrame,
    size: int,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    narrow: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """A vector of fixed ``size`` after ``add(vector, batch)`` has been called for all ``rows``.

    Each task sums its own partition. The cells that are not zero are then shuffled in blocks and
    summed again, so the vector is collected once, however many partitions there are. ``narrow``
    can turn the finished cells into a smaller type before that.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            add(total, batch)
        cells = np.flatnonzero(total != 0)
        blocks, counts = np.unique(cells // BLOCK_CELLS, return_counts=True)
        within = (cells % BLOCK_CELLS).astype(np.int16)
        offsets = lengths_to_offsets(counts)
        columns = [
            blocks,
            to_list_array(within, offsets),
            to_list_array(total[cells], offsets),
        ]
        yield pa.record_batch(columns, ["block", "cells", "sums"])

    def sum_blocks(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(BLOCK_CELLS))
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            for block, cells, sums in zip(*columns):
                totals[block][cells] += sums
        for block, total in totals.items():
            yield pa.record_batch(
                {"block": [block], "cells": [narrow(total).tobytes()]}
            )

    blocks = (
        rows.mapInArrow(
            sum_partition, "block bigint, cells array<smallint>, sums array<double>"
        )
        .repartition("block")
        .mapInArrow(sum_blocks, "block bigint, cells binary")
    )
    vector = np.full((size // BLOCK_CELLS + 1, BLOCK_CELLS), narrow(np.zeros(1))[0])
    for block, cells in blocks.collect():
        vector[block] = np.frombuffer(cells, vector.dtype)
    return vector.ravel()[:size]
