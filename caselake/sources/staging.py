"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike an RDD checkpoint it also lets
later steps prune columns, and it gives the planner a true size to choose joins by.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caselake.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

CheckpointFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode.

    Local mode falls back to a temporary directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        str(TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()))
    )
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to Parquet, retaining the files until the application exits."""
    spark = frame.sparkSession
    return _checkpoint_to_parquet(
        spark, frame, TemporaryFolder(spark, get_checkpoint_dir(spark))
    )


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a scoped :func:`materialize` for long-running jobs; files are deleted on block exit."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        yield lambda frame: _checkpoint_to_parquet(spark, frame, temp_dir)
    finally:
        temp_dir.remove()


def _checkpoint_to_parquet(
    spark: SparkSession, frame: DataFrame, temp_dir: TemporaryFolder
) -> DataFrame:
    path = f"{temp_dir}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
