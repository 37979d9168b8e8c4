"""Read uploaded CSV files as rows of the ``upload_lines`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from caselake.operators.joins import lookup_join
from caselake.operators.sequences import group_and_sort
from caselake.schema import UPLOAD_LAYOUTS, UPLOAD_LINES
from caselake.sources.staging import materialize
from caselake.sources.tables import Folder, conform_to_schema


def read_upload_files(spark: SparkSession, path: Folder, layout: str) -> DataFrame:
    """Read the files at ``path`` as raw lines with line numbers, for the import jobs.

    ``file_id`` is a hash of the file's path and content, so an import skips a file it has already
    ingested but picks up a corrected file with the same name. Large files are read in parallel.
    """
    if layout not in UPLOAD_LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(UPLOAD_LAYOUTS)}")
    lines_df = spark.read.text(os.fspath(path)).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    sorted_lines = group_and_sort(
        materialize(lines_df), ["path"], ["block", "read_order"]
    )
    numbered_df = materialize(sorted_lines.number("line_no").rows())
    file_hash = bit_xor(xxhash64("path", "line_no", "line_text"))
    file_ids_df = numbered_df.groupBy("path").agg(
        shiftrightunsigned(file_hash, 1).alias("file_id")
    )
    joined_df = lookup_join(numbered_df, materialize(file_ids_df), "path")
    return conform_to_schema(joined_df.withColumn("layout", lit(layout)), UPLOAD_LINES)
