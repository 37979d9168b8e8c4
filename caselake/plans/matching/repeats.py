"""Detection of duplicate contact form submissions and duplicate file uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count_if,
    sha2,
    struct,
    substring,
    unix_micros,
    when,
)

from caselake.operators.forms import CONTACT_FIELDS
from caselake.operators.joins import lookup_join, find_duplicate_keys
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, open_tables


def duplicate_contacts(
    spark: SparkSession, source: Source, within_seconds: int = 60
) -> DataFrame:
    """Find contacts entered within ``within_seconds`` of an identical one, e.g. by a double click.

    Consecutive duplicates form a run. Each duplicate is returned with the ``original_id`` that
    started its run and its position among the run's duplicates.
    """
    contacts = open_tables(spark, source)["contacts"].select(
        "client_service_id", *CONTACT_FIELDS, unix_micros("entered_at").alias("entered")
    )
    is_duplicate = col("entered") - col("entered_before") <= within_seconds * 1_000_000
    run_start = when(is_duplicate, None).otherwise(struct("client_service_id", "place"))
    runs = (
        group_and_sort(contacts, CONTACT_FIELDS, ["entered", "client_service_id"])
        .number("place")
        .previous("entered_before", col("entered"))
        .derive("run_start", run_start)
        .last_known("original", col("run_start"))
    )
    return (
        runs.rows()
        .where(is_duplicate)
        .select(
            "client_service_id",
            col("original.client_service_id").alias("original_id"),
            (col("place") - col("original.place")).cast("int").alias("repeat_no"),
        )
    )


def repeated_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Find files identical to an earlier upload, which would create duplicate rows if imported.

    Files are compared by a 120-bit checksum, the XOR of their line hashes, so no file has to be
    collected in one place. Files without records would all match each other and are excluded.
    """
    line_hash = sha2(concat_ws(":", col("line_no").cast("string"), "line_text"), 256)
    checksum_aggs = {
        name: bit_xor(conv(substring(line_hash, start, 15), 16, 10).cast("long")).alias(
            name
        )
        for name, start in (("high", 1), ("low", 16))
    }
    is_record = (col("line_no") > 1) & (col("line_text") != "")
    files = materialize(
        open_tables(spark, source)["upload_lines"]
        .groupBy("file_id", "layout")
        .agg(count_if(is_record).alias("n_records"), *checksum_aggs.values())
        .where(col("n_records") > 0)
    )
    content_keys = ["layout", "n_records", *checksum_aggs]
    return (
        lookup_join(
            files, find_duplicate_keys(files, content_keys, "file_id"), content_keys
        )
        .where(col("file_id") > col("first_id"))
        .select(
            "file_id", col("first_id").alias("original_file_id"), "layout", "n_records"
        )
    )
