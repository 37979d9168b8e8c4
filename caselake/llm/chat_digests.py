"""Digests of formatted records, used to verify lossless formatting and correct loss masks."""

from __future__ import annotations

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from caselake.llm.batches import Batches
from caselake.llm.chat import ChatTemplate, parse_turns, extract_loss_texts
from caselake.operators.joins import count_by, lookup_join
from caselake.sources.staging import materialize

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def digest_conversations(
    records_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation, using only its formatted text and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped texts in the loss spans, joined without a separator.
    """
    keyed_df = records_df.withColumn("conversation", struct("conv_id"))
    multipart_counts_df = count_by(keyed_df, "conversation", "n_parts").where(
        col("n_parts") > 1
    )
    multipart_keys_df = materialize(multipart_counts_df.select("conversation"))
    if multipart_keys_df.isEmpty():
        return _digest_single_records(_parse_records(records_df, template))
    single_df, multipart_df = (
        _parse_records(
            lookup_join(keyed_df, multipart_keys_df, "conversation", how), template
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_single_records(single_df).union(
        _digest_multipart_records(multipart_df)
    )


def _parse_records(records_df: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = parse_turns(col("formatted"), template).alias("turns")
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return records_df.select(
        "conv_id", "part", "formatted", "loss_spans", turns
    ).select(
        col("conv_id").cast("long"),
        "part",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", lines).alias("turn_text"),
        concat_ws("", loss_texts).alias("loss_text"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_single_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        "conv_id",
        "n_turns",
        sha2("turn_text", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_multipart_records(records_df: DataFrame) -> DataFrame:
    """Hash each conversation's parts in order, since partial SHA-256 digests cannot be merged."""

    def digest_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                turns_hash.update(part["turn_text"].encode())
                loss_hash.update(part["loss_text"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            columns = {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
            yield pa.record_batch(columns)

    sorted_df = records_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(digest_partition, DIGEST_SCHEMA)
