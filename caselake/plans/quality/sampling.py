"""Stratified sampling of contacts for file audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, least, lit, sha2

from caselake.functions.values import month_start
from caselake.operators.joins import count_by
from caselake.operators.ranking import top_k_per_group
from caselake.sources.tables import Source, open_tables


def audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 25, seed: str = "audit"
) -> DataFrame:
    """Sample contacts per program and month, with weights that sum to the total contact count.

    The contacts with the lowest SHA-256 of ``<seed>:<id>`` in each stratum are selected, so an
    auditor can reproduce the sample with any tool.
    """
    stratum_keys = ["program_id", "month_start"]
    contacts = open_tables(spark, source)["contacts"].select(
        "client_service_id", "program_id", month_start()
    )
    sample_hash = sha2(
        concat(lit(f"{seed}:"), col("client_service_id").cast("string")), 256
    )
    sample = top_k_per_group(
        contacts, stratum_keys, [sample_hash], per_stratum, "draw_no"
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(
        count_by(contacts, stratum_keys, "stratum_size"), stratum_keys
    ).select(
        "client_service_id",
        *stratum_keys,
        "draw_no",
        "stratum_size",
        weight.alias("weight"),
    )
