"""Queries that run each corpus operator on the full tables of a folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from caselake.llm.bpe import Vocabulary, encode_and_decode
from caselake.llm.decontamination import report_contamination
from caselake.llm.language_id import fit_language_model, identify_languages
from caselake.llm.license_scan import scan_licenses
from caselake.llm.line_dedup import remove_repeated_lines
from caselake.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from caselake.llm.quality_rules import evaluate_quality
from caselake.llm.secret_scan import BASE_RULES, scan_secrets
from caselake.llm.simhash import group_near_duplicates
from caselake.llm.tables import read_table
from caselake.sources.staging import materialize
from caselake.sources.tables import Folder

GOOD_QUALITY_SCORE = 0.3


def secret_report(spark: SparkSession, source: Folder) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's statistics and whether it passes the base and per-language rules."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def token_digests(
    spark: SparkSession, source: Folder, ranks_path: Folder | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, source, "documents")
    token_ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return encode_and_decode(docs, Vocabulary.from_file(ranks_path)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, source: Folder) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        col("nearest_lang").alias("lang_pred"),
        F.round("similarity", 5).alias("score"),
        "rejected",
    )


def contamination_report(spark: SparkSession, source: Folder) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the best match."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return report_contamination(docs, benchmark)


def texts_without_repeated_lines(spark: SparkSession, source: Folder) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and list those removed from each document."""
    return remove_repeated_lines(read_table(spark, source, "documents")).select(
        "doc_id",
        "text",
        col("n_lines").cast("long"),
        size("removed_lines").cast("long").alias("n_removed"),
        concat_ws(",", col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def near_duplicate_groups(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_report(spark: SparkSession, source: Folder) -> DataFrame:
    """Report the licenses detected in each document and the ids of the matching sentences."""
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def quality_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Predict each document's probability of good quality, training without held-out labels."""
    features = materialize(
        extract_document_features(read_table(spark, source, "documents"))
    )
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        features, read_table(spark, source, "labels").where(~held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
