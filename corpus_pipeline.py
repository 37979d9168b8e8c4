"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory with the ``labels`` and ``benchmark`` tables. All stages but the last
preserve their input columns. Every stage handles empty input, nulls in any column, text of any
length, duplicate rows and extra columns; see the underlying operators for details.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from caselake.llm.bpe import Vocabulary, encode_and_decode
from caselake.llm.decontamination import drop_contaminated
from caselake.llm.frames import checkpoint_and_free_shuffles, text_or_empty
from caselake.llm.line_dedup import drop_repeated_lines
from caselake.llm.quality_rules import drop_low_quality
from caselake.llm.simhash import drop_near_duplicates
from caselake.llm.tables import read_table
from caselake.session import build_session
from caselake.sources.tables import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. No rows are dropped."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Keep the first document of each SimHash cluster. Texts with no words share one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents that contain a benchmark item. Those with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Encode documents as ``token_ids`` (empty for null text) and flag whether they round-trip."""
    return encode_and_decode(docs, Vocabulary.from_file()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder to write the tokens to")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
