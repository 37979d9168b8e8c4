"""Nearest-centroid language identification on TF-IDF character n-gram vectors.

Each language has several centroids, fitted with spherical k-means, so it can cover multiple
scripts or styles. A text is assigned to the centroid with the highest cosine similarity, and is
rejected if it is further from that centroid than nearly all of the centroid's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from caselake.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    aggregate_vector,
)
from caselake.llm.frames import text_or_empty, with_fields

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 500
KMEANS_ITERATIONS = 10
DISTANCE_BINS = 200

# An odd multiplier for hashing n-grams: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

PREDICTION_TYPE = pa.struct(
    {"nearest_lang": pa.string(), "similarity": pa.float64(), "rejected": pa.bool_()}
)


class LanguageModel(NamedTuple):
    """A fitted nearest-centroid language classifier.

    Column ``i`` of ``centroids`` has label ``languages[i]`` and maximum distance ``radii[i]``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def nearest(self, texts: pa.Array) -> Iterator[tuple[int | None, float]]:
        """Yield each text's nearest centroid (None if it has no letters) and cosine similarity."""
        for features, weights in _compute_tfidf_vectors(texts, self.idf):
            if features.size and self.languages.size:
                similarities = weights @ self.centroids.take(features, axis=0)
                yield int(similarities.argmax()), min(float(similarities.max()), 1.0)
            else:
                yield None, 0.0


def fit_language_model(
    docs_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language is clustered in a single task, on at most ``sample_per_language`` distinct texts
    sampled by hash. Document frequencies and radii are computed from all training rows. A
    centroid's radius is the ``coverage`` quantile of the distances of its correctly classified
    texts. To bound the model size, more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    train_df = (
        docs_df.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    )
    sample_df = _sample_per_language(train_df, sample_per_language)
    idf = _compute_idf(train_df)
    languages, centroids = _fit_centroids(sample_df, idf, centroids_per_language)
    uncalibrated_model = LanguageModel(
        idf, centroids, languages, np.ones(len(languages))
    )
    return _fit_radii(uncalibrated_model, train_df, coverage)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, ``similarity`` (0 to 1), ``rejected`` and ``language`` columns.

    ``language`` is the nearest language, or ``und`` if the text is rejected as too distant. Null
    texts, texts without letters, and all texts if the model is empty, are rejected with nearest
    language ``und`` and similarity 0. Ties go to the first language alphabetically. Predictions
    depend only on the full ``text``, so duplicate rows and null ids need no special handling.
    Existing columns are preserved unless they share a name with a new one, in which case they are
    overwritten. Empty input returns an empty result.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            (
                (UNDETERMINED, 0.0, True)
                if centroid is None
                else (
                    model.languages[centroid],
                    similarity,
                    bool(1 - similarity > model.radii[centroid]),
                )
            )
            for centroid, similarity in model.nearest(texts)
        ]
        return pa.array(predictions, PREDICTION_TYPE)

    return_type = "struct<nearest_lang: string, similarity: double, rejected: boolean>"
    predictions_df = with_fields(
        docs_df, map_texts(predict, text_or_empty(), return_type)
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
    return predictions_df.withColumn("language", language)


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams of each text's lowercased words, with their counts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" *[^\pL\pM ][^\pL\pM]*|  +", " "
    )
    normalized = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.ascii_trim(normalized, " "), ""
    )
    for text in normalized.to_pylist():
        code_points = np.frombuffer(
            f" {text} ".encode("utf-32-le") if text else b"", np.uint32
        )
        hashes = [code_points * HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ code_points[length:]) * HASH_MULTIPLIER)
        yield np.unique(
            np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
        )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for features, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        yield features, weights / (np.linalg.norm(weights) or 1)


def _compute_idf(train_df: DataFrame) -> np.ndarray:
    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        counts[N_FEATURES] += len(batch)
        for chunk in iter_chunks(batch):
            feature_ids = np.concatenate(
                [features for features, _ in _count_ngrams(chunk["text"])]
            )
            counts[:N_FEATURES] += np.bincount(feature_ids, minlength=N_FEATURES)

    counts = aggregate_vector(train_df.select("text"), N_FEATURES + 1, add_batch)
    return (1 + np.log((1 + counts[N_FEATURES]) / (1 + counts[:N_FEATURES]))).astype(
        np.float32
    )


def _sample_per_language(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` texts with the lowest hashes in each language.

    A per-language hash threshold filters out most other rows before the shuffle.
    """
    hashed_df = train_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    oversample_fraction = (
        2 * sample_size / greatest(approx_count_distinct("draw"), lit(1))
    )
    thresholds_df = hashed_df.groupBy("lang").agg(F.min("draw") + oversample_fraction)
    thresholds = dict(thresholds_df.limit(MAX_LANGUAGES + 1).collect())
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = lit(list(thresholds)).cast("array<string>")
    threshold_map = map_from_arrays(
        languages, lit(list(thresholds.values())).cast("array<double>")
    )
    return (
        hashed_df.where(col("draw") <= threshold_map[col("lang")])
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("turn") <= sample_size)
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    def cluster_language(group: pa.Table) -> pa.Table:
        batches = group.sort_by("turn").to_batches()
        text_chunks = (
            chunk["text"] for batch in batches for chunk in iter_chunks(batch)
        )
        lang_centroids = _spherical_kmeans(
            [v for texts in text_chunks for v in _compute_tfidf_vectors(texts, idf)],
            n_clusters,
        )
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(lang_centroids)),
                "number": np.arange(len(lang_centroids)),
                "centroid": to_list_array(
                    lang_centroids.ravel(),
                    lengths_to_offsets([N_FEATURES] * len(lang_centroids)),
                ),
            }
        )

    schema = "lang string, number bigint, centroid array<float>"
    centroid_table = (
        sample_df.groupBy("lang").applyInArrow(cluster_language, schema).toArrow()
    )
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        pc.list_flatten(centroid_table["centroid"]).to_numpy().reshape(-1, N_FEATURES)
    )
    return centroid_table["lang"].to_numpy(), np.ascontiguousarray(centroids.T)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_clusters: int
) -> np.ndarray:
    """Fit up to ``n_clusters`` unit-length centroids, starting from a round-robin assignment."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids


def _fit_radii(
    model: LanguageModel, train_df: DataFrame, coverage: float
) -> LanguageModel:
    """Fit each centroid's radius and drop centroids that mostly match other languages.

    Such centroids come from mislabelled texts. Each language always keeps its best centroid.
    """
    shape = (len(model.languages), DISTANCE_BINS + 1)

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        histogram = acc.reshape(shape)
        for chunk in iter_chunks(batch):
            nearest = model.nearest(chunk["text"])
            for lang, (centroid, similarity) in zip(chunk["lang"].to_pylist(), nearest):
                if centroid is not None:
                    distance_bin = min(
                        int((1 - similarity) * DISTANCE_BINS), DISTANCE_BINS - 1
                    )
                    histogram[
                        centroid,
                        distance_bin if model.languages[centroid] == lang else -1,
                    ] += 1

    histogram = aggregate_vector(train_df, shape[0] * shape[1], add_batch).reshape(
        shape
    )
    cumulative_counts = histogram[:, :-1].cumsum(axis=1)
    radii = (
        (cumulative_counts < coverage * cumulative_counts[:, -1:]).sum(axis=1) + 1
    ) / DISTANCE_BINS
    net_correct = cumulative_counts[:, -1] - histogram[:, -1]
    keep_mask = net_correct > 0
    for lang in set(model.languages):
        keep_mask[np.where(model.languages == lang, net_correct, -np.inf).argmax()] = (
            True
        )
    centroids = np.ascontiguousarray(model.centroids[:, keep_mask])
    return LanguageModel(
        model.idf, centroids, model.languages[keep_mask], radii[keep_mask]
    )
