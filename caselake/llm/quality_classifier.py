"""Score document quality using kernel ridge regression with isotonic calibration.

Random Fourier features of the standardised text statistics approximate a Gaussian kernel. Each
partition computes a partial sum of the normal equations, whose size is independent of the row
count, so the model is fitted on all labelled rows. Leave-one-out scores, which have a closed form
for ridge regression, are then calibrated to probabilities by isotonic regression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from caselake.llm.batches import aggregate_vector
from caselake.llm.text_statistics import RATIOS, compute_ratio, with_text_statistics
from caselake.sources.staging import materialize

N_STATISTICS = 3 + len(RATIOS)
SCORE_BINS = 1000
# Ridge scores are fitted to 0/1 labels; scores outside this range fall into the outermost bins.
SCORE_RANGE = (-0.5, 1.5)


class FourierFeatures(NamedTuple):
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per list of statistics."""
        inputs = statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)
        features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])


class QualityModel(NamedTuple):
    """Ridge weights and the monotonic calibration curve from ridge score to P(label = 1)."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``statistics`` of its full ``text`` (zeros if missing).

    Ratios are square-root transformed, since most of their variation is among small values.
    """
    statistics = array(
        log1p("n_words"),
        log1p(col("word_chars") / greatest("n_words", lit(1))),
        log1p(col("n_words") / greatest("n_lines", lit(1))),
        *(sqrt(compute_ratio(name)) for name in RATIOS),
    )
    stats_df = with_text_statistics(docs.select("doc_id", "text"))
    return stats_df.select("doc_id", statistics.alias("statistics"))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit ``labels.quality`` on the output of :func:`extract_document_features`, joined by id.

    ``bandwidth`` is the kernel bandwidth in standard deviations. Null ids and labels other than 0
    and 1 are ignored, and multiple labels for one id are averaged. With no labelled rows, the
    model always predicts 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    labelled_df = features_df.select("doc_id", "statistics").join(targets, "doc_id")
    examples = materialize(labelled_df.select("statistics", "label"))
    feature_map = _sample_fourier_features(examples, n_features, bandwidth, seed)
    n_weights = n_features + 1

    def update_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        features = feature_map.of(batch["statistics"])
        acc += (
            features.T @ np.column_stack([features, batch["label"].to_numpy()])
        ).ravel()

    normal_equations = aggregate_vector(
        examples, n_weights * (n_weights + 1), update_equations
    ).reshape(n_weights, n_weights + 1)
    gram_inverse = np.linalg.pinv(
        normal_equations[:, :-1] + penalty * np.eye(n_weights), hermitian=True
    )
    weights = gram_inverse @ normal_equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *_fit_isotonic_calibration(examples, feature_map, weights, gram_inverse),
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to :func:`extract_document_features` output.

    Every row gets a score in [0, 1], including null and empty texts. The score depends only on the
    text, so identical texts score the same, and duplicate rows and null ids need no special
    handling. An existing ``score`` column is overwritten and all others are preserved. Empty input
    gives empty output.
    """

    @arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        ridge_scores = model.features.of(statistics) @ model.weights
        return pa.array(
            np.interp(ridge_scores, model.ridge_scores, model.probabilities).round(6)
        )

    return features_df.withColumn("score", predict_probability("statistics"))


def pool_adjacent_violators(bins: np.ndarray) -> np.ndarray:
    """Merge adjacent bins (count, label sum, other sums) until label means are non-decreasing."""
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][1] / pools[-1][0] > pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(pools)


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[index] for index in range(N_STATISTICS)]
    stddevs = np.array(examples.agg(*map(stddev_pop, columns)).first(), float)
    scales = bandwidth * np.where(stddevs > 1e-9, stddevs, 1)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(N_STATISTICS, n_features)) / scales[:, None]
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _fit_isotonic_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of the isotonic curve fitted to a histogram of all leave-one-out scores."""
    bin_edges = np.linspace(*SCORE_RANGE, SCORE_BINS - 1)

    def update_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        features = feature_map.of(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = ((features @ gram_inverse) * features).sum(axis=1)
        loo_scores = (features @ weights - leverage * labels) / (1 - leverage)
        increments = np.column_stack([np.ones(len(features)), labels, loo_scores])
        np.add.at(
            acc.reshape(SCORE_BINS, 3),
            np.searchsorted(bin_edges, loo_scores),
            increments,
        )

    bins = aggregate_vector(examples, SCORE_BINS * 3, update_histogram).reshape(
        SCORE_BINS, 3
    )
    if not bins.any():
        return np.zeros(1), np.full(1, 0.5)
    counts, label_sums, score_sums = pool_adjacent_violators(bins[bins[:, 0] > 0]).T
    return score_sums / counts, label_sums / counts
