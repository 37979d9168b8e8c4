"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Labelled documents are split into training and holdout sets by text hash. The training set is used
to propose a cutoff for each rule and stratum, and cutoffs are interpolated in increasingly strict
steps from "reject nothing" to that proposal. Each step is checked on the holdout set with an exact
binomial test, and each stratum uses the strictest step that passes. The steps are nested, so
fixed-sequence testing needs no correction; the significance level is Bonferroni-corrected across
strata.

All steps are Spark expressions or aggregations. Labels are aggregated into small histograms before
any window function, so no single task has to process a whole stratum.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from caselake.functions.values import any_of
from caselake.llm.frames import bind_once, row_key, anti_join_keys
from caselake.llm.text_statistics import RATIOS, compute_ratio, with_text_statistics
from caselake.operators.joins import lookup_join
from caselake.sources.staging import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CUTOFF_GRID_SIZE = 200
CUTOFF_STEPS = 20
N_FOLDS = 3
# A proposed cutoff must reject more than this many bad documents per good document it rejects.
FALSE_REJECTION_COST = 20


@dataclass(frozen=True)
class RiskLimit:
    """Upper bound on the false rejection rate in each stratum.

    With probability ``confidence``, no stratum has more than a ``false_rejection`` fraction of its
    good rows rejected. A stratum is the set of documents that pass the base rules and share a value
    in the ``stratum`` column. The labelled documents must be a random sample of each stratum.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must be in (0, 1) and confidence in (0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the ``doc_id``, text statistics and quality check results for each row of ``docs``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    over half their words in repeats. ``cutoffs`` maps each rule to the stratum's maximum allowed
    ratio, ``broken_rules`` lists the violated rules, and ``kept`` is true if all checks pass.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and null ids are
    ignored, and a document with conflicting labels counts as good. Null is treated as its own
    stratum. A stratum with too few good labels to validate any cutoff uses only the base rules.
    Duplicate texts count once in calibration, and duplicate rows get the same result. A ratio equal
    to its cutoff passes. Other columns of either input are ignored. Empty input gives empty output.
    """
    return _apply_quality_rules(docs, labels, limit).drop("key")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    rejected_keys = materialize(
        _apply_quality_rules(docs, labels, limit).where(~col("kept")).select("key")
    )
    return anti_join_keys(docs, rejected_keys, row_key(limit.stratum))


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= ``alpha``, or -1 if none exists.

    Requires ``alpha`` < 1/2. With at most k observed rejections, the exact upper confidence bound
    is at most ``rate``. Terms are summed in log space in two passes: one for the normalising
    constant and one for the tail. Terms more than ``radius`` from the mean have a total probability
    below 1e-30 (Bernstein's inequality), far less than rounding error, so they are skipped and the
    cost is O(sqrt(trials)).
    """
    mean = trials * rate
    radius = 12 * sqrt(trials * (rate * (1 - rate))) + 50
    min_count = greatest(floor(mean - radius), lit(0))
    counts = sequence(min_count, least(ceil(mean + radius), trials))

    def make_state(log_term: Column, log_tail: Column, max_k: Column) -> Column:
        return struct(log_term.alias("term"), log_tail.alias("tail"), max_k.alias("k"))

    def add_term(acc: Column, k: Column) -> Column:
        term, tail = acc["term"], acc["tail"]
        tail = greatest(term, tail) + log1p(exp(-F.abs(term - tail)))
        next_term = term + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            next_term, tail, when(tail <= math.log(alpha), k).otherwise(acc["k"])
        )

    def sum_terms(log_first_term: Column) -> Column:
        initial_state = make_state(log_first_term, lit(-math.inf), lit(-1).cast("long"))
        return aggregate(counts, initial_state, add_term)

    return sum_terms(-sum_terms(lit(0.0))["tail"])["k"]


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit
) -> DataFrame:
    stats_df = materialize(_compute_statistics(docs, limit.stratum))
    examples = materialize(_build_labelled_examples(stats_df, labels))
    is_training = pmod("text_hash", lit(N_FOLDS)) == 0
    proposals = materialize(_propose_cutoffs(examples.where(is_training)))
    holdout = lookup_join(
        examples.where(~is_training & col("good")), proposals, "stratum"
    )
    settings = materialize(_validate_cutoffs(holdout, limit).join(proposals, "stratum"))
    cutoffs = {
        rule: coalesce(_interpolate_cutoff(rule, col("step")), lit(1.0))
        for rule in RATIOS
    }
    violated_rules = array_compact(
        array(
            *(
                when(compute_ratio(rule) > cutoff, rule)
                for rule, cutoff in cutoffs.items()
            )
        )
    )
    result_columns = {
        "cutoffs": map_from_arrays(lit(list(cutoffs)), array(*cutoffs.values())),
        "broken_rules": violated_rules,
        "kept": ~col("base_failed") & (size(violated_rules) == 0),
    }
    result_df = lookup_join(stats_df, settings, "stratum", "left").withColumns(
        result_columns
    )
    return result_df.drop("stratum", "step", "proposal", "text_hash")


def _compute_statistics(docs: DataFrame, stratum_col: str) -> DataFrame:
    texts = docs.select(
        "doc_id",
        "text",
        row_key(stratum_col).alias("key"),
        xxhash64("text").alias("text_hash"),
        xxhash64(stratum_col).alias("stratum"),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        with_text_statistics(texts).drop("text").withColumn("base_failed", base_failed)
    )


def _build_labelled_examples(stats_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ratios of labelled texts that pass the base rules, deduplicated per stratum."""
    valid_labels = labels.where(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ratios = [F.max(compute_ratio(rule)).alias(rule) for rule in RATIOS]
    return (
        stats_df.where(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_hash")
        .agg((F.max("quality") == 1).alias("good"), *ratios)
    )


def _interpolate_cutoff(rule: str, step: Column) -> Column:
    """Interpolate a rule's cutoff geometrically from 1 (step 0) to the proposal (last step)."""
    return F.pow(col("proposal")[rule], step / CUTOFF_STEPS)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Return each stratum's ``proposal``, mapping each rule to the median of its best cutoffs.

    False rejections are estimated from the stratum's own good documents. Bad documents are scarce,
    so true rejections are estimated from all strata pooled together. Only a fixed-size histogram
    is collected to the driver.
    """
    rule_bins = [
        struct(
            lit(index).alias("rule"), ceil(col(rule) * CUTOFF_GRID_SIZE).alias("cell")
        )
        for index, rule in enumerate(RATIOS)
    ]
    binned_df = examples.select("stratum", "good", inline(array(*rule_bins)))
    histogram = materialize(binned_df.groupBy(binned_df.columns).count())
    pooled_counts = histogram.groupBy("good", "rule", "cell").sum("count").collect()
    n_good = sum(
        count for is_good, rule, _, count in pooled_counts if is_good and rule == 0
    )
    true_rejections = [[0] * (CUTOFF_GRID_SIZE + 1) for _ in RATIOS]
    for is_good, rule, bin_index, count in pooled_counts:
        for cutoff in range(0 if is_good else bin_index):
            true_rejections[rule][cutoff] += count

    def compute_gain(n_true_rejections: Column, cutoff: Column) -> Column:
        rejected_bins = F.filter("cells", lambda bin_: bin_["cell"] > cutoff)
        n_false_rejections = aggregate(
            rejected_bins["count"], lit(0.0), lambda acc, count: acc + count
        )
        return n_true_rejections / max(
            n_good, 1
        ) - FALSE_REJECTION_COST * n_false_rejections / col("n_own")

    def select_best_cutoff(gains: Column) -> Column:
        cutoffs = sequence(lit(0), lit(CUTOFF_GRID_SIZE))
        best_cutoffs = F.filter(
            cutoffs, lambda cutoff: gains[cutoff] == array_max(gains)
        )
        median_cutoff = bind_once(
            best_cutoffs, lambda ties: ties[shiftright(size(ties), 1)]
        )
        return when(array_max(gains) > 0, median_cutoff / CUTOFF_GRID_SIZE).otherwise(
            1.0
        )

    true_rejections_by_rule = from_json(
        lit(json.dumps(true_rejections)), "array<array<bigint>>"
    )
    proposal = bind_once(
        transform(true_rejections_by_rule[col("rule")], compute_gain),
        select_best_cutoff,
    )
    map_entry = struct(lit(list(RATIOS))[col("rule")], proposal)
    return (
        histogram.where("good")
        .groupBy("stratum", "rule")
        .agg(collect_list(struct("cell", "count")), F.sum("count"))
        .toDF("stratum", "rule", "cells", "n_own")
        .groupBy("stratum")
        .agg(map_from_entries(collect_list(map_entry)).alias("proposal"))
    )


def _validate_cutoffs(holdout: DataFrame, limit: RiskLimit) -> DataFrame:
    """Return each stratum's strictest ``step`` that passes the test on good holdout documents."""

    def passes_step(step: Column) -> Column:
        return ~any_of([col(rule) > _interpolate_cutoff(rule, step) for rule in RATIOS])

    max_passed_step = size(
        F.filter(sequence(lit(1), lit(CUTOFF_STEPS)), passes_step)
    ).alias("step")
    histogram = materialize(holdout.groupBy("stratum", max_passed_step).count())
    n_strata = histogram.select("stratum").distinct().count()
    alpha = (1 - limit.confidence) / max(n_strata, 1)
    stratum_window = Window.partitionBy("stratum")
    # Steps missing from the histogram can be skipped: each rejects as many documents as the next
    # step, which is stricter and therefore preferred.
    step_counts = histogram.withColumns(
        {
            "trials": F.sum("count").over(stratum_window),
            "rejected": F.sum("count").over(stratum_window.orderBy("step"))
            - col("count"),
        }
    )
    max_rejections = max_allowed_rejections(col("trials"), limit.false_rejection, alpha)
    valid_steps = step_counts.where(col("rejected") <= max_rejections)
    return valid_steps.groupBy("stratum").agg(F.max("step").alias("step"))
