"""Check that models beat naive baselines on held-out data and do not leak post-cutoff data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from caselake.plans.models.disengagement import predict_disengagement
from caselake.plans.models.forecasts import forecast_program_contacts
from caselake.plans.models.referrals import recommend_programs
from caselake.plans.models.scores import predict_next_score
from caselake.plans.models.segments import segment_clients
from caselake.schema import SERVICE_TYPES
from caselake.sources.store import TableStore
from caselake.sources.tables import open_tables
from tests.support import client, contact, connect_database, day, rows


@pytest.fixture
def large_dir(data_dir):
    return data_dir / "sf0.1"


def run_query(source_dir, query):
    return connect_database(source_dir).sql(query).fetchall()


def test_next_score_beats_last_score_baseline(spark, large_dir):
    _, _, last_score, actual, predicted = np.array(
        rows(predict_next_score(spark, large_dir))
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        last_score - actual
    )


def test_next_score_predicts_first_holdout_assessment_without_leakage(
    spark, awkward_dir
):
    predictions = rows(predict_next_score(spark, awkward_dir))
    assert [row[:4] for row in predictions] == run_query(
        awkward_dir,
        """
        SELECT client_id, arg_min(outcome_id, place) FILTER (is_new),
               arg_max(outcome_score, place) FILTER (NOT is_new),
               arg_min(outcome_score, place) FILTER (is_new)
        FROM (SELECT *, (assessment_date, outcome_id) AS place,
                     year(assessment_date) > 2024 AS is_new
              FROM outcomes JOIN client_records USING (client_id))
        WHERE outcome_score BETWEEN 0 AND 100
        GROUP BY client_id HAVING count(DISTINCT is_new) = 2 ORDER BY client_id
        """,
    )
    assert all(0 <= row[4] <= 100 for row in predictions)
    tables = dict(open_tables(spark, awkward_dir))
    score = col("outcome_score").cast("long")
    flipped_score = when(year("assessment_date") > 2024, 100 - score).otherwise(score)
    tables["outcomes"] = tables["outcomes"].withColumn("outcome_score", flipped_score)
    flipped_predictions = rows(predict_next_score(spark, tables))
    assert [row[4] for row in flipped_predictions] == pytest.approx(
        [row[4] for row in predictions]
    )


def test_disengagement_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    _, disengaged, risk = np.array(rows(predict_disengagement(spark, large_dir))).T
    mean_rank = pd.Series(risk).rank()[disengaged == 1].mean()
    auc = (mean_rank - (disengaged.sum() + 1) / 2) / (1 - disengaged).sum()
    assert auc >= 0.68
    assert risk.mean() == pytest.approx(disengaged.mean(), abs=0.1)


def test_disengagement_risk_ignores_contacts_on_or_after_cutoff(spark, awkward_dir):
    predictions = rows(predict_disengagement(spark, awkward_dir))
    assert [row[:2] for row in predictions] == run_query(
        awkward_dir,
        """
        SELECT client_id, NOT bool_or(service_date - DATE '2025-10-01' BETWEEN 0 AND 89)
        FROM contacts JOIN client_records USING (client_id)
        GROUP BY client_id HAVING bool_or(DATE '2025-10-01' - service_date BETWEEN 1 AND 90)
        ORDER BY client_id
        """,
    )
    tables = dict(open_tables(spark, awkward_dir))
    tables["contacts"] = tables["contacts"].where("service_date < '2025-10-01'")
    pre_cutoff_risks = [row[2] for row in rows(predict_disengagement(spark, tables))]
    assert len(set(pre_cutoff_risks)) > 1
    assert pre_cutoff_risks == pytest.approx([row[2] for row in predictions], abs=1e-6)


def test_forecast_beats_last_month_baseline(spark, large_dir):
    query = "SELECT program_id, strftime(service_date, '%Y-%m') FROM contacts"
    counts = Counter(run_query(large_dir, query))
    forecasts = rows(forecast_program_contacts(spark, large_dir))
    assert all(
        actual == counts[program, str(month)[:7]]
        for program, month, actual, _ in forecasts
    )
    model_error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    baseline_error = sum(
        abs(counts[program, "2025-09"] - actual) for program, _, actual, _ in forecasts
    )
    assert model_error <= 0.9 * baseline_error


def test_forecasts_use_only_pre_cutoff_contacts_of_active_programs(spark, tables):
    source = tables(
        programs=[(1, "Old", True), (2, "New", True), (3, "Closed", False)],
        contacts=[
            *(contact(n, 1, f"2025-0{n}-10") for n in (7, 8, 9)),
            contact(1, 1, "2025-10-01", program_id=2),
        ],
    )
    forecasts = rows(forecast_program_contacts(spark, source, months=1))
    assert forecasts == [(1, day("2025-10-01"), 0, 1.0), (2, day("2025-10-01"), 1, 0.0)]


def get_program_usage(source_dir):
    """Return each client's active programs, split by first use: before 2025 and from 2025 on."""
    train_usage = defaultdict(set)
    holdout_usage = defaultdict(set)
    query = """
        SELECT client_id, program_id, min(year(service_date)) < 2025
        FROM contacts JOIN programs USING (program_id) SEMI JOIN client_records USING (client_id)
        WHERE is_active GROUP BY ALL
    """
    for client_id, program, is_before_cutoff in run_query(source_dir, query):
        (train_usage if is_before_cutoff else holdout_usage)[client_id].add(program)
    return train_usage, holdout_usage


def collect_suggestions(spark, source):
    suggestions = defaultdict(list)
    for client_id, rank, program in rows(recommend_programs(spark, source)):
        suggestions[client_id].append(program)
        assert rank == len(suggestions[client_id])
    return suggestions


def assert_suggestions_beat_popularity_baseline(spark, source):
    train_usage, holdout_usage = get_program_usage(source)
    client_counts = Counter(
        program for used in train_usage.values() for program in used
    )
    popular = sorted(
        client_counts, key=lambda program: (-client_counts[program], program)
    )
    baseline = {
        client_id: [p for p in popular if p not in used][:3]
        for client_id, used in train_usage.items()
    }

    def count_hits(suggestions):
        return sum(
            bool(holdout_usage[client_id] & set(programs))
            for client_id, programs in suggestions.items()
        )

    assert count_hits(collect_suggestions(spark, source)) > count_hits(baseline)


def test_suggestions_beat_popularity_baseline(spark, large_dir):
    assert_suggestions_beat_popularity_baseline(spark, large_dir)


def test_suggestions_beat_baseline_for_10k_clients_with_weak_preferences(spark, tables):
    rng, contacts = random.Random(13), []
    for client_id in range(10_000):
        weights = [
            (1 + 2 * (program % 4 == client_id % 4)) / (5 + program)
            for program in range(20)
        ]
        used = list(dict.fromkeys(rng.choices(range(20), weights, k=40)))
        for program, service_date in zip(
            used, ["2024-01-01", "2024-06-01", "2025-06-01"]
        ):
            contacts.append(
                contact(len(contacts), client_id, service_date, program_id=program)
            )
    source = tables(
        client_records=map(client, range(10_000)),
        programs=[(program, None, True) for program in range(20)],
        contacts=contacts,
    )
    assert_suggestions_beat_popularity_baseline(spark, source)


def test_suggests_unused_active_programs_without_leakage(spark, awkward_dir):
    train_usage, _ = get_program_usage(awkward_dir)
    active = {
        p
        for (p,) in run_query(
            awkward_dir, "SELECT program_id FROM programs WHERE is_active"
        )
    }
    suggestions = collect_suggestions(spark, awkward_dir)
    tables = dict(open_tables(spark, awkward_dir))
    tables["contacts"] = tables["contacts"].where("service_date < '2025-01-01'")
    assert collect_suggestions(spark, tables) == suggestions and set(
        suggestions
    ) <= set(train_usage)
    for client_id, used in train_usage.items():
        assert set(suggestions[client_id]) <= active - used
        assert len(set(suggestions[client_id])) == min(3, len(active - used))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_are_compact_and_profiles_match_centroids(
    spark, data_dir, target, scale
):
    query = f"""
        SELECT DISTINCT client_id, service_id, lower(service_type) AS kind
        FROM client_services JOIN service_events USING (service_id)
        SEMI JOIN client_records USING (client_id)
        WHERE kind IN {tuple(name.lower() for name in SERVICE_TYPES)}
    """
    events = pd.DataFrame(run_query(data_dir / scale, query))
    counts = pd.crosstab(events[0], events[2])[[name.lower() for name in SERVICE_TYPES]]
    ids, n_events, segment = np.array(
        rows(segment_clients(spark, data_dir / scale, target))
    ).T
    assert list(ids) == list(counts.index) and list(n_events) == list(
        counts.sum(axis=1)
    )
    shares = counts.to_numpy() / n_events[:, None]
    centroids = np.array([shares[segment == n].mean(axis=0) for n in range(5)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segment)), segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9
    assert assigned_distances.sum() <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()
    profiles = np.array(rows(TableStore(spark, target)["segment_profiles"]))
    assert list(profiles[:, 1]) == list(np.bincount(segment))
    assert profiles[:, 2:] == pytest.approx(centroids, abs=1e-6)


def test_models_handle_single_client(spark, tables):
    source = tables(
        client_records=[client(1)],
        programs=[(1, "A", True), (2, "B", True)],
        contacts=[contact(1, 1, "2024-09-30"), contact(2, 1, "2025-09-30")],
        outcomes=[(1, 1, day("2024-01-01"), 40), (2, 1, day("2025-01-01"), 60)],
        service_events=[(1, "REFERRAL"), (2, "Else")],
        client_services=[(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, None, 1)],
    )
    assert rows(predict_next_score(spark, source)) == [(1, 2, 40, 60, 40.0)]
    ((client_id, disengaged, risk),) = rows(predict_disengagement(spark, source))
    assert (client_id, disengaged) == (1, True) and 0.5 < risk < 1
    assert rows(segment_clients(spark, source)) == [(1, 1, 0)]
    assert rows(recommend_programs(spark, source)) == [(1, 1, 2)]


@pytest.mark.parametrize("n_pairs", [0, 3, 49])
def test_next_score_beats_baseline_with_few_training_pairs(spark, tables, n_pairs):
    rng, outcomes = random.Random(11), []
    for client_id in range(400):
        mean_score = rng.gauss(55, 10)
        for assessment_date in ["2023-06-01"] * (client_id < n_pairs) + [
            "2024-06-01",
            "2025-02-01",
        ]:
            score = min(max(round(rng.gauss(mean_score, 10)), 0), 100)
            outcomes.append((len(outcomes), client_id, day(assessment_date), score))
    source = tables(client_records=map(client, range(400)), outcomes=outcomes)
    _, _, last_score, actual, predicted = np.array(
        rows(predict_next_score(spark, source))
    ).T
    assert len(actual) == 400
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        last_score - actual
    )


@pytest.mark.parametrize("n_left", [0, 9])
def test_disengagement_risk_ranks_clients_with_few_positive_training_labels(
    spark, tables, n_left
):
    def get_days_before_cutoff(client_id):
        if client_id >= 400:
            return [170]
        return (
            [60 + client_id] if client_id < 20 else range(client_id % 10 - 30, 170, 10)
        )

    cutoff = day("2025-10-01")
    client_ids = range(400 + n_left)
    visits = [
        (client_id, str(cutoff - timedelta(days)))
        for client_id in client_ids
        for days in get_days_before_cutoff(client_id)
    ]
    contacts = [contact(n, *visit) for n, visit in enumerate(visits)]
    source = tables(client_records=map(client, client_ids), contacts=contacts)
    _, disengaged, risk = np.array(rows(predict_disengagement(spark, source))).T
    assert len(risk) == 400 and abs(risk.mean() - disengaged.mean()) <= 0.1
    assert (risk[disengaged == 1][:, None] > risk[disengaged == 0]).mean() >= 0.68
