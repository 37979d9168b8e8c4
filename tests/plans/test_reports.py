"""Test the reports against hand-computed results for the seed data described in FIXTURES.md."""

import pytest

from caselake.jobs import JOBS
from caselake.plans.reports import outcomes, services
from caselake.plans.reports.pack import run_report_pack
from caselake.sources.store import TableStore
from tests.support import (
    client,
    crash_before_publishing,
    day,
    collect_in_order,
    rows,
    write_tables,
)

HOUSING = ["Unhoused", "Shelter", "Transitional", "Permanent", "Shelter", "Other"]
ROLES = [
    "Case Manager",
    "Peer Specialist",
    "Clinician",
    "Housing Specialist",
    "Supervisor",
]
# Service type, date and duration in minutes of each event.
EVENTS = [
    ("Case Management", "2025-12-10", 45),
    ("Housing Navigation", "2025-12-11", 60),
    ("Benefits Assistance", "2025-12-12", 30),
    ("Crisis Intervention", "2025-12-18", 90),
    ("Medication Support", "2025-12-19", 20),
    ("Employment Support", "2026-01-03", 50),
    ("Life Skills", "2026-01-05", 40),
    ("Referral", "2026-01-07", 15),
    ("Case Management", "2026-01-08", 45),
    ("Housing Navigation", "2026-01-09", 60),
]
# Client ID, event ID and staff ID of each client_services row.
LINKS = [
    (1, 1, 1),
    (1, 2, 4),
    (1, 3, 1),
    (2, 1, 2),
    (2, 5, 3),
    (3, 2, 4),
    (3, 7, 2),
    (4, 9, 1),
    (5, 6, 1),
    (6, 4, 3),
    (6, 10, 4),
]
# Client ID, date and score of each assessment. Only the order of a client's dates matters.
ASSESSMENTS = [
    (1, "2025-12-01", 35),
    (1, "2026-01-09", 48),
    (2, "2025-12-01", 55),
    (2, "2026-01-09", 52),
    (3, "2025-12-01", 60),
    (3, "2026-01-09", 68),
    (4, "2025-12-01", 72),
    (4, "2026-01-09", 74),
    (5, "2025-12-01", 40),
    (5, "2026-01-09", 50),
    (6, "2025-12-01", 30),
    (6, "2026-01-09", 28),
]

EXPECTED = {
    "service_detail": {"client_service_id": [1, 4, 2, 6, 3, 10, 5, 9, 7, 8, 11]},
    "services_per_client": {
        "client_id": [1, 2, 3, 6, 4, 5],
        "total_services": [3, 2, 2, 2, 1, 1],
    },
    "services_by_type": {
        "service_type": [service_type for service_type, _, _ in EVENTS[:7]],
        "total_services": [3, 3, 1, 1, 1, 1, 1],
    },
    "services_by_staff_role": {
        "role": ["Case Manager", "Housing Specialist", "Peer Specialist", "Clinician"],
        "services_delivered": [4, 3, 2, 2],
    },
    "monthly_service_trend": {
        "year_month": ["2025-12", "2026-01"],
        "total_services": [7, 4],
    },
    "duration_by_service_type": {"avg_minutes": [90, 60, 50, 45, 40, 30, 20, 15]},
    "outcome_by_housing_status": {
        "housing_status": ["Permanent", "Transitional", "Shelter", "Unhoused", "Other"],
        "avg_outcome_score": [73.0, 64.0, 49.3, 41.5, 29.0],
        "n_assessments": [2, 2, 4, 2, 2],
    },
    "latest_outcome": {
        "client_id": [4, 3, 2, 5, 1, 6],
        "latest_outcome_score": [74, 68, 52, 50, 48, 28],
    },
    "declining_outcomes": {"client_id": [2, 6], "change_score": [-3, -2]},
    "client_summary": {
        "client_id": [1, 3, 2, 6, 4, 5],
        "latest_outcome_score": [48, 68, 52, 28, 74, 50],
    },
}


@pytest.fixture(scope="module")
def agency(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("agency"),
        client_records=[
            client(n, housing_status=status) for n, status in enumerate(HOUSING, 1)
        ],
        staff_records=[(n, None, role) for n, role in enumerate(ROLES, 1)],
        service_events=[
            (n, service_type, day(date), minutes)
            for n, (service_type, date, minutes) in enumerate(EVENTS, 1)
        ],
        client_services=[(n, *link) for n, link in enumerate(LINKS, 1)],
        outcomes=[
            (n, client_id, day(date), score)
            for n, (client_id, date, score) in enumerate(ASSESSMENTS, 1)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_values_and_row_order(spark, agency, name):
    expected_columns = EXPECTED[name]
    assert collect_in_order(JOBS[name](spark, agency), *expected_columns) == list(
        zip(*expected_columns.values())
    )


def test_averages_are_rounded_once_half_away_from_zero(spark, tables):
    durations = (
        [("Referral", 40)] * 951
        + [("Referral", 41)] * 50
        + [("Odd", -1), *[("Odd", 0)] * 3]
    )
    source = tables(
        service_events=[
            (n, service_type, None, minutes)
            for n, (service_type, minutes) in enumerate(durations)
        ]
    )
    report_df = services.duration_by_service_type(spark, source)
    assert collect_in_order(report_df, "avg_minutes") == [(40.0,), (-0.3,)]


def test_declining_outcomes_compares_only_latest_two_assessments(spark, tables):
    scores_by_client = {1: [50], 2: [50, 50], 3: [90, 40, 45], 4: [10, 60, 59]}
    assessments = [
        (client_id, day("2025-05-05"), score)
        for client_id, scores in scores_by_client.items()
        for score in scores
    ]
    source = tables(
        client_records=[client(client_id) for client_id in scores_by_client],
        outcomes=[(n, *assessment) for n, assessment in enumerate(assessments)],
    )
    assert rows(outcomes.declining_outcomes(spark, source)) == [(4, None, 60, 59, -1)]


def test_report_pack_is_idempotent_and_preserves_row_order(spark, agency, target):
    first_run_rows = rows(run_report_pack(spark, agency, target))
    with crash_before_publishing():
        run_report_pack(spark, agency, target)
    assert rows(run_report_pack(spark, agency, target)) == first_run_rows
    store = TableStore(spark, target)
    assert set(store) == set(EXPECTED)
    files = sorted(store["client_summary"].inputFiles())
    written_ids = [
        row.client_id for path in files for row in spark.read.parquet(path).collect()
    ]
    assert written_ids == EXPECTED["client_summary"]["client_id"]
