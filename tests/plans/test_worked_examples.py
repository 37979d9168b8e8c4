"""Test jobs against hand-computed results, mostly boundary cases. All personal data is synthetic."""

from datetime import datetime, timedelta
from hashlib import sha256
from typing import NamedTuple

import pytest

from caselake.jobs import JOBS
from tests.support import (
    START_TIME,
    client,
    contact,
    day,
    make_request,
    rows,
    run_checks_concurrently,
    upload,
    write_tables,
)


class Example(NamedTuple):
    tables: dict
    columns: str
    expected: list


def time_after_start(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_login_request(request_id, email, seconds, password_ok=True):
    body = {"email": email, "password_ok": password_ok}
    return make_request(
        request_id, "login", body, received_at=time_after_start(seconds)
    )


def ticket(contact_id):
    return sha256(f"audit:{contact_id}".encode()).hexdigest()


def make_assessments(*assessments):
    """Build outcome rows from (client_id, date, score) tuples, assigning sequential IDs from 1."""
    return [(outcome_id, *row) for outcome_id, row in enumerate(assessments, 1)]


JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")
MARCH = day("2025-03-01")
NOVEMBER = day("2025-11-01")
DECEMBER = day("2025-12-01")
VIOLATION_COLUMNS = "table_name row_key column_name"
FEED_TABLES = {
    "programs": [
        (1, "van", False),
        (2, None, True),
        (3, "", True),
        (4, "Walk", True),
        (5, "Idle"),
    ],
    "contacts": [
        contact(1, 7, "2025-03-01", duration_minutes=1),
        contact(2, 7, "2025-03-31", program_id=2, duration_minutes=60),
        contact(3, 8, "2025-01-15", program_id=3),
        contact(4, 7, "2025-01-16", program_id=4, duration_minutes=-40),
    ],
}
ACCOUNT_TABLES = {
    "app_users": [(n, f"{n}@example.org", "A", n != 2) for n in range(1, 5)],
    "app_user_roles": [
        *[(1, "Staff")] * 2,
        (1, "ProgramDirector"),
        (2, "Admin"),
        (3, "admin"),
    ],
}

EXAMPLES = {
    "check_required_columns": Example(
        {"outcomes": [(1, 1, JANUARY, 5, "é" * 255), (2, 1, None, 5, "x" * 256)]},
        f"{VIOLATION_COLUMNS} rule",
        [
            ("outcomes", 2, "assessment_date", "required"),
            ("outcomes", 2, "notes", "too_long"),
        ],
    ),
    "check_declared_values": Example(
        {
            "client_records": [
                client(n, housing_status=status)
                for n, status in enumerate(["shelter", "Housed", "Shelter ", None])
            ]
        },
        "row_key bad_value",
        [(1, "Housed"), (2, "Shelter ")],
    ),
    "check_ranges": Example(
        {
            "client_records": [client(age, age=age) for age in (17, 18, 90, 91)],
            "service_events": [(n, None, None, n) for n in (4, 5, 480, 481)],
            "outcomes": [(n, 1, None, n) for n in (-1, 0, 100, 101)],
        },
        "bad_value",
        [(-1,), (4,), (17,), (91,), (101,), (481,)],
    ),
    "check_unique_keys": Example(
        {
            "client_services": [
                (1, 5, 6, 7),
                (2, 5, 6, 7),
                (3, 5, 6, None),
                (4, 5, 6, None),
            ],
            "app_users": [(8, "a@example.org", "A"), (9, "A@example.org", "B")],
        },
        "table_name row_key n_sharing",
        [
            ("app_users", 8, 2),
            ("app_users", 9, 2),
            ("client_services", 1, 2),
            ("client_services", 2, 2),
        ],
    ),
    "check_foreign_keys": Example(
        {
            "client_records": [client(1)],
            "outcomes": [(1, 1), (2, 44), (3, None)],
            "client_services": [(1, 1, 1, None)],
        },
        f"{VIOLATION_COLUMNS} missing_id",
        [("client_services", 1, "service_id", 1), ("outcomes", 2, "client_id", 44)],
    ),
    "entry_form_lookups": Example(
        {
            "service_catalog": [
                (1, "Referral"),
                (2, "referral"),
                (3, "  "),
                (4, "Éa "),
            ],
            "programs": [(5, "", True), (6, "Closed", False)],
            "staff_records": [(7, None, None, None, True)],
        },
        "list_name item_no item_id label",
        [
            ("program", 1, 5, "Program 5"),
            ("service", 1, 4, "Éa"),
            ("service", 2, 1, "Referral"),
            ("staff", 1, 7, "Staff 7"),
        ],
    ),
    "dashboard_refresh": Example(FEED_TABLES, "", [(MARCH, 1, 2, 1.02, 2)]),
    "dashboard_filter_options": Example(
        FEED_TABLES,
        "dimension option_no option_value",
        [
            ("month", 1, "2025-03-01"),
            ("month", 2, "2025-01-01"),
            ("program", 1, "Walk"),
            ("program", 2, "van"),
        ],
    ),
    "org_trend": Example(
        FEED_TABLES, "", [(JANUARY, 1, 2, -0.17), (MARCH, 2, 2, 1.02)]
    ),
    "access_review": Example(
        ACCOUNT_TABLES,
        "resource user_id granted_by",
        [
            ("add_contact", 1, "Staff"),
            ("program_monthly", 1, "ProgramDirector"),
            ("update_client", 1, "Staff"),
        ],
    ),
    "denied_requests": Example(
        {
            **ACCOUNT_TABLES,
            "app_requests": [
                make_request(n, "org_monthly", user_id=user_id)
                for n, user_id in [(1, 1), (1, 1), (2, 1), (3, 2), (4, 3), (5, None)]
            ],
        },
        "user_id n_denied",
        [(None, 1), (1, 2), (3, 1)],
    ),
    "audit_request_sign_ins": Example(
        {
            **ACCOUNT_TABLES,
            "app_requests": [
                make_login_request(20, "1@EXAMPLE.org", 0),
                make_login_request(21, "1@example.org", 0),
                make_login_request(22, "1@example.org", 5, password_ok=False),
                make_login_request(23, "2@example.org", 0),
                *(
                    make_request(
                        n, "org_monthly", received_at=time_after_start(seconds)
                    )
                    for n, seconds in enumerate([-1, 0, 12 * 3600 - 1, 12 * 3600])
                ),
                make_request(4, "org_monthly", user_id=2),
                make_request(5, "org_monthly", user_id=None),
            ],
        },
        "request_id login_request_id status",
        [
            (0, None, "no_sign_in"),
            (1, 21, "covered"),
            (2, 21, "covered"),
            (3, 21, "expired"),
            (4, None, "no_sign_in"),
        ],
    ),
    "care_episodes": Example(
        {
            "contacts": [
                contact(n, 7, service_date)
                for n, service_date in enumerate(
                    ["2025-01-01", "2025-04-01", "2025-07-01"]
                )
            ]
        },
        "episode_no n_contacts days_away",
        [(1, 2, None), (2, 1, 91)],
    ),
    "duplicate_contacts": Example(
        {
            "contacts": [
                contact(n, 7, "2025-01-01", entered_at=time_after_start(n))
                for n in (0, 60, 120, 181)
            ]
        },
        "",
        [(60, 0, 1), (120, 0, 2)],
    ),
    "crisis_follow_up": Example(
        {
            "service_events": [
                (0, "crisis intervention", JANUARY),
                (7, "Referral", day("2025-01-08")),
                (8, "Referral", day("2025-01-09")),
                (30, "Crisis Intervention", day("2025-01-31")),
                (31, "Crisis Intervention", FEBRUARY),
            ],
            "client_services": [
                (1, 1, 0),
                (2, 1, 7),
                (3, 1, 30),
                (4, 2, 0),
                (5, 2, 8),
                (6, 2, 31),
            ],
        },
        "month_start n_crises n_followed_up n_repeated",
        [(JANUARY, 3, 1, 1), (FEBRUARY, 1, 0, 0)],
    ),
    "stream_assessment_follow_up": Example(
        {
            "outcomes": [(1, 1, JANUARY, 29), (2, 2, JANUARY, 29), (3, 1, JANUARY, 30)],
            "contacts": [
                contact(1, 1, "2025-01-15"),
                contact(2, 2, "2025-01-16"),
                contact(3, 2, "2025-01-01"),
            ],
        },
        "outcome_id days_to_follow_up",
        [(1, 14), (2, None)],
    ),
    "stream_failed_logins": Example(
        {
            "app_requests": [
                make_login_request(n, "A@example.org", n, password_ok=False)
                for n in (0, 0, 1, 2, 300, 599, 600)
            ]
        },
        "",
        [("a@example.org", datetime(2025, 11, 1), 5)],
    ),
    "overdue_assessments": Example(
        {
            "client_records": [client(n, is_active=True) for n in (1, 2, 3)],
            "outcomes": [
                (n, n, day(f"2025-07-0{day_of_month}"), 5)
                for n, day_of_month in [(1, 4), (2, 3), (3, 3)]
            ],
            "contacts": [
                contact(n, n, f"2025-10-0{day_of_month}")
                for n, day_of_month in [(1, 3), (2, 3), (3, 2)]
            ],
        },
        "client_id days_overdue",
        [(2, 1)],
    ),
    "housing_status_history": Example(
        {
            "client_records": [client(1, housing_status="Shelter")],
            "app_requests": [
                make_request(
                    1, "update_client", {"housing_status": " shelter"}, client_id=1
                ),
                make_request(2, "update_client", {}, client_id=1),
            ],
        },
        "version_no housing_status valid_to",
        [(1, "shelter", datetime(2025, 11, 1, 0, 0, 2)), (2, None, None)],
    ),
    "score_at_contact": Example(
        {
            **FEED_TABLES,
            "outcomes": [
                (1, 7, MARCH, 10),
                (2, 7, MARCH, 20),
                (3, 7, day("2025-03-02")),
            ],
        },
        "client_service_id outcome_score score_age_days",
        [(1, 20, 0), (2, 20, 30), (3, None, None), (4, None, None)],
    ),
    "rolling_client_reach": Example(
        FEED_TABLES, "", [(JANUARY, 2, 2, 2), (FEBRUARY, 0, 0, 2), (MARCH, 1, 0, 2)]
    ),
    "program_overlap": Example(
        FEED_TABLES, "program_id_a program_id_b", [(1, 2), (1, 4), (2, 4)]
    ),
    "cohort_retention": Example(
        {
            **FEED_TABLES,
            "client_records": [
                client(n, enrollment_date=day("2025-02-28")) for n in (7, 8)
            ],
        },
        "",
        [(FEBRUARY, 1, 2, 1, 0.5)],
    ),
    "staff_monthly_workload": Example(
        {
            "staff_records": [(1,), (2,)],
            "service_events": [(5, None, JANUARY, 60), (6, None, JANUARY)],
            "client_services": [
                (1, 7, 5, 1),
                (2, 8, 5, 1),
                (3, 8, 5, 1),
                (4, 7, 6, 1),
                (5, 7, 5, 2),
            ],
        },
        "",
        [(1, JANUARY, 2, 1, 2, 60), (2, JANUARY, 1, 0, 1, 60)],
    ),
    "load_contacts_into_reporting": Example(
        {
            "client_records": [client(7)],
            "staff_records": [(1,)],
            "service_catalog": [(1, " referral"), (2, "Meal")],
            "service_events": [(100,)],
            "client_services": [(50,)],
            "contacts": [
                contact(
                    1,
                    7,
                    "2025-01-01",
                    staff_id=1,
                    duration_minutes=480,
                    entered_at=time_after_start(1),
                ),
                contact(2, 7, "2025-01-01", staff_id=1, duration_minutes=5),
                contact(3, 8, "2025-01-01", service_id=2),
                contact(4, 8, "2025-01-01", staff_id=1, service_id=2),
                contact(5, 8, "2025-01-01", staff_id=1, duration_minutes=4),
                contact(6, 8, "2025-01-01", staff_id=1),
            ],
        },
        "contact_id status event_id link_id service_type",
        [
            (1, "loaded", 102, 52, "Referral"),
            (2, "loaded", 101, 51, "Referral"),
            (3, "missing", None, None, None),
            (4, "undeclared", None, None, None),
            (5, "range", None, None, None),
            (6, "orphan", None, None, None),
        ],
    ),
    "list_services": Example(
        {
            "service_catalog": list(
                enumerate(["meal", "Éclair", None, " zoo", "Meal", "", "eclair"], 1)
            )
        },
        "item_no service_id",
        [(1, 3), (2, 6), (3, 4), (4, 2), (5, 7), (6, 1), (7, 5)],
    ),
    "filtered_program_preview": Example(
        {
            "programs": [(1, "Harrowmere Clinic"), (2, "harrowmere clinic")],
            "contacts": [
                contact(1, 7, "2025-11-30"),
                contact(2, 7, "2025-11-01"),
                contact(3, 8, "2025-12-01"),
                contact(4, 8, "2025-11-15", program_id=2),
                contact(5, 8, "2025-11-15", program_id=9),
            ],
        },
        "setting row_no program_name month_start total_contacts",
        [
            ("both", 1, "Harrowmere Clinic", NOVEMBER, 2),
            ("month", 1, "Harrowmere Clinic", NOVEMBER, 2),
            ("month", 2, "harrowmere clinic", NOVEMBER, 1),
            ("none", 1, "Harrowmere Clinic", DECEMBER, 1),
            ("none", 2, "Harrowmere Clinic", NOVEMBER, 2),
            ("none", 3, "harrowmere clinic", NOVEMBER, 1),
            ("program", 1, "Harrowmere Clinic", DECEMBER, 1),
            ("program", 2, "Harrowmere Clinic", NOVEMBER, 2),
        ],
    ),
    "audit_sample": Example(
        {
            "contacts": [
                contact(n, 7, "2025-01-31" if n < 26 else "2025-02-01")
                for n in range(27)
            ]
        },
        "month_start draw_no client_service_id stratum_size weight",
        [
            *(
                (JANUARY, draw_no, contact_id, 26, 1.04)
                for draw_no, contact_id in enumerate(
                    sorted(range(26), key=ticket)[:25], 1
                )
            ),
            (FEBRUARY, 1, 26, 1, 1.0),
        ],
    ),
    "repeated_uploads": Example(
        {
            "upload_lines": [
                line
                for file_id, records in enumerate(
                    ["ab", "ba", "ab", "", "", "abb", "ab"], 1
                )
                for line in upload(file_id, "client", *records)
            ]
        },
        "file_id original_file_id n_records",
        [(3, 1, 2), (7, 1, 2)],
    ),
    "declining_client_outreach": Example(
        {
            "client_records": [client(n, is_active=n != 4) for n in range(1, 6)],
            "staff_records": [{"staff_id": n, "is_active": n != 2} for n in (1, 2, 3)],
            "outcomes": make_assessments(
                *((n, JANUARY, 50) for n in range(1, 6)),
                (1, FEBRUARY, 40),
                (2, FEBRUARY, 30),
                (2, MARCH, None),
                (3, FEBRUARY, 50),
                (4, FEBRUARY, 10),
                (5, JANUARY, 49),
            ),
            "contacts": [
                contact(1, 1, "2025-02-01", staff_id=3),
                contact(2, 1, "2025-02-01", staff_id=1),
                contact(3, 1, "2025-03-01", staff_id=2),
                contact(4, 2, "2025-01-01", staff_id=1),
                contact(5, 5, "2025-01-01", staff_id=2),
            ],
        },
        "client_id change_score staff_id last_seen call_no",
        [(1, -10, 1, FEBRUARY, 2), (2, -20, 1, JANUARY, 1), (5, -1, None, None, None)],
    ),
    "program_outcome_change": Example(
        {
            "programs": [(1,), (2,)],
            "contacts": [contact(n, n, "2025-02-01") for n in range(1, 5)],
            "outcomes": make_assessments(
                (1, JANUARY, 10),
                (1, FEBRUARY, 20),
                (1, MARCH, 50),
                (2, JANUARY, 40),
                (2, day("2025-02-02"), 35),
                (3, JANUARY, 40),
                (3, FEBRUARY, 45),
                (4, MARCH, 40),
            ),
        },
        "program_id n_clients n_measured n_improved n_declined avg_change",
        [(1, 4, 2, 1, 1, 12.5), (2, 0, 0, 0, 0, None)],
    ),
    "services_between_assessments": Example(
        {
            "outcomes": make_assessments(
                (7, JANUARY, 10), (7, FEBRUARY, 25), (7, FEBRUARY, 20), (7, MARCH, None)
            ),
            "contacts": [
                contact(1, 7, "2025-01-01"),
                contact(2, 7, "2025-01-02"),
                contact(3, 7, "2025-02-01", duration_minutes=-10),
                contact(4, 7, "2025-02-02"),
            ],
        },
        "outcome_id days_between change_score n_contacts total_minutes",
        [(2, 31, 15, 2, 20), (3, 0, -5, 0, 0)],
    ),
    "unduplicated_service_cube": Example(
        {
            "service_catalog": [(1, " Meal"), (2, "meal\u00a0")],
            "contacts": [
                contact(1, 7, "2024-12-31"),
                contact(2, 7, "2025-01-01", service_id=2),
                contact(3, 8, "2025-01-01", service_id=9, program_id=2),
            ],
        },
        "level service_year program_id service_label unique_clients total_contacts",
        [
            ("p", None, 1, None, 1, 2),
            ("p", None, 2, None, 1, 1),
            ("ps", None, 1, "meal", 1, 2),
            ("ps", None, 2, "unknown", 1, 1),
            ("s", None, None, "meal", 1, 2),
            ("s", None, None, "unknown", 1, 1),
            ("total", None, None, None, 2, 3),
            ("y", 2024, None, None, 1, 1),
            ("y", 2025, None, None, 2, 2),
            ("yp", 2024, 1, None, 1, 1),
            ("yp", 2025, 1, None, 1, 1),
            ("yp", 2025, 2, None, 1, 1),
            ("yps", 2024, 1, "meal", 1, 1),
            ("yps", 2025, 1, "meal", 1, 1),
            ("yps", 2025, 2, "unknown", 1, 1),
            ("ys", 2024, None, "meal", 1, 1),
            ("ys", 2025, None, "meal", 1, 1),
            ("ys", 2025, None, "unknown", 1, 1),
        ],
    ),
    "service_bundles": Example(
        {
            "service_catalog": [(1, "Meal"), (2, " bed"), (3, "Van"), (4, "")],
            "contacts": [
                *(contact(n, n, "2025-01-01") for n in range(400)),
                *(contact(400 + n, n, "2025-01-31", service_id=2) for n in (0, 1)),
                *(contact(402 + n, 2, "2025-01-31", service_id=3) for n in (0, 1)),
                *(contact(404 + n, n, "2025-01-31", service_id=4) for n in (0, 1)),
            ],
        },
        "bundle n_services n_baskets support",
        [("bed + meal", 2, 2, 0.005)],
    ),
    "top_clients_per_program": Example(
        {
            "programs": [(1,)],
            "client_records": [client(n) for n in range(1, 12)],
            "contacts": [
                *(contact(n, n, "2025-01-01") for n in range(1, 12)),
                contact(12, 11, "2025-12-31", duration_minutes=1),
                contact(13, 99, "2025-01-01", duration_minutes=480),
                contact(14, 10, "2024-12-31"),
            ],
        },
        "service_year place client_id total_minutes",
        [
            (2024, 1, 10, 30),
            (2025, 1, 11, 31),
            *((2025, n + 1, n, 30) for n in range(1, 10)),
        ],
    ),
    "wait_to_first_service": Example(
        {
            "client_records": [
                *(client(n, enrollment_date=MARCH) for n in range(-1, 10)),
                client(20, enrollment_date=day("2025-04-01")),
                client(21),
            ],
            "service_events": [
                (n, None, MARCH + timedelta(days=n)) for n in range(-1, 10)
            ],
            "client_services": [
                *((n, n, n) for n in range(-1, 10)),
                (30, 0, 9),
                (31, 9, -1),
            ],
        },
        "quarter_start n_enrolled n_served median_days p90_days",
        [(JANUARY, 11, 10, 4, 8), (day("2025-04-01"), 1, 0, None, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        source = write_tables(base_dir / name, **EXAMPLES[name].tables)
        return rows(JOBS[name](spark, source), *EXAMPLES[name].columns.split())

    return run_checks_concurrently(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
