import pytest

from caselake.plans.accounts.access import users_with_roles
from caselake.plans.lookups.search import search_clients
from tests.support import client, collect_in_order, rows


@pytest.fixture
def source(tables):
    return tables(
        client_records=[
            client(1, first_name="José", last_name="Zed", is_active=True),
            client(2, first_name="JOSE\u0301", last_name="Ábel", is_active=True),
            client(3, first_name="Jose", is_active=False),
            client(4, first_name="", external_client_key="50%", is_active=True),
        ]
    )


@pytest.mark.parametrize(
    ("term", "found"),
    [
        (" jose\u3000", [2, 1]),
        ("J_SÉ", [2, 1]),
        ("%", [2, 4, 1]),
        ("\\%", [4]),
        ("j.se", []),
        (" \t", []),
    ],
)
def test_search_returns_matching_clients(spark, source, term, found):
    assert [
        row.client_id for row in search_clients(spark, source, term).collect()
    ] == found


def test_search_formats_labels_and_applies_limit(spark, source):
    result_df = search_clients(spark, source, "%", limit=2)
    assert collect_in_order(result_df, "result_no", "label") == [
        (1, "Ábel, JOSE\u0301"),
        (2, "Lee, (50%)"),
    ]


def test_account_lookup_by_email_is_case_insensitive(spark, awkward_dir):
    users_df = users_with_roles(spark, awkward_dir, email="Ann@Example.org")
    assert rows(users_df, "user_id", "roles") == [
        (1, "Staff"),
        (2, "Admin,Executive,admin"),
    ]
