import json
from datetime import timedelta

import pytest

from caselake.plans.dashboard import feeds, panels, publishing
from caselake.plans.dashboard.stored_view import VIEW_NAME, refresh_late_months
from caselake.sources.store import TableStore
from tests.support import (
    START_TIME,
    add_file,
    assert_matches_sql,
    client,
    contact,
    crash_before_publishing,
    day,
    collect_in_order,
    read_published_text,
    rows,
)


@pytest.fixture
def source(tables):
    return tables(
        programs=[(1, ' "Van", late ', True), (2, None, False), (3, "", True)],
        client_records=[client(7, is_active=True), client(8, is_active=True)],
        staff_records=[(1, "Bo", None, None, True)],
        contacts=[
            contact(1, 7, "2025-03-01"),
            contact(2, 7, "2025-03-31", program_id=2, staff_id=1),
            contact(3, 8, "2025-01-15", program_id=3, staff_id=1),
            contact(4, 8, "2025-01-16"),
            contact(5, 8, "2024-06-16", program_id=99),
        ],
    )


def test_org_feed_counts_distinct_clients_across_programs(spark, source):
    assert rows(feeds.org_monthly_feed(spark, source, limit=1)) == [
        (day("2025-03-01"), 1, 2, 1.0)
    ]


def test_program_feed_limit_can_return_partial_month(spark, source):
    feed = feeds.program_monthly_feed(spark, source, limit=3)
    assert collect_in_order(feed, "program_id") == [(2,), (1,), (3,)]


def test_staff_caseload_filters_contacts_by_start_date(spark, source):
    assert rows(feeds.staff_caseload(spark, source)) == [(1, "Bo", 2)]
    assert rows(feeds.staff_caseload(spark, source, since="2025-03-31")) == [
        (1, "Bo", 1)
    ]


def test_unnamed_programs_are_grouped_as_unknown(spark, source):
    assert rows(panels.program_contact_totals(spark, source))[1] == ("Unknown", 2)
    assert rows(panels.program_contact_totals(spark, source, "2025-01-01"))[1] == (
        "Unknown",
        1,
    )


def test_csv_exports_write_single_quoted_file_and_apply_filters(spark, source, target):
    publishing.export_program_monthly_csv(spark, source, target, month="2025-03-01")
    assert read_published_text(spark, target, "program_monthly_csv") == [
        '"program_name","month_start","unique_clients_served","total_contacts","total_minutes"\n'
        '"","2025-03-01","1","1","30"\n'
        '" ""Van"", late ","2025-03-01","1","1","30"\n'
    ]
    assert (
        publishing.export_program_monthly_csv(
            spark, source, target, program="None"
        ).count()
        == 1
    )
    lines = publishing.export_org_monthly_csv(spark, source, target, month="2024-06-01")
    assert rows(lines)[1:] == [(2, '"2024-06-01","1","1","0.50"')]


def test_refresh_overwrites_feeds_and_preserves_null_fields(spark, source, target):
    for _ in range(2):
        publishing.dashboard_refresh(spark, source, target)
    (text,) = read_published_text(spark, target, "program_monthly_feed")
    records = [json.loads(line) for line in text.splitlines()]
    assert len(records) == 4 and records[0]["program_name"] is None


def test_refresh_rewrites_only_partitions_with_late_arriving_data(
    spark, source, target
):
    refresh_late_months(spark, source, target)
    parts_before = TableStore(spark, target).entries[VIEW_NAME].parts
    late_entry_time = START_TIME + timedelta(days=40)
    add_file(
        source, "contacts", [contact(6, 8, "2025-01-02", entered_at=late_entry_time)]
    )
    with crash_before_publishing():
        refresh_late_months(spark, source, target)
    for _ in range(2):
        view = refresh_late_months(spark, source, target)
        assert_matches_sql(view, "refresh_late_months", source)
    store = TableStore(spark, target)
    parts_after = store.entries[VIEW_NAME].parts
    assert [
        month for month in parts_after if parts_after[month] != parts_before[month]
    ] == ["2025-01"]
    assert store.version == 2
