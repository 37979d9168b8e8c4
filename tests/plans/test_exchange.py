import json
import re

import pytest

from caselake.plans.exchange.json_exports import (
    build_case_file_pages,
    exchange_outcomes_json,
    export_case_files,
)
from caselake.plans.exchange.layout import (
    CLUSTER_COLUMNS,
    read_links,
    write_clustered_tables,
    write_link_access_paths,
)
from caselake.sources.catalog import register_tables
from caselake.sources.filesystem import Location
from caselake.sources.store import TableStore
from caselake.sources.tables import open_tables
from tests.support import (
    client,
    contact,
    day,
    collect_in_order,
    nulls_first,
    read_published_text,
    rows,
    session_setting,
)


def read_json_documents(spark, target, name):
    lines = "".join(read_published_text(spark, target, name)).split("\n")
    return [json.loads(line) for line in lines if line]


def test_json_export_includes_null_fields(spark, tables, target):
    exchange_outcomes_json(spark, tables(outcomes=[(1, 2, day("2025-01-31"))]), target)
    (record,) = read_json_documents(spark, target, "outcomes_json")
    assert list(record.values()) == [1, 2, "2025-01-31", None, None]


def test_case_files_contain_client_record_and_ordered_entries(spark, tables, target):
    source = tables(
        client_records=[client(1), client(2)],
        outcomes=[(8, 1, day("2025-01-02"), 50), (9, 1, None, 40)],
        contacts=[contact(5, 1, "2025-01-02"), contact(6, 1, "2025-01-01")],
    )
    export_case_files(spark, source, target, page_size=3)
    documents = read_json_documents(spark, target, "case_files")
    pages = {
        (page["client"]["client_id"], page["page_no"]): page["entries"]
        for page in documents
    }
    assert {key: [entry["kind"] for entry in page] for key, page in pages.items()} == {
        (1, 1): ["assessment", "contact", "assessment"],
        (1, 2): ["contact"],
        (2, 1): [],
    }
    assert pages[1, 2][0]["contact"]["client_service_id"] == 5
    assert all(page["client"]["dob"] is None for page in documents)


def test_case_file_compression_preserves_documents(spark, tables, target):
    contacts = [contact(n, 1, "2025-01-02") for n in range(1000)]
    source = tables(client_records=[client(1)], contacts=contacts)
    export_case_files(spark, source, target)
    lines = "".join(read_published_text(spark, target, "case_files")).splitlines()
    (directory,) = TableStore(spark, target).folders("case_files")
    assert Location(spark, directory).size() < sum(map(len, lines)) / 5

    export_case_files(spark, source, target, compression="none")
    files = TableStore(spark, target)["case_files"].inputFiles()
    assert all(path.endswith(".json") for path in files)
    uncompressed_lines = "".join(
        read_published_text(spark, target, "case_files")
    ).splitlines()
    assert len(lines) == 5 and sorted(lines) == sorted(uncompressed_lines)


def test_append_and_compaction_preserve_compression(spark, target):
    with TableStore(spark, target).publish() as transaction:
        transaction.replace("ids", spark.range(2), "json", "gzip")
    store = TableStore(spark, target)
    with store.publish() as transaction:
        transaction.append("ids", spark.range(2, 3))
    appended_df = store["ids"]
    store.compact("ids")
    for df in (appended_df, store["ids"]):
        assert rows(df) == [(0,), (1,), (2,)]
        assert all(path.endswith(".json.gz") for path in df.inputFiles())


def test_aggregated_pages_are_not_shuffled_for_client_join(
    spark, awkward_dir, no_broadcast
):
    pages_df = build_case_file_pages(open_tables(spark, awkward_dir), 200)
    plan = pages_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("collect_list(entry")]


@pytest.mark.parametrize("skew_joins", ["true", "false"])
def test_every_page_of_a_known_client_includes_client_record(
    spark, tables, target, no_broadcast, skew_joins
):
    client_ids = [2, 2, 3, 3, 3, *[4] * 40, 9, 9, 9]
    source = tables(
        client_records=[client(n, age=20 + n) for n in (1, 2, 3, 4)],
        outcomes=[(n, None) for n in range(3)],
        contacts=[
            contact(n, client_id, "2025-01-02")
            for n, client_id in enumerate(client_ids)
        ],
    )
    with session_setting(spark, "spark.sql.adaptive.skewJoin.enabled", skew_joins):
        export_case_files(spark, source, target, page_size=2)
    actual = [
        (
            page["client"]["age"],
            page["page_no"],
            [entry["entry_no"] for entry in page["entries"]],
        )
        for page in read_json_documents(spark, target, "case_files")
    ]
    hot_key_pages = [(24, n, [2 * n - 1, 2 * n]) for n in range(1, 21)]
    assert sorted(actual) == [
        (21, 1, []),
        (22, 1, [1, 2]),
        (23, 1, [1, 2]),
        (23, 2, [3]),
        *hot_key_pages,
    ]


def test_clustered_tables_keep_all_rows_sorted_by_cluster_columns(
    spark, awkward_dir, target
):
    write_clustered_tables(spark, awkward_dir, target)
    store = TableStore(spark, target)
    source = open_tables(spark, awkward_dir)
    for name in CLUSTER_COLUMNS:
        assert rows(store[name], *source[name].columns) == rows(source[name])
    december_df = store.read_parts("service_events", ["2025-12"])
    assert all("month=2025-12" in path for path in december_df.inputFiles())
    assert {
        (date.year, date.month) for (date,) in rows(december_df, "service_date")
    } == {(2025, 12)}
    for name, df in {**store, "service_events": december_df}.items():
        sort_columns = [column for column in CLUSTER_COLUMNS[name] if column != "month"]
        file_dfs = [spark.read.parquet(path) for path in sorted(df.inputFiles())]
        written_rows = [
            row
            for file_df in file_dfs
            for row in collect_in_order(file_df, *sort_columns)
        ]
        assert written_rows == sorted(written_rows, key=nulls_first)


def test_month_filter_prunes_partitions_in_store_and_sql(spark, tables, target):
    events = [(1, None, day("2025-01-31")), (2, None, day("2025-02-01")), (3,)]
    write_clustered_tables(spark, tables(service_events=events), target)
    store = TableStore(spark, target)
    register_tables(store, "clustered", ["service_events"])
    for df in (store["service_events"], spark.table("clustered.service_events")):
        february_df = df.where("month = '2025-02'")
        assert rows(february_df, "service_id") == [(2,)] and df.count() == 3
        plan = february_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*2025-02", plan)


def test_link_lookup_by_id_skips_most_rows(spark, tables, target):
    links = [(n, n, n % 397, n % 101 or None) for n in range(4000)]
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_link_access_paths(spark, tables(client_services=links), target)
    store = TableStore(spark, target)
    for access_path, key_index, ids in (
        ("worker", 3, [None, 5]),
        ("event", 2, [250]),
        ("event", 2, [-1]),
    ):
        result_df = read_links(store, access_path, ids)
        assert sorted(result_df.collect()) == [
            link for link in links if link[key_index] in ids
        ]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.longMetric("numOutputRows").value() < len(links) / 3
