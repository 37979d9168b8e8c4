"""Check physical plans for performance problems that small test datasets would not expose."""

import re

import pytest

from caselake.jobs import JOBS
from caselake.operators import forms
from caselake.schema import CONTACTS
from caselake.sources.tables import conform_to_schema, open_layered_tables, open_tables
from tests.support import session_setting, run_checks_concurrently

READ_ONLY_JOBS = [
    name for name, job in JOBS.items() if "target" not in job.__annotations__
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_dir, no_broadcast):
    return lambda name: get_executed_plan(JOBS[name](spark, awkward_dir))


@pytest.fixture(scope="module")
def plans(request, spark, awkward_dir):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_checks_concurrently(
            request, lambda name: get_executed_plan(JOBS[name](spark, awkward_dir))
        )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udfs_or_cartesian_joins(plans, name):
    forbidden_operators = "Python|InArrow|InPandas|CartesianProduct|NestedLoop"
    assert not re.search(forbidden_operators, plans[name].result())


@pytest.mark.parametrize(
    "name",
    [
        "latest_outcome",
        "declining_outcomes",
        "client_summary",
        "audit_sample",
        "top_clients_per_program",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan(name))


def test_client_summary_prunes_notes_and_name_columns(plan):
    assert not re.search("notes|first_name", plan("client_summary"))


def test_cube_does_not_shuffle_expanded_client_rows(plan):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*)\)", plan("unduplicated_service_cube")
    )
    assert not [keys for keys in exchanges if "level" in keys and "client_id" in keys]


@pytest.mark.parametrize("n_contacts", [3_000_000, 30_000_000])
def test_cube_partition_count_scales_with_input_size(spark, awkward_dir, n_contacts):
    contacts_df = spark.range(n_contacts).selectExpr(
        "id AS client_id", "id % 9 AS program_id"
    )
    source = open_layered_tables(
        spark, {"contacts": conform_to_schema(contacts_df, CONTACTS)}, awkward_dir
    )
    plan = get_executed_plan(JOBS["unduplicated_service_cube"](spark, source))
    ((n_partitions, shuffle_origin),) = re.findall(
        r"hashpartitioning\(client_id#\w+, (\d+)\), (\w+)", plan
    )
    assert n_contacts / int(n_partitions) <= 250_000
    # AQE would coalesce the partitions for any other shuffle origin.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    edits_df = forms.validate_client_edits(
        tables["app_requests"], tables["app_user_roles"]
    )
    assert (
        sum(
            "from_json" in line
            for line in get_executed_plan(forms.filter_accepted(edits_df)).splitlines()
        )
        == 1
    )
