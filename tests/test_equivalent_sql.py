"""Check that each job with equivalent SQL returns the same result as that SQL run in DuckDB."""

import pytest

from caselake.equivalent_sql import has_equivalent_sql
from caselake.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    session_setting,
    run_checks_concurrently,
    write_tables,
)

JOBS_WITH_SQL = [name for name in JOBS if has_equivalent_sql(name)]


def compare_job_with_sql(spark, folder, name):
    return assert_matches_sql(JOBS[name](spark, folder), name, folder)


@pytest.fixture(scope="module")
def realistic(request, spark, data_dir):
    return run_checks_concurrently(
        request, lambda name: compare_job_with_sql(spark, data_dir / "sf0.01", name)
    )


@pytest.fixture(scope="module")
def awkward(request, spark, awkward_dir):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_checks_concurrently(
            request, lambda name: compare_job_with_sql(spark, awkward_dir, name)
        )


@pytest.fixture(scope="module")
def empty(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request, lambda name: compare_job_with_sql(spark, folder, name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_realistic_tables(realistic, name):
    assert realistic[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_shuffle_joins(awkward, name):
    assert awkward[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(empty, name):
    empty[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, tables, name):
    assert JOBS[name](spark, tables()).collect() == []
