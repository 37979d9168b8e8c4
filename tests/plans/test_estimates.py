"""Compare the approximate aggregation jobs against exact results."""

from collections import defaultdict

import pytest

from caselake.plans.analysis.reach import approx_program_reach
from caselake.plans.analysis.usage import approx_duration_percentiles
from tests.support import read_table, rows


@pytest.fixture(params=["awkward", "large"])
def folder(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else data_dir / "sf0.1"


def test_approx_reach_is_within_five_percent(spark, folder):
    client_ids = defaultdict(list)
    for row in read_table(folder, "contacts"):
        for period in (
            str(row["service_date"])[:7],
            str(row["service_date"].year),
            "all",
        ):
            for program in (row["program_id"], None):
                client_ids[program, period].append(row["client_id"])
    estimates = rows(approx_program_reach(spark, folder))
    assert len(estimates) == len(client_ids)
    for program, period, n_contacts, n_clients in estimates:
        assert n_contacts == len(client_ids[program, period])
        assert n_clients == pytest.approx(
            len(set(client_ids[program, period])), rel=0.05, abs=2
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    durations = defaultdict(list)
    for row in read_table(folder, "contacts"):
        if row["duration_minutes"] >= 1:
            durations[row["program_id"], row["service_id"]].append(
                row["duration_minutes"]
            )
    estimates = rows(approx_duration_percentiles(spark, folder))
    assert len(estimates) == len(durations)
    for program, service, n, *percentiles in estimates:
        values = durations[program, service]
        assert (
            n == len(values)
            and percentiles == sorted(percentiles)
            and set(percentiles) <= set(values)
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * n - 1
            )
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * n + 1
            )
