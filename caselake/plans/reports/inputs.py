"""Intermediate results shared by multiple reports."""

from __future__ import annotations

from collections import ChainMap
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from caselake.operators.assessments import (
    get_latest_assessments,
    get_latest_with_previous,
    filter_scored_assessments,
)
from caselake.operators.joins import count_by, fits_broadcast
from caselake.sources.staging import materialize
from caselake.sources.tables import Source, Tables, open_tables


class ReportInputs(ChainMap):
    """Source tables plus the service link and assessment aggregates common to the reports.

    For a single report, the aggregates are evaluated lazily as part of its query plan. When
    ``shared`` is set, as in the report pack, each is materialized once and reused by all reports.
    """

    def __init__(self, tables: Tables, shared: bool = False):
        super().__init__(tables)
        self._shared = shared

    @cached_property
    def services_per_client(self) -> DataFrame:
        """Each client's id, housing status and ``total_services``."""
        counts = count_by(self["client_services"], "client_id", "total_services")
        clients = self["client_records"].select("client_id", "housing_status")
        return self._kept(
            clients.join(counts, "client_id", "left").fillna(0, "total_services")
        )

    @cached_property
    def links_per_type_and_day(self) -> DataFrame:
        """Service link counts (``n_links``) by event ``service_type`` and ``service_date``."""
        group_columns = ["service_type", "service_date"]
        return self._kept(self.links_per("service_events", "service_id", group_columns))

    @cached_property
    def last_two_assessments(self) -> DataFrame:
        """Each client's latest assessment, with the ``previous`` one."""
        return self._kept(
            get_latest_with_previous(filter_scored_assessments(self["outcomes"]))
        )

    @property
    def last_assessment(self) -> DataFrame:
        """Each client's latest assessment."""
        return (
            self.last_two_assessments
            if self._shared
            else get_latest_assessments(filter_scored_assessments(self["outcomes"]))
        )

    def links_per(
        self, parent_name: str, join_key: str, group_columns: list[str]
    ) -> DataFrame:
        """Count service links as ``n_links``, grouped by columns of a parent table.

        If the parent is too large to broadcast, links are pre-aggregated by join key. This reduces
        the shuffle and avoids skew, since even a hot key collapses to a single row.
        """
        links = self["client_services"]
        parent = self[parent_name].select(join_key, *group_columns)
        if fits_broadcast(parent):
            return count_by(
                links.join(broadcast(parent), join_key), group_columns, "n_links"
            )
        counts_per_parent = count_by(links, join_key, "n_links").join(parent, join_key)
        return counts_per_parent.groupBy(group_columns).agg(
            F.sum("n_links").alias("n_links")
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df


def as_report_inputs(spark: SparkSession, source: Source) -> ReportInputs:
    """Wrap ``source`` in ``ReportInputs``, or return it unchanged if it is already wrapped."""
    return (
        source
        if isinstance(source, ReportInputs)
        else ReportInputs(open_tables(spark, source))
    )
