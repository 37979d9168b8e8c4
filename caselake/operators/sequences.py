"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. Here a skewed group is range-partitioned into
splits that are windowed separately. Each split is also aggregated to a one-row summary, and a
window over those summaries carries state between splits. The result equals that of a standard
window. The cost is one extra scan of the input per step, and only when some group is skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from caselake.operators.skew import SkewProfile, profile_skew

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``; created by :func:`group_and_sort`.

    Steps add columns to ``frame`` but compute their summaries from ``base``, to avoid recomputing
    earlier steps. A step can reference another's column after :meth:`derive` or :meth:`where`.
    """

    frame: DataFrame
    base: DataFrame
    keys: list[str]
    order: list[str]
    hot: SkewProfile

    def number(self, output_col: str) -> OrderedGroups:
        """Add the row number within each group, starting at 1."""
        return self._add(
            output_col,
            within=row_number().over(self._within).cast("long"),
            summary=count("*"),
            across=F.sum("_summary").over(self._earlier_pieces),
            combine=lambda local, carry: local + coalesce(carry, lit(0)),
        )

    def running_total(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        return self._add(
            output_col,
            within=F.sum(value).over(self._so_far),
            summary=F.sum(value),
            across=F.sum("_summary").over(self._earlier_pieces),
            combine=lambda local, carry: local + coalesce(carry, lit(0)),
        )

    def running_maximum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative maximum of ``value``, including the current row and ignoring nulls."""
        return self._add(
            output_col,
            within=F.max(value).over(self._so_far),
            summary=F.max(value),
            across=F.max("_summary").over(self._earlier_pieces),
            combine=greatest,
        )

    def previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag); null for a group's first row."""
        value_struct = struct(value.alias("value"))
        return self._add(
            output_col,
            within=lag(value_struct).over(self._within),
            summary=max_by(value_struct, struct(*self.order)),
            across=lag("_summary").over(self._pieces),
            combine=lambda local, carry: coalesce(local, carry)["value"],
        )

    def following(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead); null for a group's last row."""
        value_struct = struct(value.alias("value"))
        return self._add(
            output_col,
            within=lead(value_struct).over(self._within),
            summary=min_by(value_struct, struct(*self.order)),
            across=lead("_summary").over(self._pieces),
            combine=lambda local, carry: coalesce(local, carry)["value"],
        )

    def last_known(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` up to and including each row (forward fill)."""
        return self._add(
            output_col,
            within=last(value, ignorenulls=True).over(self._so_far),
            summary=max_by(value, when(value.isNotNull(), struct(*self.order))),
            across=last("_summary", ignorenulls=True).over(self._earlier_pieces),
            combine=coalesce,
        )

    def derive(self, output_col: str, value: Column) -> OrderedGroups:
        """Add a column computed from earlier steps and make it available to later steps."""
        extended = self.frame.withColumn(output_col, value)
        return replace(self, frame=extended, base=extended)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, so that later steps see only those matching ``condition``."""
        filtered = self.frame.where(condition)
        return replace(self, frame=filtered, base=filtered)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.frame.drop(_SPLIT_COLUMN)

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SPLIT_COLUMN).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def _pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SPLIT_COLUMN)

    @property
    def _earlier_pieces(self) -> WindowSpec:
        return self._pieces.rowsBetween(Window.unboundedPreceding, -1)

    def _add(
        self,
        output_col: str,
        within: Column,
        summary: Column,
        across: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Combine a window ``within`` each split with one ``across`` the split summaries."""
        if not self.hot:
            return replace(
                self,
                frame=self.frame.withColumn(output_col, combine(within, lit(None))),
            )
        split_key = struct(*self.keys, _SPLIT_COLUMN)
        # Safe to broadcast: one row per split of a skewed group, so under 2 * MAX_SPLITS rows.
        carries = (
            self.base.where(self.hot.contains(self.keys))
            .groupBy(*self.keys, _SPLIT_COLUMN)
            .agg(summary.alias("_summary"))
            .select(split_key.alias("_for"), across.alias("_carried"))
        )
        combined = (
            self.frame.withColumn("_own", within)
            .join(broadcast(carries), split_key == col("_for"), "left")
            .withColumn(output_col, combine(col("_own"), col("_carried")))
        )
        return replace(self, frame=combined.drop("_own", "_for", "_carried"))


def group_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort each group ascending, nulls first.

    ``order_by`` must be unique within a group. ``df`` is read more than once, so materialize it
    first if it is expensive to compute.
    """
    skew_profile = profile_skew(df, keys, order_by)
    split_df = skew_profile.with_piece(df, keys, order_by, _SPLIT_COLUMN)
    return OrderedGroups(split_df, split_df, list(keys), list(order_by), skew_profile)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` by ``order_by``, regardless of partitioning."""
    numbered = group_and_sort(df, [], order_by).number(output_col).rows()
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time_cols: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add the latest ``state`` for each row's key as of its ``time_cols``; null if there is none.

    Both DataFrames have ``key`` and ``time_cols``. ``tiebreakers``, from either one, order rows with
    equal times. The two are unioned and forward-filled, so no row is joined to all earlier states.
    """
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        states.withColumnRenamed("state", "_state"), allowMissingColumns=True
    )
    ordered = group_and_sort(timeline, [key], [*time_cols, "_is_row", *tiebreakers])
    filled = ordered.last_known("state", col("_state")).rows()
    return filled.where("_is_row").select(*df.columns, "state")
