"""Column helpers for allowed values, calendar months, exact rounding and conditional logic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    month,
    nullifzero,
    trunc,
    when,
    year,
)


def is_allowed_value(value: Column, allowed_values: Sequence[str]) -> Column:
    """Check whether ``value`` is in ``allowed_values``, ignoring case. Null input returns null."""
    return lower(value).isin([allowed.lower() for allowed in allowed_values])


def allowed_value_position(value: Column, allowed_values: Sequence[str]) -> Column:
    """Return the 1-based index of ``value`` in ``allowed_values``, ignoring case; null if absent."""
    lowercase_values = lit([allowed.lower() for allowed in allowed_values])
    return nullifzero(array_position(lowercase_values, lower(value))).cast("int")


def canonicalize_value(value: Column, allowed_values: Sequence[str]) -> Column:
    """Normalize ``value`` to its casing in ``allowed_values``, leaving unknown values unchanged."""
    return coalesce(
        get(
            lit(list(allowed_values)), allowed_value_position(value, allowed_values) - 1
        ),
        value,
    )


def month_start(date_col: Column | str = "service_date") -> Column:
    """Truncate ``date_col`` to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Count calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers as decimals and round once, with ties rounded away from zero.

    Floating-point error can put a tie just below the midpoint, and decimal ``avg`` rounds twice.
    """
    return F.round(
        numerator.cast("decimal(19,0)") / denominator.cast("decimal(19,0)"), scale
    )


def minutes_to_hours(minutes: Column) -> Column:
    """Convert integer minutes to hours, rounded to two decimal places."""
    return rounded_ratio(minutes, lit(60), 2).cast("double")


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR. An empty sequence evaluates to false."""
    return reduce(or_, conditions, lit(False))


def any_null(column_names: Sequence[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of([col(name).isNull() for name in column_names])


def first_matching_case(cases: Mapping[str, Column], default: Column | str) -> Column:
    """Return the label of the first case whose condition is true, or ``default`` if none is."""
    branches = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*branches, lit(default))
