"""Reusable column expressions.

Money stays DECIMAL until the final projection: a line total is
quantity x DECIMAL(10,2) = DECIMAL(21,2) and its sums are exact, so results do
not depend on partitioning or summation order. Only outputs become DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price, exact; null when either side is null."""
    return F.col(quantity) * F.col(unit_price)


def is_counted_status(excluded_status: str, status: str = "status") -> Column:
    """True unless the status is exactly the excluded one; null statuses count."""
    return ~F.col(status).eqNullSafe(F.lit(excluded_status))


def within_quantity_cap(quantity_max: int, quantity: str = "quantity") -> Column:
    """quantity <= cap; a null quantity is false (dropped by a filter)."""
    return F.col(quantity) <= F.lit(quantity_max)


def revenue_sum(amount: str = "line_total") -> Column:
    """Exact sum of decimal amounts; nulls add nothing and an all-null group is 0."""
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,2)"))


def money(c: Column | str) -> Column:
    """An exact decimal amount as DOUBLE, the output type of every revenue."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def month_start(date_col: str) -> Column:
    """First day of the date's month; null stays null."""
    return F.trunc(F.col(date_col), "month")


def count_true(cond: Column) -> Column:
    """Number of rows where cond is true (null counts as not true)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def ntz_literal(value) -> Column:
    """A naive datetime as a TIMESTAMP_NTZ literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
