"""Column expressions shared by the operators (all built-in, JVM-side)."""

from orderlens.functions.columns import (
    is_counted_status,
    line_total,
    money,
    month_start,
    revenue_sum,
    within_quantity_cap,
)

__all__ = [
    "is_counted_status",
    "line_total",
    "money",
    "month_start",
    "revenue_sum",
    "within_quantity_cap",
]
