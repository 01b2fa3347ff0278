"""First-purchase cohort retention on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.operators import lines as line_ops
from orderlens.operators import reports

from .fixtures import bundle

D = dt.date
AT = dt.datetime(2024, 1, 1, 12)


def test_cohorts_count_customers_by_months_since_first_purchase(spark):
    # Made-up shop rows.
    customers = [(i, f"C{i}", f"c{i}@shop.test", None, D(2020, 1, 1)) for i in (1, 2, 3, 4, 5)]
    products = [(1, "Book", "Books", Decimal("10.00"))]
    orders = [
        (10, 1, D(2023, 12, 5), "completed", AT),   # customer 1: December, then January
        (11, 1, D(2024, 1, 20), "shipped", AT),
        (12, 1, D(2024, 1, 21), "completed", AT),   # second January order counts once
        (20, 2, D(2023, 11, 2), "cancelled", AT),   # cancelled: 2's cohort is December
        (21, 2, D(2023, 12, 9), None, AT),          # null status counts
        (22, 2, D(2024, 3, 1), "completed", AT),
        (30, 3, None, "completed", AT),             # no date: not in any cohort
        (31, 3, D(2024, 1, 2), "completed", AT),
        (40, 4, D(2024, 2, 2), "completed", AT),    # only an oversized line: no cohort
        (50, None, D(2024, 1, 2), "completed", AT),  # no customer
    ]
    items = [
        (100, 10, 1, 1, AT), (101, 11, 1, 1, AT), (102, 12, 1, 1, AT),
        (103, 20, 1, 1, AT), (104, 21, 1, 1, AT), (105, 22, 1, 1, AT),
        (106, 30, 1, 1, AT), (107, 31, 1, 1, AT),
        (108, 40, 1, 101, AT), (109, 50, 1, 1, AT),
    ]
    tables = bundle(spark, customers, products, orders, items)
    out = reports.purchase_cohort_retention(line_ops.valid_lines(tables))
    assert out.columns == ["cohort_month", "months_since_first", "customers", "cohort_customers", "retention"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (D(2023, 12, 1), 0, 2, 2, 1.0),
        (D(2023, 12, 1), 1, 1, 2, 0.5),
        (D(2023, 12, 1), 3, 1, 2, 0.5),
        (D(2024, 1, 1), 0, 1, 1, 1.0),
    ]


def test_repeat_purchase_intervals_count_gaps_between_distinct_dates(spark):
    # Made-up shop rows.
    customers = [(i, f"C{i}", f"c{i}@shop.test", None, D(2020, 1, 1)) for i in (1, 2, 3)]
    products = [(1, "Book", "Books", Decimal("10.00"))]
    orders = [
        (10, 1, D(2024, 1, 1), "completed", AT),
        (11, 1, D(2024, 1, 1), "completed", AT),   # same day: one date
        (12, 1, D(2024, 1, 4), "completed", AT),
        (13, 1, D(2024, 1, 5), None, AT),
        (20, 2, D(2023, 12, 31), "completed", AT),  # across the year end
        (21, 2, D(2024, 1, 1), "completed", AT),
        (22, 2, D(2024, 1, 9), "cancelled", AT),   # cancelled: not a purchase
        (23, 2, None, "completed", AT),            # no date
        (30, 3, D(2024, 1, 2), "completed", AT),   # one date: no gap
    ]
    items = [(100 + n, o[0], 1, 1, AT) for n, o in enumerate(orders)]
    tables = bundle(spark, customers, products, orders, items)
    out = reports.repeat_purchase_intervals(line_ops.valid_lines(tables))
    assert out.columns == ["gap_days", "gaps", "customers"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 2), (3, 1, 1)]
