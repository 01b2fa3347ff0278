"""Late-landing orders on hand-built rows."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import reports
from orderlens.sources import schemas

D = dt.date
T = dt.datetime


def test_orders_landing_after_their_date(spark):
    # Made-up order rows.
    rows = [
        (1, 1, D(2024, 1, 5), "processing", T(2024, 1, 5, 9)),    # same day
        (1, 1, D(2024, 1, 5), "processing", T(2024, 1, 5, 9)),    # exact copy
        (2, 1, D(2024, 1, 6), "processing", T(2024, 1, 7, 23)),   # next day: not late
        (3, 2, D(2024, 1, 10), "processing", T(2024, 1, 10, 8)),
        (3, 2, D(2024, 1, 10), "shipped", T(2024, 2, 20, 8)),     # lands again 41 days on
        (4, 2, D(2024, 1, 31), "processing", T(2024, 2, 3, 0)),   # 3 days: late
        (5, 3, D(2024, 2, 9), "completed", T(2024, 2, 1, 12)),    # dated after landing
        (6, 3, None, "completed", T(2024, 2, 1, 12)),             # no date
    ]
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    got = sorted(tuple(r) for r in reports.late_landing_orders(orders, 1).collect())
    assert got == [
        (D(2024, 1, 1), 4, 2, 0.5, 41, 0),
        (D(2024, 2, 1), 1, 0, 0.0, -8, 1),
    ]
