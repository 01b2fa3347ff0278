"""Small hand-built shop tables for rule tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.sources import schemas
from orderlens.sources.tables import ShopTables

D = dt.date
T = dt.datetime


def bundle(spark: SparkSession, customers, products, orders, items) -> ShopTables:
    return ShopTables(
        customers=spark.createDataFrame(customers, schemas.CUSTOMERS),
        products=spark.createDataFrame(products, schemas.PRODUCTS),
        orders=spark.createDataFrame(orders, schemas.ORDERS),
        items=spark.createDataFrame(items, schemas.ORDER_ITEMS),
    )


def edge_case_tables(spark: SparkSession) -> ShopTables:
    """Ties, boundaries, null status and category, unknown keys, cancelled orders."""
    customers = [(i, name, f"{name.lower()}@shop.test", None, D(2020, 1, 1)) for i, name in
                 [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")]]
    products = [
        (1, "Book", "Books", Decimal("10.00")),
        (2, "Game", "Games", Decimal("20.00")),
        (3, "Tool", "Tools", Decimal("2.50")),
        (4, "Misc", None, Decimal("7.00")),
    ]
    at = T(2024, 1, 1, 12, 0)
    orders = [
        (10, 1, D(2024, 1, 1), "completed", at),
        (11, 1, D(2024, 1, 3), "shipped", at),
        (12, 1, D(2024, 1, 3), "cancelled", at),
        (20, 2, D(2024, 1, 2), "processing", at),
        (21, 2, D(2024, 1, 3), "completed", at),
        (30, 3, D(2024, 1, 3), None, at),
        (40, 4, D(2024, 1, 3), "completed", at),
        (90, 9, D(2024, 1, 3), "completed", at),
    ]
    rows = [
        (10, 2, 1), (10, 3, 101), (11, 1, 2), (12, 2, 5), (20, 3, 100), (20, 1, 1),
        (20, 8, 1), (21, 1, 101), (30, 1, 1), (30, 4, 3), (40, 4, 1), (90, 1, 1), (99, 1, 1),
    ]
    items = [(100 + k, o, p, q, at) for k, (o, p, q) in enumerate(rows)]
    return bundle(spark, customers, products, orders, items)


def revenue_frame(spark: SparkSession, revenues: list[float]):
    """customer_id 1..n with the given total_revenue values."""
    return spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(revenues)], "customer_id bigint, total_revenue double"
    )
