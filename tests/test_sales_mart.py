"""The sales mart: one clean row per sale, everything else in quarantine, and a summary that loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.plans.mart import build_sales_mart
from orderlens.sources.sinks import read_csv
from orderlens.sources.tables import load_tables

from .compare import rows_of
from .fixtures import bundle

D, T = dt.date, dt.datetime


def small_shop(spark, copies=1):
    """Rows made up for the tests; each breaks one rule at most."""
    day, at = D(2024, 5, 1), T(2024, 5, 1, 12)
    later = T(2024, 5, 3)
    customers = [(1, "A", "a@shop.test", None, day), (2, None, "b@shop.test", None, day)]
    products = [(1, "Book", "Books", Decimal("10.00")), (2, "Gift", "Books", Decimal("0.00")), (3, "Misc", None, Decimal("1.00"))]
    orders = [
        (10, 1, day, "processing", at), (10, 1, day, "shipped", later),
        (11, 1, day, "shipped", at), (11, 1, day, "cancelled", later),
        (12, 2, day, "shipped", at), (13, 1, None, "shipped", at), (14, 1, day, "on_hold", at), (15, 9, day, "shipped", at), (16, None, day, None, at),
    ]
    lines = [(10, 1, 2), (11, 1, 1), (12, 1, 1), (13, 1, 1), (14, 1, 1), (15, 1, 1), (16, 1, 1), (99, 1, 1),
             (10, 2, 1), (10, 3, 1), (10, None, 1), (10, 1, None), (10, 1, 0), (10, 1, 101), (10, 1, 100)]
    items = [(100 + i, order, product, quantity, at) for i, (order, product, quantity) in enumerate(lines)]
    return bundle(spark, customers * copies, products, orders * copies, items * copies)


def test_only_clean_lines_are_sales_and_the_rest_has_a_reason(spark, scratch):
    sales = build_sales_mart(small_shop(spark, copies=3), scratch)
    assert sorted((r["item_id"], r["status"], r["line_total"]) for r in sales.collect()) == [
        (100, "shipped", Decimal("20.00")), (114, "shipped", Decimal("1000.00")),
    ]
    reasons = {r["item_id"] - 100: r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine/sale_lines").collect()}
    assert reasons == {
        1: "cancelled", 2: "unknown_or_unclean_customer", 3: "missing_date", 4: "unknown_status", 5: "unknown_or_unclean_customer",
        6: "missing_customer", 7: "unknown_order", 8: "unknown_or_unclean_product", 9: "unknown_or_unclean_product",
        10: "missing_product", 11: "missing_quantity", 12: "non_positive_quantity", 13: "over_cap",
    }
    kept = {name: spark.read.parquet(f"{scratch}/{name}").count() for name in ("customers", "products")}
    left_out = {name: {r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine/{name}").collect()} for name in kept}
    assert kept == {"customers": 1, "products": 1}
    assert left_out == {"customers": {"missing_name"}, "products": {"non_positive_price", "missing_category"}}


def test_the_summary_passes_its_checks_and_is_loaded(spark, small_dir, scratch):
    tables = load_tables(spark, small_dir)
    sales = build_sales_mart(tables, scratch)
    summary = spark.read.parquet(f"{scratch}/customer_summary")
    assert summary.count() == sales.select("customer_id").distinct().count() > 0
    assert rows_of(read_csv(spark, f"{scratch}/customer_summary.csv", summary.schema)) == rows_of(summary)
    lines = tables.items.select("item_id").distinct().count()
    assert sales.count() + spark.read.parquet(f"{scratch}/quarantine/sale_lines").count() == lines


def test_repeated_deliveries_change_nothing(spark, scratch):
    once = rows_of(build_sales_mart(small_shop(spark), f"{scratch}/a"))
    again = small_shop(spark, copies=2)
    again.items = again.items.orderBy(F.desc("item_id"))
    assert rows_of(build_sales_mart(again, f"{scratch}/b")) == once
