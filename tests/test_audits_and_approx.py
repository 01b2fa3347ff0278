"""Audits find planted violations; sketches stay within their stated error."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.operators import approx, audits
from orderlens.operators import lines as line_ops
from orderlens.operators import summaries

from .fixtures import bundle

AT = dt.datetime(2024, 1, 1, 12)


def planted(spark):
    """Made-up raw rows with one violation of each kind."""
    customers = [
        (1, "A", "a@shop.test", "Town", dt.date(2020, 1, 1)),
        (1, "A", "a@shop.test", "Town", dt.date(2020, 1, 1)),
        (2, None, "A@shop.test", None, dt.date(2020, 1, 1)),
        (3, "x" * 101, "c@shop.test", " town", None),
    ]
    products = [(1, "P", "Books", Decimal("1.00")), (2, "Q", None, Decimal("0.00")), (3, "R", "Garden", None)]
    orders = [
        (10, 1, dt.date(2024, 1, 1), "completed", AT),
        (10, 1, dt.date(2024, 1, 1), "completed", AT),
        (10, 1, dt.date(2024, 1, 1), "shipped", AT + dt.timedelta(days=1)),
        (11, 9, None, "on_hold", AT),
        (12, None, dt.date(2024, 1, 2), None, AT),
    ]
    items = [
        (100, 10, 1, 1, AT), (100, 10, 1, 1, AT), (101, 99, 1, 1, AT), (102, 10, None, 1, AT),
        (103, 10, 8, 1, AT), (104, 10, 1, None, AT), (105, 10, 1, 0, AT), (106, 10, 1, 101, AT),
        (107, 10, 2, 5, AT),
    ]
    return bundle(spark, customers, products, orders, items)


def as_dict(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_unique_keys(spark):
    got = as_dict(audits.audit_unique_keys(planted(spark)), "table_name", "column_name")
    assert got[("shop_customers", "customer_id")]["surplus_rows"] == 1
    assert got[("shop_customers", "email")]["duplicated_values"] == 1  # case differs for A@: not a repeat
    assert got[("shop_orders", "order_id")]["surplus_rows"] == 2
    assert got[("shop_order_items", "item_id")]["duplicated_values"] == 1
    assert got[("shop_products", "product_id")]["surplus_rows"] == 0


def test_required_foreign_keys_positive_bounds(spark):
    t = planted(spark)
    req = as_dict(audits.audit_required(t), "table_name", "column_name")
    assert req[("shop_customers", "customer_name")]["null_rows"] == 1
    assert req[("shop_orders", "status")]["null_rows"] == 1
    assert ("shop_customers", "city") not in req
    fk = as_dict(audits.audit_foreign_keys(t), "child_table", "child_column")
    assert fk[("shop_orders", "customer_id")]["orphan_rows"] == 1
    assert fk[("shop_order_items", "order_id")]["orphan_rows"] == 1
    assert fk[("shop_order_items", "product_id")]["orphan_values"] == 1
    pos = as_dict(audits.audit_positive(t), "table_name", "column_name")
    assert pos[("shop_products", "unit_price")]["violations"] == 1
    assert pos[("shop_order_items", "quantity")]["violations"] == 1
    bounds = as_dict(audits.audit_type_bounds(t), "table_name", "column_name")
    assert bounds[("shop_customers", "customer_name")]["violations"] == 1
    assert bounds[("shop_products", "unit_price")]["bound"] == "decimal(10,2)"
    assert [r["status"] for r in audits.audit_allowed_values(t.orders).collect()] == ["on_hold"]


def test_input_audit_report_blocks_on_any_violation(spark):
    report = audits.input_audit_report(planted(spark))
    rules = {r["rule"] for r in report.collect()}
    assert rules == {"unique", "not_null", "foreign_key", "positive", "allowed_values", "max_length"}
    assert report.where("violations > 0 AND NOT blocking").count() == 0
    assert report.where(F.col("blocking")).count() > 0


def test_quarantine_lines_first_reason_and_clean_ids_unique(spark):
    marked = audits.quarantine_lines(planted(spark))
    reasons = sorted((r["item_id"], r["reason"] or "") for r in marked.collect())
    assert reasons == [
        (100, ""), (100, "duplicate"), (101, "unknown_order"), (102, "missing_product"),
        (103, "unknown_product"), (104, "missing_quantity"), (105, "non_positive_quantity"),
        (106, "over_cap"), (107, ""),
    ]


def landed(tables, folder):
    """The made-up rows as the files that reports read."""
    for name in ("customers", "products", "orders"):
        getattr(tables, name).write.parquet(f"{folder}/shop_{name}.parquet")
    tables.items.write.parquet(f"{folder}/shop_order_items.parquet")
    return folder


def test_quarantine_lines_report_holds_clean_and_quarantined_rows(spark, scratch):
    report = catalog.quarantine_invalid_lines(spark, landed(planted(spark), scratch))
    assert report.columns == ["item_id", "order_id", "product_id", "quantity", "reason"]
    marked = audits.quarantine_lines(planted(spark))
    assert sorted(report.collect(), key=repr) == sorted(marked.collect(), key=repr)


def test_quarantine_orders_keeps_status_updates(spark):
    marked = audits.quarantine_orders(planted(spark))
    reasons = sorted((r["order_id"], r["status"] or "", r["reason"] or "") for r in marked.collect())
    assert reasons == [
        (10, "completed", ""), (10, "completed", "duplicate"), (10, "shipped", ""),
        (11, "on_hold", "unknown_customer"), (12, "", "missing_customer"),
    ]


def test_quarantine_orders_report_holds_clean_and_quarantined_rows(spark, scratch):
    report = catalog.quarantine_invalid_orders(spark, landed(planted(spark), scratch))
    assert report.columns == ["order_id", "customer_id", "order_date", "status", "ingested_at", "reason"]
    marked = audits.quarantine_orders(planted(spark))
    assert sorted(report.collect(), key=repr) == sorted(marked.collect(), key=repr)


@pytest.fixture(scope="module")
def exact(spark, small_dir):
    from orderlens.sources.tables import load_tables

    lines = line_ops.valid_lines(load_tables(spark, small_dir))
    return lines


def test_distinct_estimates_within_five_percent(spark, exact):
    est = approx.approx_distinct_by(exact, "product_id", "customer_id", "e")
    true = exact.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n"))
    joined = est.join(true, "product_id", "full_outer").collect()
    assert all(r["e"] is not None and r["n"] is not None for r in joined)
    assert all(abs(r["e"] - r["n"]) <= 0.05 * r["n"] for r in joined)


def test_quantiles_within_rank_band(spark, exact):
    revenue = sorted(r["total_revenue"] for r in summaries.customer_revenue(exact).collect())
    n = len(revenue)
    for r in approx.approx_revenue_quantiles(summaries.customer_revenue(exact)).collect():
        ranks = [i + 1 for i, v in enumerate(revenue) if v == r["revenue"]]
        assert any(abs(k - r["p"] * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_products_hold_one_percent(spark, exact):
    n = exact.count()
    got = {r["product_id"]: r["lines_estimate"] for r in approx.heavy_products(exact).collect()}
    counts = {r["product_id"]: r["count"] for r in exact.groupBy("product_id").count().collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.01 * n}
    assert 7 in got


def test_stratified_sample_laws(spark, small_dir):
    one = catalog.order_audit_sample(spark, small_dir)
    two = catalog.order_audit_sample(spark, small_dir)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))
    from orderlens.sources.tables import load_tables

    orders = load_tables(spark, small_dir).orders
    available = {
        r["status"]: r["n"] for r in orders.groupBy("status").agg(F.count_distinct("order_id").alias("n")).collect()
    }
    drawn = {}
    for r in one.collect():
        drawn[r["status"]] = drawn.get(r["status"], 0) + 1
    assert drawn == {s: min(50, n) for s, n in available.items()}
    assert one.distinct().count() == one.count()
    real = orders.select(F.col("status").alias("s"), F.col("order_id").alias("o"))
    cond = F.col("status").eqNullSafe(F.col("s")) & (F.col("order_id") == F.col("o"))
    assert one.join(real, cond, "left_anti").count() == 0


def test_large_group_of_copies_is_spread_and_exact(spark):
    from orderlens.operators.audits import _mark_copies

    # Made-up rows: one row copied 2,500 times, and two single rows.
    rows = [(1, "x")] * 2500 + [(2, "y"), (3, None)]
    df = spark.createDataFrame(rows, "id int, v string")
    marked = _mark_copies(df, per_task=300)
    got = {(r["id"], r["_copy"]): r["n"] for r in marked.groupBy("id", "_copy").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, False): 1, (1, True): 2499, (2, False): 1, (3, False): 1}


EXACT_DISTINCT = {
    "approx_distinct_buyers_per_product": (
        "buyers_estimate",
        "SELECT product_id AS k, count(DISTINCT customer_id) AS n FROM valid "
        "WHERE product_id IS NOT NULL GROUP BY 1",
    ),
    "approx_monthly_active_customers": (
        "active_estimate",
        "SELECT date_trunc('month', order_date)::DATE AS k, count(DISTINCT customer_id) AS n "
        "FROM valid WHERE order_date IS NOT NULL GROUP BY 1",
    ),
    "approx_customer_order_count": (
        "orders_estimate",
        "SELECT customer_id AS k, count(DISTINCT order_id) AS n FROM valid "
        "WHERE customer_id IS NOT NULL GROUP BY 1",
    ),
}


def test_small_groups_are_counted_exactly(spark):
    # Made-up lines: 3,000 customers with ten distinct orders each, where a
    # single lost order would already be a 10% error.
    lines = spark.range(0, 30_000, 1, 8).select(
        (F.col("id") % 3000).alias("customer_id"), F.col("id").alias("order_id")
    )
    est = approx.approx_distinct_by(lines, "customer_id", "order_id", "e")
    counts = [r["e"] for r in est.collect()]
    assert len(counts) == 3000
    assert all(c == 10.0 for c in counts)
