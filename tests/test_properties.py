"""Random small shop tables: the summary equals a brute-force computation, and
the laws between reports hold on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.operators import lines as line_ops
from orderlens.operators import summaries

from .fixtures import bundle

AT = dt.datetime(2024, 1, 1)
STATUSES = st.sampled_from(["completed", "shipped", "cancelled", "Cancelled", None, "on_hold"])
CATEGORIES = st.sampled_from(["Books", "Garden", "books", " Books", None])

customers_st = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["A", "B", "", None])), max_size=8
)
products_st = st.lists(
    st.tuples(st.integers(1, 5), CATEGORIES, st.sampled_from([Decimal("1.50"), Decimal("10.00"), Decimal("-2.00"), None])),
    max_size=7,
)
orders_st = st.lists(st.tuples(st.integers(1, 8), st.one_of(st.none(), st.integers(1, 7)), STATUSES), max_size=12)
items_st = st.lists(
    st.tuples(st.integers(1, 9), st.one_of(st.none(), st.integers(1, 6)),
              st.one_of(st.none(), st.integers(-1, 102))),
    max_size=20,
)


def brute_force(customers, products, orders, items):
    """Customer summary computed row by row in Python, as the rules state it."""
    lines = []
    for order_id, product_id, quantity in items:
        for o_id, customer_id, status in orders:
            if o_id != order_id:
                continue
            for p_id, category, price in products:
                if product_id is None or p_id != product_id:
                    continue
                if status == "cancelled" or quantity is None or quantity > 100:
                    continue
                total = None if price is None else quantity * price
                lines.append((customer_id, order_id, category, total))
    totals, orders_of, by_cat = defaultdict(Decimal), defaultdict(set), defaultdict(Decimal)
    for customer_id, order_id, category, total in lines:
        if customer_id is None:
            continue
        totals[customer_id] += total or 0
        orders_of[customer_id].add(order_id)
        if category is not None:
            by_cat[(customer_id, category)] += total or 0
    top = {}
    for (customer_id, category), revenue in sorted(by_cat.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])):
        top.setdefault(customer_id, category)
    out = []
    for customer_id, name in customers:
        if customer_id in totals and customer_id in top:
            revenue = float(totals[customer_id])
            n = len(orders_of[customer_id])
            out.append((customer_id, name, n, revenue, revenue / n, top[customer_id]))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(customers_st, products_st, orders_st, items_st)
def test_summary_equals_brute_force(spark, customers, products, orders, items):
    products = list({p[0]: p for p in products}.values())  # product ids are unique
    tables = bundle(
        spark,
        [(c, n, None, None, None) for c, n in customers],
        [(p, "x", cat, price) for p, cat, price in products],
        [(o, c, None, s, AT) for o, c, s in orders],
        [(k, o, p, q, AT) for k, (o, p, q) in enumerate(items)],
    )
    got = summaries.customer_summary(line_ops.valid_lines(tables), tables).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == brute_force(customers, products, orders, items)


def test_disjoint_landing_batches_add_up_to_the_full_refresh(spark, small_dir):
    batches = catalog.incremental_landing_batches(spark, small_dir)
    per_customer = batches.groupBy("customer_id").agg(F.sum("total_revenue").alias("r"))
    full = catalog.customer_totals(spark, small_dir)
    # Every order row of these tables lands before the last daily run.
    mismatch = full.join(per_customer, "customer_id", "full_outer").where(
        F.abs(F.coalesce(F.col("r"), F.lit(0.0)) - F.coalesce(F.col("total_revenue"), F.lit(0.0))) > 1e-6
    )
    assert mismatch.count() == 0


def test_cancelled_orders_change_nothing(spark, small_dir):
    from orderlens.sources.tables import load_tables

    tables = load_tables(spark, small_dir)
    without = tables.with_orders(tables.orders.where(~F.col("status").eqNullSafe("cancelled")))
    a = summaries.customer_totals(line_ops.valid_lines(tables))
    b = summaries.customer_totals(line_ops.valid_lines(without))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_laws(spark, small_dir):
    lines = catalog.valid_order_lines(spark, small_dir)
    units = lines.agg(F.sum("quantity")).first()[0]
    assert catalog.category_summary(spark, small_dir).agg(F.sum("units")).first()[0] == units
    distinct_orders = lines.select("order_id").distinct().count()
    assert catalog.basket_size_histogram(spark, small_dir).agg(F.sum("orders")).first()[0] == distinct_orders
    pivot = catalog.customer_category_pivot(spark, small_dir)
    cols = [c for c in pivot.columns if c != "customer_id"]
    totals = catalog.customer_totals(spark, small_dir).select("customer_id", "total_revenue")
    mismatch = pivot.join(totals, "customer_id").where(
        F.abs(sum(F.col(c) for c in cols) - F.col("total_revenue")) > 1e-6
    )
    assert mismatch.count() == 0
    trim = catalog.iterative_outlier_trim(spark, small_dir).where("flagged_round = 1").select("customer_id")
    flagged = catalog.outlier_rows(spark, small_dir).select("customer_id")
    assert trim.exceptAll(flagged).count() == 0 and flagged.exceptAll(trim).count() == 0
    rollup = catalog.category_month_rollup(spark, small_dir)
    by_level = {r["level"]: r["r"] for r in rollup.groupBy("level").agg(F.sum("revenue").alias("r")).collect()}
    assert abs(by_level["month_category"] - by_level["total"]) < 1e-6
    assert abs(by_level["month"] - by_level["total"]) < 1e-6
