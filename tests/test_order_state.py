"""Figures that depend on what was known when: month ends, past days and past runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import accounts, order_state
from orderlens.operators.baskets import products_bought_together
from orderlens.operators.lines import valid_lines
from orderlens.plans.backfill import backfill_missed_orders
from orderlens.sources import ledger as ledger_io
from orderlens.sources import schemas
from orderlens.sources.tables import load_tables

from .compare import rows_of
from .fixtures import bundle, edge_case_tables

D, T = dt.date, dt.datetime


def shop(spark, orders, items):
    products = [(1, "Book", "Books", Decimal("10.00")), (2, "Gift", "Gifts", None)]
    return bundle(spark, [(1, "A", None, None, None)], products, orders, items)


def test_late_rows_are_added_and_cancelled_ones_removed(spark):
    may = D(2024, 5, 20)
    tables = shop(spark, [
        (1, 1, may, "shipped", T(2024, 5, 20)), (1, 1, may, "cancelled", T(2024, 6, 2)),
        (2, 1, may, "shipped", T(2024, 6, 1)),
        (3, 1, may, "shipped", T(2024, 5, 31, 23, 59)),
        (4, 1, None, "shipped", T(2024, 5, 20)),
    ], [(i, order, 1, i, at) for i, order, at in [(1, 1, T(2024, 5, 20)), (2, 2, T(2024, 5, 20)), (3, 3, T(2024, 5, 21)), (4, 3, T(2024, 6, 7)), (5, 4, T(2024, 5, 1))]])
    assert rows_of(order_state.month_close_restatement(tables)) == [(D(2024, 5, 1), 40.0, 60.0, 10.0, 90.0)]


def test_restated_months_add_up(spark, small_dir):
    months = order_state.month_close_restatement(load_tables(spark, small_dir)).collect()
    assert all(r["current_revenue"] == pytest.approx(r["reported_revenue"] + r["added_revenue"] - r["removed_revenue"]) for r in months)


def test_history_has_a_period_for_every_past_state(spark):
    day = D(2024, 5, 1)
    tables = shop(spark, [
        (1, 1, day, "shipped", T(2024, 5, 2)), (1, 1, day, "cancelled", T(2024, 5, 9)),
        (2, 1, day, "processing", T(2024, 5, 4)), (2, 1, day, "shipped", T(2024, 5, 6)), (2, 7, day, "shipped", T(2024, 5, 10)),
        (3, 1, day, "shipped", T(2024, 5, 4, 1)), (3, 1, day, "cancelled", T(2024, 5, 4, 2)),
    ] * 2, [(1, 1, 1, 1, T(2024, 5, 1)), (2, 2, 1, 2, T(2024, 5, 5)), (3, 3, 1, 1, T(2024, 5, 4)), (4, 2, 2, 1, T(2024, 5, 8))] * 2)
    assert set(rows_of(order_state.customer_summary_history(tables))) == {
        (1, D(2024, 5, 2), D(2024, 5, 4), 1, 10.0),
        (1, D(2024, 5, 5), D(2024, 5, 8), 2, 30.0),
        (1, D(2024, 5, 9), D(2024, 5, 9), 1, 20.0),
        (1, D(2024, 5, 10), None, 0, 0.0),
        (7, D(2024, 5, 10), None, 1, 20.0),
    }


def test_a_backfill_repeats_without_copies_and_keeps_the_bookmark(spark, small_dir, scratch):
    tables, ledger = load_tables(spark, small_dir), f"{small_dir}/run_ledger.parquet"
    before = ledger_io.last_success_watermark(spark, ledger)
    once = rows_of(backfill_missed_orders(spark, tables, ledger, f"{scratch}/summary"))
    assert rows_of(backfill_missed_orders(spark, tables, ledger, f"{scratch}/summary")) == once
    assert spark.read.parquet(f"{scratch}/summary").count() == len(once)
    assert ledger_io.last_success_watermark(spark, ledger) == before


def test_without_any_run_only_sales_without_a_date_are_missed(spark):
    tables = shop(spark, [(1, 1, None, "shipped", T(2024, 5, 2)), (2, 1, D(2024, 5, 1), "shipped", T(2024, 5, 2))],
                  [(1, 1, 1, 1, T(2024, 5, 1)), (2, 2, 1, 2, T(2024, 5, 5))])
    ledger = spark.createDataFrame([(T(2024, 5, 3), None, None, "failed")], schemas.RUN_LEDGER)
    assert rows_of(order_state.missed_sales(tables, ledger)) == [(1, 1, 10.0)]


@pytest.mark.parametrize("large_order", [300, 1])
def test_pairs_equal_brute_force_however_large_orders_are_split(spark, tiny_dir, large_order):
    tables = load_tables(spark, tiny_dir)
    lines = valid_lines(tables)
    baskets = {}
    for r in lines.select("order_id", "product_id").collect():
        baskets.setdefault(r["order_id"], set()).add(r["product_id"])
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = products_bought_together(lines.unionByName(lines), tables, large_order=large_order).collect()
    assert {(r["product_a"], r["product_b"]): (r["orders_together"], r["orders_a"], r["orders_b"]) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()
    }
    assert all(r["lift"] == pytest.approx(r["orders_together"] * len(baskets) / (r["orders_a"] * r["orders_b"])) for r in found)


def test_accounts_with_one_address_are_one_person(spark):
    tables = edge_case_tables(spark)
    emails = F.create_map(*[F.lit(x) for pair in {1: " X@shop.test", 2: "x@SHOP.test ", 3: "", 4: " ", 5: "y@shop.test"}.items() for x in pair])
    customers = tables.customers.withColumn("email", emails[F.col("customer_id").cast("int")])
    persons = accounts.person_map(customers.unionByName(customers))
    assert rows_of(persons) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]
    totals = accounts.person_totals(persons, valid_lines(tables), tables)
    assert rows_of(totals) == [(1, 2, 3, 300.0), (3, 1, 1, 31.0), (4, 1, 1, 7.0), (5, 1, 0, 0.0)]
