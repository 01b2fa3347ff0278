"""Ingested copies hold every raw row and serve as a data folder themselves."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import lines as line_ops
from orderlens.operators import summaries
from orderlens.plans import jobs
from orderlens.sources.tables import load_tables, orders_since

from .compare import rows_of


def test_copies_give_the_same_results_and_prune_months(spark, tiny_dir, scratch):
    counts = {r["table_name"]: r for r in jobs.ingest_raw_tables(spark, tiny_dir, scratch).collect()}
    assert set(counts) == {"shop_customers", "shop_products", "shop_orders", "shop_order_items", "run_ledger"}
    assert all(r["rows_read"] == r["rows_written"] for r in counts.values())
    raw, copies = load_tables(spark, tiny_dir), load_tables(spark, scratch)

    def summary(tables):
        return summaries.customer_summary(line_ops.valid_lines(tables), tables)

    assert rows_of(summary(copies)) == rows_of(summary(raw))
    since = orders_since(copies.orders, dt.datetime(2025, 10, 29, 2))
    plan = since._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert rows_of(since.drop("order_month")) == rows_of(orders_since(raw.orders, dt.datetime(2025, 10, 29, 2)))
    assert spark.read.parquet(f"{scratch}/input_audit").count() > 0
