"""Summary semantics on hand-built rows: filters, ties, nulls, unknown keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators import lines as line_ops
from orderlens.operators import summaries
from orderlens.plans import jobs
from orderlens.sources.tables import ShopTables

from .fixtures import edge_case_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_summary_edge_cases(spark):
    tables = edge_case_tables(spark)
    lines = line_ops.valid_lines(tables)
    got = rows(
        summaries.customer_summary(lines, tables),
        "customer_id", "customer_name", "total_orders", "total_revenue", "avg_order_value", "top_category",
    )
    assert got == [
        (1, "A", 2, 40.0, 20.0, "Books"),
        (2, "B", 1, 260.0, 260.0, "Tools"),
        (3, "C", 1, 31.0, 31.0, "Books"),
    ]


def test_batch_summary_keeps_customer_without_category(spark):
    tables = edge_case_tables(spark)
    got = rows(jobs.batch_summary(tables), "customer_id", "total_orders", "total_revenue")
    assert got == [(1, 2, 40.0), (2, 1, 260.0), (3, 1, 31.0), (4, 1, 7.0)]


def reduced_tables(spark, status, quantity):
    """The minimal layout callers may pass: only the columns the rules use,
    a `name` column and an integer price."""
    return ShopTables(
        customers=spark.createDataFrame([(1, "A")], "customer_id bigint, name string"),
        products=spark.createDataFrame([(1, "Books", 10)], "product_id bigint, category string, unit_price bigint"),
        orders=spark.createDataFrame([(1, 1, status)], "order_id bigint, customer_id bigint, status string"),
        items=spark.createDataFrame([(1, 1, quantity)], "order_id bigint, product_id bigint, quantity bigint"),
    )


def test_cancelled_only_order_gives_no_rows(spark):
    tables = reduced_tables(spark, "cancelled", 1)
    assert summaries.customer_summary(line_ops.valid_lines(tables), tables).count() == 0


def test_oversized_quantity_gives_no_rows(spark):
    tables = reduced_tables(spark, "shipped", 101)
    assert summaries.customer_summary(line_ops.valid_lines(tables), tables).count() == 0


def test_reduced_layout_valid_order_is_summarised(spark):
    tables = reduced_tables(spark, "shipped", 3)
    got = rows(summaries.customer_summary(line_ops.valid_lines(tables), tables),
               "customer_id", "customer_name", "total_orders", "total_revenue", "top_category")
    assert got == [(1, "A", 1, 30.0, "Books")]


def test_name_column_may_be_called_name(spark):
    tables = edge_case_tables(spark)
    tables.customers = tables.customers.withColumnRenamed("customer_name", "name")
    got = rows(summaries.customer_summary(line_ops.valid_lines(tables), tables), "customer_id", "customer_name")
    assert got == [(1, "A"), (2, "B"), (3, "C")]


def test_repeated_rows_multiply_and_customer_copies_repeat(spark):
    tables = edge_case_tables(spark)
    tables.orders = tables.orders.unionByName(tables.orders.where("order_id = 11"))
    tables.customers = tables.customers.unionByName(tables.customers.where("customer_id = 3"))
    summary = summaries.customer_summary(line_ops.valid_lines(tables), tables)
    assert rows(summary.where("customer_id = 1"), "total_orders", "total_revenue") == [(2, 60.0)]
    assert summary.where("customer_id = 3").count() == 2


def test_parameters_change_the_filters(spark):
    tables = edge_case_tables(spark)
    params = JobParams(excluded_status="shipped", quantity_max=101)
    totals = summaries.customer_totals(line_ops.valid_lines(tables, params))
    got = {r["customer_id"]: r["total_revenue"] for r in totals.collect()}
    # Order 11 (shipped) drops, order 12 (cancelled) and the 101-unit lines count.
    assert got[1] == 20.0 + 252.5 + 100.0
    assert got[2] == 260.0 + 1010.0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    tables = edge_case_tables(spark)
    tables.items = tables.items.repartition(partitions)
    tables.orders = tables.orders.repartition(partitions)
    totals = summaries.customer_totals(line_ops.valid_lines(tables))
    # Customer 9 has no customer row but still has totals.
    assert rows(totals, "customer_id", "total_revenue") == [
        (1, 40.0), (2, 260.0), (3, 31.0), (4, 7.0), (9, 10.0)
    ]


def test_reconciliation_accounts_for_every_line(spark):
    tables = edge_case_tables(spark)
    r = line_ops.line_filter_reconciliation(tables).first().asDict()
    assert r["input_lines"] == 13
    assert r["without_order"] == 1
    assert r["without_product"] == 1
    assert r["paired"] == 11
    assert r["dropped_status"] == 1
    assert r["dropped_quantity"] == 2
    assert r["valid"] == line_ops.valid_lines(tables).count() == 8


def test_top_category_ties_break_alphabetically(spark):
    tables = edge_case_tables(spark)
    top = summaries.top_category(line_ops.valid_lines(tables))
    assert rows(top.where("customer_id = 1"), "top_category", "top_category_revenue") == [("Books", 20.0)]
    assert top.where("customer_id = 4").count() == 0


def test_null_prices_add_nothing(spark):
    tables = edge_case_tables(spark)
    tables.products = tables.products.withColumn(
        "unit_price", F.when(F.col("product_id") == 4, F.lit(None)).otherwise(F.col("unit_price"))
    )
    totals = summaries.customer_totals(line_ops.valid_lines(tables))
    got = {r["customer_id"]: r["total_revenue"] for r in totals.collect()}
    assert got[3] == 10.0 and got[4] == 0.0
