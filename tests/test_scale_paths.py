"""The shuffle-and-salt join path and plan shape checks.

Tiny row bounds force the path used when a lookup table is too large to
broadcast; it must give exactly the broadcast path's rows, including for the
hot product that holds a large share of the lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.config import JobParams
from orderlens.operators import joins
from orderlens.operators import lines as line_ops
from orderlens.operators import summaries
from orderlens.sources.tables import load_tables

from .fixtures import bundle

FORCE_SHUFFLE = JobParams(broadcast_max_rows=0, hot_key_share=0.05, rows_per_salt=50)


def skewed_tables(spark):
    """Product 7 is on a third of the lines; customer 17 buys a lot (made-up rows)."""
    at = dt.datetime(2024, 1, 1)
    customers = [(c, f"c{c}", None, None, None) for c in range(1, 41)]
    products = [(p, f"p{p}", "Books" if p % 2 else "Garden", Decimal(f"{p}.25")) for p in range(1, 21)]
    orders = [(o, 17 if o % 3 == 0 else o % 40 + 1, dt.date(2024, 1, 1 + o % 28), "completed", at)
              for o in range(1, 601)]
    items = []
    for i in range(3000):
        product = 7 if i % 3 == 0 else i % 20 + 1
        items.append((i, i % 600 + 1, product, i % 5 + 1, at))
    return bundle(spark, customers, products, orders, items)


def collected(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_salted_join_equals_broadcast_join(spark):
    tables = skewed_tables(spark)
    cols = ("item_id", "order_id", "customer_id", "product_id", "line_total")
    broadcast = collected(line_ops.valid_lines(tables, JobParams()), *cols)
    tables._row_counts.clear()
    salted = collected(line_ops.valid_lines(tables, FORCE_SHUFFLE), *cols)
    assert salted == broadcast and len(salted) == 3000


def test_hot_key_is_found_and_salted(spark):
    tables = skewed_tables(spark)
    hot = joins.find_hot_keys(tables.items, "product_id", 0.2, sample_fraction=1.0)
    assert 7 in hot
    plan = line_ops.valid_lines(tables, FORCE_SHUFFLE)
    assert "_join_salt" in plan._jdf.queryExecution().analyzed().toString()


def test_summary_same_on_both_paths(spark):
    tables = skewed_tables(spark)
    a = collected(summaries.customer_totals(line_ops.valid_lines(tables)), "customer_id", "total_orders", "total_revenue")
    tables._row_counts.clear()
    b = collected(
        summaries.customer_totals(line_ops.valid_lines(tables, FORCE_SHUFFLE)),
        "customer_id", "total_orders", "total_revenue",
    )
    assert a == b


def test_scans_are_pruned_and_filters_pushed(spark, tiny_dir):
    tables = load_tables(spark, tiny_dir)
    plan = summaries.customer_totals(line_ops.valid_lines(tables))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), LessThanOrEqual(quantity,100)" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan
    assert "Not(EqualNullSafe(status,cancelled))" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, tiny_dir):
    from orderlens import catalog

    plan = catalog.product_top_buyers(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("row_number(), 3, Partial")
    # The partial limit sits below (after, in the printed tree) a shuffle.
    assert "Exchange hashpartitioning(product_id" in plan[:partial]


def _both_paths(spark, tiny_dir, build):
    from orderlens.sources.tables import load_tables as load

    default = collected_all(build(load(spark, tiny_dir), JobParams()))
    shuffled = collected_all(build(load(spark, tiny_dir), FORCE_SHUFFLE))
    return default, shuffled


def collected_all(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shuffled_path_equals_broadcast_path_across_operators(spark, tiny_dir):
    from orderlens.operators import audits, reports

    builds = [
        lambda t, p: summaries.customer_summary(line_ops.valid_lines(t, p), t, p),
        lambda t, p: line_ops.line_filter_reconciliation(t, p),
        lambda t, p: audits.quarantine_lines(t, p),
        lambda t, p: audits.quarantine_orders(t, p),
        lambda t, p: reports.city_revenue(line_ops.valid_lines(t, p), t, p),
        lambda t, p: summaries.product_summary(line_ops.valid_lines(t, p), t, p),
    ]
    for build in builds:
        default, shuffled = _both_paths(spark, tiny_dir, build)
        assert default == shuffled


def test_hot_key_of_identical_copies_spreads_over_tasks(spark):
    # Made-up rows: one key whose 8,000 fact rows are all exact copies, read
    # in eight splits.
    from pyspark.sql import functions as F

    same = F.col("id") >= 0  # true on every row, but not a constant the optimizer folds
    facts = spark.range(0, 8000, 1, 8).select(
        F.when(same, 7).alias("k"), F.when(same, 1).alias("v")
    )
    lookup = spark.createDataFrame([(7, "seven")], "k int, name string")
    saved = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joins.salted_join(facts, lookup, "k", {7: 8000}, 1000, ["k", "v"])
        per_task = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in per_task) == 8000
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 8000 / 2


def test_customer_columns_keep_copy_multiplicity(spark):
    # Made-up customers: customer 1 delivered three times.
    from pyspark.sql import functions as F

    customers = [(1, "A", "a@shop.test", "Town", None)] * 3 + [(2, "B", "b@shop.test", None, None)]
    tables = bundle(spark, customers, [], [], [])
    summary = spark.createDataFrame([(1, 5), (2, 6)], "customer_id bigint, total_orders bigint")
    out = summaries.attach_customers(summary, tables, JobParams(), extra=("city",))
    rows = collected(out.select("customer_id", "customer_name", "city", F.col("total_orders")),
                     "customer_id", "customer_name", "city", "total_orders")
    assert rows == [(1, "A", "Town", 5)] * 3 + [(2, "B", None, 6)]


def test_timing_reports_read_only_the_columns_they_use(spark, tiny_dir):
    from orderlens import catalog

    def plan(name):
        return getattr(catalog, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()

    late = plan("late_landing_orders")
    assert "ReadSchema: struct<order_id:bigint,order_date:date,ingested_at:timestamp_ntz>" in late
    assert "IsNotNull(order_date)" in late
    for name in ("purchase_cohort_retention", "repeat_purchase_intervals"):
        text = plan(name)
        assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in text
        assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date,status:string>" in text
        assert "PythonUDF" not in text and "BatchEvalPython" not in text
