"""Values that must not change or be flagged by rounding, and crashes that must be recorded."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from orderlens.operators.outliers import flag_outliers, iterative_outlier_trim
from orderlens.plans import incremental
from orderlens.plans.jobs import Targets
from orderlens.sources.tables import conform, load_tables
from orderlens.streaming import catalog as streams


def test_conforming_never_rounds(spark):
    declared = T.StructType().add("quantity", "integer").add("unit_price", T.DecimalType(10, 2))
    rows = spark.createDataFrame([(3.7, "9.999"), (3.0, "9.99"), (None, "x")], "quantity double, unit_price string")
    found = [(r["quantity"], r["unit_price"] and float(r["unit_price"])) for r in conform(rows, declared).collect()]
    assert found == [(None, None), (3, 9.99), (None, None)]


def test_equal_revenues_are_no_outliers(spark):
    totals = spark.createDataFrame([(i, 0.1) for i in range(10)], "customer_id long, total_revenue double")
    assert flag_outliers(totals).where("is_outlier").count() == 0
    assert iterative_outlier_trim(totals).where("flagged_round is not null").count() == 0


def test_a_crash_while_joining_is_recorded(spark, tiny_dir, scratch, monkeypatch):
    def broken(*args, **kwargs):
        raise ValueError("join failed")

    monkeypatch.setattr(incremental, "batch_summary", broken)
    now = dt.datetime(2025, 11, 1)
    with pytest.raises(ValueError):
        incremental.run_customer_analytics_incremental(
            spark, load_tables(spark, tiny_dir), Targets(table=f"{scratch}/t", csv=None), f"{scratch}/ledger", now, clock=lambda: now
        )
    assert [r["status"] for r in spark.read.parquet(f"{scratch}/ledger").collect()] == ["failed"]


@pytest.mark.parametrize("name", ["stream_dedup_orders", "stream_landing_hourly", "stream_lines_with_orders", "stream_status_transitions"])
def test_streams_do_not_depend_on_the_number_of_files(spark, tiny_dir, scratch, name):
    for table in ("shop_orders", "shop_order_items", "shop_products", "shop_customers"):
        rows = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        rows.repartition(8).write.parquet(f"{scratch}/{table}.parquet")
    one, many = (sorted(map(str, getattr(streams, name)(spark, d).collect())) for d in (tiny_dir, scratch))
    assert one and one == many
