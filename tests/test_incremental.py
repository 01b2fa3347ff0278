"""Incremental runs with an injected clock: bookmark, append, ledger, retries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans import incremental
from orderlens.plans.jobs import Targets
from orderlens.plans.spec import JobSpec, run_spec
from orderlens.sources import ledger as ledger_io
from orderlens.sources.tables import ShopTables

from .fixtures import edge_case_tables

T = dt.datetime


def only_orders(tables: ShopTables, ids) -> ShopTables:
    return tables.with_orders(tables.orders.where(F.col("order_id").isin(*ids)))


def run(spark, tables, scratch, start):
    targets = Targets(f"{scratch}/table", f"{scratch}/csv", f"{scratch}/report")
    return incremental.run_customer_analytics_incremental(
        spark, tables, targets, f"{scratch}/ledger", start, clock=lambda: start + dt.timedelta(minutes=1)
    )


def table_rows(spark, scratch):
    df = spark.read.parquet(f"{scratch}/table")
    return sorted((r["customer_id"], r["total_orders"], r["total_revenue"]) for r in df.collect())


def test_three_runs_follow_the_bookmark(spark, scratch):
    tables = edge_case_tables(spark)
    first = run(spark, only_orders(tables, [10]), scratch, T(2024, 1, 2, 9))
    assert (first.watermark, first.rows_loaded, first.status) == (T(2000, 1, 1), 1, "success")
    assert table_rows(spark, scratch) == [(1, 1, 20.0)]

    second = run(spark, tables, scratch, T(2024, 1, 4, 9))
    assert second.watermark == T(2024, 1, 2, 9)
    # Order 20 is dated on the first run's day, so a date bookmark never reads it.
    assert table_rows(spark, scratch) == [(1, 1, 20.0), (1, 1, 20.0), (3, 1, 31.0), (4, 1, 7.0)]

    third = run(spark, tables, scratch, T(2024, 1, 5, 9))
    assert (third.batch_rows, third.status) == (0, "success")
    ledger = ledger_io.read_ledger(spark, f"{scratch}/ledger").orderBy("start_time").collect()
    assert [(r["rows_processed"], r["status"]) for r in ledger] == [(1, "success"), (3, "success"), (0, "success")]
    assert ledger_io.last_success_watermark(spark, f"{scratch}/ledger") == T(2024, 1, 5, 9)


def test_failed_check_loads_nothing_and_keeps_the_bookmark(spark, scratch):
    tables = edge_case_tables(spark)
    run(spark, only_orders(tables, [10]), scratch, T(2024, 1, 2, 9))
    tables.customers = tables.customers.withColumn(
        "customer_name", F.when(F.col("customer_id") == 3, F.lit(None)).otherwise(F.col("customer_name"))
    )
    outcome = run(spark, tables, scratch, T(2024, 1, 4, 9))
    assert (outcome.status, outcome.rows_loaded, outcome.load_allowed) == ("failed", 0, False)
    assert table_rows(spark, scratch) == [(1, 1, 20.0)]
    assert ledger_io.last_success_watermark(spark, f"{scratch}/ledger") == T(2024, 1, 2, 9)
    report = spark.read.json(f"{scratch}/report").first()
    assert report["checks"]["No Nulls"] is False


def test_retry_after_crash_between_load_and_ledger_adds_no_copy(spark, scratch, monkeypatch):
    tables = edge_case_tables(spark)
    calls = {"n": 0}
    real_append = ledger_io.append_run

    def crash_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up crash after the load, before the ledger row")
        return real_append(*args, **kwargs)

    monkeypatch.setattr(ledger_io, "append_run", crash_once)
    with pytest.raises(RuntimeError):
        run(spark, tables, scratch, T(2024, 1, 4, 9))
    monkeypatch.setattr(ledger_io, "append_run", real_append)
    ledger = ledger_io.read_ledger(spark, f"{scratch}/ledger").collect()
    assert [(r["status"], r["rows_processed"]) for r in ledger] == [("failed", 0)]
    run(spark, tables, scratch, T(2024, 1, 4, 10))
    assert table_rows(spark, scratch) == [(1, 2, 40.0), (2, 1, 260.0), (3, 1, 31.0), (4, 1, 7.0)]


def test_ledger_absent_gives_default_bookmark(spark, scratch):
    assert ledger_io.last_success_watermark(spark, f"{scratch}/nothing-here") == T(2000, 1, 1)


def test_spec_full_refresh_replaces_and_records_nothing(spark, scratch):
    tables = edge_case_tables(spark)
    spec = JobSpec.parse({"incremental": False, "filters": {"status": "cancelled", "quantity_max": 100},
                          "target": {"db_table": "summary", "csv_path": "summary.csv"}})
    for _ in range(2):
        outcome, _ = run_spec(spark, tables, spec, scratch, f"{scratch}/ledger", T(2024, 1, 4, 9),
                              clock=lambda: T(2024, 1, 4, 9, 5))
    assert outcome.status == "success"
    assert spark.read.parquet(f"{scratch}/summary").count() == 4
    assert ledger_io.read_ledger(spark, f"{scratch}/ledger").count() == 0


def test_spec_sources_are_sql_over_the_tables(spark, scratch):
    tables = edge_case_tables(spark)
    spec = JobSpec.parse({
        "sources": {"orders": {"query": "SELECT * FROM orders WHERE customer_id <> 2"}},
        "incremental": False,
    })
    _, batch = run_spec(spark, tables, spec, scratch, f"{scratch}/ledger", T(2024, 1, 4, 9))
    assert sorted(r["customer_id"] for r in batch.collect()) == [1, 3, 4]


def test_full_refresh_gate_failure_writes_nothing(spark, scratch):
    import os

    from orderlens.operators.quality import CheckFailed
    from orderlens.plans.jobs import run_customer_analytics

    tables = edge_case_tables(spark)
    tables.customers = tables.customers.withColumn(
        "customer_name", F.when(F.col("customer_id") == 1, F.lit(None)).otherwise(F.col("customer_name"))
    )
    targets = Targets(f"{scratch}/table", f"{scratch}/summary.csv")
    with pytest.raises(CheckFailed, match="Check failed: No Nulls"):
        run_customer_analytics(tables, targets)
    assert not os.path.exists(targets.table) and not os.path.exists(targets.csv)


def test_full_refresh_loads_table_and_csv(spark, scratch):
    from orderlens.plans.jobs import run_customer_analytics
    from orderlens.sources.sinks import read_csv

    tables = edge_case_tables(spark)
    targets = Targets(f"{scratch}/table", f"{scratch}/summary.csv")
    loaded = run_customer_analytics(tables, targets)
    assert sorted(r["customer_id"] for r in loaded.collect()) == [1, 2, 3]
    back = read_csv(spark, targets.csv, loaded.schema).collect()
    assert [r["customer_id"] for r in back] == [1, 2, 3]
