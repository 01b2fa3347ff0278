"""Merges and batch re-runs are idempotent and independent of batch order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators import upserts
from orderlens.plans import jobs, landing
from orderlens.sources import ledger as ledger_io
from orderlens.sources.tables import load_tables

from .compare import rows_of

ORDER_STATE = (
    "order_id bigint, customer_id bigint, order_date date, status string, "
    "ingested_at timestamp_ntz, versions bigint"
)


def merge_all(spark, batches):
    state = spark.createDataFrame([], ORDER_STATE)
    keys = spark.createDataFrame([], "order_id bigint, ingested_at timestamp_ntz")
    for batch in batches:
        state, keys = upserts.merge_order_state(state, keys, batch)
        state, keys = state.checkpoint(), keys.checkpoint()
    return state


@pytest.fixture(scope="module")
def orders(spark, tiny_dir):
    return load_tables(spark, tiny_dir).orders


def year_batches(orders):
    years = sorted(r[0] for r in orders.select(F.year("ingested_at")).distinct().collect())
    return [orders.where(F.year("ingested_at") == y) for y in years]


def test_order_state_any_order_and_rerun(spark, orders):
    expected = rows_of(upserts.latest_order_rows(orders))
    batches = year_batches(orders)
    assert rows_of(merge_all(spark, batches)) == expected
    assert rows_of(merge_all(spark, list(reversed(batches)))) == expected
    assert rows_of(merge_all(spark, batches + batches[:2])) == expected


def test_customer_totals_upsert_reapplied_batch_changes_nothing(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    once = landing.run_totals_upsert(spark, tables, f"{scratch}/a", JobParams())
    later = landing.run_totals_upsert(
        spark, tables, f"{scratch}/b", JobParams(), split_day=dt.date(2025, 6, 30)
    )
    assert rows_of(once) == rows_of(later)


def test_landing_batch_rerun_replaces_its_partition(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    first = dt.datetime(2023, 1, 2, 2)
    last = dt.datetime(2026, 7, 1, 2)
    target, ledger = f"{scratch}/batches", f"{scratch}/ledger"
    once = rows_of(landing.run_landing_batches(spark, tables, target, ledger, first, last))
    again = rows_of(landing.run_landing_batches(spark, tables, target, ledger, first, last))
    assert once == again
    runs = (last - first).days + 1
    recorded = ledger_io.read_ledger(spark, ledger)
    assert recorded.count() == recorded.select("start_time").distinct().count() == runs
    assert recorded.agg(F.sum("rows_processed")).first()[0] == len(once)


def test_a_repeated_landing_run_without_orders_empties_its_batch_only(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    target, ledger = f"{scratch}/batches", f"{scratch}/ledger"
    first, last = dt.datetime(2025, 3, 1, 2), dt.datetime(2025, 3, 20, 2)
    landing.run_landing_batches(spark, tables, target, ledger, first, last)
    again = dt.datetime(2025, 3, 10, 2)
    none = tables.with_orders(tables.orders.limit(0))
    left = landing.run_landing_batches(spark, none, target, ledger, again, last)
    assert 0 < left.count() == left.where(F.col("run_start") < F.lit(again)).count()
    rows = {r["start_time"]: r["rows_processed"] for r in ledger_io.read_ledger(spark, ledger).collect()}
    assert len(rows) == 20 and sum(rows.values()) == left.count() and rows[last] == 0


def test_input_audit_blocks_on_request(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    report = jobs.run_input_audit(tables, f"{scratch}/audit", block=False)
    assert report.where("blocking").count() > 0
    with pytest.raises(jobs.AuditBlocked):
        jobs.run_input_audit(tables, f"{scratch}/audit2", block=True)
