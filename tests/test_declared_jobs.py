"""Jobs run from their declarations, and the reports they leave."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.plans import incremental, jobs
from orderlens.plans.reports import write_quality_reports
from orderlens.plans.spec import JobSpec, run_specs
from orderlens.sources import ledger as ledger_io

from .fixtures import edge_case_tables

START = dt.datetime(2024, 1, 4, 9)


def specs():
    return [JobSpec.parse(json.dumps(spec)) for spec in (catalog.DEFAULT_SPEC, catalog.PRODUCT_SPEC)]


def run_both(spark, tables, scratch, start=START):
    rows = run_specs(spark, tables, specs(), scratch, f"{scratch}/ledger", start, clock=lambda: start)
    return {r["target_table"]: tuple(r)[1:] for r in rows.collect()}


def test_both_specs_start_from_the_same_bookmark(spark, scratch):
    assert [s.grain for s in specs()] == ["customer", "product"]
    found = run_both(spark, edge_case_tables(spark), scratch)
    assert found == {"customer_analytics": (4, 338.0, True, 4), "product_analytics": (4, 348.0, True, 4)}
    assert spark.read.parquet(f"{scratch}/customer_analytics").count() == spark.read.parquet(f"{scratch}/product_analytics").count() == 4
    assert {r["rows_processed"] for r in ledger_io.read_ledger(spark, f"{scratch}/ledger").collect()} == {4}
    later = run_both(spark, edge_case_tables(spark), scratch, START + dt.timedelta(days=1))
    assert later == {"customer_analytics": (0, 0.0, True, 0), "product_analytics": (0, 0.0, True, 0)}


def test_a_failed_spec_loads_nothing_and_leaves_the_other_alone(spark, scratch):
    tables = edge_case_tables(spark)
    tables.customers = tables.customers.withColumn("customer_name", F.lit(None).cast("string"))
    found = run_both(spark, tables, scratch)
    assert found["customer_analytics"][2:] == (False, 0) and found["product_analytics"][2:] == (True, 4)
    assert not os.path.exists(f"{scratch}/customer_analytics")
    ledger = ledger_io.read_ledger(spark, f"{scratch}/ledger").collect()
    assert {(r["status"], r["rows_processed"]) for r in ledger} == {("failed", 0), ("success", 4)}


def document(path):
    (part,) = [name for name in os.listdir(path) if name.startswith("part-")]
    with open(f"{path}/{part}") as file:
        return json.load(file)


CHECKS = {"No Nulls": True, "Revenue > 0": True, "Unique IDs": True}


def test_every_kind_of_run_has_its_own_report_layout(spark, scratch):
    tables = edge_case_tables(spark)
    rows = write_quality_reports(spark, tables, f"{scratch}/none", scratch, START)
    assert {tuple(r) for r in rows.collect()} == {("full_refresh", 3, True, True, True, 0), ("incremental", 4, True, True, True, 0)}
    assert document(f"{scratch}/full_refresh.json") == {
        "etl_timestamp": "2024-01-04T09:00:00", "total_records_checked": 3, "validation_results": CHECKS, "outlier_summary": {"count": 0, "details": []},
    }
    assert document(f"{scratch}/incremental.json") == {
        "timestamp": "2024-01-04T09:00:00", "total_records": 4, "checks": CHECKS, "flagged_outliers": [],
    }
    targets = jobs.Targets(f"{scratch}/t", f"{scratch}/c", f"{scratch}/r")
    incremental.run_customer_analytics_incremental(spark, tables, targets, f"{scratch}/l", START, clock=lambda: START)
    assert document(targets.report) == document(f"{scratch}/incremental.json")


def test_an_incremental_run_without_sales_has_no_report(spark, scratch):
    ledger_io.append_run(spark, f"{scratch}/ledger", START, START, 1, "success")
    rows = write_quality_reports(spark, edge_case_tables(spark), f"{scratch}/ledger", scratch, START)
    assert [r["report"] for r in rows.collect()] == ["full_refresh"] and not os.path.exists(f"{scratch}/incremental.json")


def test_an_empty_configured_run_leaves_table_csv_and_report_as_they_are(spark, scratch):
    tables, settings = edge_case_tables(spark), jobs.JobSettings(output_dir=scratch)
    jobs.run_configured(tables, settings, START)
    before = [sorted(os.listdir(p)) for p in (settings.targets().table, settings.targets().csv, settings.targets().report)]
    assert jobs.run_configured(tables.with_orders(tables.orders.limit(0)), settings, START).count() == 0
    assert before == [sorted(os.listdir(p)) for p in (settings.targets().table, settings.targets().csv, settings.targets().report)]
