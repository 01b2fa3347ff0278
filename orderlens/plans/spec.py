"""Declarative job specs: named SQL sources, filters, an incremental switch,
checks and targets.

A spec that declares products but no customers among its sources is summarised
per product, every other one per customer.

Spec layout (JSON or a dict):

    {"sources": {"orders": {"query": "SELECT * FROM orders"}, ...},
     "filters": {"status": "cancelled", "quantity_max": 100},
     "incremental": true,
     "validation_checks": {},            # empty: the default three checks
     "target": {"db_table": "...", "csv_path": "..."}}

filters.status is the status to exclude. Sources not named in the spec are
read as the raw tables. Target locations are resolved under a base folder
given by the caller.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.lines import valid_lines
from orderlens.operators.summaries import product_summary
from orderlens.plans.incremental import RunOutcome, crash_recorded, run_checked_batch
from orderlens.plans.jobs import Targets, batch_summary
from orderlens.session import materialize
from orderlens.sources import ledger as ledger_io
from orderlens.sources.tables import ShopTables, orders_since, scan_query

DEFAULT_CHECKS = ("No_Nulls", "Revenue_Positive", "Unique_IDs")


@dataclass(frozen=True)
class JobSpec:
    sources: dict = field(default_factory=dict)
    excluded_status: str = "cancelled"
    quantity_max: int = 100
    incremental: bool = True
    checks: tuple = DEFAULT_CHECKS
    table: str = "customer_analytics"
    csv: str = "customer_analytics.csv"

    @property
    def grain(self) -> str:
        """What the summary has one row for: customer or product."""
        return "product" if "products" in self.sources and "customers" not in self.sources else "customer"

    @classmethod
    def parse(cls, spec: dict | str) -> "JobSpec":
        if isinstance(spec, str):
            spec = json.loads(spec)
        filters = spec.get("filters", {})
        checks = spec.get("validation_checks") or {}
        chosen = tuple(k for k, v in checks.items() if v) if isinstance(checks, dict) else tuple(checks)
        target = spec.get("target", {})
        return cls(
            sources={k: v["query"] for k, v in spec.get("sources", {}).items()},
            excluded_status=filters.get("status", "cancelled"),
            quantity_max=int(filters.get("quantity_max", 100)),
            incremental=bool(spec.get("incremental", True)),
            checks=chosen or DEFAULT_CHECKS,
            table=target.get("db_table", "customer_analytics"),
            csv=target.get("csv_path", "customer_analytics.csv"),
        )

    def params(self, base: JobParams = JobParams()) -> JobParams:
        return replace(base, excluded_status=self.excluded_status, quantity_max=self.quantity_max)


def spec_tables(spark: SparkSession, raw: ShopTables, spec: JobSpec) -> ShopTables:
    """The bundle the spec's named sources define (raw tables for unnamed ones)."""
    frames = raw.as_views()
    for name, query in spec.sources.items():
        if name in frames:
            frames[name] = scan_query(spark, raw, query)
    return ShopTables(frames["customers"], frames["products"], frames["orders"], frames["order_items"])


def spec_batch(
    spark: SparkSession, raw: ShopTables, spec: JobSpec, watermark: dt.datetime | None
) -> DataFrame:
    """The spec's summary over the orders dated after the watermark (None: over all)."""
    tables, params = spec_tables(spark, raw, spec), spec.params()
    if watermark is not None:
        tables = tables.with_orders(orders_since(tables.orders, watermark), subset=True)
    if spec.grain == "product":
        return product_summary(valid_lines(tables, params), tables, params)
    return batch_summary(tables, params)


def run_spec(
    spark: SparkSession,
    raw: ShopTables,
    spec: JobSpec,
    base_dir: str,
    ledger_path: str,
    run_start: dt.datetime,
    clock=None,
    watermark: dt.datetime | None = None,
) -> tuple[RunOutcome, DataFrame]:
    """Run the spec: gate on its checks, append (incremental) or replace, export CSV.

    The bookmark of an incremental spec comes from the ledger unless one is given.
    """
    clock = clock or dt.datetime.now
    with crash_recorded(spark, ledger_path, run_start, clock, record=spec.incremental):
        if spec.incremental and watermark is None:
            watermark = ledger_io.last_success_watermark(spark, ledger_path, spec.params().default_watermark)
        batch = materialize(spec_batch(spark, raw, spec, watermark if spec.incremental else None))
    targets = Targets(table=f"{base_dir}/{spec.table}", csv=f"{base_dir}/{spec.csv}")
    outcome = run_checked_batch(
        spark, batch, targets, ledger_path, run_start, clock,
        watermark or run_start, append=spec.incremental, report=False,
        key=f"{spec.grain}_id", name=f"{spec.grain}_name", checks=spec.checks, record=spec.incremental,
    )
    return outcome, batch


def run_specs(
    spark: SparkSession, raw: ShopTables, specs: list[JobSpec], base_dir: str, ledger_path: str, run_start: dt.datetime, clock=None
) -> DataFrame:
    """Run several specs as one incremental run and return one row for each.

    All start from the bookmark that stood before the run, so the first one's
    ledger row does not hide orders from the next. Each has a ledger row of its
    own, started one microsecond after the one before it.

    Returns target_table, summary_rows, total_revenue, checks_passed and rows_loaded.
    """
    watermark = ledger_io.last_success_watermark(spark, ledger_path, JobParams().default_watermark)
    rows = None
    for number, spec in enumerate(specs):
        start = run_start + dt.timedelta(microseconds=number)
        outcome, batch = run_spec(spark, raw, spec, base_dir, ledger_path, start, clock, watermark)
        row = batch.agg(F.count(F.lit(1)).alias("summary_rows"), F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue")).select(
            F.lit(spec.table).alias("target_table"), "summary_rows", "total_revenue",
            F.lit(outcome.load_allowed).alias("checks_passed"), F.lit(outcome.rows_loaded).cast("long").alias("rows_loaded"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
