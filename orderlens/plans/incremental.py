"""Incremental runs: bookmark, batch, check, load, record.

A run reads the orders dated after the bookmark (the start of the latest
successful run), summarises that batch, writes its quality report, appends
the batch to the target when every check passes, and records itself in the
run ledger last of all.

Retries are safe: the target is partitioned by the batch's starting bookmark
and written with dynamic partition overwrite, so re-running a batch whose
ledger row never landed replaces its own rows instead of adding a copy.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.lines import valid_lines
from orderlens.operators.quality import INCREMENTAL, quality_report, violation_counts
from orderlens.operators.summaries import product_summary
from orderlens.plans.jobs import Targets, batch_summary, iso_timestamp
from orderlens.sources import ledger as ledger_io
from orderlens.sources.sinks import append_batch, replace_table, write_csv, write_json_document
from orderlens.sources.tables import ShopTables, orders_since

BATCH_KEY = "batch_watermark"


@dataclass
class RunOutcome:
    """What one run did: its bookmark, batch rows, verdict and ledger entry."""

    watermark: dt.datetime
    batch_rows: int
    load_allowed: bool
    rows_loaded: int
    status: str
    checks: dict = field(default_factory=dict)
    batch: DataFrame | None = None


def _append_partition(df: DataFrame, table, key_value: dt.datetime) -> None:
    """Write df as the batch of one key, replacing only that batch."""
    append_batch(df.withColumn(BATCH_KEY, F.lit(key_value.strftime("%Y%m%dT%H%M%S"))), table, BATCH_KEY)


def _three_checks(summary: DataFrame, key: str, name: str) -> dict:
    counts = violation_counts(summary, key=key, name=name, orders=None).first()
    return {
        "No_Nulls": counts["no_nulls"] == 0,
        "Revenue_Positive": counts["revenue_positive"] == 0,
        "Unique_IDs": counts["unique_ids"] == 0,
    }


@contextmanager
def crash_recorded(spark: SparkSession, ledger_path: str, run_start: dt.datetime, clock, record: bool = True):
    """Record 'failed' if building a batch raises: its plan may already run joins and store tables."""
    try:
        yield
    except Exception:
        if record:
            ledger_io.append_run(spark, ledger_path, run_start, clock(), 0, ledger_io.FAILED)
        raise


def run_checked_batch(
    spark: SparkSession,
    batch: DataFrame,
    targets: Targets,
    ledger_path: str,
    run_start: dt.datetime,
    clock,
    watermark: dt.datetime,
    append: bool,
    key: str = "customer_id",
    name: str = "customer_name",
    report: bool = True,
    checks: tuple = ("No_Nulls", "Revenue_Positive", "Unique_IDs"),
    record: bool = True,
) -> RunOutcome:
    """Check, report, load and record one batch summary.

    An empty batch records 'success' with 0 rows and writes nothing else.
    A failed check writes the report, loads nothing and records 'failed'
    with 0 rows (so the bookmark does not move). Any exception records
    'failed' and is re-raised. The ledger row is always written last.
    """
    def log(rows: int, status: str) -> None:
        if record:
            ledger_io.append_run(spark, ledger_path, run_start, clock(), rows, status)

    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = batch.count()
        if rows == 0:
            log(0, ledger_io.SUCCESS)
            return RunOutcome(watermark, 0, True, 0, ledger_io.SUCCESS, batch=batch)
        results = _three_checks(batch, key, name)
        allowed = all(results[c] for c in checks)
        if report and targets.report:
            write_json_document(quality_report(batch, iso_timestamp(run_start), INCREMENTAL), targets.report)
        if allowed:
            if append:
                _append_partition(batch, targets.table, watermark)
            else:
                replace_table(batch, targets.table)
            write_csv(batch, targets.csv, [key])
        status = ledger_io.SUCCESS if allowed else ledger_io.FAILED
        loaded = rows if allowed else 0
        log(loaded, status)
        return RunOutcome(watermark, rows, allowed, loaded, status, results, batch=batch)
    except Exception:
        log(0, ledger_io.FAILED)
        raise
    finally:
        batch.unpersist()


def incremental_batch(
    spark: SparkSession, tables: ShopTables, ledger_path: str, params: JobParams = JobParams()
) -> tuple[dt.datetime, DataFrame]:
    """The bookmark and the five-column summary of the orders dated after it."""
    watermark = ledger_io.last_success_watermark(spark, ledger_path, params.default_watermark)
    batch_tables = tables.with_orders(orders_since(tables.orders, watermark), subset=True)
    return watermark, batch_summary(batch_tables, params)


def run_customer_analytics_incremental(
    spark: SparkSession,
    tables: ShopTables,
    targets: Targets,
    ledger_path: str,
    run_start: dt.datetime,
    clock=None,
    params: JobParams = JobParams(),
) -> RunOutcome:
    """One incremental run of the customer summary; run_start is injected."""
    clock = clock or dt.datetime.now
    with crash_recorded(spark, ledger_path, run_start, clock):
        watermark, batch = incremental_batch(spark, tables, ledger_path, params)
    return run_checked_batch(
        spark, batch, targets, ledger_path, run_start, clock, watermark, append=True
    )


def run_product_analytics(
    spark: SparkSession,
    tables: ShopTables,
    targets: Targets,
    ledger_path: str,
    run_start: dt.datetime,
    clock=None,
    params: JobParams = JobParams(),
) -> tuple[RunOutcome, DataFrame]:
    """Incremental per-product summary, checked on product id, name and revenue."""
    clock = clock or dt.datetime.now
    with crash_recorded(spark, ledger_path, run_start, clock):
        watermark = ledger_io.last_success_watermark(spark, ledger_path, params.default_watermark)
        batch_tables = tables.with_orders(orders_since(tables.orders, watermark), subset=True)
        summary = product_summary(valid_lines(batch_tables, params), batch_tables, params)
    outcome = run_checked_batch(
        spark, summary, targets, ledger_path, run_start, clock, watermark,
        append=True, key="product_id", name="product_name", report=False,
    )
    return outcome, summary
