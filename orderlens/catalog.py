"""Runnable reports and jobs, one function per report.

Every function takes a SparkSession and the folder holding the raw tables
(shop_customers, shop_products, shop_orders, shop_order_items, run_ledger as
`<name>.parquet`) and returns a DataFrame. Jobs that load targets write them
to a fresh folder under the session's shared checkpoint location and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import (
    is_counted_status,
    money,
    ntz_literal,
    revenue_sum,
    within_quantity_cap,
)
from orderlens.operators import accounts as account_ops
from orderlens.operators import approx as approx_ops
from orderlens.operators import audits as audit_ops
from orderlens.operators import baskets as basket_ops
from orderlens.operators import lines as line_ops
from orderlens.operators import order_state
from orderlens.operators import outliers as outlier_ops
from orderlens.operators import predictions
from orderlens.operators import quality as quality_ops
from orderlens.operators import ranking as ranking_ops
from orderlens.operators import recommendations
from orderlens.operators import reports as report_ops
from orderlens.operators import segments as segment_ops
from orderlens.operators import summaries as summary_ops
from orderlens.operators import upserts as upsert_ops
from orderlens.plans import backfill, incremental, jobs, mart
from orderlens.plans import landing as landing_ops
from orderlens.plans import reports as report_jobs
from orderlens.plans import spec as spec_io
from orderlens.session import materialize, run_folder
from orderlens.sources import ledger as ledger_io
from orderlens.sources import schemas
from orderlens.sources import tables as tables_io
from orderlens.sources.sinks import (
    append_by_name,
    read_csv,
    read_json_document,
    replace_table,
    write_csv,
    write_json_document,
)
from orderlens.sources.tables import conform, load_tables, table_path

DEFAULT_PARAMS = JobParams()

# Run time stamped into reports of the bundled runs; jobs take it as a parameter.
REPORT_TIME = dt.datetime(2026, 1, 1, 2, 0, 0)
RUN_LENGTH = dt.timedelta(minutes=5)

# Daily landing runs of the landing-time bookmark job.
LANDING_FIRST_RUN = dt.datetime(2023, 1, 2, 2, 0, 0)
LANDING_LAST_RUN = dt.datetime(2026, 7, 1, 2, 0, 0)

# The declared customer summary spec, as the job reads it.
DEFAULT_SPEC = {
    "sources": {
        "customers": {"query": "SELECT * FROM customers"},
        "products": {"query": "SELECT * FROM products"},
        "orders": {"query": "SELECT * FROM orders"},
        "order_items": {"query": "SELECT * FROM order_items"},
    },
    "filters": {"status": "cancelled", "quantity_max": 100},
    "incremental": True,
    "validation_checks": {},
    "target": {"db_table": "customer_analytics", "csv_path": "customer_analytics.csv"},
}

# The declared product summary spec: no customers, no checks of its own.
PRODUCT_SPEC = {
    "sources": {name: DEFAULT_SPEC["sources"][name] for name in ("products", "order_items", "orders")},
    "filters": {"status": "cancelled", "quantity_max": 100},
    "incremental": True,
    "target": {"db_table": "product_analytics", "csv_path": "product_analytics.csv"},
}

# The day from which the bundled predictions look ahead.
PREDICTION_DAY = dt.date(2025, 10, 1)


def _lines(spark: SparkSession, base_dir: str):
    tables = load_tables(spark, base_dir)
    return tables, line_ops.valid_lines(tables, DEFAULT_PARAMS)


def valid_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order lines with order and product attributes and the line total."""
    return _lines(spark, base_dir)[1]


def line_filter_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row accounting for every order line and every pairing the filters drop."""
    return line_ops.line_filter_reconciliation(load_tables(spark, base_dir), DEFAULT_PARAMS)


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: distinct orders, revenue and average order value."""
    return summary_ops.customer_totals(_lines(spark, base_dir)[1])


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer and category."""
    return summary_ops.category_revenue(_lines(spark, base_dir)[1])


def top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's top category by revenue."""
    return summary_ops.top_category(_lines(spark, base_dir)[1])


def revenue_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample deviation and outlier threshold of customer revenue."""
    lines = _lines(spark, base_dir)[1]
    return outlier_ops.revenue_stats(summary_ops.customer_revenue(lines), DEFAULT_PARAMS.outlier_k)


def flag_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer revenue with the three-sigma outlier flag."""
    lines = _lines(spark, base_dir)[1]
    return outlier_ops.flag_outliers(summary_ops.customer_revenue(lines), DEFAULT_PARAMS)


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagged customers and their revenue."""
    return outlier_ops.outlier_rows(flag_outliers(spark, base_dir))


def customers_without_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers with no valid order line."""
    tables, lines = _lines(spark, base_dir)
    return summary_ops.customers_without_purchases(lines, tables)


def orders_without_valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that contribute nothing to revenue."""
    tables, lines = _lines(spark, base_dir)
    return summary_ops.orders_without_valid_lines(lines, tables)


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full-refresh customer summary, unloaded (the input of its checks)."""
    tables, lines = _lines(spark, base_dir)
    return summary_ops.customer_summary(lines, tables, DEFAULT_PARAMS)


def customer_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh: summary, fail-fast checks, table replace and CSV export."""
    out = run_folder(spark, "customer_analytics")
    targets = jobs.Targets(table=f"{out}/table", csv=f"{out}/csv")
    rows, _ = jobs.customer_analytics_result(load_tables(spark, base_dir), targets, DEFAULT_PARAMS)
    return rows


def check_no_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """'No Nulls' check of the customer summary."""
    return quality_ops.check_rows(customer_summary(spark, base_dir), "no_nulls")


def check_revenue_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Revenue > 0' check of the customer summary."""
    return quality_ops.check_rows(customer_summary(spark, base_dir), "revenue_positive")


def check_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Unique IDs' check of the customer summary."""
    return quality_ops.check_rows(customer_summary(spark, base_dir), "unique_ids")


def check_orders_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Orders > 0' check of the customer summary."""
    return quality_ops.check_rows(customer_summary(spark, base_dir), "orders_positive")


def gate_fail_fast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four checks in order and the first failure of the customer summary."""
    return quality_ops.fail_fast_verdict(customer_summary(spark, base_dir))


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven-column customer summary with the outlier flag, unloaded."""
    return jobs.outlier_summary(load_tables(spark, base_dir), DEFAULT_PARAMS)


def gate_all_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three checks of the outlier-flagged summary and the load decision."""
    return quality_ops.all_checks_verdict(outlier_summary(spark, base_dir))


def configured_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-column full-refresh summary of the configured job, unloaded."""
    return jobs.batch_summary(load_tables(spark, base_dir), DEFAULT_PARAMS)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured run's quality report, as written (one JSON document) and read back.

    The run writes the report whenever its summary has rows, also when a
    check fails; an empty summary writes none, and the report row is then
    returned as computed.
    """
    out = run_folder(spark, "quality_report")
    tables = load_tables(spark, base_dir)
    summary = materialize(jobs.batch_summary(tables, DEFAULT_PARAMS))
    targets = jobs.Targets(
        table=f"{out}/table", csv=f"{out}/csv", report=f"{out}/quality_report.json"
    )
    outcome = jobs.run_outlier_job(
        tables, targets, REPORT_TIME, DEFAULT_PARAMS, summary=summary, layout=quality_ops.CONFIGURED
    )
    if outcome["summary_rows"] > 0:
        return read_json_document(spark, targets.report, schemas.QUALITY_REPORT)
    return quality_ops.quality_report(summary, jobs.iso_timestamp(REPORT_TIME))


def run_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of one outlier-flagged run: extracted, summarised, flagged, loaded."""
    tables = load_tables(spark, base_dir)
    out = run_folder(spark, "run_row_counts")
    result = jobs.run_outlier_job(
        tables,
        jobs.Targets(table=f"{out}/table", csv=f"{out}/csv", report=f"{out}/report"),
        REPORT_TIME,
        DEFAULT_PARAMS,
    )
    return jobs.extracted_counts(tables).select(
        "*",
        F.lit(result["summary_rows"]).cast("long").alias("summary_rows"),
        F.lit(result["outliers"]).cast("long").alias("outliers_flagged"),
        F.lit(result["rows_loaded"]).cast("long").alias("rows_loaded"),
    )


# ---------------------------------------------------------------- reports


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, buying customers, lines and revenue per month of order date."""
    return report_ops.monthly_revenue(_lines(spark, base_dir)[1])


def category_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by month and category with month subtotals and a grand total."""
    return report_ops.category_month_rollup(_lines(spark, base_dir)[1])


def category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of revenue per month of order date."""
    return report_ops.category_revenue_share(_lines(spark, base_dir)[1])


def product_summary_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product orders, units and revenue over all orders, with name and category."""
    tables, lines = _lines(spark, base_dir)
    return summary_ops.product_summary(lines, tables, DEFAULT_PARAMS)


def order_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows and distinct orders per month and recorded status."""
    return report_ops.order_status_mix(load_tables(spark, base_dir).orders)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: products, orders, customers, units and revenue."""
    return report_ops.category_summary(_lines(spark, base_dir)[1])


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling products by revenue within each category."""
    tables, lines = _lines(spark, base_dir)
    return ranking_ops.top_products_per_category(
        report_ops.product_revenue(lines), tables.products, 5
    )


def product_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose revenue exceeds mean + 3 sample deviations of product revenue."""
    per_product = report_ops.product_revenue(_lines(spark, base_dir)[1]).select(
        "product_id", "total_revenue"
    )
    return outlier_ops.flag_outliers(per_product, DEFAULT_PARAMS)


def daily_revenue_trailing_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per order date with a trailing seven-day total."""
    return report_ops.daily_revenue_trailing_week(_lines(spark, base_dir)[1])


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of 2026-01-01."""
    return report_ops.customer_rfm(_lines(spark, base_dir)[1], dt.date(2026, 1, 1))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred customers with the highest revenue, ranked."""
    revenue = summary_ops.customer_revenue(_lines(spark, base_dir)[1])
    return ranking_ops.top_customers(revenue, 100)


def customer_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, revenue in each catalogue category as a column."""
    return summary_ops.customer_category_pivot(_lines(spark, base_dir)[1])


def city_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers, orders and revenue per home city."""
    tables, lines = _lines(spark, base_dir)
    return report_ops.city_revenue(lines, tables, DEFAULT_PARAMS)


def registration_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers, orders and revenue by registration cohort and order month."""
    tables, lines = _lines(spark, base_dir)
    return report_ops.registration_cohort_revenue(lines, tables, DEFAULT_PARAMS)


def product_top_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, its three biggest customers by revenue."""
    lines = _lines(spark, base_dir)[1]
    per_pair = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg(
            money(revenue_sum()).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
        )
    )
    return ranking_ops.product_top_buyers(per_pair, 3)


def late_landing_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per month of order date that landed more than a day after their date."""
    return report_ops.late_landing_orders(load_tables(spark, base_dir).orders, 1)


def repeat_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of days between a customer's consecutive purchase dates."""
    return report_ops.repeat_purchase_intervals(_lines(spark, base_dir)[1])


def purchase_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month buying again n months later, and their share."""
    return report_ops.purchase_cohort_retention(_lines(spark, base_dir)[1])


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of valid lines per order."""
    return report_ops.basket_size_histogram(_lines(spark, base_dir)[1])


def customer_revenue_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-sized revenue bands of buying customers, band 1 the highest."""
    revenue = summary_ops.customer_revenue(_lines(spark, base_dir)[1])
    return ranking_ops.revenue_bands(revenue, 10)


def iterative_outlier_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier rounds repeated on the unflagged customers until none is new."""
    revenue = summary_ops.customer_revenue(_lines(spark, base_dir)[1])
    return outlier_ops.iterative_outlier_trim(revenue, DEFAULT_PARAMS)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer segments from k-means over order count, revenue and recency."""
    rfm = report_ops.customer_rfm(_lines(spark, base_dir)[1], dt.date(2026, 1, 1))
    return segment_ops.customer_segments(rfm)


# ------------------------------------------------------- approximate reports


def approx_distinct_buyers_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per product."""
    return approx_ops.approx_distinct_by(
        _lines(spark, base_dir)[1], "product_id", "customer_id", "buyers_estimate"
    )


def approx_monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month of order date."""
    return approx_ops.approx_monthly_active_customers(_lines(spark, base_dir)[1])


def approx_customer_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders per customer."""
    return approx_ops.approx_distinct_by(
        _lines(spark, base_dir)[1], "customer_id", "order_id", "orders_estimate"
    )


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of customer revenue."""
    revenue = summary_ops.customer_revenue(_lines(spark, base_dir)[1])
    return approx_ops.approx_revenue_quantiles(revenue)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least one percent of all valid lines."""
    return approx_ops.heavy_products(_lines(spark, base_dir)[1], 0.01)


def order_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 50 distinct orders per recorded status, drawn with a fixed seed."""
    return approx_ops.stratified_order_sample(load_tables(spark, base_dir).orders, 50, 42)


# ------------------------------------------------------------------ audits


def audit_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated values of the primary keys and the unique e-mail column."""
    return audit_ops.audit_unique_keys(load_tables(spark, base_dir))


def audit_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null rows per required column."""
    return audit_ops.audit_required(load_tables(spark, base_dir))


def audit_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose reference points to no customer, order or product."""
    return audit_ops.audit_foreign_keys(load_tables(spark, base_dir))


def audit_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-positive prices and quantities."""
    return audit_ops.audit_positive(load_tables(spark, base_dir))


def audit_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order statuses outside the four allowed values."""
    return audit_ops.audit_allowed_values(load_tables(spark, base_dir).orders)


def audit_type_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text longer than its declared length; prices outside DECIMAL(10,2)."""
    tables = load_tables(spark, base_dir)
    raw_products = spark.read.parquet(table_path(base_dir, "shop_products"))
    return audit_ops.audit_type_bounds(tables, raw_products)


def input_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All source-constraint violations in one table, written as a report (not blocking)."""
    out = run_folder(spark, "input_audit_report")
    return jobs.run_input_audit(load_tables(spark, base_dir), f"{out}/input_audit", block=False)


def quarantine_invalid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines split into clean and quarantined rows, written as two tables."""
    out = run_folder(spark, "quarantine_invalid_lines")
    marked = audit_ops.quarantine_lines(load_tables(spark, base_dir), DEFAULT_PARAMS)
    jobs.write_split(marked, f"{out}/clean", f"{out}/quarantine")
    return jobs.read_split(spark, f"{out}/clean", f"{out}/quarantine")


def quarantine_invalid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows split into clean and quarantined rows, written as two tables."""
    out = run_folder(spark, "quarantine_invalid_orders")
    marked = audit_ops.quarantine_orders(load_tables(spark, base_dir), DEFAULT_PARAMS)
    jobs.write_split(marked, f"{out}/clean", f"{out}/quarantine")
    return jobs.read_split(spark, f"{out}/clean", f"{out}/quarantine")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines in their declared layout: item_id, order_id, product_id, quantity."""
    raw = spark.read.parquet(table_path(base_dir, "shop_order_items"))
    return conform(raw, schemas.ORDER_LINE_DECLARED)


def scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job spec's orders source, 'SELECT * FROM orders'."""
    return tables_io.scan_query(spark, load_tables(spark, base_dir), "SELECT * FROM orders")


def ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read, conform, audit and copy the five raw tables; rows read and written per table."""
    out = run_folder(spark, "ingest_raw_tables")
    return jobs.ingest_raw_tables(spark, base_dir, out)


# ------------------------------------------------------------------- sinks


def sink_table_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer totals written twice to a target table that is replaced each time."""
    out = run_folder(spark, "sink_table_replace")
    target = f"{out}/customer_totals"
    totals = customer_totals(spark, base_dir)
    replace_table(totals, target)
    replace_table(totals, target)
    return spark.read.parquet(target)


def sink_table_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental five-column rows appended by name to the seven-column summary table."""
    out = run_folder(spark, "sink_table_append")
    target = f"{out}/customer_analytics"
    tables = load_tables(spark, base_dir)
    replace_table(jobs.outlier_summary(tables, DEFAULT_PARAMS), target)
    _, batch = incremental.incremental_batch(
        spark, tables, table_path(base_dir, "run_ledger"), DEFAULT_PARAMS
    )
    append_by_name(batch, target)
    return spark.read.parquet(target)


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer summary exported as one CSV file and parsed back."""
    out = run_folder(spark, "sink_csv")
    summary = customer_summary(spark, base_dir)
    write_csv(summary, f"{out}/customer_analytics.csv", ["customer_id"])
    return read_csv(spark, f"{out}/customer_analytics.csv", summary.schema)


def sink_report_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality report written as one JSON document and read back."""
    out = run_folder(spark, "sink_report_json")
    report = quality_ops.quality_report(
        configured_summary(spark, base_dir), jobs.iso_timestamp(REPORT_TIME)
    )
    write_json_document(report, f"{out}/quality_report.json")
    return read_json_document(spark, f"{out}/quality_report.json", schemas.QUALITY_REPORT)


# ------------------------------------------------------ incremental runs


def _seeded_ledger(spark: SparkSession, base_dir: str, label: str) -> tuple[str, str]:
    """A run folder and a writable ledger started from the exported run history."""
    out = run_folder(spark, label)
    ledger_path = f"{out}/run_ledger"
    ledger_io.seed_ledger(spark, table_path(base_dir, "run_ledger"), ledger_path)
    return out, ledger_path


def _fixed_clock(at: dt.datetime):
    return lambda: at


def last_success_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start of the latest successful run, or 2000-01-01 00:00:00."""
    ledger = ledger_io.read_ledger(spark, table_path(base_dir, "run_ledger"))
    return ledger_io.watermark_frame(ledger, DEFAULT_PARAMS.default_watermark)


def scan_orders_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows dated after the ledger's watermark."""
    watermark = ledger_io.last_success_watermark(
        spark, table_path(base_dir, "run_ledger"), DEFAULT_PARAMS.default_watermark
    )
    return tables_io.orders_since(load_tables(spark, base_dir).orders, watermark).drop(tables_io.ORDER_MONTH)


def run_ledger_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, loaded rows and unfinished runs per recorded status."""
    return ledger_io.ledger_summary(ledger_io.read_ledger(spark, table_path(base_dir, "run_ledger")))


def customer_analytics_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incremental run at REPORT_TIME; returns the batch summary it checked."""
    out, ledger_path = _seeded_ledger(spark, base_dir, "customer_analytics_incremental")
    outcome = incremental.run_customer_analytics_incremental(
        spark, load_tables(spark, base_dir),
        jobs.Targets(f"{out}/table", f"{out}/csv", f"{out}/report"),
        ledger_path, REPORT_TIME, _fixed_clock(REPORT_TIME + RUN_LENGTH), DEFAULT_PARAMS,
    )
    return outcome.batch


def append_run_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after one incremental run started at REPORT_TIME."""
    out, ledger_path = _seeded_ledger(spark, base_dir, "append_run_ledger")
    incremental.run_customer_analytics_incremental(
        spark, load_tables(spark, base_dir),
        jobs.Targets(f"{out}/table", f"{out}/csv", f"{out}/report"),
        ledger_path, REPORT_TIME, _fixed_clock(REPORT_TIME + RUN_LENGTH), DEFAULT_PARAMS,
    )
    return ledger_io.read_ledger(spark, ledger_path)


def spec_driven_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer summary run from the default declarative spec; returns its batch."""
    out, ledger_path = _seeded_ledger(spark, base_dir, "spec_driven_job")
    spec = spec_io.JobSpec.parse(DEFAULT_SPEC)
    _, batch = spec_io.run_spec(
        spark, load_tables(spark, base_dir), spec, out, ledger_path,
        REPORT_TIME, _fixed_clock(REPORT_TIME + RUN_LENGTH),
    )
    return batch


def product_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental per-product summary, checked, loaded and recorded."""
    out, ledger_path = _seeded_ledger(spark, base_dir, "product_analytics")
    _, summary = incremental.run_product_analytics(
        spark, load_tables(spark, base_dir),
        jobs.Targets(f"{out}/product_analytics", f"{out}/product_analytics.csv"),
        ledger_path, REPORT_TIME, _fixed_clock(REPORT_TIME + RUN_LENGTH), DEFAULT_PARAMS,
    )
    return summary


def incremental_landing_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily 02:00 runs bookmarked by landing time, 2023-01-02 to 2026-07-01."""
    out = run_folder(spark, "incremental_landing_batches")
    return landing_ops.run_landing_batches(
        spark, load_tables(spark, base_dir), f"{out}/batches", f"{out}/run_ledger",
        LANDING_FIRST_RUN, LANDING_LAST_RUN, DEFAULT_PARAMS,
    )


def customer_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative per-customer totals merged from daily landing batches."""
    out = run_folder(spark, "customer_totals_upsert")
    return landing_ops.run_totals_upsert(
        spark, load_tables(spark, base_dir), f"{out}/customer_totals", DEFAULT_PARAMS
    )


def orders_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest landed row per order, merged from yearly landing batches."""
    out = run_folder(spark, "orders_current_state")
    return landing_ops.run_order_state_merge(
        spark, load_tables(spark, base_dir).orders, f"{out}/orders_current"
    )


def dedupe_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order line id."""
    return upsert_ops.dedupe_order_items(load_tables(spark, base_dir).items)


# ------------------------------------------------- steps of the summary job


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole order table as stored, in its declared layout."""
    return load_tables(spark, base_dir).orders.drop(tables_io.ORDER_MONTH)


def extract_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four raw inputs read as one bundle: rows per table."""
    return jobs.extracted_counts(load_tables(spark, base_dir))


def line_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line-order-product pairing with quantity x unit_price, before filters."""
    return line_ops.paired_lines(load_tables(spark, base_dir), DEFAULT_PARAMS)


def exclude_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairings whose order row is not exactly 'cancelled' (null status kept)."""
    pairs = line_ops.paired_lines(load_tables(spark, base_dir), DEFAULT_PARAMS)
    return pairs.where(is_counted_status(DEFAULT_PARAMS.excluded_status))


def cap_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairings whose quantity is at most 100 (null quantity dropped)."""
    pairs = line_ops.paired_lines(load_tables(spark, base_dir), DEFAULT_PARAMS)
    return pairs.where(within_quantity_cap(DEFAULT_PARAMS.quantity_max))


def valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairings kept by both the status and the quantity rule."""
    return valid_order_lines(spark, base_dir)


def join_items_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with customer, date and status of each matching order row."""
    return line_ops.join_items_orders(load_tables(spark, base_dir), DEFAULT_PARAMS)


def join_lines_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with their orders, joined to category and price."""
    tables = load_tables(spark, base_dir)
    return line_ops.join_lines_products(
        line_ops.join_items_orders(tables, DEFAULT_PARAMS), tables, DEFAULT_PARAMS
    )


def customer_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders with a valid line per customer."""
    return customer_totals(spark, base_dir).select("customer_id", "total_orders")


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of valid lines per customer."""
    return summary_ops.customer_revenue(_lines(spark, base_dir)[1])


def avg_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per distinct order, per customer."""
    return customer_totals(spark, base_dir).select("customer_id", "avg_order_value")


def sort_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's categories ranked by revenue (ties by category), 1 the top."""
    per_pair = summary_ops.category_revenue(_lines(spark, base_dir)[1], as_double=False)
    return summary_ops.rank_categories(per_pair)


def join_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer totals joined to each customer's top category."""
    lines = _lines(spark, base_dir)[1]
    reduced = summary_ops.order_category_revenue(lines)
    top = summary_ops.top_category(lines, reduced).select("customer_id", "top_category")
    return summary_ops.customer_totals(lines, reduced).join(top, "customer_id")


def resolve_name_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids with their display name as customer_name."""
    return summary_ops.customer_names(load_tables(spark, base_dir).customers)


def join_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer totals joined to the customer table's names (unknown customers drop)."""
    tables, lines = _lines(spark, base_dir)
    return summary_ops.attach_customers(summary_ops.customer_totals(lines), tables, DEFAULT_PARAMS)


def project_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary in its published column order."""
    return customer_summary(spark, base_dir)


def order_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary ordered by customer id, as it is exported."""
    return customer_summary(spark, base_dir).orderBy("customer_id")


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows extracted, summarised, flagged and loaded by one outlier-flagged run."""
    return run_row_counts(spark, base_dir)


def skip_empty_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the incremental run after the ledger's bookmark has anything to do."""
    tables = load_tables(spark, base_dir)
    ledger = table_path(base_dir, "run_ledger")
    watermark, batch = incremental.incremental_batch(spark, tables, ledger, DEFAULT_PARAMS)
    orders = tables_io.orders_since(tables.orders, watermark)
    return spark.range(1).select(
        ntz_literal(watermark).alias("watermark"),
        orders.agg(F.count(F.lit(1))).scalar().alias("batch_orders"),
        batch.agg(F.count(F.lit(1))).scalar().alias("batch_rows"),
    ).withColumn("skipped", F.col("batch_rows") == 0)


def customer_analytics_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier-flagged summary: report always written, load only if all checks pass."""
    out = run_folder(spark, "customer_analytics_outliers")
    tables = load_tables(spark, base_dir)
    summary = materialize(jobs.outlier_summary(tables, DEFAULT_PARAMS))
    jobs.run_outlier_job(
        tables,
        jobs.Targets(table=f"{out}/table", csv=f"{out}/csv", report=f"{out}/quality_report"),
        REPORT_TIME, DEFAULT_PARAMS, summary=summary,
    )
    return summary


def customer_analytics_configured(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-column full refresh with configured table, folder and CSV name."""
    out = run_folder(spark, "customer_analytics_configured")
    settings = jobs.JobSettings(output_dir=out, target_table="configured_customer_summary",
                                csv_filename="configured_customer_summary.csv")
    return jobs.run_configured(load_tables(spark, base_dir), settings, REPORT_TIME, DEFAULT_PARAMS)


# ------------------------------------- sales judged by their order's state


def build_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean customers, products and sale lines, and their checked summary; returns the lines."""
    return mart.build_sales_mart(load_tables(spark, base_dir), run_folder(spark, "sales_mart"), DEFAULT_PARAMS)


def run_declared_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both declared specs, per customer and per product, in one incremental run."""
    out, ledger_path = _seeded_ledger(spark, base_dir, "run_declared_specs")
    specs = [spec_io.JobSpec.parse(DEFAULT_SPEC), spec_io.JobSpec.parse(PRODUCT_SPEC)]
    return spec_io.run_specs(
        spark, load_tables(spark, base_dir), specs, out, ledger_path, REPORT_TIME, _fixed_clock(REPORT_TIME + RUN_LENGTH)
    )


def run_quality_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality reports of a full refresh and of the next incremental run."""
    return report_jobs.write_quality_reports(
        spark, load_tables(spark, base_dir), table_path(base_dir, "run_ledger"), run_folder(spark, "quality_reports"), REPORT_TIME, DEFAULT_PARAMS
    )


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per order month as known at its close and as known now."""
    return order_state.month_close_restatement(load_tables(spark, base_dir), DEFAULT_PARAMS)


def status_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often orders change from one status to another, per month of landing."""
    return order_state.status_change_counts(load_tables(spark, base_dir).orders)


def customer_summary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past state of each customer's orders and revenue, stored as periods of days."""
    target = f"{run_folder(spark, 'customer_summary_history')}/history"
    replace_table(order_state.customer_summary_history(load_tables(spark, base_dir), DEFAULT_PARAMS), target)
    return spark.read.parquet(target)


def backfill_missed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that no incremental run reads, added to the summary table."""
    target = f"{run_folder(spark, 'backfill')}/customer_summary"
    return backfill.backfill_missed_orders(spark, load_tables(spark, base_dir), table_path(base_dir, "run_ledger"), target, DEFAULT_PARAMS)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share orders, and their lift over chance."""
    tables, lines = _lines(spark, base_dir)
    return basket_ops.products_bought_together(lines, tables, DEFAULT_PARAMS)


def merge_duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per person, accounts with one e-mail address taken together; the map is stored."""
    tables, lines = _lines(spark, base_dir)
    target = f"{run_folder(spark, 'persons')}/person_map"
    replace_table(account_ops.person_map(tables.customers), target)
    return account_ops.person_totals(spark.read.parquet(target), lines, tables, DEFAULT_PARAMS)


def repurchase_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance to buy in the coming quarter, and whether it did."""
    return predictions.repurchase_scores(_lines(spark, base_dir)[1], PREDICTION_DAY)


def forecast_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units expected of each product in the coming quarter, and units sold."""
    return predictions.product_demand(load_tables(spark, base_dir), PREDICTION_DAY, DEFAULT_PARAMS)


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products per customer to buy for the first time, and whether it did."""
    return recommendations.recommended_products(_lines(spark, base_dir)[1], PREDICTION_DAY, DEFAULT_PARAMS)
