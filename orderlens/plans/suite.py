"""A daily suite of reports built from one stored copy of the valid lines.

Every line-based report starts by joining order lines to orders and
products. Run one by one, each report repeats that join, which is the largest
shuffle of the day. The suite performs it once: the valid lines are written
as a table, keeping only the columns the reports use, and every report then
reads that table. Each report is written to its own folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import money, revenue_sum
from orderlens.operators import approx, outliers, ranking, reports, summaries
from orderlens.operators.lines import valid_lines
from orderlens.sources.sinks import replace_table
from orderlens.sources.tables import ShopTables

LineReport = Callable[[DataFrame, ShopTables, JobParams], DataFrame]


def _product_top_buyers(lines: DataFrame, tables: ShopTables, params: JobParams) -> DataFrame:
    per_pair = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg(money(revenue_sum()).alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    )
    return ranking.product_top_buyers(per_pair, 3)


# Reports computed from the valid lines: name -> builder(lines, tables, params).
LINE_REPORTS: dict[str, LineReport] = {
    "customer_summary": lambda lines, t, p: summaries.customer_summary(lines, t, p),
    "customer_totals": lambda lines, t, p: summaries.customer_totals(lines),
    "category_revenue": lambda lines, t, p: summaries.category_revenue(lines),
    "top_category": lambda lines, t, p: summaries.top_category(lines),
    "flag_outliers": lambda lines, t, p: outliers.flag_outliers(summaries.customer_revenue(lines), p),
    "monthly_revenue": lambda lines, t, p: reports.monthly_revenue(lines),
    "category_month_rollup": lambda lines, t, p: reports.category_month_rollup(lines),
    "category_revenue_share": lambda lines, t, p: reports.category_revenue_share(lines),
    "category_summary": lambda lines, t, p: reports.category_summary(lines),
    "daily_revenue_trailing_week": lambda lines, t, p: reports.daily_revenue_trailing_week(lines),
    "customer_rfm": lambda lines, t, p: reports.customer_rfm(lines, dt.date(2026, 1, 1)),
    "city_revenue": lambda lines, t, p: reports.city_revenue(lines, t, p),
    "basket_size_histogram": lambda lines, t, p: reports.basket_size_histogram(lines),
    "customer_category_pivot": lambda lines, t, p: summaries.customer_category_pivot(lines),
    "top_products_per_category": lambda lines, t, p: ranking.top_products_per_category(
        reports.product_revenue(lines), t.products, 5
    ),
    "product_top_buyers": _product_top_buyers,
    "approx_top_products": lambda lines, t, p: approx.heavy_products(lines, 0.01),
}

# Columns of the stored lines: what the reports above read.
STORED_LINE_COLUMNS = [
    "item_id", "order_id", "customer_id", "order_date", "product_id", "category",
    "quantity", "line_total",
]


def run_report_suite(
    spark: SparkSession,
    tables: ShopTables,
    out_dir: str,
    names: list[str] | None = None,
    params: JobParams = JobParams(),
) -> dict[str, str]:
    """Write the valid lines once, then each named report; returns report -> folder."""
    base = out_dir.rstrip("/")
    lines_path = f"{base}/valid_lines"
    replace_table(valid_lines(tables, params).select(*STORED_LINE_COLUMNS), lines_path)
    lines = spark.read.parquet(lines_path)
    written = {}
    for name in names or list(LINE_REPORTS):
        path = f"{base}/{name}"
        replace_table(LINE_REPORTS[name](lines, tables, params), path)
        written[name] = path
    return written
