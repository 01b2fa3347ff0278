"""The report suite's outputs equal the reports run one by one."""

from __future__ import annotations

from orderlens import catalog
from orderlens.plans.suite import run_report_suite
from orderlens.sources.tables import load_tables

from .compare import rows_of


def test_suite_matches_individual_reports(spark, tiny_dir, scratch):
    written = run_report_suite(spark, load_tables(spark, tiny_dir), scratch)
    for name in ["customer_totals", "monthly_revenue", "category_month_rollup", "city_revenue",
                 "top_products_per_category", "product_top_buyers", "flag_outliers",
                 "category_revenue_share", "customer_category_pivot"]:
        assert rows_of(spark.read.parquet(written[name])) == rows_of(getattr(catalog, name)(spark, tiny_dir))
    summary = spark.read.parquet(written["customer_summary"])
    assert rows_of(summary) == rows_of(catalog.customer_summary(spark, tiny_dir))
