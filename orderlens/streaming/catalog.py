"""Runnable streaming reports, one function of (spark, data_folder) each.

Each run treats the data folder as the landing folder of one table (its
`<table>.parquet` file is the landed history), streams it to a sink with a
fresh checkpoint under the session's shared checkpoint location, and returns
the sink's committed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import JobParams
from orderlens.session import run_folder
from orderlens.sources.tables import load_tables
from orderlens.streaming import jobs

PARAMS = JobParams()


def _feed(base_dir: str, table: str) -> jobs.Feed:
    return jobs.Feed(folder=base_dir, glob=f"{table}*.parquet")


def stream_valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of the order-line stream joined to static orders and products."""
    out = run_folder(spark, "stream_valid_lines")
    return jobs.run_stream_valid_lines(
        spark, _feed(base_dir, "shop_order_items"), load_tables(spark, base_dir),
        f"{out}/sink", f"{out}/checkpoint", PARAMS,
    )


def order_stream_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary kept current from the order stream."""
    out = run_folder(spark, "order_stream_customer_summary")
    return jobs.run_order_stream_summary(
        spark, _feed(base_dir, "shop_orders"), load_tables(spark, base_dir),
        f"{out}/partials", f"{out}/checkpoint", PARAMS,
    )


def stream_lines_with_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line stream joined to order stream within the landing-time bound."""
    out = run_folder(spark, "stream_lines_with_orders")
    return jobs.run_lines_with_orders(
        spark, _feed(base_dir, "shop_order_items"), _feed(base_dir, "shop_orders"),
        f"{out}/sink", f"{out}/checkpoint",
    )


def stream_landing_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed order rows per hour of landing time."""
    out = run_folder(spark, "stream_landing_hourly")
    return jobs.run_landing_hourly(
        spark, _feed(base_dir, "shop_orders"), f"{out}/closed_hours", f"{out}/checkpoint"
    )


def stream_late_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows landing more than two days after their business date."""
    out = run_folder(spark, "stream_late_orders")
    return jobs.run_late_orders(
        spark, _feed(base_dir, "shop_orders"), f"{out}/sink", f"{out}/checkpoint"
    )


def stream_dedup_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order stream without re-delivered copies."""
    out = run_folder(spark, "stream_dedup_orders")
    return jobs.run_dedup_orders(
        spark, _feed(base_dir, "shop_orders"), f"{out}/sink", f"{out}/checkpoint"
    )


def stream_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of an order's status as its rows land."""
    out = run_folder(spark, "stream_status_transitions")
    return jobs.run_status_transitions(
        spark, _feed(base_dir, "shop_orders"), f"{out}/sink", f"{out}/checkpoint"
    )


def incremental_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incremental customer summary for file sources, progress kept by checkpoint."""
    return order_stream_customer_summary(spark, base_dir)
