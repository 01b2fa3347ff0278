"""The sales mart: clean customers, products and sale lines from the raw landed tables.

Raw rows repeat, refer to nothing or lack values, so a summary of them fails
its checks. The mart judges each row once: customers and products first, then
the latest state of each order, then the lines against all three. What fails is
kept in quarantine with the first reason, never silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import ALLOWED_STATUSES, JobParams
from orderlens.functions.columns import line_total
from orderlens.operators.audits import first_reason
from orderlens.operators.joins import lookup_join
from orderlens.operators.order_state import current_orders
from orderlens.operators.summaries import customer_summary
from orderlens.operators.upserts import dedupe_order_items
from orderlens.plans.jobs import Targets, load_checked, write_split
from orderlens.session import materialize
from orderlens.sources.tables import ShopTables

SALE_COLUMNS = [
    "item_id", "order_id", "customer_id", "product_id", "order_date",
    "status", "category", "quantity", "unit_price", "line_total",
]


@dataclass(frozen=True)
class MartTargets:
    """Folders of the mart: one table each for lines, customers and products, quarantine, summary and its CSV."""

    folder: str

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.folder}/quarantine/{name}"


def judged_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id with the reason that keeps it out of the mart, null if clean."""
    reason = first_reason([(F.col("customer_id").isNull(), "missing_id"), (F.col("customer_name").isNull(), "missing_name")])
    return customers.dropDuplicates(["customer_id"]).withColumn("reason", reason)


def judged_products(products: DataFrame) -> DataFrame:
    """One row per product_id with the reason that keeps it out of the mart, null if clean."""
    reason = first_reason([
        (F.col("product_id").isNull(), "missing_id"),
        (F.col("category").isNull(), "missing_category"),
        (F.col("unit_price").isNull(), "missing_price"),
        (F.col("unit_price") <= 0, "non_positive_price"),
    ])
    return products.dropDuplicates(["product_id"]).withColumn("reason", reason)


def judged_orders(tables: ShopTables, customers: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """The latest state of every order with the reason that keeps its lines out, null if clean.

    Earlier rows of an order play no part. customers are the clean ones. A
    cancelled order breaks no rule, yet is no sale: its reason is `cancelled`.
    """
    known = customers.select("customer_id", F.lit(True).alias("known"))
    orders = lookup_join(
        current_orders(tables.orders), known, "customer_id", tables.row_count("customers"), params,
        salt_columns=["order_id"], how="left",
        hot_keys=lambda: tables.hot_keys("orders", "customer_id", params.hot_key_share),
    )
    status = F.col("status")
    reason = first_reason([
        (F.col("customer_id").isNull(), "missing_customer"),
        (F.col("known").isNull(), "unknown_or_unclean_customer"),
        (F.col("order_date").isNull(), "missing_date"),
        (status.isNull(), "missing_status"),
        (status == params.excluded_status, "cancelled"),
        (~status.isin(*ALLOWED_STATUSES), "unknown_status"),
    ])
    return orders.select("order_id", "customer_id", "order_date", "status", "ingested_at", reason.alias("reason"))


def judged_lines(tables: ShopTables, orders: DataFrame, products: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """One row per item_id with the columns of a sale line and the reason that keeps it out, null if clean.

    orders and products are the judged ones. A line takes over its order's reason.
    """
    items = dedupe_order_items(tables.items)
    salts = ["item_id", "ingested_at"]
    clean = products.where(F.col("reason").isNull()).select("product_id", "category", "unit_price", F.lit(True).alias("known_product"))
    lines = lookup_join(
        items, clean, "product_id", tables.row_count("products"), params, salt_columns=salts, how="left",
        hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    states = orders.select("order_id", "customer_id", "order_date", "status", F.col("reason").alias("order_reason"), F.lit(True).alias("known_order"))
    lines = lookup_join(
        lines, states, "order_id", tables.row_count("orders"), params, salt_columns=salts, how="left",
        hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )
    own = first_reason([
        (F.col("known_order").isNull(), "unknown_order"),
        (F.col("product_id").isNull(), "missing_product"),
        (F.col("known_product").isNull(), "unknown_or_unclean_product"),
        (F.col("quantity").isNull(), "missing_quantity"),
        (F.col("quantity") <= 0, "non_positive_quantity"),
        (F.col("quantity") > params.quantity_max, "over_cap"),
    ])
    return lines.select(*SALE_COLUMNS[:-1], line_total().alias("line_total"), F.coalesce("order_reason", own).alias("reason"))


def build_sales_mart(tables: ShopTables, folder: str, params: JobParams = JobParams()) -> DataFrame:
    """Write the mart below folder and return its sale lines.

    Writes the tables sale_lines, customers and products (one row per id), for
    each of them and for orders a quarantine table with reasons, and the
    customer summary of the sale lines as table and CSV. The summary passes the
    four checks first: CheckFailed is raised before it is loaded otherwise.
    """
    spark, to = tables.items.sparkSession, MartTargets(folder)

    def split(name: str, judged: DataFrame) -> DataFrame:
        write_split(judged, to.table(name), to.quarantine(name))
        return spark.read.parquet(to.table(name))

    customers = split("customers", judged_customers(tables.customers))
    products_judged = judged_products(tables.products)
    products = split("products", products_judged)
    orders = materialize(judged_orders(tables, customers, params))
    orders.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(to.quarantine("orders"))
    lines = split("sale_lines", judged_lines(tables, orders, products_judged, params))
    mart = ShopTables(customers, products, tables.orders, lines)
    summary = materialize(customer_summary(lines, mart, params))
    load_checked(summary, Targets(table=to.table("customer_summary"), csv=to.table("customer_summary.csv")))
    return lines
