"""Order lines that count toward revenue, and an account of the ones that do not.

A valid line is one (line row, order row, product row) pairing with equal
order_id and product_id (inner joins: null or unmatched keys drop the line and
repeated rows on any side multiply), kept when the order row's status is not
exactly the excluded status (null kept) and quantity <= quantity_max (null
dropped). Its line total is quantity x unit_price, exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import (
    count_true,
    is_counted_status,
    line_total,
    within_quantity_cap,
)
from orderlens.operators.joins import lookup_join
from orderlens.sources.tables import ShopTables

VALID_LINE_COLUMNS = [
    "item_id",
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "line_total",
]


def _optional(df: DataFrame, name: str, type_name: str):
    """A column the lines carry but no rule needs: null when the input lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name).alias(name)


def valid_lines(
    tables: ShopTables, params: JobParams = JobParams(), carry: tuple = ()
) -> DataFrame:
    """Valid order lines with order and product attributes and line_total.

    carry names extra order-table columns (a batch key) to keep on each line.

    Filters run before the joins (quantity on the line scan, status on the
    order scan), so both reach the Parquet reader. Lines meet products first:
    the catalogue is the smaller side and usually broadcasts, which keeps the
    best-selling product's lines from piling into one task.
    """
    items = tables.items.where(within_quantity_cap(params.quantity_max)).select(
        _optional(tables.items, "item_id", "bigint"),
        "order_id",
        "product_id",
        "quantity",
        _optional(tables.items, "ingested_at", "timestamp_ntz"),
    )
    products = tables.products.select("product_id", "category", "unit_price")
    orders = tables.orders.where(is_counted_status(params.excluded_status)).select(
        "order_id", "customer_id", _optional(tables.orders, "order_date", "date"), "status", *carry
    )
    with_product = lookup_join(
        items,
        products,
        "product_id",
        tables.row_count("products"),
        params,
        salt_columns=["item_id", "ingested_at"],
        hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    paired = lookup_join(
        with_product,
        orders,
        "order_id",
        tables.row_count("orders"),
        params,
        salt_columns=["item_id", "ingested_at", "product_id"],
        hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )
    return paired.select(
        *VALID_LINE_COLUMNS[:-1], line_total().alias("line_total"), *carry
    )


def line_filter_reconciliation(
    tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """One row accounting for every order line and every pairing the filters drop.

    Orders and products are first reduced to one row per key with their
    multiplicities (order rows, cancelled order rows, product rows), so each
    line is looked up once and the pairing counts are products of
    multiplicities: no pairing is ever materialised.
    """
    orders_per_key = tables.orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        count_true(~is_counted_status(params.excluded_status)).alias("excluded_rows"),
    )
    products_per_key = (
        tables.products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )
    items = tables.items.select("item_id", "order_id", "product_id", "quantity", "ingested_at")
    with_orders = lookup_join(
        items,
        orders_per_key,
        "order_id",
        tables.row_count("orders"),
        params,
        salt_columns=["item_id", "ingested_at"],
        how="left",
        hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )
    looked_up = lookup_join(
        with_orders,
        products_per_key,
        "product_id",
        tables.row_count("products"),
        params,
        salt_columns=["item_id", "ingested_at", "order_id"],
        how="left",
        hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    pairs = F.coalesce(F.col("order_rows") * F.col("product_rows"), F.lit(0))
    excluded = F.coalesce(F.col("excluded_rows") * F.col("product_rows"), F.lit(0))
    over_cap = ~F.coalesce(within_quantity_cap(params.quantity_max), F.lit(False))
    counts = looked_up.agg(
        F.count(F.lit(1)).alias("input_lines"),
        count_true(F.col("order_rows").isNull()).alias("without_order"),
        count_true(F.col("order_rows").isNotNull() & F.col("product_rows").isNull()).alias(
            "without_product"
        ),
        F.sum(pairs).alias("paired"),
        F.sum(excluded).alias("dropped_status"),
        F.sum(F.when(over_cap, pairs - excluded).otherwise(F.lit(0))).alias("dropped_quantity"),
    )
    return counts.select(
        "input_lines",
        "without_order",
        "without_product",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("paired", "dropped_status", "dropped_quantity")],
    ).withColumn("valid", F.col("paired") - F.col("dropped_status") - F.col("dropped_quantity"))


def _line_rows(tables: ShopTables) -> DataFrame:
    return tables.items.select(
        _optional(tables.items, "item_id", "bigint"),
        "order_id",
        "product_id",
        "quantity",
        _optional(tables.items, "ingested_at", "timestamp_ntz"),
    )


def join_items_orders(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Every order line paired with each order row of its order_id (inner join)."""
    orders = tables.orders.select(
        "order_id", "customer_id", _optional(tables.orders, "order_date", "date"), "status"
    )
    joined = lookup_join(
        _line_rows(tables), orders, "order_id", tables.row_count("orders"), params,
        salt_columns=["item_id", "ingested_at", "product_id"],
        hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )
    return joined.select(
        "item_id", "order_id", "product_id", "quantity", "ingested_at",
        "customer_id", "order_date", "status",
    )


def join_lines_products(
    lines: DataFrame, tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """Lines paired with each product row of their product_id, with line_total."""
    products = tables.products.select("product_id", "category", "unit_price")
    joined = lookup_join(
        lines, products, "product_id", tables.row_count("products"), params,
        salt_columns=["item_id", "ingested_at", "order_id"],
        hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    return joined.select(*lines.columns, "category", "unit_price", line_total().alias("line_total"))


def paired_lines(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """All (line, order row, product row) pairings with line totals, before any filter."""
    return join_lines_products(join_items_orders(tables, params), tables, params).select(
        *VALID_LINE_COLUMNS
    )
