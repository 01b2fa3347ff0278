"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.joins import lookup_join
from orderlens.session import materialize
from orderlens.sources.tables import ShopTables

# Orders with more products than this have their pairs made by several tasks.
LARGE_ORDER = 300


def products_bought_together(
    lines: DataFrame, tables: ShopTables, params: JobParams = JobParams(), large_order: int = LARGE_ORDER
) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance.

    Returns product_a < product_b, orders_together, orders_a, orders_b (distinct
    orders with both, with each) and lift: orders_together x all orders /
    (orders_a x orders_b). An order counts a product once, however many lines
    or copies it has.
    """
    baskets = materialize(lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    orders = baskets.count()
    # Each product of an order meets the ones after it.
    first = baskets.select("order_id", "products", F.posexplode("products").alias("at", "product_a"))
    small = first.where(F.size("products") <= large_order)
    large = first.where(F.size("products") > large_order).repartition("order_id", "at")
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = small.unionByName(large).select("product_a", F.explode(rest).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        counts = single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        together = lookup_join(
            together, counts, f"product_{side}", tables.row_count("products"), params, salt_columns=["product_a", "product_b"]
        )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / chance
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
