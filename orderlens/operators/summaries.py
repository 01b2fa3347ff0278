"""Customer and product summaries over valid order lines.

Aggregations are written so Spark can combine partially before every shuffle:
sums stay exact decimals until the final projection, distinct counts use the
two-level (key, order_id) -> key plan, and the top category is an aggregate
(min over a struct), not a window, so a customer with many lines is reduced
map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import CATALOGUE_CATEGORIES, JobParams
from orderlens.functions.columns import money, revenue_sum
from orderlens.operators.joins import lookup_join
from orderlens.sources.tables import ShopTables


def order_category_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per (customer_id, order_id, category) for non-null customers.

    The one reduction both customer totals and the top category need: a
    summary built from it scans and joins the lines once, and Spark reuses
    this aggregate's shuffle for both branches.
    """
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id", "category")
        .agg(revenue_sum().alias("revenue"))
    )


def customer_totals(lines: DataFrame, reduced: DataFrame | None = None) -> DataFrame:
    """Per non-null customer: distinct orders, revenue, average order value.

    Columns: customer_id, total_orders, total_revenue, avg_order_value.
    `reduced` may be the order_category_revenue of the same lines.
    """
    if reduced is None:
        agg = (
            lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.count_distinct("order_id").alias("total_orders"),
                revenue_sum().alias("revenue"),
            )
        )
    else:
        agg = reduced.groupBy("customer_id").agg(
            F.count_distinct("order_id").alias("total_orders"),
            revenue_sum("revenue").alias("revenue"),
        )
    return agg.select(
        "customer_id",
        "total_orders",
        money("revenue").alias("total_revenue"),
    ).withColumn(
        "avg_order_value", F.try_divide(F.col("total_revenue"), F.col("total_orders"))
    )


def customer_revenue(lines: DataFrame) -> DataFrame:
    """Per non-null customer: total_revenue as double (exact decimal sum first)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money(revenue_sum()).alias("total_revenue"))
    )


def category_revenue(lines: DataFrame, as_double: bool = True) -> DataFrame:
    """Revenue per (customer_id, category), both non-null, categories as stored."""
    agg = (
        lines.where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(revenue_sum().alias("revenue"))
    )
    if as_double:
        agg = agg.withColumn("revenue", money("revenue"))
    return agg


def top_category(lines: DataFrame, reduced: DataFrame | None = None) -> DataFrame:
    """Each customer's category with the largest revenue; ties to the lowest category.

    Category revenues are compared as exact decimals. The pick is
    min(struct(-revenue, category)) per customer: an ordinary aggregate, so
    Spark reduces it partially on every task before the shuffle.
    `reduced` may be the order_category_revenue of the same lines.
    """
    if reduced is None:
        reduced = lines.where(F.col("customer_id").isNotNull())
        amount = "line_total"
    else:
        amount = "revenue"
    # Null categories are kept through the aggregation (and lose the pick) and
    # dropped only at the end, so no filter changes the shared reduction and
    # Spark can reuse its shuffle.
    per_category = reduced.groupBy("customer_id", "category").agg(
        revenue_sum(amount).alias("revenue")
    )
    best = per_category.groupBy("customer_id").agg(
        F.min(
            F.struct(
                F.col("category").isNull().alias("no_category"),
                (-F.col("revenue")).alias("neg_revenue"),
                F.col("category"),
            )
        ).alias("best")
    )
    return best.where(F.col("best.category").isNotNull()).select(
        "customer_id",
        F.col("best.category").alias("top_category"),
        money(-F.col("best.neg_revenue")).alias("top_category_revenue"),
    )


def customer_names(customers: DataFrame, extra: tuple = ()) -> DataFrame:
    """customer_id, customer_name and any extra columns; a `name` column is accepted in its place."""
    name_col = "customer_name" if "customer_name" in customers.columns else "name"
    return customers.select("customer_id", F.col(name_col).alias("customer_name"), *extra)


def attach_customers(
    summary: DataFrame, tables: ShopTables, params: JobParams, extra: tuple = ()
) -> DataFrame:
    """Inner join of a per-customer summary to the customer table.

    Customers with no row drop; a customer row delivered twice repeats the
    summary row (the semantics of the source job, kept deliberately).
    """
    # Extra columns come from the same projection, never a self-join, so a
    # customer delivered c times still gives c rows, not c * c.
    names = customer_names(tables.customers, extra)
    return lookup_join(
        summary,
        names,
        "customer_id",
        tables.row_count("customers"),
        params,
        salt_columns=["customer_id"],
        hot_keys=dict,  # one summary row per customer: no key is hot
    )


def customer_summary(
    lines: DataFrame, tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """The full-refresh customer summary (orders, revenue, average, top category).

    Totals and the top category are computed before the customer lookup, so
    the join sees one row per customer instead of one per line.
    """
    reduced = order_category_revenue(lines)
    totals = customer_totals(lines, reduced)
    top = top_category(lines, reduced).select("customer_id", "top_category")
    joined = attach_customers(totals.join(top, "customer_id"), tables, params)
    return joined.select(
        "customer_id",
        "customer_name",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "top_category",
    )


def customers_without_purchases(lines: DataFrame, tables: ShopTables) -> DataFrame:
    """Known customers who are the customer of no valid line (one row per id)."""
    buyers = lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        customer_names(tables.customers)
        .join(buyers, "customer_id", "left_anti")
        .dropDuplicates(["customer_id"])
    )


def orders_without_valid_lines(lines: DataFrame, tables: ShopTables) -> DataFrame:
    """Orders contributing nothing to revenue, with their row and line counts."""
    orders = tables.orders.groupBy("order_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.first("order_date", ignorenulls=True).alias("order_date"),
        F.count(F.lit(1)).alias("order_rows"),
    )
    idle = orders.join(lines.select("order_id").distinct(), "order_id", "left_anti")
    line_rows = tables.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    return idle.join(line_rows, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "order_rows",
        F.coalesce(F.col("line_rows"), F.lit(0)).alias("line_rows"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product: distinct orders, units and revenue (exact sums, double revenue)."""
    return lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money(revenue_sum()).alias("total_revenue"),
    )


def product_summary(
    lines: DataFrame, tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """Per-product summary with the catalogue name and category."""
    catalogue = tables.products.select("product_id", "product_name", "category")
    joined = lookup_join(
        product_totals(lines),
        catalogue,
        "product_id",
        tables.row_count("products"),
        params,
        salt_columns=["product_id"],
        hot_keys=dict,  # one row per product: no key is hot
    )
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "total_orders",
        "total_quantity",
        "total_revenue",
    )


def customer_category_pivot(lines: DataFrame) -> DataFrame:
    """Per customer, revenue in each catalogue category as a column, the rest apart.

    A fixed list of pivot values is given, so Spark needs no extra pass to
    discover them; other spellings and null categories go to other_revenue.
    """
    known = [name for name, _ in CATALOGUE_CATEGORIES]
    bucket = F.when(F.col("category").isin(known), F.col("category")).otherwise(F.lit("__other__"))
    pivoted = (
        lines.where(F.col("customer_id").isNotNull())
        .withColumn("bucket", bucket)
        .groupBy("customer_id")
        .pivot("bucket", known + ["__other__"])
        .agg(revenue_sum())
    )
    cols = [
        money(F.coalesce(F.col(f"`{name}`"), F.lit(0))).alias(alias)
        for name, alias in CATALOGUE_CATEGORIES
    ]
    other = money(F.coalesce(F.col("__other__"), F.lit(0))).alias("other_revenue")
    return pivoted.select("customer_id", *cols, other)


def rank_categories(per_pair: DataFrame) -> DataFrame:
    """Each customer's categories ranked by revenue descending, ties by category.

    A customer has at most as many rows as there are categories, so the
    window per customer stays small whatever the data size.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("revenue").desc(), F.col("category"))
    return per_pair.select(
        "customer_id",
        "category",
        money("revenue").alias("revenue"),
        F.row_number().over(w).cast("int").alias("category_rank"),
    )
