"""Reporting aggregates over valid order lines.

Where a report counts several distinct things, the lines are first reduced
to one row per distinct combination with partial sums, so the expansion Spark
uses for multiple distinct aggregates runs over far fewer rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money, month_start, revenue_sum
from orderlens.operators.joins import lookup_join


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Orders, buying customers, lines and revenue per month of order date."""
    per_order = (
        lines.where(F.col("order_date").isNotNull())
        .withColumn("month", month_start("order_date"))
        .groupBy("month", "order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), revenue_sum().alias("rev"))
    )
    return per_order.groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("n_lines").cast("long").alias("lines"),
        money(F.sum("rev")).alias("revenue"),
    )


def category_month_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (month, category), per month and in total.

    level tells the three kinds of rows apart, so a null month or category in
    the data is never confused with a subtotal row.
    """
    reduced = (
        lines.withColumn("month", month_start("order_date"))
        .groupBy("month", "category", "order_id")
        .agg(revenue_sum().alias("rev"))
    )
    rolled = reduced.rollup("month", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("month_category"))
        .when(F.col("gid") == 1, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "month", "category", "orders", "revenue")


def category_revenue_share(lines: DataFrame) -> DataFrame:
    """Per (month, category): revenue and its share of the month's revenue.

    Month totals are a small aggregate (one row per month) joined back, so no
    window ever spans a whole month's rows.
    """
    per_pair = (
        lines.where(F.col("order_date").isNotNull())
        .withColumn("month", month_start("order_date"))
        .groupBy("month", "category")
        .agg(revenue_sum().alias("rev"))
    )
    per_month = per_pair.groupBy("month").agg(F.sum("rev").alias("month_rev"))
    return per_pair.join(F.broadcast(per_month), "month").select(
        "month",
        "category",
        money("rev").alias("revenue"),
        F.try_divide(F.col("rev").cast("double"), F.col("month_rev").cast("double")).alias("share"),
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Order rows and distinct orders per (month, status) as recorded."""
    return (
        orders.withColumn("month", month_start("order_date"))
        .groupBy("month", "status")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def category_summary(lines: DataFrame) -> DataFrame:
    """Per category as stored: products, orders, customers, units, revenue."""
    return lines.groupBy("category").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("units"),
        money(revenue_sum()).alias("revenue"),
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Per product: revenue (double) and units."""
    return lines.groupBy("product_id").agg(
        money(revenue_sum()).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


def daily_revenue_trailing_week(lines: DataFrame) -> DataFrame:
    """Revenue per order date and over that date and the six calendar days before.

    Each day's revenue is sent to the seven days whose window holds it and
    summed there: an ordinary distributed aggregate, no global window.
    """
    daily = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(revenue_sum().alias("rev"))
    )
    spread = daily.select(
        F.explode(
            F.sequence(F.col("order_date"), F.date_add(F.col("order_date"), 6))
        ).alias("order_date"),
        "rev",
    )
    trailing = spread.groupBy("order_date").agg(F.sum("rev").alias("trailing"))
    return daily.join(trailing, "order_date").select(
        "order_date",
        money("rev").alias("revenue"),
        money("trailing").alias("trailing_7d_revenue"),
    )


def customer_rfm(lines: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency (days since last order as of a date), frequency and monetary value."""
    agg = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            money(revenue_sum()).alias("monetary"),
        )
    )
    return agg.select(
        "customer_id",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def _customer_attribute(
    lines: DataFrame, tables, params, attr_cols: list, group_cols: list
) -> DataFrame:
    """Per-(customer, order, ...) revenue joined to one row per customer's attributes.

    Lines are reduced to one row per customer, order and extra group first,
    so the customer lookup (broadcast under the row bound, otherwise salted
    for hot customers) sees far fewer rows than there are lines. Identical
    repeated customer rows count once; lines of unknown customers drop.
    """
    reduced = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id", *group_cols)
        .agg(revenue_sum().alias("rev"))
    )
    one_per_customer = tables.customers.select("customer_id", *attr_cols).dropDuplicates(["customer_id"])
    return lookup_join(
        reduced, one_per_customer, "customer_id", tables.row_count("customers"), params,
        salt_columns=["order_id", *group_cols],
        hot_keys=lambda: tables.hot_keys("orders", "customer_id", params.hot_key_share),
    )


def city_revenue(lines: DataFrame, tables, params) -> DataFrame:
    """Buying customers, orders and revenue per home city as stored."""
    joined = _customer_attribute(lines, tables, params, ["city"], [])
    return joined.groupBy("city").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
    )


def registration_cohort_revenue(lines: DataFrame, tables, params) -> DataFrame:
    """Active customers, orders and revenue per (registration month, order month)."""
    with_month = lines.withColumn("order_month", month_start("order_date"))
    joined = _customer_attribute(with_month, tables, params, ["registration_date"], ["order_month"])
    return (
        joined.withColumn("cohort_month", month_start("registration_date"))
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("orders"),
            money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
        )
    )


def late_landing_orders(orders: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per month of order date: orders, orders that landed late, the largest lag.

    An order's lag is the number of days from its order date to the day one
    of its rows landed. An order is late when a row landed more than
    `late_after_days` days after its date. A run bookmarked by order date
    never reads such an order once a later run has moved the bookmark past
    its date, so the late share sizes that blind spot. An order dated after
    the day it landed is counted as future-dated. Rows are first reduced to
    one per (month, order), so copies and repeated landings of an order
    combine on each task before the shuffle.
    """
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    per_order = (
        orders.where(F.col("order_date").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"), "order_id")
        .agg(F.max(lag).alias("max_lag"), F.min(lag).alias("min_lag"))
    )
    late = F.count_if(F.col("max_lag") > late_after_days)
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        late.alias("late_orders"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.max("max_lag").alias("max_lag_days"),
        F.count_if(F.col("min_lag") < 0).alias("future_dated_orders"),
    )


def repeat_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase dates: gaps and customers per length.

    Lines are first reduced to distinct (customer, order date) pairs, so the
    window over each customer's dates holds at most one row per calendar day,
    however many lines a customer has. A customer's first date has no gap.
    """
    days = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select(
        "customer_id", F.datediff(F.col("order_date"), previous).alias("gap_days")
    ).where(F.col("gap_days").isNotNull())
    per_customer = gaps.groupBy("gap_days", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("gap_days").agg(
        F.sum("n").alias("gaps"), F.count(F.lit(1)).alias("customers")
    )


def purchase_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying 0, 1, 2, ... months later.

    Lines are first reduced to one row per (customer, order month). The
    first month comes from a window over each customer's months, so only
    those reduced rows are shuffled by customer, and a customer with a third
    of all lines still brings at most one row per calendar month. Counting
    the rows per (cohort, months since) then counts distinct customers.
    """
    months = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    offset = (
        (F.year("order_month") - F.year("cohort_month")) * 12
        + F.month("order_month") - F.month("cohort_month")
    )
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", offset.cast("int").alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # The cohort's size is its customers in month 0; this table has one row
    # per cohort and month offset, so the window stays small.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month",
        "months_since_first",
        "customers",
        size.alias("cohort_customers"),
        (F.col("customers") / size).alias("retention"),
    )


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """Number of orders and units per basket size (valid lines per order)."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_size"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units")
    )


def first_rows_per_group(
    df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k.

    row_number() <= k lets Spark keep only the top k per group on every task
    before the shuffle (a partial group limit), so a group with millions of
    rows never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
