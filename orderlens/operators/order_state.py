"""Sales judged by the state of their order at a point in time.

An order lands again whenever its status changes. Its state at any moment is
the latest row that had landed by then, so a report can tell what was known at
a month's end, on any day, or when a past run read the tables. Every order line
counts once, however often it was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import (
    is_counted_status,
    line_total,
    money,
    month_start,
    ntz_literal,
    revenue_sum,
    within_quantity_cap,
)
from orderlens.operators.joins import lookup_join
from orderlens.operators.upserts import dedupe_order_items
from orderlens.sources.tables import ShopTables

STATE = ("customer_id", "order_date", "status")


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order's latest landed row: order_id, customer_id, order_date, status, ingested_at."""
    latest = orders.groupBy("order_id").agg(F.max(F.struct("ingested_at", *STATE)).alias("latest"))
    return latest.select("order_id", "latest.*")


def priced_lines(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """One row per order line of a known product and within the quantity cap.

    Returns item_id, order_id, product_id, quantity, landed_at and line_total.
    """
    items = dedupe_order_items(tables.items.where(within_quantity_cap(params.quantity_max)))
    items = items.withColumnRenamed("ingested_at", "landed_at")
    priced = lookup_join(
        items, tables.products.select("product_id", "unit_price"), "product_id", tables.row_count("products"), params,
        salt_columns=["item_id", "landed_at"], hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    return priced.select("item_id", "order_id", "product_id", "quantity", "landed_at", line_total().alias("line_total"))


def sold_lines(tables: ShopTables, orders: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """The priced lines with the columns of their order; orders has one row per order_id, of any status."""
    return lookup_join(
        priced_lines(tables, params), orders, "order_id", tables.row_count("orders"), params,
        salt_columns=["item_id", "landed_at"], hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )


def _sum_where(amount: str, counts: Column) -> Column:
    """Exact sum of an amount over the rows that count."""
    return F.coalesce(F.sum(F.when(counts, F.col(amount))), F.lit(0))


def month_close_restatement(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Per order month: revenue as known when the month closed, and as known now.

    A month closes at midnight of the next one's first day. Late lines and
    orders are added afterwards, and orders cancelled since are removed:
    current_revenue = reported_revenue + added_revenue - removed_revenue.
    """
    now = current_orders(tables.orders).where(F.col("order_date").isNotNull()).select(
        "order_id", month_start("order_date").alias("month"), F.col("status").alias("status_now"),
        F.add_months(month_start("order_date"), 1).cast("timestamp_ntz").alias("close"),
    )
    before_close = (
        tables.orders.select("order_id", "ingested_at", "status").join(now.select("order_id", "close"), "order_id")
        .where(F.col("ingested_at") < F.col("close"))
        .groupBy("order_id").agg(F.max(F.struct("ingested_at", "status")).alias("closed"))
    )
    lines = sold_lines(tables, now.join(before_close, "order_id", "left"), params)
    is_now = is_counted_status(params.excluded_status, "status_now")
    at_close = F.col("closed").isNotNull() & (F.col("landed_at") < F.col("close")) & is_counted_status(params.excluded_status, "closed.status")
    judged = lines.select("month", "line_total", is_now.alias("is_now"), at_close.alias("at_close")).where("is_now OR at_close")
    now_, then = F.col("is_now"), F.col("at_close")
    return judged.groupBy("month").agg(
        money(_sum_where("line_total", then)).alias("reported_revenue"),
        money(_sum_where("line_total", now_ & ~then)).alias("added_revenue"),
        money(_sum_where("line_total", then & ~now_)).alias("removed_revenue"),
        money(_sum_where("line_total", now_)).alias("current_revenue"),
    )


def status_change_counts(orders: DataFrame) -> DataFrame:
    """How often orders went from one status to another, per month in which the later row landed."""
    rows = orders.select("order_id", "ingested_at", "status").dropDuplicates(["order_id", "ingested_at"])
    landed = Window.partitionBy("order_id").orderBy("ingested_at")
    before = F.lag(F.struct("status")).over(landed)  # a struct tells a first row from one after a null status
    return (
        rows.withColumn("before", before)
        .where(F.col("before").isNotNull() & ~F.col("before.status").eqNullSafe(F.col("status")))
        .groupBy(F.to_date(F.date_trunc("month", "ingested_at")).alias("month"), F.col("before.status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def customer_summary_history(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Every past state of each customer's orders and revenue, as periods of days without gaps.

    An order adds to its customer from the day on which both the order and a
    line of it are known, and is taken back when it is cancelled or moves to
    another customer. Only these changes travel to the customer, so one with
    very many orders has at most one row per day.

    Returns customer_id, valid_from, valid_to (null for the present state),
    total_orders and total_revenue.
    """
    known = F.to_date("ingested_at")
    states = tables.orders.groupBy("order_id", known.alias("day")).agg(F.max(F.struct("ingested_at", "customer_id", "status")).alias("state"))
    landed = priced_lines(tables, params).groupBy("order_id", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue")
    )
    by_day = Window.partitionBy("order_id").orderBy("day")
    up_to = by_day.rowsBetween(Window.unboundedPreceding, 0)
    timeline = states.join(landed, ["order_id", "day"], "full_outer").select(
        "order_id", "day",
        F.last("state", ignorenulls=True).over(up_to).alias("state"),
        F.sum("lines").over(up_to).alias("lines"),
        F.sum("revenue").over(up_to).cast("decimal(38,2)").alias("revenue"),
    )
    counts = is_counted_status(params.excluded_status, "state.status") & F.col("state.customer_id").isNotNull() & (F.col("lines") > 0)
    share = F.when(counts, F.struct(F.col("state.customer_id").alias("customer_id"), F.lit(1).alias("orders"), "revenue"))
    shares = timeline.select("order_id", "day", share.alias("now")).withColumn("before", F.lag("now").over(by_day))
    taken_back = F.struct(F.col("before.customer_id").alias("customer_id"), (-F.col("before.orders")).alias("orders"), (-F.col("before.revenue")).cast("decimal(38,2)").alias("revenue"))
    changes = (
        shares.where(~F.col("now").eqNullSafe(F.col("before")))
        .select("day", F.explode(F.array("now", F.when(F.col("before").isNotNull(), taken_back))).alias("change"))
        .where(F.col("change").isNotNull())
        .groupBy("change.customer_id", "day")
        .agg(F.sum("change.orders").alias("orders"), F.sum("change.revenue").alias("revenue"))
        .where((F.col("orders") != 0) | (F.col("revenue") != 0))
    )
    own = Window.partitionBy("customer_id").orderBy("day")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "customer_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(own), 1).alias("valid_to"),
        F.sum("orders").over(so_far).alias("total_orders"), money(F.sum("revenue").over(so_far)).alias("total_revenue"),
    )


def bookmarks_by_day(ledger: DataFrame, default: dt.datetime) -> DataFrame:
    """For every day from the first to the last successful run: the day's run starts and the latest one before it."""
    starts = ledger.where(F.col("status") == "success").select("start_time").distinct()
    days = starts.agg(F.explode(F.sequence(F.to_date(F.min("start_time")), F.to_date(F.max("start_time")))).alias("day"))
    per_day = days.join(starts.withColumn("day", F.to_date("start_time")), "day", "left").groupBy("day").agg(F.collect_list("start_time").alias("starts"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("day", "starts", F.coalesce(F.max(F.array_max("starts")).over(earlier), ntz_literal(default)).alias("before"))


def with_bookmark(rows: DataFrame, landed: str, ledger: DataFrame, default: dt.datetime) -> DataFrame:
    """rows with `bookmark`: the latest successful run start at or before the row landed, else the default.

    A run reads what landed before it and is dated after the previous run's
    start. So this bookmark decides whether a row that lands now will be read.
    """
    ends = ledger.where(F.col("status") == "success").agg(F.max("start_time").alias("last")).first()["last"]
    after = F.when(F.col(landed) >= ntz_literal(ends), ntz_literal(ends)) if ends else F.lit(None).cast("timestamp_ntz")
    on_day = F.array_max(F.filter("starts", lambda s: s <= F.col(landed)))
    # One row per day of the ledger's life: small enough for every executor.
    days = F.broadcast(bookmarks_by_day(ledger, default).withColumnRenamed("day", "_day"))
    joined = rows.join(days, F.to_date(landed) == F.col("_day"), "left")
    return joined.withColumn("bookmark", F.coalesce(after, on_day, "before", ntz_literal(default))).drop("_day", "starts", "before")


def missed_sales(
    tables: ShopTables, ledger: DataFrame, params: JobParams = JobParams()
) -> DataFrame:
    """Per customer: distinct orders and revenue of the sales that no incremental run has read or will read.

    An order row is read if it is dated after the bookmark at its landing, and
    a line with it if that date is also after the bookmark at the line's
    landing. So the latest date among an order's readable rows decides for each line.
    """
    orders = with_bookmark(tables.orders, "ingested_at", ledger, params.default_watermark)
    readable = F.when(F.col("order_date").cast("timestamp_ntz") > F.col("bookmark"), F.col("order_date"))
    per_order = orders.groupBy("order_id").agg(
        F.max(F.struct("ingested_at", "customer_id", "status")).alias("latest"), F.max(readable).alias("read_as_of")
    ).select("order_id", "latest.customer_id", "latest.status", "read_as_of")
    counted = per_order.where(is_counted_status(params.excluded_status) & F.col("customer_id").isNotNull())
    lines = with_bookmark(sold_lines(tables, counted, params), "landed_at", ledger, params.default_watermark)
    read = F.coalesce(F.col("read_as_of").cast("timestamp_ntz") > F.col("bookmark"), F.lit(False))
    return lines.where(~read).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"), money(revenue_sum()).alias("total_revenue")
    )
