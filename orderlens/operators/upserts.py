"""De-duplication, current-state tables and merges of landing batches.

Everything here is an aggregate keyed by the table's id, never a window, so
an id with very many rows is reduced on every task before the shuffle.
Merges are idempotent: applying a batch twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import ntz_literal, revenue_sum

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "ingested_at"]
ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "ingested_at"]

# Landing batches close at 02:00: a row belongs to the day of (ingested_at - 2h).
BATCH_CUTOFF_HOURS = 2


def dedupe_order_items(items: DataFrame) -> DataFrame:
    """One row per item_id (copies of a line are identical, so any copy will do)."""
    return items.select(*ITEM_COLUMNS).dropDuplicates(["item_id"])


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """Per order_id: its row with the latest ingested_at and its number of distinct rows.

    max(struct(ingested_at, ...)) picks the latest row; rows that share
    order_id and ingested_at are identical, so there is no tie to break.
    """
    agg = orders.groupBy("order_id").agg(
        F.max(F.struct("ingested_at", "customer_id", "order_date", "status")).alias("latest"),
        F.count_distinct("ingested_at").alias("versions"),
    )
    return agg.select(
        "order_id",
        "latest.customer_id",
        "latest.order_date",
        "latest.status",
        "latest.ingested_at",
        "versions",
    )


def merge_order_state(
    state: DataFrame, landed_keys: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of landed order rows into the current-state table.

    state: current rows with versions; landed_keys: (order_id, ingested_at) of
    every distinct row merged so far. Returns the new state and new keys.
    A newer ingested_at replaces an order's row, an older or equal one leaves
    it; versions grow only by rows never merged before, so re-applying a
    batch, or applying batches in another order, gives the same table.
    """
    batch_keys = batch.select("order_id", "ingested_at").distinct()
    new_keys = batch_keys.join(landed_keys, ["order_id", "ingested_at"], "left_anti")
    added = new_keys.groupBy("order_id").agg(F.count(F.lit(1)).alias("added"))
    candidates = state.select(*ORDER_COLUMNS).unionByName(batch.select(*ORDER_COLUMNS))
    latest = candidates.groupBy("order_id").agg(
        F.max(F.struct("ingested_at", "customer_id", "order_date", "status")).alias("latest")
    )
    merged = (
        latest.join(state.select("order_id", "versions"), "order_id", "left")
        .join(added, "order_id", "left")
        .select(
            "order_id",
            "latest.customer_id",
            "latest.order_date",
            "latest.status",
            "latest.ingested_at",
            (F.coalesce(F.col("versions"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0)))
            .cast("long")
            .alias("versions"),
        )
    )
    return merged, landed_keys.unionByName(new_keys)


def landing_day(ts: str = "ingested_at") -> F.Column:
    """The landing batch a row belongs to: batches run from 02:00 to 02:00."""
    return F.to_date(F.col(ts) - F.expr(f"INTERVAL {BATCH_CUTOFF_HOURS} HOURS"))


def batch_customer_totals(lines: DataFrame) -> DataFrame:
    """Per (batch_day, customer): distinct orders and exact revenue of the batch."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("batch_day", "customer_id")
        .agg(
            F.count_distinct("order_id").alias("batch_orders"),
            revenue_sum().alias("batch_revenue"),
        )
    )


def merge_customer_totals(target: DataFrame, batches: DataFrame, applied_days: DataFrame) -> DataFrame:
    """Add batch totals into the cumulative per-customer table.

    target: customer_id, batches, total_orders, total_revenue (exact decimal),
    last_batch_day. batches: batch_day, customer_id, batch_orders,
    batch_revenue. Days listed in applied_days are skipped, so re-applying a
    merged batch changes nothing.
    """
    fresh = batches.join(applied_days.select("batch_day"), "batch_day", "left_anti")
    delta = fresh.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("d_batches"),
        F.sum("batch_orders").alias("d_orders"),
        F.sum("batch_revenue").alias("d_revenue"),
        F.max("batch_day").alias("d_last"),
    )
    joined = target.join(delta, "customer_id", "full_outer")
    zero = F.lit(0)
    return joined.select(
        "customer_id",
        (F.coalesce("batches", zero) + F.coalesce("d_batches", zero)).cast("long").alias("batches"),
        (F.coalesce("total_orders", zero) + F.coalesce("d_orders", zero)).cast("long").alias("total_orders"),
        (
            F.coalesce(F.col("total_revenue"), zero.cast("decimal(38,2)"))
            + F.coalesce(F.col("d_revenue"), zero.cast("decimal(38,2)"))
        ).cast("decimal(38,2)").alias("total_revenue"),
        F.greatest(F.col("last_batch_day"), F.col("d_last")).alias("last_batch_day"),
    )


def run_start_of(
    ts: str, first_run: dt.datetime, last_run: dt.datetime
) -> F.Column:
    """Start of the daily 02:00 run that takes a row landed at `ts`.

    The first run takes everything landed before it; each later run takes
    [previous start, own start). Rows landed at or after the last run's start
    belong to no run (null).
    """
    hours = first_run.hour
    next_run = F.date_add(F.to_date(F.col(ts) - F.expr(f"INTERVAL {hours} HOURS")), 1)
    start = F.make_timestamp_ntz(
        F.year(next_run), F.month(next_run), F.dayofmonth(next_run),
        F.lit(first_run.hour), F.lit(first_run.minute), F.lit(first_run.second),
    )
    return (
        F.when(F.col(ts) < ntz_literal(first_run), ntz_literal(first_run))
        .when(F.col(ts) >= ntz_literal(last_run), F.lit(None).cast("timestamp_ntz"))
        .otherwise(start)
    )
