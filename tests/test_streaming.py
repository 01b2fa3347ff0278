"""Streaming jobs over multi-file landing feeds: batch splits and restarts.

The feeds are the smallest data folder's tables cut by landing time into
several files, landed one after another, so each micro-batch takes one file.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from orderlens.operators import lines as line_ops
from orderlens.operators import summaries
from orderlens.sources import schemas
from orderlens.sources.tables import load_tables
from orderlens.streaming import jobs

from .compare import duck, rows_of, sql_rows


def land(df, folder: str, prefix: str, cuts: list[str], first: int = 0, last: int | None = None):
    """Write df's rows as one file per landing-time slice, in landing order."""
    os.makedirs(folder, exist_ok=True)
    bounds = [None] + cuts + [None]
    slices = list(zip(bounds[:-1], bounds[1:]))[first:last]
    for i, (lo, hi) in enumerate(slices, start=first):
        part = df
        if lo is not None:
            part = part.where(F.col("ingested_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            part = part.where(F.col("ingested_at") < F.lit(hi).cast("timestamp_ntz"))
        tmp = f"{folder}/.staging-{prefix}-{i}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        [name] = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        os.rename(f"{tmp}/{name}", f"{folder}/{prefix}-{i:03d}.parquet")
        time.sleep(0.05)


CUTS = ["2023-09-01", "2024-06-01", "2025-03-01", "2025-10-01"]


@pytest.fixture()
def feeds(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    land(tables.orders, f"{scratch}/orders", "orders", CUTS)
    land(tables.items, f"{scratch}/items", "items", CUTS)
    return tables, jobs.Feed(f"{scratch}/orders", "orders-*.parquet"), jobs.Feed(f"{scratch}/items", "items-*.parquet")


def test_order_stream_summary_equals_batch_summary(spark, feeds, scratch):
    tables, orders, _ = feeds
    got = jobs.run_order_stream_summary(spark, orders, tables, f"{scratch}/p", f"{scratch}/ck")
    lines = line_ops.valid_lines(tables)
    expected = summaries.attach_customers(summaries.customer_totals(lines), tables, jobs.JobParams()).select(
        "customer_id", "total_orders", "total_revenue", "customer_name"
    )
    assert rows_of(got) == rows_of(expected)


def test_order_stream_restart_neither_loses_nor_repeats(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    feed = jobs.Feed(f"{scratch}/orders", "orders-*.parquet")
    land(tables.orders, feed.folder, "orders", CUTS, 0, 2)
    jobs.run_order_stream_summary(spark, feed, tables, f"{scratch}/p", f"{scratch}/ck")
    land(tables.orders, feed.folder, "orders", CUTS, 2, None)
    got = jobs.run_order_stream_summary(spark, feed, tables, f"{scratch}/p", f"{scratch}/ck")
    once = jobs.run_order_stream_summary(
        spark, jobs.Feed(tiny_dir, "shop_orders*.parquet"), tables, f"{scratch}/p2", f"{scratch}/ck2"
    )
    assert rows_of(got) == rows_of(once)


def test_failed_batch_check_stops_before_progress(spark, feeds, scratch):
    tables, orders, _ = feeds

    def refuse(batch):
        raise jobs.CheckFailed("made-up failing check")

    with pytest.raises(Exception):
        jobs.run_order_stream_summary(spark, orders, tables, f"{scratch}/p", f"{scratch}/ck", check=refuse)
    # Nothing committed: a rerun with a passing check processes every file.
    got = jobs.run_order_stream_summary(spark, orders, tables, f"{scratch}/p", f"{scratch}/ck")
    assert got.count() > 0


def test_valid_line_stream_matches_batch_lines(spark, feeds, scratch):
    tables, _, items = feeds
    got = jobs.run_stream_valid_lines(spark, items, tables, f"{scratch}/sink", f"{scratch}/ck")
    expected = line_ops.valid_lines(tables).select(got.columns)
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize(
    "job, sql",
    [
        ("dedup", "SELECT DISTINCT order_id, customer_id, order_date, status, ingested_at FROM shop_orders"),
        ("late", """SELECT order_id, customer_id, order_date, status, ingested_at,
                    CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 3600000000) AS BIGINT)
                    FROM shop_orders WHERE order_date IS NOT NULL
                    AND ingested_at > CAST(order_date AS TIMESTAMP) + INTERVAL 48 HOUR"""),
        ("hourly", """SELECT date_trunc('hour', ingested_at), date_trunc('hour', ingested_at) + INTERVAL 1 HOUR,
                      COUNT(*), COUNT(*) FILTER (WHERE status = 'cancelled'),
                      COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed','shipped','processing','cancelled'))
                      FROM shop_orders GROUP BY 1, 2"""),
        ("transitions", """WITH d AS (SELECT DISTINCT order_id, status, ingested_at FROM shop_orders),
                           s AS (SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS prev,
                                 ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM d)
                           SELECT order_id, prev, status, ingested_at FROM s
                           WHERE rn > 1 AND prev IS DISTINCT FROM status"""),
    ],
)
def test_order_feed_monitors_match_sql(spark, feeds, scratch, tiny_dir, job, sql):
    _, orders, _ = feeds
    run = {
        "dedup": lambda: jobs.run_dedup_orders(spark, orders, f"{scratch}/s", f"{scratch}/ck"),
        "late": lambda: jobs.run_late_orders(spark, orders, f"{scratch}/s", f"{scratch}/ck"),
        "hourly": lambda: jobs.run_landing_hourly(spark, orders, f"{scratch}/s", f"{scratch}/ck"),
        "transitions": lambda: jobs.run_status_transitions(spark, orders, f"{scratch}/s", f"{scratch}/ck"),
    }[job]
    assert rows_of(run()) == sql_rows(duck(tiny_dir), sql)


def test_stream_stream_join_matches_sql(spark, feeds, scratch, tiny_dir):
    _, orders, items = feeds
    got = jobs.run_lines_with_orders(spark, items, orders, f"{scratch}/s", f"{scratch}/ck")
    expected = sql_rows(duck(tiny_dir), """
        SELECT i.item_id, i.order_id, i.quantity, i.ingested_at, o.customer_id, o.status, o.ingested_at
        FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
        WHERE i.ingested_at BETWEEN o.ingested_at - INTERVAL 1 DAY AND o.ingested_at + INTERVAL 61 DAY""")
    assert rows_of(got) == expected


def test_sinks_survive_a_restart_without_repeats(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    orders = jobs.Feed(f"{scratch}/orders", "orders-*.parquet")
    items = jobs.Feed(f"{scratch}/items", "items-*.parquet")
    land(tables.orders, orders.folder, "orders", CUTS, 0, 2)
    land(tables.items, items.folder, "items", CUTS, 0, 2)
    jobs.run_stream_valid_lines(spark, items, tables, f"{scratch}/lines", f"{scratch}/ck-lines")
    jobs.run_dedup_orders(spark, orders, f"{scratch}/dedup", f"{scratch}/ck-dedup")
    land(tables.orders, orders.folder, "orders", CUTS, 2, None)
    land(tables.items, items.folder, "items", CUTS, 2, None)
    lines = jobs.run_stream_valid_lines(spark, items, tables, f"{scratch}/lines", f"{scratch}/ck-lines")
    dedup = jobs.run_dedup_orders(spark, orders, f"{scratch}/dedup", f"{scratch}/ck-dedup")
    assert rows_of(lines) == rows_of(line_ops.valid_lines(tables).select(lines.columns))
    assert rows_of(dedup) == rows_of(tables.orders.distinct())


def test_a_late_file_fails_every_run_until_the_feed_is_read_anew(spark, tiny_dir, scratch):
    orders = load_tables(spark, tiny_dir).orders
    feed = jobs.Feed(f"{scratch}/late", "orders-*.parquet")
    land(orders, feed.folder, "orders", CUTS, first=1, last=2)
    land(orders, feed.folder, "orders", CUTS, first=3)
    jobs.run_dedup_orders(spark, feed, f"{scratch}/sink", f"{scratch}/progress")
    land(orders, feed.folder, "orders", CUTS, first=2, last=3)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="new checkpoint and a new sink"):
            jobs.run_dedup_orders(spark, feed, f"{scratch}/sink", f"{scratch}/progress")
    anew = jobs.run_dedup_orders(spark, feed, f"{scratch}/sink-2", f"{scratch}/progress-2")
    landed = feed.read_batch(spark, orders.schema).select("order_id", "ingested_at").distinct()
    assert anew.count() == landed.count()


def landed_orders(spark, folder, name, rows):
    """Made-up order rows (order, status, day of landing) as one landed file."""
    at = [(o, 1, None, status, dt.datetime(2024, 1, day)) for o, status, day in rows]
    spark.createDataFrame(at, schemas.ORDERS).coalesce(1).write.parquet(f"{folder}/orders-{name}.parquet")


def test_status_changes_are_found_across_runs(spark, scratch):
    feed = jobs.Feed(f"{scratch}/orders", "orders-*.parquet")
    found = []
    for k, rows in enumerate([
        [(1, "processing", 1), (1, "processing", 1), (2, "processing", 1), (2, None, 2), (3, None, 2)],
        [(1, "processing", 1), (3, None, 3), (4, "shipped", 3)],
        [(1, "shipped", 4), (1, "completed", 5), (1, "completed", 5), (2, None, 2), (2, "Shipped", 6), (3, "shipped", 4)],
    ]):
        landed_orders(spark, feed.folder, k, rows)
        got = jobs.run_status_transitions(spark, feed, f"{scratch}/sink", f"{scratch}/progress")
        found.append(sorted(((r[0], r[1], r[2], r[3].day) for r in got.collect()), key=repr))
    first = [(2, "processing", None, 2)]
    assert found[:2] == [first, first]
    assert found[2] == sorted([
        *first, (1, "processing", "shipped", 4), (1, "shipped", "completed", 5), (2, None, "Shipped", 6), (3, None, "shipped", 4),
    ], key=repr)


def test_status_changes_of_many_orders_take_seconds(spark, scratch):
    # Made-up orders that each change once.
    rows = spark.range(800_000).selectExpr(
        "id div 2 AS order_id", "1L AS customer_id", "DATE'2024-01-01' AS order_date",
        "IF(id % 2 = 0, 'processing', 'shipped') AS status", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(id % 2) AS ingested_at",
    )
    rows.write.parquet(f"{scratch}/orders/orders-0.parquet")
    began = time.monotonic()
    feed = jobs.Feed(f"{scratch}/orders", "orders-*.parquet")
    assert jobs.run_status_transitions(spark, feed, f"{scratch}/sink", f"{scratch}/progress").count() == 400_000
    assert time.monotonic() - began < 60


def test_lines_meet_orders_of_other_runs(spark, tiny_dir, scratch):
    tables = load_tables(spark, tiny_dir)
    orders, items = jobs.Feed(f"{scratch}/orders", "orders-*.parquet"), jobs.Feed(f"{scratch}/items", "items-*.parquet")
    for first in range(len(CUTS) + 1):
        land(tables.orders, orders.folder, "orders", CUTS, first, first + 1)
        land(tables.items, items.folder, "items", CUTS, first, first + 1)
        got = jobs.run_lines_with_orders(spark, items, orders, f"{scratch}/sink", f"{scratch}/progress")
    once = jobs.run_lines_with_orders(spark, items, orders, f"{scratch}/sink-2", f"{scratch}/progress-2")
    assert rows_of(got) == rows_of(once)
    # What the time bound has closed is not kept.
    kept = spark.read.parquet(f"{scratch}/progress/open-rows/0")
    assert 0 < kept.count() < tables.orders.count() / 2
    # A line that lands a month behind both streams is reported, not lost in silence.
    tables.items.where("ingested_at < DATE'2023-09-01'").limit(1).write.parquet(f"{items.folder}/items-late.parquet")
    for _ in range(2):
        with pytest.raises(RuntimeError, match="1 rows landed later"):
            jobs.run_lines_with_orders(spark, items, orders, f"{scratch}/sink", f"{scratch}/progress")
