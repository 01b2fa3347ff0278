"""Database sources and targets: range-split reads, database column names, staged loads.

Spark's JDBC reader is replaced by a recorder that serves the Parquet tables,
so the test checks what the source asks Spark for (which tables, which splits,
which options) and what it does with the rows that come back, without opening
any connection.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from orderlens.operators import lines as line_ops
from orderlens.operators import summaries
from orderlens.operators.quality import CheckFailed
from orderlens.plans.incremental import run_customer_analytics_incremental
from orderlens.plans.jobs import Targets, batch_summary, run_customer_analytics
from orderlens.sources import jdbc
from orderlens.sources.tables import load_tables, orders_since

from .compare import rows_of
from .fixtures import edge_case_tables

URL = "jdbc:example://db.invalid/shop"
BOUNDS_QUERY = re.compile(r'MIN\("(\w+)"\).*FROM (\w+)\)')


@pytest.fixture()
def recorded_reads(spark, tiny_dir, monkeypatch):
    files = load_tables(spark, tiny_dir)
    frames = {
        "shop_customers": files.customers,
        "shop_products": files.products,
        "shop_orders": files.orders,
        "shop_order_items": files.items,
    }
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append({
            "url": url, "table": table, "column": column, "lower": lowerBound,
            "upper": upperBound, "partitions": numPartitions, "properties": dict(properties or {}),
        })
        bounds = BOUNDS_QUERY.search(table)
        if bounds:
            key, name = bounds.groups()
            return frames[name].agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        # Column names come back upper-cased, as many databases fold them.
        df = frames[table]
        return df.select(*[F.col(c).alias(c.upper()) for c in df.columns])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return files, calls


def test_large_tables_are_read_in_key_ranges(spark, recorded_reads):
    files, calls = recorded_reads
    jdbc.load_database_tables(spark, URL, {"user": "reader"}, num_partitions=4, push_down=False)
    reads = {c["table"]: c for c in calls if not BOUNDS_QUERY.search(c["table"])}
    assert set(reads) == {"shop_customers", "shop_products", "shop_orders", "shop_order_items"}
    for small in ("shop_customers", "shop_products"):
        assert reads[small]["column"] is None
    for table, key, df in (("shop_orders", "order_id", files.orders), ("shop_order_items", "item_id", files.items)):
        lo, hi = df.agg(F.min(key), F.max(key)).first()
        read = reads[table]
        assert (read["column"], read["partitions"]) == (key, 4)
        # The upper bound is exclusive, so the largest key is in the last range.
        assert (read["lower"], read["upper"]) == (lo, hi + 1)
    for read in calls:
        assert read["url"] == URL
        assert read["properties"]["user"] == "reader"
        assert read["properties"]["pushDownPredicate"] == "false"


def test_given_bounds_skip_the_bounds_query(spark, recorded_reads):
    _, calls = recorded_reads
    jdbc.read_table(spark, URL, "shop_orders", partition_column="order_id", num_partitions=8, bounds=(1, 99))
    assert len(calls) == 1
    assert (calls[0]["lower"], calls[0]["upper"], calls[0]["partitions"]) == (1, 100, 8)
    assert "pushDownPredicate" not in calls[0]["properties"]


def test_database_tables_give_the_same_summary(spark, recorded_reads):
    files, _ = recorded_reads
    db = jdbc.load_database_tables(spark, URL, num_partitions=4)
    assert db.items.schema == files.items.schema
    assert db.orders.schema == files.orders.schema

    def summary(tables):
        return summaries.customer_summary(line_ops.valid_lines(tables), tables)

    assert rows_of(summary(db)) == rows_of(summary(files))


NAMES = {"shop_customers": "customers", "shop_products": "products", "shop_orders": "orders", "shop_order_items": "order_items"}


def test_the_source_database_needs_no_landing_time_and_filters_by_the_bookmark_itself(spark, small_dir, monkeypatch):
    """The database's own layout: plain table names, ids of another type, no ingested_at."""
    files, calls = load_tables(spark, small_dir), []
    new = files.orders.where("order_date >= '2025-10-31'")
    ids = ("order_id", "item_id")

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        calls.append((table, column, numPartitions))
        if "MIN(" in table:
            return spark.createDataFrame([(1, 9)], "lo int, hi int")
        df = {
            "customers": files.customers, "products": files.products,
            "(SELECT * FROM orders WHERE order_date >= DATE '2025-10-31') new_orders": new,
            "(SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM orders WHERE order_date >= DATE '2025-10-31')) new_lines":
                files.items.join(new.select("order_id").distinct(), "order_id", "left_semi"),
        }[table].drop("ingested_at")
        return df.select(*[F.col(c).cast("decimal(18,0)").alias(c) if c in ids else F.col(c) for c in df.columns])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    since = dt.datetime(2025, 10, 30, 2)
    db = jdbc.load_database_tables(spark, URL, names=NAMES, num_partitions=3, since=since)
    assert [(c, n) for t, c, n in calls if t.startswith("(SELECT *")] == [("order_id", 3), ("item_id", 3)]
    assert db.orders.schema == files.orders.schema and db.orders.where("ingested_at IS NOT NULL").count() == 0
    expected = files.with_orders(orders_since(files.orders, since))
    assert rows_of(batch_summary(db)) == rows_of(batch_summary(expected)) != []


@pytest.fixture()
def recorded_loads(monkeypatch):
    """What the target is asked to do, in order: staged rows, then the statements of each transaction."""
    steps, broken = [], []

    def write(self, url, table, mode=None, properties=None):
        steps.append(("staged", table, self._df.count()))

    def transaction(self, spark, statements):
        if broken and "INSERT" in statements[-1]:
            raise RuntimeError(broken.pop())
        steps.append(("done", *statements))

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(jdbc.DatabaseTable, "_transaction", transaction)
    return steps, broken


def test_a_full_refresh_loads_a_staging_table_and_switches_in_one_transaction(spark, scratch, recorded_loads, monkeypatch):
    steps, _ = recorded_loads
    monkeypatch.setattr(jdbc.DatabaseTable, "read", lambda self, spark: spark.range(0))
    target = jdbc.DatabaseTable(URL, "customer_analytics")
    run_customer_analytics(edge_case_tables(spark), Targets(target, f"{scratch}/csv"))
    (_, staging, rows), (_, create, clear, insert), (_, drop) = steps
    assert staging.startswith("customer_analytics_") and rows == 3
    assert create == f"CREATE TABLE IF NOT EXISTS customer_analytics AS SELECT * FROM {staging} WHERE 1 = 0"
    assert clear == "DELETE FROM customer_analytics" and insert.endswith(f"FROM {staging}")
    assert drop == f"DROP TABLE IF EXISTS {staging}"


def test_a_failed_gate_never_reaches_the_database(spark, scratch, recorded_loads):
    tables = edge_case_tables(spark)
    tables.customers = tables.customers.withColumn("customer_name", F.lit(None).cast("string"))
    with pytest.raises(CheckFailed):
        run_customer_analytics(tables, Targets(jdbc.DatabaseTable(URL, "customer_analytics"), f"{scratch}/csv"))
    assert recorded_loads[0] == []


def test_a_retried_batch_replaces_itself(spark, scratch, recorded_loads):
    steps, broken = recorded_loads
    broken.append("made-up loss of the connection")
    start, targets = dt.datetime(2024, 1, 4, 9), Targets(jdbc.DatabaseTable(URL, "summary"), f"{scratch}/csv")

    def run():
        return run_customer_analytics_incremental(spark, edge_case_tables(spark), targets, f"{scratch}/ledger", start, clock=lambda: start)

    with pytest.raises(RuntimeError):
        run()
    assert [s[0] for s in steps] == ["staged", "done"] and steps[-1][1].startswith("DROP TABLE IF EXISTS summary_")
    assert run().rows_loaded == 4
    assert steps[3][2] == "DELETE FROM summary WHERE batch_watermark = '20000101T000000'"
