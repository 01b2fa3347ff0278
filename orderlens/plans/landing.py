"""Jobs bookmarked by landing time instead of business date.

Landing-time batches count every order row exactly once, in the batch it
lands in, so late-landing orders are never missed (the gap a business-date
bookmark leaves). A backfill processes many batches in one distributed pass:
each row is tagged with its batch key and the per-batch results are written
partitioned by that key, with dynamic partition overwrite so re-running a
batch replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import money, ntz_literal, revenue_sum
from orderlens.operators import upserts
from orderlens.operators.lines import valid_lines
from orderlens.session import materialize
from orderlens.sources.ledger import read_ledger
from orderlens.sources.sinks import replace_table
from orderlens.sources.tables import ShopTables


def _write_batches(
    df: DataFrame, path: str, key: str, within: str, records_per_file: int = 5_000_000
) -> None:
    """Write df partitioned by key, replacing only the partitions it holds.

    Rows are range-partitioned on (key, within): each task writes a
    contiguous run of keys (few files per task), and a key with very many
    rows is split between tasks on the second column. Files are cut at
    records_per_file rows.
    """
    (
        df.repartitionByRange(key, within)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy(key)
        .parquet(path)
    )


def landing_batch_totals(
    tables: ShopTables, first_run: dt.datetime, last_run: dt.datetime, params: JobParams
) -> DataFrame:
    """run_start, customer_id, total_orders, total_revenue for every daily run."""
    orders = tables.orders.withColumn(
        "run_start", upserts.run_start_of("ingested_at", first_run, last_run)
    ).where(F.col("run_start").isNotNull())
    lines = valid_lines(tables.with_orders(orders), params, carry=("run_start",))
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("run_start", "customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            money(revenue_sum()).alias("total_revenue"),
        )
    )


def run_landing_batches(
    spark: SparkSession,
    tables: ShopTables,
    target: str,
    ledger_path: str,
    first_run: dt.datetime,
    last_run: dt.datetime,
    params: JobParams = JobParams(),
) -> DataFrame:
    """Run every daily landing batch from first_run to last_run; return the target's rows.

    The target is partitioned by run day, the ledger by month. Every run writes
    both: a row without customer marks a run in the target, and the ledger gets
    start, end (= start), customer rows loaded and 'success'. So a repeated run
    replaces all it wrote before, also when it finds no sales any more.
    """
    # Stored once: the range partitioning below samples its input before
    # shuffling it, and must not compute the batches twice.
    totals = materialize(landing_batch_totals(tables, first_run, last_run, params))
    runs = spark.range(1).select(
        F.explode(
            F.sequence(ntz_literal(first_run), ntz_literal(last_run), F.expr("INTERVAL 1 DAY"))
        ).alias("run_start")
    )
    marked = totals.unionByName(runs, allowMissingColumns=True).withColumn("run_day", F.to_date("run_start"))
    _write_batches(marked, target, "run_day", "customer_id")
    written = spark.read.parquet(target)
    in_range = F.col("start_time").between(ntz_literal(first_run), ntz_literal(last_run))
    ledger_rows = written.groupBy(F.col("run_start").alias("start_time")).agg(F.count("customer_id").alias("rows_processed")).where(in_range).select(
        "start_time", F.col("start_time").alias("end_time"), "rows_processed", F.lit("success").alias("status")
    )
    # Other runs of the first and last month stay in the ledger. They are stored before their month is replaced.
    month = F.to_date(F.date_trunc("month", "start_time"))
    same_months = month.between(F.lit(first_run.date().replace(day=1)), F.lit(last_run.date()))
    others = materialize(read_ledger(spark, ledger_path).where(~in_range & same_months))
    _write_batches(ledger_rows.unionByName(others).withColumn("run_month", month), ledger_path, "run_month", "start_time")
    return written.where(F.col("customer_id").isNotNull()).select("run_start", "customer_id", "total_orders", "total_revenue")


def run_totals_upsert(
    spark: SparkSession, tables: ShopTables, target: str, params: JobParams = JobParams(),
    split_day: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Merge daily landing batches into a cumulative per-customer table.

    Batches up to split_day are merged first, then every batch (the earlier
    ones again, which the applied-day list makes a no-op), as a daily job
    catching up would. Each merge writes a new version of the table.
    """
    orders = tables.orders.withColumn("batch_day", upserts.landing_day("ingested_at"))
    lines = valid_lines(tables.with_orders(orders), params, carry=("batch_day",))
    batches = upserts.batch_customer_totals(lines)
    state = spark.createDataFrame(
        [], "customer_id bigint, batches bigint, total_orders bigint, "
        "total_revenue decimal(38,2), last_batch_day date"
    )
    applied = spark.createDataFrame([], "batch_day date")
    for version, upto in enumerate([split_day, None]):
        step = batches if upto is None else batches.where(F.col("batch_day") <= F.lit(upto))
        merged = upserts.merge_customer_totals(state, step, applied)
        days = step.select("batch_day").distinct().unionByName(applied).distinct()
        replace_table(merged, f"{target}/v{version}/table")
        replace_table(days, f"{target}/v{version}/applied_days")
        state = spark.read.parquet(f"{target}/v{version}/table")
        applied = spark.read.parquet(f"{target}/v{version}/applied_days")
    return state.select(
        "customer_id", "batches", "total_orders",
        money("total_revenue").alias("total_revenue"), "last_batch_day",
    )


def run_order_state_merge(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """Merge landed order rows year by year into a current-state table."""
    state = spark.createDataFrame(
        [], "order_id bigint, customer_id bigint, order_date date, status string, "
        "ingested_at timestamp_ntz, versions bigint"
    )
    keys = spark.createDataFrame([], "order_id bigint, ingested_at timestamp_ntz")
    year = F.year("ingested_at")
    years = [r[0] for r in orders.select(year.alias("y")).distinct().orderBy("y").collect()]
    for version, y in enumerate(years):
        batch = orders.where(year == F.lit(y))
        state, keys = upserts.merge_order_state(state, keys, batch)
        replace_table(state, f"{target}/v{version}/state")
        replace_table(keys, f"{target}/v{version}/keys")
        state = spark.read.parquet(f"{target}/v{version}/state")
        keys = spark.read.parquet(f"{target}/v{version}/keys")
    return state
