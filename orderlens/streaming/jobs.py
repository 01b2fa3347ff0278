"""Structured Streaming jobs over landing files of the order tables.

Every job reads a landing folder (files matched by a glob) with a declared schema, keeps its progress in a checkpoint folder and
writes to an exactly-once Parquet sink or, through foreachBatch, to a table
partitioned by micro-batch id with dynamic partition overwrite, so a batch
replayed after a failure replaces its own output. Runs use the availableNow
trigger: everything landed so far is processed, then the query stops; a
restart continues from the checkpoint.

Landing times are TIMESTAMP_NTZ. Spark's event-time operators need
TIMESTAMP, so each job with a watermark derives `event_time`: the same wall-clock
reading taken as UTC, which is exact and independent of the session time zone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import ALLOWED_STATUSES, JobParams
from orderlens.functions.columns import (
    is_counted_status,
    ntz_literal,
    line_total,
    money,
    revenue_sum,
    within_quantity_cap,
)
from orderlens.operators.lines import valid_lines
from orderlens.operators.summaries import attach_customers
from orderlens.sources import schemas
from orderlens.sources.sinks import table_exists
from orderlens.sources.tables import ShopTables


@dataclass(frozen=True)
class Feed:
    """A landing folder and the glob of its files, e.g. ('/landing/orders', '*.parquet')."""

    folder: str
    glob: str = "*.parquet"

    def read_batch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Everything landed so far, read as a batch table."""
        return spark.read.schema(schema).parquet(f"{self.folder.rstrip('/')}/{self.glob}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """A stream that takes everything landed so far as one micro-batch.

        Files of one write finish in any order. Cut into several batches, the
        watermark of a later landing time would pass rows not yet read.
        """
        return (
            spark.readStream.schema(schema)
            .option("basePath", self.folder)
            .parquet(f"{self.folder.rstrip('/')}/{self.glob}")
        )


def event_time(c: str = "ingested_at") -> F.Column:
    """A TIMESTAMP_NTZ wall-clock reading as a UTC TIMESTAMP (second precision)."""
    col = F.col(c)
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col),
        F.hour(col), F.minute(col), F.second(col), F.lit("UTC"),
    )


def note_missed(spark: SparkSession, checkpoint: str, rows: int) -> None:
    """Store with the checkpoint how many rows landed too late."""
    spark.range(1).select(F.lit(rows).cast("long").alias("rows")).write.mode("overwrite").parquet(f"{checkpoint}/missed-rows")


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a query over everything landed so far.

    Rows that land later than the watermark allows are missing from the sink for
    good, as the checkpoint counts their files as read. So their number is stored
    with the checkpoint, and no later run from it passes.
    """
    missed = f"{checkpoint}/missed-rows"
    if not table_exists(spark, missed):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        states = [s for p in query.recentProgress for s in json.loads(p.json)["stateOperators"]]
        late = sum(s.get("numRowsDroppedByWatermark", 0) for s in states)
        if late:
            note_missed(spark, checkpoint, late)
        elif not table_exists(spark, missed):
            return
    late = spark.read.parquet(missed).first()["rows"]
    raise RuntimeError(
        f"{late} rows landed later than the watermark allows and are missing; "
        "run again with a longer delay, a new checkpoint and a new sink"
    )


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder (exactly once) and wait for the run."""
    _run(stream.sparkSession, stream.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of a streaming Parquet sink."""
    return spark.read.parquet(sink)


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as its own partition, replacing a replayed one."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# -------------------------------------------------------------- enrichment


def _static_join(stream: DataFrame, static: DataFrame, key: str, rows: int, params: JobParams) -> DataFrame:
    """Stream-static inner join: broadcast the static side only under the row bound."""
    if rows <= params.broadcast_max_rows:
        static = F.broadcast(static)
    return stream.join(static, key)


def valid_line_stream(
    items: DataFrame, tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """Valid lines of a stream of order lines joined to static orders and products."""
    products = tables.products.select("product_id", "category", "unit_price")
    orders = tables.orders.where(is_counted_status(params.excluded_status)).select(
        "order_id", "customer_id", "status"
    )
    lines = items.where(within_quantity_cap(params.quantity_max))
    lines = _static_join(lines, products, "product_id", tables.row_count("products"), params)
    lines = _static_join(lines, orders, "order_id", tables.row_count("orders"), params)
    return lines.select(
        "item_id", "order_id", "customer_id", "product_id", "category", "quantity",
        line_total().alias("line_total"),
    )


def run_stream_valid_lines(
    spark: SparkSession, feed: Feed, tables: ShopTables, sink: str, checkpoint: str,
    params: JobParams = JobParams(),
) -> DataFrame:
    """Append the valid lines of newly landed order lines to `sink`; return the sink."""
    stream = valid_line_stream(feed.read(spark, schemas.ORDER_ITEMS), tables, params)
    append_to_parquet(stream, sink, checkpoint)
    return read_sink(spark, sink)


class CheckFailed(RuntimeError):
    """A micro-batch failed its input check; the stream stops before committing it."""


def default_batch_check(batch: DataFrame) -> None:
    """Landed order rows must carry their order id and landing time."""
    bad = batch.where(F.col("order_id").isNull() | F.col("ingested_at").isNull()).limit(1).count()
    if bad:
        raise CheckFailed("landed order rows without order_id or ingested_at")


def run_order_stream_summary(
    spark: SparkSession, feed: Feed, tables: ShopTables, partials: str, checkpoint: str,
    params: JobParams = JobParams(), check=default_batch_check,
) -> DataFrame:
    """Customer summary over an order stream, exact whatever the batch split.

    Each micro-batch of order rows is checked, joined to the static lines and
    products, and reduced to (customer_id, order_id, revenue) partials written
    as the batch's own partition. The summary groups all partials: distinct
    orders stay exact even when an order's rows land in different batches.
    A failed check raises inside the batch, so its progress is not committed.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        check(batch)
        lines = valid_lines(tables.with_orders(batch), params)
        part = (
            lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_id")
            .agg(revenue_sum().alias("revenue"))
        )
        write_batch_partition(part, batch_id, partials)

    writer = feed.read(spark, schemas.ORDERS).writeStream.foreachBatch(process)
    _run(spark, writer, checkpoint)
    return stream_summary_from_partials(spark.read.parquet(partials), tables, params)


def stream_summary_from_partials(partials: DataFrame, tables: ShopTables, params: JobParams) -> DataFrame:
    """customer_id, total_orders, total_revenue, customer_name from batch partials."""
    totals = partials.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
    )
    return attach_customers(totals, tables, params).select(
        "customer_id", "total_orders", "total_revenue", "customer_name"
    )


# ------------------------------------------------------ stream-stream join


MATCHED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("line_ingested_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ingested_at", T.TimestampNTZType()),
    ]
)
LANDED_ROWS_SCHEMA = (
    "is_line boolean, order_id long, ingested_at timestamp_ntz, item_id long, quantity int, customer_id long, status string"
)


def run_lines_with_orders(
    spark: SparkSession, line_feed: Feed, order_feed: Feed, sink: str, checkpoint: str,
    before: str = "1 day", after: str = "61 days", delay: str = "2 hours",
) -> DataFrame:
    """Join the line stream to the order stream on order_id within a landing-time bound.

    A line matches an order row whose landing time is at most `after` before
    and `before` after the line's own. Rows that later ones may still match are
    kept next to the progress: each micro-batch joins its rows with those of the
    batch before it and stores anew what is still within the bound. Rows that
    land more than `delay` behind both streams may have lost their partners, so
    they are not joined but counted as missed.
    """
    before, after, delay = (F.expr(f"INTERVAL {x}") for x in (before, after, delay))
    names = [c.split()[0] for c in LANDED_ROWS_SCHEMA.split(", ")]
    lines = line_feed.read(spark, schemas.ORDER_ITEMS).select("order_id", "ingested_at", "item_id", "quantity", F.lit(True).alias("is_line"))
    orders = order_feed.read(spark, schemas.ORDERS).select("order_id", "ingested_at", "customer_id", "status", F.lit(False).alias("is_line"))

    def open_rows(batch_id: int) -> str:
        # A repeated batch needs the rows of the one before it, so two tables take turns.
        return f"{checkpoint}/open-rows/{batch_id % 2}"

    def closed_until(rows: DataFrame):
        """The landing time that both streams have passed by the delay, null while one has not begun."""
        newest = [F.max(F.when(side, F.col("ingested_at"))) for side in (F.col("is_line"), ~F.col("is_line"))]
        passed = F.when(newest[0].isNotNull() & newest[1].isNotNull(), F.least(*newest) - delay)
        return rows.agg(passed.alias("passed")).first()["passed"]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.select(names)
        kept = session.createDataFrame([], LANDED_ROWS_SCHEMA)
        if batch_id > 0:
            kept = session.read.schema(LANDED_ROWS_SCHEMA).parquet(open_rows(batch_id - 1))
            passed = closed_until(kept)
            if passed is not None:
                late = F.col("ingested_at") < ntz_literal(passed)
                missed = new.where(late).count()
                if missed:
                    note_missed(session, checkpoint, missed)
                new = new.where(~late)
        rows = new.withColumn("is_new", F.lit(True)).unionByName(kept.withColumn("is_new", F.lit(False)))
        line = rows.where("is_line").select(
            "item_id", "order_id", "quantity", F.col("ingested_at").alias("line_ingested_at"), F.col("is_new").alias("new_line")
        )
        order = rows.where("NOT is_line").select(
            "order_id", "customer_id", "status", F.col("ingested_at").alias("order_ingested_at"), F.col("is_new").alias("new_order")
        )
        within = F.col("line_ingested_at").between(F.col("order_ingested_at") - before, F.col("order_ingested_at") + after)
        matched = line.join(order, "order_id").where(within & (F.col("new_line") | F.col("new_order")))
        write_batch_partition(matched.select(MATCHED_LINES_SCHEMA.names), batch_id, sink)
        rows = rows.drop("is_new")
        passed = closed_until(rows)
        if passed is not None:
            last_match = F.col("ingested_at") + F.when(F.col("is_line"), before).otherwise(after)
            rows = rows.where(last_match >= ntz_literal(passed))
        rows.write.mode("overwrite").parquet(open_rows(batch_id))

    _run(spark, lines.unionByName(orders, allowMissingColumns=True).writeStream.foreachBatch(process), checkpoint)
    return spark.read.schema(MATCHED_LINES_SCHEMA).parquet(sink).select(MATCHED_LINES_SCHEMA.names)


# ------------------------------------------------------------- monitoring


def _hourly_counts(rows: DataFrame) -> DataFrame:
    """window_start, window_end and the three counts per landing hour (batch form)."""
    bad = F.col("status").isNull() | ~F.col("status").isin(*ALLOWED_STATUSES)
    start = F.date_trunc("HOUR", F.col("ingested_at")).cast("timestamp_ntz")
    return (
        rows.groupBy(start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled_rows"),
            F.count_if(bad).alias("bad_status_rows"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
            "order_rows", "cancelled_rows", "bad_status_rows",
        )
    )


def run_landing_hourly(
    spark: SparkSession, feed: Feed, sink: str, checkpoint: str, delay: str = "2 hours"
) -> DataFrame:
    """Order rows landed per hour, with cancelled and bad-status counts.

    The stream keeps hourly counts as watermarked window state and appends
    each hour to `sink` exactly once, when the watermark has passed its end
    and it can no longer change; its state is then dropped. The returned
    report is the closed hours plus the hours still open at the end of the
    feed, counted from the landed files after the last closed hour.
    """
    stream = feed.read(spark, schemas.ORDERS).withColumn("event_time", event_time())
    bad = F.col("status").isNull() | ~F.col("status").isin(*ALLOWED_STATUSES)
    hourly = (
        stream.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.min(F.date_trunc("HOUR", F.col("ingested_at"))).cast("timestamp_ntz").alias("window_start"),
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled_rows"),
            F.count_if(bad).alias("bad_status_rows"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
            "order_rows", "cancelled_rows", "bad_status_rows",
        )
    )
    append_to_parquet(hourly, sink, checkpoint)
    closed = read_sink(spark, sink)
    last_end = closed.agg(F.max("window_end")).first()[0]
    landed = feed.read_batch(spark, schemas.ORDERS)
    if last_end is not None:
        landed = landed.where(F.col("ingested_at") >= ntz_literal(last_end))
    return closed.unionByName(_hourly_counts(landed))


def run_late_orders(
    spark: SparkSession, feed: Feed, sink: str, checkpoint: str, late_after_hours: int = 48
) -> DataFrame:
    """Order rows landing more than `late_after_hours` after midnight of their date."""
    stream = feed.read(spark, schemas.ORDERS)
    midnight = F.col("order_date").cast("timestamp_ntz")
    late = stream.where(
        F.col("order_date").isNotNull()
        & (F.col("ingested_at") > midnight + F.expr(f"INTERVAL {late_after_hours} HOURS"))
    ).withColumn("delay_hours", F.timestamp_diff("HOUR", midnight, F.col("ingested_at")))
    append_to_parquet(late, sink, checkpoint)
    return read_sink(spark, sink)


def run_dedup_orders(
    spark: SparkSession, feed: Feed, sink: str, checkpoint: str, delay: str = "2 hours"
) -> DataFrame:
    """Drop re-delivered copies of order rows; status updates land at other times and stay.

    The landing time is part of the de-duplication key and watermarked, so the
    state only holds keys within `delay` of the newest landing time.
    """
    stream = feed.read(spark, schemas.ORDERS).withColumn("event_time", event_time())
    unique = (
        stream.withWatermark("event_time", delay)
        .dropDuplicates(["order_id", "ingested_at", "event_time"])
        .drop("event_time")
    )
    append_to_parquet(unique, sink, checkpoint)
    return read_sink(spark, sink)


# ------------------------------------------------ keyed status transitions

TRANSITION_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("from_status", T.StringType()),
        T.StructField("to_status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)
LAST_STATUS_SCHEMA = "order_id long, last struct<ingested_at timestamp_ntz, status string>, batch_id long"


def run_status_transitions(spark: SparkSession, feed: Feed, sink: str, checkpoint: str) -> DataFrame:
    """Each change of an order's status as its rows land (keyed state per order).

    The last status of every order is kept for good: it may change after years.
    It is stored next to the progress, one partition per micro-batch, and a
    batch looks up only its own orders there. Rows that are not newer than the
    last known one are copies and emit nothing.
    """
    states = f"{checkpoint}/last-statuses"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", "ingested_at", "status")
        latest = F.max(F.struct("ingested_at", "status")).alias("last")
        write_batch_partition(rows.groupBy("order_id").agg(latest), batch_id, states)
        known = batch.sparkSession.read.schema(LAST_STATUS_SCHEMA).parquet(states).where(F.col("batch_id") < batch_id)
        if batch_id > 0:
            known = known.join(rows.select("order_id").distinct(), "order_id", "left_semi")
        known = known.groupBy("order_id").agg(F.max("last").alias("last"))
        in_order = Window.partitionBy("order_id").orderBy(F.col("ingested_at").asc_nulls_last(), "status")
        following = F.lead("ingested_at").over(in_order)
        earlier = F.coalesce(F.lag(F.struct("status")).over(in_order), F.when(F.col("last").isNotNull(), F.struct("last.status")))
        changes = (
            rows.join(known, "order_id", "left")
            .where(~F.coalesce(F.col("ingested_at") <= F.col("last.ingested_at"), F.lit(False)))
            .withColumn("following", following)
            .where(~F.coalesce(F.col("following") == F.col("ingested_at"), F.lit(False)))
            .withColumn("earlier", earlier)
            .where(F.col("earlier").isNotNull() & ~F.col("earlier.status").eqNullSafe(F.col("status")))
        )
        write_batch_partition(
            changes.select(
                "order_id", F.col("earlier.status").alias("from_status"),
                F.col("status").alias("to_status"), F.col("ingested_at").alias("changed_at"),
            ),
            batch_id, sink,
        )

    _run(spark, feed.read(spark, schemas.ORDERS).writeStream.foreachBatch(process), checkpoint)
    return spark.read.schema(TRANSITION_SCHEMA).parquet(sink).select(TRANSITION_SCHEMA.names)
